"""Aggregate statistics that handle very small and constant groups safely.

Most filings have a 100% approval rate, so constant groups are common. They are detected by
comparing min and max, because floating-point error can make their computed variance non-zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def petition_sums() -> list[Column]:
    """Return the `petitions` and `approvals` sums used to compute the pooled approval rate."""
    return [
        F.expr("sum(total_petitions) AS petitions"),
        F.expr("sum(total_approvals) AS approvals"),
    ]


def pooled_approval_rate() -> Column:
    """Return total approvals divided by total petitions, which weights filings by size."""
    return F.expr("try_divide(sum(total_approvals), sum(total_petitions))")


def pearson_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.expr(f"""
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN greatest(-1D, least(1D,
            try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})))) END
    """)


def r_squared() -> Column:
    """Return the fraction of the variance in `y_true` explained by `y_pred`.

    A constant target scores 1 if predicted exactly and 0 otherwise. Returns null for fewer than
    two rows.
    """
    return F.expr("""
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min(y_true) = max(y_true) THEN double(bool_and(y_pred = y_true))
             ELSE 1 - try_divide(avg(pow(y_true - y_pred, 2)), var_pop(y_true)) END
    """)


def mean_absolute_error() -> Column:
    """Return the mean absolute difference between `y_true` and `y_pred`."""
    return F.expr("avg(abs(y_true - y_pred))")


def root_mean_square(value: str) -> Column:
    """Return the root mean square of the non-null values."""
    return F.expr(f"sqrt(avg(pow({value}, 2)))")
