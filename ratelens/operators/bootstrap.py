"""Standard errors for test metrics, used to distinguish a small R-squared from noise."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.aggregates import mean_absolute_error, r_squared
from ratelens.operators.scoring import filter_finite_predictions
from ratelens.session import get_shuffle_partitions

MIN_ROWS = 30
N_RESAMPLES = 300
N_BUCKETS = 1024


def score_with_standard_errors(
    predictions: DataFrame,
    group_cols: Sequence[str],
    row_id: str,
    n_resamples: int = N_RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute R-squared and mean absolute error per group, with bootstrap standard errors.

    The bootstrap standard error of a mean has a closed form, which is used directly. R-squared
    uses the bucketed Poisson bootstrap (Chamandy et al., 2012): rows are hashed into a fixed
    number of buckets and aggregated, and each resample gives every bucket a Poisson weight.
    Resampling cost is independent of group size, and hash-based sampling keeps it deterministic
    across retries and reruns. Groups with fewer than 30 rows are excluded.
    """
    finite_predictions = filter_finite_predictions(predictions)
    scores = finite_predictions.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        r_squared().alias("r2"),
        mean_absolute_error().alias("mae"),
        F.expr("stddev_pop(abs(y_true - y_pred)) / sqrt(count(*)) AS mae_error"),
    )
    resampled = _resampled_r2(
        _aggregate_buckets(finite_predictions, group_cols, row_id, seed),
        group_cols,
        n_resamples,
    )
    return (
        scores.filter(F.col("n") >= MIN_ROWS)
        .join(
            resampled.groupBy(*group_cols).agg(F.expr("stddev_samp(r2) AS r2_error")),
            list(group_cols),
        )
        .select(*group_cols, "n", "r2", "mae", "r2_error", "mae_error")
    )


def _aggregate_buckets(
    df: DataFrame, group_cols: Sequence[str], row_id: str, seed: int
) -> DataFrame:
    """Aggregate by hash bucket, centering means on the group mean to keep precision when squared."""
    hash_sql = f"xxhash64({seed}, {row_id})"
    return (
        df.groupBy(*group_cols, F.expr(f"pmod({hash_sql}, {N_BUCKETS}) AS bucket"))
        .agg(
            F.expr(f"min({hash_sql}) AS draw"),
            F.expr("count(*) AS n"),
            F.expr("avg(y_true) AS mean"),
            F.expr("count(*) * var_pop(y_true) AS within"),
            F.expr("min(y_true) AS lowest"),
            F.expr("max(y_true) AS highest"),
            F.expr("sum(pow(y_true - y_pred, 2)) AS squared_error"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *group_cols)
        .withColumn(
            "mean", F.col("mean") - F.avg("mean").over(Window.partitionBy(*group_cols))
        )
    )


def _resampled_r2(
    buckets: DataFrame, group_cols: Sequence[str], n_resamples: int
) -> DataFrame:
    """Compute R-squared per resample. A uniform draw below 1 / e gives the bucket zero weight."""
    ss_residual = "sum(times * squared_error)"
    ss_total = """sum(times * (within + n * mean * mean))
               - pow(sum(times * n * mean), 2) / sum(times * n)"""
    r2 = f"""if(min(lowest) = max(highest), double({ss_residual} = 0),
                1 - try_divide({ss_residual}, {ss_total}))"""
    uniform = F.expr("0.5D + xxhash64(draw, resample) / pow(2, 64)")
    return (
        buckets.withColumn("resample", F.expr(f"explode(sequence(1, {n_resamples}))"))
        .withColumn("uniform", uniform)
        .filter(F.col("uniform") >= math.exp(-1))
        .withColumn("times", F.expr(_poisson_sql("uniform")))
        .groupBy(*group_cols, "resample")
        .agg(F.expr(f"{r2} AS r2"))
    )


def _poisson_sql(uniform_col: str, max_count: int = 10) -> str:
    """Build SQL that converts a uniform draw to a Poisson count with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(max_count))
    cases = " ".join(
        f"WHEN {uniform_col} < {threshold}D THEN {k}D"
        for k, threshold in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {max_count}D END"
