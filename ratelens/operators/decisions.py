"""Compare approval rates by employer size, separately for initial and continuing petitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.categories import is_named_employer, size_bucket
from ratelens.operators.lookup import join_lookup
from ratelens.settings import DEFAULTS, FeatureConfig
from ratelens.sources.scratch import checkpoint

KINDS = ("initial", "continuing")
KIND_COUNTS = tuple(
    f"{kind}_{outcome}" for kind in KINDS for outcome in ("approval", "denial")
)


def has_valid_counts() -> Column:
    """Return whether all of a filing's per-kind counts are non-negative."""
    return F.least(*KIND_COUNTS) >= 0


def unpivot_by_kind(filings: DataFrame) -> DataFrame:
    """Unpivot to one row of `approvals` and `denials` per filing and `kind` that has petitions."""
    stack_args = ", ".join(
        f"'{kind}', {kind}_approval, {kind}_denial" for kind in KINDS
    )
    stack_sql = f"stack({len(KINDS)}, {stack_args}) AS (kind, approvals, denials)"
    return filings.selectExpr("*", stack_sql).filter("approvals + denials > 0")


def audit_by_employer_size(
    features: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Compare the approvals of named employers by their total size, for each kind of petition.

    `impact_ratio` is a size bucket's approval rate divided by the highest bucket rate.
    `adjusted_ratio` is actual over `expected` approvals, given the rate for the same kind, state,
    industry and year. `ratio_error` is its standard error, clustered by employer.
    """
    group_cols = ["kind", "employer_size"]
    stratum_cols = ["kind", "state", "naics_code", "year"]
    employer_strata = checkpoint(
        unpivot_by_kind(
            features.filter(is_named_employer("employer") & has_valid_counts())
        )
        .withColumns(
            {
                "employer_size": size_bucket(
                    "employer_total", config.size_edges, config.size_labels
                ),
                "year": F.expr("coalesce(string(fiscal_year), 'unknown')"),
            }
        )
        .groupBy(*stratum_cols, "employer_size", "employer")
        .agg(
            F.expr("sum(approvals + denials) AS petitions"),
            F.sum("approvals").alias("approvals"),
        )
    )
    stratum_rates = employer_strata.groupBy(*stratum_cols).agg(
        F.expr("sum(approvals) / sum(petitions) AS usual_rate"),
        F.expr("count(*) AS n_cells"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("petitions", "approvals", "expected")
    ]
    employer_totals = checkpoint(
        join_lookup(employer_strata, stratum_rates, stratum_cols, group_size="n_cells")
        .withColumn("expected", F.expr("petitions * usual_rate"))
        .groupBy(*group_cols, "employer")
        .agg(*sum_exprs)
    )
    ratios = employer_totals.groupBy(*group_cols).agg(
        F.expr("try_divide(sum(approvals), sum(expected)) AS adjusted_ratio"),
        F.expr("count(*) AS n_employers"),
    )
    return (
        join_lookup(employer_totals, ratios, group_cols, group_size="n_employers")
        .groupBy(*group_cols, "adjusted_ratio")
        .agg(
            F.expr("count(*) AS n_employers"),
            *sum_exprs,
            F.expr("sum(approvals) / sum(petitions) AS approval_rate"),
            F.expr("sum(pow(approvals - adjusted_ratio * expected, 2)) AS squares"),
        )
        .withColumn("best_rate", F.expr("max(approval_rate) OVER (PARTITION BY kind)"))
        .selectExpr(
            *group_cols,
            "n_employers",
            "petitions",
            "approvals",
            "expected",
            "approval_rate",
            "try_divide(approval_rate, best_rate) AS impact_ratio",
            "adjusted_ratio",
            "if(n_employers > 1, try_divide(sqrt(squares), expected), NULL) AS ratio_error",
        )
    )
