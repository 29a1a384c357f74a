"""Filing features derived from public data: sector, region, petition mix, size and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.categories import census_region, flag, size_bucket, stem_flag
from ratelens.operators.lookup import join_lookup
from ratelens.settings import DEFAULTS, FeatureConfig

FEATURE_COLUMNS = (
    "is_stem",
    "region",
    "share_continuing",
    "share_initial",
    "log_petitions",
    "size_bucket",
    "employer_total",
    "log_employer_total",
    "near_perfect",
    "any_denial",
)


def add_features(
    filings: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Add all `FEATURE_COLUMNS` to the cleaned filings."""
    with_features = add_row_features(add_employer_total(filings), config)
    return with_features.select(*filings.columns, *FEATURE_COLUMNS)


def add_row_features(
    filings: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Add row-level features, which require no shuffle and work on streaming DataFrames.

    The two shares may not sum to 1 because the source publishes its totals separately.
    """
    return filings.withColumns(
        {
            "is_stem": stem_flag("naics_code", config.stem_prefixes),
            "region": census_region("state"),
            "share_continuing": F.expr(
                "try_divide(continuing_approval + continuing_denial, total_petitions)"
            ),
            "share_initial": F.expr(
                "try_divide(initial_approval + initial_denial, total_petitions)"
            ),
            "log_petitions": F.log1p("total_petitions"),
            "size_bucket": size_bucket(
                "total_petitions", config.size_edges, config.size_labels
            ),
            "near_perfect": flag(F.col("approval_rate") >= config.near_perfect_rate),
            "any_denial": flag(F.expr("total_denials > 0")),
        }
    )


def add_employer_total(filings: DataFrame) -> DataFrame:
    """Add each employer's total petitions across all filings, and the log1p of that total.

    Withheld names are aggregated as one very large employer, and missing names as another.
    """
    totals = filings.groupBy("employer").agg(
        F.expr("sum(total_petitions) AS employer_total"),
        F.expr("count(*) AS _n_filings"),
    )
    with_total = join_lookup(filings, totals, ["employer"], group_size="_n_filings")
    return with_total.withColumn("log_employer_total", F.log1p("employer_total"))
