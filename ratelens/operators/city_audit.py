"""Audit the rows dropped by the city merge and the data quality of its inputs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.numbers import null_above
from ratelens.operators.cities import INDICATORS, is_merged, tidy_enrichment
from ratelens.schemas import CITY_KEYS
from ratelens.settings import DEFAULTS, MergeConfig
from ratelens.sources.scratch import checkpoint_and_observe

log = logging.getLogger(__name__)


def find_unmatched_cities(
    filing_cities: DataFrame,
    enrichment_cities: DataFrame,
    config: MergeConfig = DEFAULTS.merge,
) -> DataFrame:
    """The filing cities that the merge drops, with the reason and their share of petitions."""
    cities, totals = checkpoint_and_observe(
        filing_cities.select(*CITY_KEYS, "total_petitions", "approval_rate"),
        petitions=F.sum("total_petitions"),
    )
    is_matched = F.expr("lca_applications IS NOT NULL")
    missing_cols = F.array(*(F.when(F.isnull(name), name) for name in config.required))
    return (
        cities.join(enrichment_cities, list(CITY_KEYS), "left")
        .filter(~is_merged(config))
        .select(
            *CITY_KEYS,
            F.when(is_matched, "incomplete").otherwise("no_match").alias("reason"),
            F.when(is_matched, F.array_compact(missing_cols)).alias("missing"),
            "total_petitions",
            "approval_rate",
            F.try_divide("total_petitions", F.lit(totals["petitions"])).alias(
                "petition_share"
            ),
        )
    )


def find_indicator_conflicts(enrichment: DataFrame) -> DataFrame:
    """Find city indicators with conflicting source values, which are resolved by file order."""
    value_counts = (
        tidy_enrichment(enrichment)
        .unpivot([*CITY_KEYS, "source_order"], list(INDICATORS), "indicator", "value")
        .filter("value IS NOT NULL")
        .groupBy(*CITY_KEYS, "indicator", "value")
        .agg(F.expr("count(*) AS n"), F.expr("min(source_order) AS first_seen"))
    )
    return (
        value_counts.groupBy(*CITY_KEYS, "indicator")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("count(*) AS n_distinct"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            F.expr("min_by(value, first_seen) AS chosen"),
            F.expr("min_by(n, first_seen) AS n_chosen"),
        )
        .filter("n_distinct > 1")
    )


def wage_cap_effect(
    enrichment: DataFrame, config: MergeConfig = DEFAULTS.merge
) -> DataFrame:
    """Report per state: wages above the cap, means with and without them, and cities losing all wages."""
    valid_wage = null_above("avg_annual_wage", config.wage_cap)
    cities = (
        tidy_enrichment(enrichment)
        .groupBy(*CITY_KEYS)
        .agg(
            F.expr("count(avg_annual_wage) AS n_raw"),
            F.expr("sum(avg_annual_wage) AS raw_sum"),
            F.expr("max(avg_annual_wage) AS highest"),
            F.count(valid_wage).alias("n_kept"),
            F.sum(valid_wage).alias("kept_sum"),
        )
    )
    return cities.groupBy("state").agg(
        F.expr("sum(n_raw) AS n_wages"),
        F.expr("sum(n_raw - n_kept) AS n_above_cap"),
        F.expr("max(highest) AS max_wage"),
        F.expr("try_divide(sum(raw_sum), sum(n_raw)) AS mean_raw"),
        F.expr("try_divide(sum(kept_sum), sum(n_kept)) AS mean_kept"),
        F.expr("count_if(n_raw > 0 AND n_kept = 0) AS n_cities_lost"),
    )


def parity(left: DataFrame, right: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare two builds of the merged table city by city, and log their largest differences.

    Doubles within `tolerance` are treated as equal, since floating-point sums are order-dependent.
    """
    value_dtypes = sorted(
        (name, dtype) for name, dtype in left.dtypes if name not in CITY_KEYS
    )
    differing_cols = F.array(
        *(_name_if_different(name, dtype, tolerance) for name, dtype in value_dtypes)
    )
    is_matched = F.expr(
        "l.total_petitions IS NOT NULL AND r.total_petitions IS NOT NULL"
    )
    comparison = (
        left.alias("l")
        .join(right.alias("r"), list(CITY_KEYS), "full")
        .withColumn("differing", F.when(is_matched, F.array_compact(differing_cols)))
        .selectExpr(
            *CITY_KEYS,
            """CASE WHEN r.total_petitions IS NULL THEN 'left_only'
                    WHEN l.total_petitions IS NULL THEN 'right_only'
                    WHEN array_size(differing) > 0 THEN 'differs'
                    ELSE 'same' END AS status""",
            "differing",
            "l.approval_rate AS left_rate",
            "r.approval_rate AS right_rate",
            "ifnull(r.total_petitions, 0) - ifnull(l.total_petitions, 0) AS petitions_delta",
            "abs(l.avg_wage - r.avg_wage) AS wage_gap",
        )
    )
    comparison, summary = checkpoint_and_observe(
        comparison,
        n_left=F.expr("count_if(status != 'right_only')"),
        n_right=F.expr("count_if(status != 'left_only')"),
        rate_gap=F.expr("max(abs(left_rate - right_rate))"),
        wage_gap=F.max("wage_gap"),
    )
    log.info(
        "compared %(n_left)d with %(n_right)d cities; approval_rate differs by at most "
        "%(rate_gap)s and avg_wage by at most %(wage_gap)s",
        summary,
    )
    return comparison.drop("wage_gap")


def _name_if_different(name: str, dtype: str, tolerance: float) -> Column:
    equality_sql = f"l.{name} <=> r.{name}"
    if dtype == "double":
        equality_sql += f" OR abs(l.{name} - r.{name}) <= {tolerance}D"
    return F.expr(f"if({equality_sql}, NULL, '{name}')")
