"""Single-scan summary statistics for exploring very large data releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.cities import tidy_enrichment
from ratelens.schemas import CITY_KEYS

WAGE_PERCENTILES = (1, 25, 50, 75, 95, 99)


def estimate_distinct_employers(
    filings: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct employers per city, per state and overall by merging HyperLogLog sketches.

    The standard error is 1.04 / sqrt(2 ** precision_bits). Names are hashed first because the
    sketch ignores empty strings.
    """
    city_sketches = filings.groupBy(*CITY_KEYS).agg(
        F.expr("count(*) AS n"),
        F.hll_sketch_agg(F.xxhash64("employer"), precision_bits).alias("sketch"),
    )
    return (
        city_sketches.rollup(*CITY_KEYS)
        .agg(
            F.expr(
                "elt(1 + grouping(state) + grouping(city), 'city', 'state', 'all') AS level"
            ),
            F.expr("sum(n) AS n_filings"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
        )
        .selectExpr(
            "level",
            *CITY_KEYS,
            "n_filings",
            "least(estimate, n_filings) AS approx_employers",
        )
    )


def estimate_wage_quantiles(
    enrichment: DataFrame,
    percentiles: Sequence[int] = WAGE_PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate uncapped wage quantiles per state and overall, within 1 / `accuracy` rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        tidy_enrichment(enrichment)
        .filter("avg_annual_wage IS NOT NULL")
        .rollup("state")
        .agg(
            F.expr("if(grouping(state) = 0, 'state', 'all') AS level"),
            F.expr("count(*) AS n"),
            F.lit(list(percentiles)).alias("percent"),
            F.percentile_approx("avg_annual_wage", probabilities, accuracy).alias(
                "wage"
            ),
        )
        .filter("level = 'all' OR state IS NOT NULL")
        .selectExpr("level", "state", "n", "inline(arrays_zip(percent, wage))")
        .select("level", "state", "percent", "n", "wage")
    )


def find_heavy_hitter_employers(filings: DataFrame, k: int = 500) -> DataFrame:
    """Return the employers that account for at least 1 / `k` of all petitions.

    Totals are exact: Spark's frequent-item sketches do not support weights, and map-side partial
    aggregation makes the sums cheap. At most `k` employers can qualify, so a single top-k query
    returns them along with the grand total, which is always the largest sum.
    """
    return (
        filings.rollup("employer")
        .agg(F.expr("sum(total_petitions) AS approx_petitions"))
        .orderBy(F.desc("approx_petitions"), "employer")
        .limit(k + 1)
        .withColumn("all_petitions", F.expr("max(approx_petitions) OVER ()"))
        .filter(f"employer IS NOT NULL AND approx_petitions >= all_petitions / {k}")
    )
