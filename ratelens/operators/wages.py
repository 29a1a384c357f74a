"""Analyze how city-level wages and activity relate to approval rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.aggregates import pearson_correlation, pooled_approval_rate
from ratelens.functions.literals import create_local_df
from ratelens.operators.cities import INDICATORS
from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.operators.ranking import add_row_number, add_running_total
from ratelens.schemas import CITY_KEYS
from ratelens.settings import DEFAULTS, ReportConfig
from ratelens.sources.scratch import checkpoint

CITY_INDICATORS = ("avg_wage", "lca_applications", *INDICATORS.values())
CITY_OUTCOMES = ("approval_rate", "total_petitions")


def wage_rate_points(
    merged_cities: DataFrame, config: ReportConfig = DEFAULTS.report
) -> DataFrame:
    """Return cities with a non-null wage and enough petitions for a reliable approval rate."""
    return (
        merged_cities.dropna(subset=["avg_wage", "approval_rate"])
        .filter(f"total_petitions >= {config.min_city_petitions}")
        .select(*CITY_KEYS, "avg_wage", "approval_rate", "total_petitions")
    )


def wage_rate_correlation(points: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between wage (not log-transformed) and approval rate."""
    return points.agg(
        F.expr("count(*) AS n"),
        pearson_correlation("avg_wage", "approval_rate").alias("r"),
    )


def summarize_by_wage_decile(merged_cities: DataFrame) -> DataFrame:
    """Aggregate petition volume and approval rates by city wage decile, where 1 is the lowest."""
    cities = merged_cities.select(
        *CITY_KEYS, "avg_wage", "total_petitions", "total_approvals", "approval_rate"
    )
    ranked = add_row_number(cities, ["avg_wage", *CITY_KEYS])
    decile = F.expr(
        f"int(10 * (position - 1) DIV {max(ranked.count(), 1)} + 1) AS decile"
    )
    return ranked.groupBy(decile).agg(
        F.expr("count(*) AS n_cities"),
        F.expr("min(avg_wage) AS min_wage"),
        F.expr("max(avg_wage) AS max_wage"),
        F.expr("sum(total_petitions) AS petitions"),
        pooled_approval_rate().alias("pooled_rate"),
        F.expr("avg(approval_rate) AS mean_city_rate"),
    )


def compute_correlations(
    merged_cities: DataFrame,
    indicators: Sequence[str] = CITY_INDICATORS,
    outcomes: Sequence[str] = CITY_OUTCOMES,
) -> DataFrame:
    """Compute Pearson and exact Spearman correlations for each indicator-outcome pair.

    Nulls are dropped pairwise. The distinct values of all pairs are ranked in one global
    ordering, sorted by pair before value. This offsets each pair's ranks by a constant, which
    does not affect their correlation.
    """
    pairs = [(indicator, outcome) for indicator in indicators for outcome in outcomes]
    pair_structs = ", ".join(
        f"struct({pair_id} AS pair, double({x}) AS x, double({y}) AS y)"
        for pair_id, (x, y) in enumerate(pairs)
    )
    cities = checkpoint(merged_cities.select(*indicators, *outcomes))
    points = cities.selectExpr(f"inline(array({pair_structs}))").dropna()

    value_groups = points.unpivot("pair", ["x", "y"], "axis", "value").groupBy(
        "axis", "pair", "value"
    )
    ranks = add_running_total(
        value_groups.count(), ["axis", "pair", "value"], F.col("count"), "last"
    )
    ranks = SizedLookup.of(ranks.withColumn("rank", F.expr("last - (count - 1) / 2")))
    for axis in ("x", "y"):
        columns = ("pair", f"value AS {axis}", f"rank AS {axis}_rank", "count")
        mean_ranks = ranks.part(*columns, where=f"axis = '{axis}'")
        points = join_lookup(points, mean_ranks, ["pair", axis], group_size="count")

    correlations = points.groupBy("pair").agg(
        F.expr("count(*) AS n"),
        pearson_correlation("x", "y").alias("pearson"),
        pearson_correlation("x_rank", "y_rank").alias("spearman"),
    )
    pairs_df = create_local_df(
        merged_cities.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair int, indicator string, outcome string",
    )
    return pairs_df.join(correlations, "pair", "left").selectExpr(
        "indicator", "outcome", "coalesce(n, 0) AS n", "pearson", "spearman"
    )
