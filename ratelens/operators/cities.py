"""Aggregate filings and external indicators by city, and join the two rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.categories import census_region
from ratelens.functions.numbers import finite_or_null, null_above
from ratelens.functions.text import normalize_key
from ratelens.operators.lookup import join_lookup, salt_count_per_key
from ratelens.schemas import CITY_KEYS
from ratelens.session import get_shuffle_partitions
from ratelens.settings import DEFAULTS, MergeConfig
from ratelens.sources.scratch import checkpoint

# Maps the source's local economic indicator columns to their names in the rollup.
INDICATORS = {
    "population": "population",
    "density": "density",
    "avg_rent_2022": "avg_rent",
    "employed_pct": "employed_pct",
    "unemployed_z": "unemployed_z",
}
_LOG_COLUMNS = {
    "log_wage": "avg_wage",
    "log_population": "population",
    "log_density": "density",
    "log_rent": "avg_rent",
    "log_lca": "lca_applications",
}


def filing_sums() -> list[Column]:
    """Return the additive filing aggregates required by `derive_city_metrics`."""
    return [
        F.expr("count(*) AS n_filings"),
        F.expr("sum(total_petitions) AS total_petitions"),
        F.expr("sum(total_approvals) AS total_approvals"),
        F.expr("sum(is_stem) AS stem_sum"),
        F.expr("sum(share_continuing) AS continuing_sum"),
    ]


def derive_city_metrics(city_totals: DataFrame) -> DataFrame:
    """Derive the city rollup from `filing_sums` and `n_employers`.

    The two shares are unweighted means over filings, whereas the rate is a ratio of sums.
    """
    return city_totals.withColumn("region", census_region("state")).selectExpr(
        *CITY_KEYS,
        "total_petitions",
        "total_approvals",
        "total_petitions - total_approvals AS total_denials",
        "n_employers",
        "stem_sum / n_filings AS share_stem",
        "continuing_sum / n_filings AS share_continuing",
        "region",
        "total_approvals / total_petitions AS approval_rate",
        "log1p(total_petitions) AS log_petitions",
        "log1p(n_employers) AS log_employers",
    )


def roll_up_filings(features: DataFrame) -> DataFrame:
    """Aggregate filings by city: volume, exact employer count, petition mix and pooled rate.

    The distinct count first groups by city and employer, which also reduces skew from large cities.
    """
    n_employers = F.expr("count(DISTINCT employer) AS n_employers")
    return derive_city_metrics(
        features.groupBy(*CITY_KEYS).agg(*filing_sums(), n_employers)
    )


def tidy_enrichment(raw: DataFrame) -> DataFrame:
    """Normalize the join keys and replace non-finite wages and indicators with null.

    Missing keys stay null so that two unknown locations never match in a join.
    """
    return raw.select(
        "source_order",
        normalize_key("employer_state").alias("state"),
        normalize_key("employer_city").alias("city"),
        "lca_applications",
        *(
            finite_or_null(name).alias(name)
            for name in ("avg_annual_wage", *INDICATORS)
        ),
    )


def first_non_null(column: str) -> Column:
    """Return a group's first non-null value by `source_order`, regardless of partitioning."""
    return F.expr(f"min_by({column}, if({column} IS NULL, NULL, source_order))")


def roll_up_enrichment(
    raw: DataFrame, config: MergeConfig = DEFAULTS.merge
) -> DataFrame:
    """Aggregate by city: mean of wages within the cap, LCA total and first non-null indicators."""
    return (
        tidy_enrichment(raw)
        .groupBy(*CITY_KEYS)
        .agg(
            F.avg(null_above("avg_annual_wage", config.wage_cap)).alias("avg_wage"),
            F.expr("coalesce(sum(lca_applications), 0) AS lca_applications"),
            *(
                first_non_null(source).alias(name)
                for source, name in INDICATORS.items()
            ),
        )
        .withColumns({name: F.log1p(source) for name, source in _LOG_COLUMNS.items()})
    )


def is_complete(config: MergeConfig = DEFAULTS.merge) -> Column:
    """Return whether a city has every required indicator."""
    return F.expr(
        " AND ".join(["true", *(f"{name} IS NOT NULL" for name in config.required)])
    )


def merge(
    filing_cities: DataFrame,
    enrichment_cities: DataFrame,
    config: MergeConfig = DEFAULTS.merge,
) -> DataFrame:
    """Inner join the rollups, keeping complete cities. The join is one-to-one, so it cannot skew."""
    return filing_cities.join(
        enrichment_cities.filter(is_complete(config)), list(CITY_KEYS)
    )


def outer_join_cities(
    filing_cities: DataFrame, enrichment_cities: DataFrame
) -> DataFrame:
    """Full outer join the filing and enrichment rollups on the city keys."""
    return filing_cities.join(enrichment_cities, list(CITY_KEYS), "full")


def is_merged(config: MergeConfig = DEFAULTS.merge) -> Column:
    """Return whether a row of `outer_join_cities` is retained by `merge`."""
    return _is_matched() & is_complete(config)


def _is_matched() -> Column:
    return F.expr("total_petitions IS NOT NULL AND lca_applications IS NOT NULL")


def coverage_metrics(config: MergeConfig = DEFAULTS.merge) -> dict[str, Column]:
    """Return aggregates over `outer_join_cities` for the merge's city and petition coverage."""
    petitions = F.expr("coalesce(sum(total_petitions), 0)")
    merged_petitions = F.coalesce(
        F.sum(F.when(is_merged(config), F.col("total_petitions"))), F.lit(0)
    )
    return {
        "n_filing_cities": F.count("total_petitions"),
        "n_enrichment_cities": F.count("lca_applications"),
        "n_matched_cities": F.count_if(_is_matched()),
        "n_merged_cities": F.count_if(is_merged(config)),
        "petitions": petitions,
        "merged_petitions": merged_petitions,
        "coverage": F.try_divide(merged_petitions, petitions),
    }


def compute_coverage(
    filing_cities: DataFrame,
    enrichment_cities: DataFrame,
    config: MergeConfig = DEFAULTS.merge,
) -> DataFrame:
    """Compute `coverage_metrics` as a single-row DataFrame."""
    metrics = (metric.alias(name) for name, metric in coverage_metrics(config).items())
    return outer_join_cities(filing_cities, enrichment_cities).agg(*metrics)


def enrich_filings(filings: DataFrame, enrichment_cities: DataFrame) -> DataFrame:
    """Enrich each filing with city indicators and the pooled rate of the city's other employers.

    One shuffle by city serves both the per-employer window sums and the join with the city
    metrics. Skewed cities are salted by employer. Their largest employers, at most a few per
    task, are pre-aggregated so that their filings can be salted too.
    """
    employer_keys = [*CITY_KEYS, "employer"]
    indicator_cols = ["avg_wage", *INDICATORS.values()]
    cities = checkpoint(
        _aggregate_totals(filings, CITY_KEYS, "city")
        .join(
            enrichment_cities.select(*CITY_KEYS, "lca_applications", *indicator_cols),
            list(CITY_KEYS),
            "left",
        )
        .withColumn("matched", F.isnotnull("lca_applications"))
    )
    n_city_salts = salt_count_per_key(filings, CITY_KEYS, cities, "city_filings")
    skewed_city_employers = checkpoint(
        _aggregate_totals(filings.filter(n_city_salts > 1), employer_keys, "own")
    )
    n_employer_salts = salt_count_per_key(
        filings, employer_keys, skewed_city_employers, "own_filings"
    )
    salted_employers = skewed_city_employers.filter(n_employer_salts > 1)

    salt = F.hash("employer").cast("long") + F.spark_partition_id() % n_employer_salts
    # A null employer gets a null salt bucket, so it matches nothing, like any other null join key.
    salt_bucket = F.when(F.isnotnull("employer"), F.pmod(salt, n_city_salts))
    # Partitioning by city is uneven; doubling the partition count keeps the largest one small.
    n_partitions = 2 * get_shuffle_partitions(filings.sparkSession)
    salted_keys = [*CITY_KEYS, "_part"]
    employer_window = Window.partitionBy(*salted_keys, "employer")
    joined = (
        filings.withColumn("_part", salt_bucket)
        .repartition(n_partitions, *salted_keys)
        .select(
            "*",
            F.sum("total_petitions").over(employer_window).alias("part_petitions"),
            F.sum("total_approvals").over(employer_window).alias("part_approvals"),
        )
        .join(
            cities.withColumn(
                "_part", F.explode(F.sequence(F.lit(0), n_city_salts - 1))
            ),
            salted_keys,
            "left",
        )
    )
    joined = join_lookup(
        joined, salted_employers, employer_keys, group_size="own_filings"
    )
    peer_approvals, peer_petitions = (
        f"city_{name} - coalesce(own_{name}, part_{name})"
        for name in ("approvals", "petitions")
    )
    return joined.selectExpr(
        *(f"`{name}`" for name in filings.columns),
        "matched",
        *indicator_cols,
        f"try_divide({peer_approvals}, {peer_petitions}) AS peer_rate",
    )


def _aggregate_totals(
    filings: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    return filings.groupBy(*keys).agg(
        F.expr(f"count(*) AS {prefix}_filings"),
        F.expr(f"sum(total_petitions) AS {prefix}_petitions"),
        F.expr(f"sum(total_approvals) AS {prefix}_approvals"),
    )
