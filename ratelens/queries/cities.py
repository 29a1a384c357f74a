"""City-level queries relating filings to wages and economic indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import cities, city_audit, spelling, wages
from ratelens.queries import inputs
from ratelens.schemas import CITY_KEYS


def city_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate filings by city."""
    return inputs.load_filing_cities(spark, data_dir)


def city_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wage and economic data by city, ignoring out-of-range wages."""
    return inputs.load_enrichment_cities(spark, data_dir)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell how many cities, and what share of petitions, survive the merge."""
    return cities.compute_coverage(*inputs.load_city_rollups(spark, data_dir))


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities dropped by the join, with the reason for each."""
    return city_audit.find_unmatched_cities(*inputs.load_city_rollups(spark, data_dir))


def city_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmatched city names one edit away from an enrichment city."""
    return spelling.suggest_city_corrections(*inputs.load_city_rollups(spark, data_dir))


def enriched_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich filings with city indicators and the approval rate of the city's other employers."""
    filings = inputs.filings(spark, data_dir)
    return cities.enrich_filings(
        filings, inputs.load_enrichment_cities(spark, data_dir)
    ).select(
        "filing_id",
        *CITY_KEYS,
        "approval_rate",
        "matched",
        "avg_wage",
        *cities.INDICATORS.values(),
        "peer_rate",
    )


def wage_rate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wage and approval rate of each merged city with at least ten petitions."""
    return wages.wage_rate_points(inputs.load_merged_cities(spark, data_dir))


def wage_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate mean wage with approval rate across the cities in `wage_rate_points`."""
    return wages.wage_rate_correlation(wage_rate_points(spark, data_dir))


def city_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every indicator with approval rate and with petition volume."""
    return wages.compute_correlations(inputs.load_merged_cities(spark, data_dir))


def rate_by_wage_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise petition volume and approval rate by city wage decile."""
    return wages.summarize_by_wage_decile(inputs.load_merged_cities(spark, data_dir))
