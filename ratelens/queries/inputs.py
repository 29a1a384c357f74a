"""Loaders for derived tables shared across queries. Spark prunes the columns a query doesn't use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.models.design import Design, split_filings
from ratelens.operators import cities
from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_features, add_row_features
from ratelens.settings import DEFAULTS, Settings
from ratelens.sources.tables import load, ensure_parallelism


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw filings."""
    return clean(load(spark, data_dir, "filings_raw"))


def load_row_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load clean filings with all features except employer volume, which requires a join."""
    return add_row_features(filings(spark, data_dir), settings.features)


def features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load clean filings with all features."""
    return add_features(
        clean(ensure_parallelism(load(spark, data_dir, "filings_raw"))),
        settings.features,
    )


def load_filing_design(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Design:
    """Load, split and encode the filings for the filing-level models."""
    config = settings.filing_study
    return Design.of(
        split_filings(features(spark, data_dir, settings), config), config.features
    )


def load_filing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load filings aggregated by city."""
    return cities.roll_up_filings(load_row_features(spark, data_dir))


def load_enrichment_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wage and economic data aggregated by city."""
    return cities.roll_up_enrichment(load(spark, data_dir, "enrichment_raw"))


def load_city_rollups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the filing and enrichment aggregates used in the city join."""
    return load_filing_cities(spark, data_dir), load_enrichment_cities(spark, data_dir)


def load_merged_cities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the filing and enrichment aggregates, keeping matched cities with complete data."""
    return cities.merge(
        cities.roll_up_filings(load_row_features(spark, data_dir, settings)),
        cities.roll_up_enrichment(
            load(spark, data_dir, "enrichment_raw"), settings.merge
        ),
        settings.merge,
    )
