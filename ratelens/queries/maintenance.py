"""Incremental table updates and model scoring for new releases and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import city_audit
from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_features
from ratelens.plans import corrections, ingest, releases
from ratelens.queries import inputs
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load, ensure_parallelism


def load_release_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition historical filings by fiscal year, then overwrite the years in the new release."""
    store = ArtifactStore.scratch(spark, "by-year")
    releases.initialize_yearly_table(
        clean(ensure_parallelism(load(spark, data_dir, "filings_raw"))), store
    )
    releases.load_release(_ingest_new_release(spark, data_dir, store), store)
    return releases.compute_yearly_totals(store)


def score_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model on historical filings, then reload it to score the new release."""
    store = ArtifactStore.scratch(spark, "scoring")
    releases.write_linear_model(inputs.features(spark, data_dir), store)
    return releases.score_release(
        add_features(_ingest_new_release(spark, data_dir, store)), store
    )


def upsert_filings(spark: SparkSession, data_dir: str, n_loads: int = 2) -> DataFrame:
    """Upsert the update feed into the stored raw filings in batches, in arrival order."""
    table = corrections.get_filing_table(ArtifactStore.scratch(spark, "upsert"))
    corrections.initialize_filing_table(
        table, ensure_parallelism(load(spark, data_dir, "filings_raw"))
    )
    batches = corrections.split_into_batches(
        load(spark, data_dir, "filing_updates"), n_loads
    )
    for batch_id, updates in enumerate(batches, start=1):
        corrections.upsert_batch(table, batch_id, updates)
    return corrections.read_active_filings(table)


def refresh_city_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the merged city table, recomputing only cities affected by updates."""
    _, refreshed = _snapshot_and_refresh_cities(spark, data_dir)
    return refreshed


def city_table_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city in the merged table before and after the incremental refresh."""
    return city_audit.parity(*_snapshot_and_refresh_cities(spark, data_dir))


def _ingest_new_release(
    spark: SparkSession, data_dir: str, store: ArtifactStore
) -> DataFrame:
    return clean(ingest.ingest_filings(load(spark, data_dir, "filing_files"), store))


def _snapshot_and_refresh_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw = load(spark, data_dir, "filings_raw")
    enrichment = load(spark, data_dir, "enrichment_raw")
    table = corrections.get_city_table(ArtifactStore.scratch(spark, "refresh"))
    corrections.initialize_city_table(table, raw, enrichment)
    snapshot = table.read()
    corrections.refresh_cities(
        table, raw, load(spark, data_dir, "filing_updates"), enrichment
    )
    return snapshot, table.read()
