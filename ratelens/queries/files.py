"""Validation and ingestion of source CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.plans import ingest
from ratelens.sources import deliveries
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's encoding and header, count its records and flag duplicate files."""
    filing_checks = deliveries.validate_files(
        load(spark, data_dir, "filing_files"), deliveries.FILINGS_LAYOUT
    )
    enrichment_checks = deliveries.validate_files(
        load(spark, data_dir, "enrichment_files"), deliveries.ENRICHMENT_LAYOUT
    )
    return filing_checks.unionByName(enrichment_checks)


def read_filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the UTF-16 release files into raw string columns, quarantining invalid input."""
    files = load(spark, data_dir, "filing_files")
    return ingest.ingest_filings(files, ArtifactStore.scratch(spark, "filing-files"))


def read_enrichment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the UTF-8 enrichment files into typed columns, with each record's source position."""
    files = load(spark, data_dir, "enrichment_files")
    return ingest.ingest_enrichment(
        files, ArtifactStore.scratch(spark, "enrichment-files")
    )
