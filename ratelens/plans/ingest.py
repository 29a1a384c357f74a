"""Ingest delivered files and quarantine invalid files and records for review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratelens.operators import quality
from ratelens.operators.ranking import add_row_number
from ratelens.sources import deliveries
from ratelens.sources.deliveries import FileLayout
from ratelens.sources.scratch import checkpoint
from ratelens.sources.store import ArtifactStore

REJECTED_FILINGS = "set_aside/rejected_filings"


def get_quarantine_name(layout: FileLayout) -> str:
    """Return the quarantine artifact name for a source's invalid files and oversized records."""
    return f"set_aside/{layout.source}_files"


def ingest_filings(files: DataFrame, store: ArtifactStore) -> DataFrame:
    """Parse release files into raw filings, quarantining invalid input."""
    return deliveries.extract_filing_records(
        _parse_and_quarantine(files, deliveries.FILINGS_LAYOUT, store)
    )


def ingest_enrichment(files: DataFrame, store: ArtifactStore) -> DataFrame:
    """Parse wage and economic indicator files into typed rows, quarantining invalid input."""
    return deliveries.extract_enrichment_records(
        _parse_and_quarantine(files, deliveries.ENRICHMENT_LAYOUT, store)
    )


def assign_filing_ids(filings: DataFrame) -> DataFrame:
    """Assign filings read from plain CSV a sequential, 1-based `filing_id` in file order."""
    return add_row_number(filings, ["source_order"], "filing_id").drop("source_order")


def quarantine_rejected(raw_filings: DataFrame, store: ArtifactStore) -> DataFrame:
    """Write the full raw rows rejected by cleaning, with the reason, and return the stored table."""
    store.write_table(REJECTED_FILINGS, quality.get_rejected_rows(raw_filings))
    return store.read_table(REJECTED_FILINGS)


def _parse_and_quarantine(
    files: DataFrame, layout: FileLayout, store: ArtifactStore
) -> DataFrame:
    parsed = checkpoint(deliveries.parse(files, layout))
    store.write_table(
        get_quarantine_name(layout), deliveries.get_quarantined_records(parsed)
    )
    return parsed
