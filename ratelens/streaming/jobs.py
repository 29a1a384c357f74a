"""Streaming job entry points that read from an input directory and write to an artifact store.

Rerunning a job against the same store resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratelens.schemas import CITY_KEYS
from ratelens.settings import DEFAULTS, Settings
from ratelens.sources.keyed_table import KeyedTable
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load, load_stream
from ratelens.streaming import filings, updates
from ratelens.streaming.sinks import AVAILABLE_NOW, Trigger, await_termination

JOB_NAMES = (
    "clean_files",
    "state_rates",
    "city_merged",
    "employer_totals",
    "weekly_updates",
)


@dataclass(frozen=True)
class StreamingJobs:
    """Each job processes available data and returns its table, or keeps running at `interval`."""

    data_dir: str
    store: ArtifactStore
    settings: Settings = DEFAULTS
    interval: str | None = None

    def clean_files(self) -> DataFrame:
        files_df = self._arriving("filing_files")
        await_termination(
            filings.start_cleaning_files(files_df, self.store, self._trigger)
        )
        return filings.read_committed_batches(self.store, filings.INGESTED_CLEAN)

    def state_rates(self) -> DataFrame:
        table = self._table("state_rates", filings.STATE_RATE_KEYS)
        raw_df = self._arriving("filings_raw")
        await_termination(
            filings.start_state_rates(raw_df, table, self.settings, self._trigger)
        )
        return table.read()

    def city_merged(self) -> DataFrame:
        table = self._table("city_merged", CITY_KEYS)
        raw_df = self._arriving("filings_raw")
        enrichment_df = self._fixed("enrichment_raw")
        await_termination(
            filings.start_city_merged(
                raw_df, enrichment_df, table, self.settings, self._trigger
            )
        )
        return table.read()

    def employer_totals(self) -> DataFrame:
        table = self._table("employer_totals", ["employer"])
        raw_df = self._fixed("filings_raw")
        updates_df = self._arriving("filing_updates")
        await_termination(
            updates.start_employer_totals(raw_df, updates_df, table, self._trigger)
        )
        return table.read()

    def weekly_updates(self) -> DataFrame:
        table = self._table("weekly_updates", updates.WEEKLY_KEYS)
        updates_df = self._arriving("filing_updates")
        await_termination(updates.start_weekly_counts(updates_df, table, self._trigger))
        return table.read()

    @property
    def _trigger(self) -> Trigger:
        return {"processingTime": self.interval} if self.interval else AVAILABLE_NOW

    def _arriving(self, table: str) -> DataFrame:
        return load_stream(self.store.spark, self.data_dir, table)

    def _fixed(self, table: str) -> DataFrame:
        return load(self.store.spark, self.data_dir, table)

    def _table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.store.spark, self.store.path(f"arrived/{name}"), keys)
