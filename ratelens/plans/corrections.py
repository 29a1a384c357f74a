"""Incrementally apply corrections, withdrawals and late-arriving filings to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators import cities
from ratelens.operators.cleaning import clean, cleaned_key
from ratelens.operators.features import add_row_features
from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.operators.union import union_by_name
from ratelens.operators.updates import (
    to_initial_versions,
    get_latest_updates,
    filter_active_filings,
    get_version_changes,
)
from ratelens.schemas import CITY_KEYS, FILING_COLUMNS
from ratelens.settings import DEFAULTS, Settings
from ratelens.sources.keyed_table import DELETED, KeyedTable
from ratelens.sources.scratch import checkpoint
from ratelens.sources.store import ArtifactStore


def get_filing_table(store: ArtifactStore) -> KeyedTable:
    """Return the keyed table that holds the latest version of each raw filing."""
    return KeyedTable(store.spark, store.path("current_filings"), ["filing_id"])


def get_city_table(store: ArtifactStore) -> KeyedTable:
    """Return the keyed table of merged cities, which supports incremental updates."""
    return KeyedTable(store.spark, store.path("current_cities"), CITY_KEYS)


def initialize_filing_table(table: KeyedTable, raw_filings: DataFrame) -> None:
    """Write the raw filings as version 0."""
    table.create(
        to_initial_versions(raw_filings.select("filing_id", *FILING_COLUMNS)),
        raw_filings.count(),
    )


def upsert_batch(table: KeyedTable, batch_id: int, updates: DataFrame) -> None:
    """Upsert one batch of updates, writing only the changed filings. Batch IDs start at 1.

    Only the affected key ranges are read. The upsert is idempotent: replaying a batch under the
    same or a later ID changes nothing.
    """
    table.commit(
        batch_id, get_version_changes(table.read(near=updates), updates).select("new.*")
    )


def read_active_filings(table: KeyedTable) -> DataFrame:
    """Read the filings that have not been withdrawn, each with the ID of its latest update."""
    return filter_active_filings(table.read()).select(
        "filing_id", "update_id", *FILING_COLUMNS
    )


def split_into_batches(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into batches covering equal, consecutive `received_at` intervals."""
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    min_seconds, max_seconds = updates.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return []
    batch_index = F.floor(
        (epoch_seconds - min_seconds) * n_batches / (max_seconds - min_seconds + 1)
    )
    return [updates.filter(batch_index == index) for index in range(n_batches)]


def initialize_city_table(
    table: KeyedTable,
    raw_filings: DataFrame,
    enrichment: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Build the merged city table from the raw filings and write it as version 0."""
    table.create(
        _build_merged_cities(clean(raw_filings), enrichment, settings),
        enrichment.count(),
    )


def refresh_cities(
    table: KeyedTable,
    raw_filings: DataFrame,
    updates: DataFrame,
    enrichment: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert or delete the cities affected by `updates`, which must be the full feed to date.

    A city is affected if any version of an updated filing references it. Affected cities are
    re-aggregated from their filings, which keeps the employer count exact and makes the refresh
    idempotent. All other cities are neither aggregated nor rewritten.
    """
    latest = checkpoint(get_latest_updates(updates))
    raw_city_keys = (
        raw_filings.join(latest, "filing_id", "left_semi")
        .select(*CITY_KEYS)
        .union(updates.select(*CITY_KEYS))
    )
    affected_cities = SizedLookup.of(
        raw_city_keys.withColumns(
            {key: cleaned_key(key) for key in CITY_KEYS}
        ).distinct()
    )

    unchanged = join_lookup(
        clean(raw_filings), affected_cities, CITY_KEYS, "inner"
    ).join(latest, "filing_id", "left_anti")
    rebuilt = _build_merged_cities(
        union_by_name([unchanged, clean(filter_active_filings(latest))]),
        enrichment,
        settings,
    )
    changes = affected_cities.table.join(rebuilt, list(CITY_KEYS), "left")
    table.commit(
        table.version() + 1, changes.withColumn(DELETED, F.isnull("total_petitions"))
    )


def _build_merged_cities(
    filings: DataFrame, enrichment: DataFrame, settings: Settings
) -> DataFrame:
    return cities.merge(
        cities.roll_up_filings(add_row_features(filings, settings.features)),
        cities.roll_up_enrichment(enrichment, settings.merge),
        settings.merge,
    )
