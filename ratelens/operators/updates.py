"""Resolve filing corrections and withdrawals regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.ranking import get_top_k_per_group


def to_initial_versions(raw_filings: DataFrame) -> DataFrame:
    """Convert raw filings to the update schema, as initial versions that any update supersedes."""
    return raw_filings.selectExpr(
        "*",
        "bigint(NULL) AS update_id",
        "cast(NULL AS timestamp_ntz) AS issued_at",
        "false AS withdrawn",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per filing by `issued_at`, breaking ties by highest `update_id`."""
    latest_first = [F.desc("issued_at"), F.desc("update_id")]
    return get_top_k_per_group(updates, ["filing_id"], latest_first, 1).drop("rank")


def get_version_changes(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `old` and `new` version of each filing that `updates` insert or supersede.

    `versions` has one row per filing and keeps withdrawn filings as tombstones, so a stale
    update cannot restore them. `old` is null for a new filing. A semi join first filters stored
    versions to the affected filings, which avoids shuffling the stored table for small batches.
    """
    version_struct = F.struct(*versions.columns)
    new = get_latest_updates(updates).select("filing_id", version_struct.alias("new"))
    old = versions.join(new, "filing_id", "left_semi").select(
        "filing_id", version_struct.alias("old")
    )
    return (
        new.join(old, "filing_id", "left")
        .filter(
            "old.update_id IS NULL OR"
            " struct(new.issued_at, new.update_id) > struct(old.issued_at, old.update_id)"
        )
        .select("old", "new")
    )


def filter_active_filings(versions: DataFrame) -> DataFrame:
    """Return the filings that have not been withdrawn."""
    return versions.filter("NOT withdrawn").drop("issued_at", "withdrawn")
