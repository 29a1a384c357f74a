"""Streaming jobs for corrections, withdrawals and late filings. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.functions.categories import census_region
from ratelens.functions.literals import empty_df_like
from ratelens.operators.cleaning import is_usable, standardize_filings
from ratelens.operators.updates import to_initial_versions, get_version_changes
from ratelens.sources.keyed_table import DELETED, KeyedTable
from ratelens.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    add_stored_totals,
    is_first_batch,
    start_foreach_batch_sink,
    add_batch_time,
)

WEEKLY_KEYS = ("week_start", "region")
LATE_AFTER_HOURS = 168


def start_employer_totals(
    raw_df: DataFrame,
    updates_df: DataFrame,
    table: KeyedTable,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain totals per employer, bootstrapped from the loaded filings.

    A ledger table records each filing's contribution and the update that produced it.
    A superseding update retracts the previous contribution and applies its own.
    """
    ledger = KeyedTable(
        table.spark, f"{table.path}/ledger", ["filing_id"], table.compact_every
    )
    if table.version() is None:
        n_filings = raw_df.count()
        ledger.create(_build_ledger_entries(to_initial_versions(raw_df)), n_filings)
        table.create(
            _aggregate_employer_totals(ledger.read().withColumn("sign", F.lit(1))),
            n_filings,
        )

    def summarize(entries_df: DataFrame) -> DataFrame:
        return get_version_changes(ledger.read(near=entries_df), entries_df)

    def commit(version: int, changes_df: DataFrame) -> None:
        signed_df = changes_df.selectExpr("old.*", "-1 AS sign").union(
            changes_df.selectExpr("new.*", "1")
        )
        totals_df = add_stored_totals(
            table, _aggregate_employer_totals(signed_df)
        ).withColumn(DELETED, F.expr("n_filings = 0"))
        # Commit totals first: until the ledger is committed, a replay computes the same changes.
        table.commit(version, totals_df)
        ledger.commit(version, changes_df.select("new.*"))

    return start_foreach_batch_sink(
        _build_ledger_entries(updates_df), table, summarize, commit, trigger
    )


def _build_ledger_entries(versions_df: DataFrame) -> DataFrame:
    """Return each filing version's contribution, with a null employer if invalid or withdrawn."""
    is_counted = is_usable() & ~F.col("withdrawn")
    return standardize_filings(versions_df).select(
        "filing_id",
        "issued_at",
        "update_id",
        F.when(is_counted, F.col("employer")).alias("employer"),
        "total_petitions",
        "total_approvals",
    )


def _aggregate_employer_totals(signed_entries_df: DataFrame) -> DataFrame:
    return (
        signed_entries_df.filter("employer IS NOT NULL")
        .groupBy("employer")
        .agg(
            F.expr("sum(sign) AS n_filings"),
            F.expr("sum(sign * total_petitions) AS employer_total"),
            F.expr("sum(sign * total_approvals) AS approvals"),
        )
    )


def start_weekly_counts(
    updates_df: DataFrame, table: KeyedTable, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain update counts by issue week and region, deduplicating redelivered updates."""
    is_counted = is_usable() & ~F.col("withdrawn")
    facts_df = standardize_filings(updates_df).select(
        "update_id",
        F.expr("trunc(date(issued_at), 'week') AS week_start"),
        census_region("state").alias("region"),
        "withdrawn",
        F.expr(
            f"received_at > issued_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late"
        ),
        F.when(is_counted, F.col("total_petitions")).otherwise(0).alias("petitions"),
    )
    deduped_df = (
        add_batch_time(facts_df)
        .groupBy(*facts_df.columns)
        .agg(is_first_batch().alias("is_new"))
    )

    def summarize(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.filter("is_new")
            .groupBy(*WEEKLY_KEYS)
            .agg(
                F.expr("count(*) AS n_updates"),
                F.expr("count_if(withdrawn) AS n_withdrawn"),
                F.expr("count_if(is_late) AS n_late"),
                F.expr("sum(petitions) AS petitions"),
            )
        )

    def commit(version: int, increments_df: DataFrame) -> None:
        table.commit(version, add_stored_totals(table, increments_df))

    table.create(summarize(empty_df_like(deduped_df)))
    return start_foreach_batch_sink(deduped_df, table, summarize, commit, trigger)
