"""Streaming ingestion and aggregation of new filings, from delivered files or raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.functions.aggregates import petition_sums, pooled_approval_rate
from ratelens.functions.literals import empty_df_like
from ratelens.operators import cities
from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_row_features
from ratelens.schemas import CITY_KEYS
from ratelens.settings import DEFAULTS, Settings
from ratelens.sources import deliveries
from ratelens.sources.keyed_table import KeyedTable
from ratelens.sources.scratch import checkpoint
from ratelens.sources.store import ArtifactStore
from ratelens.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    add_stored_totals,
    is_first_batch,
    start_foreach_batch_sink,
    add_batch_time,
)

INGESTED_CLEAN = "arrived/clean"
INGESTED_QUARANTINE = "arrived/set_aside"
STATE_RATE_KEYS = ("state", "fiscal_year")


def start_cleaning_files(
    files_df: DataFrame, store: ArtifactStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append valid filings to the clean table and invalid records to the quarantine table.

    Each micro-batch is parsed once and adds a directory named after its batch ID to each table.
    Spark replays an interrupted batch with the same ID, and committed directories are skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(deliveries.parse(batch_df, deliveries.FILINGS_LAYOUT))
        outputs = {
            f"{INGESTED_CLEAN}/_version={batch_id}": clean(
                deliveries.extract_filing_records(parsed_df)
            ),
            f"{INGESTED_QUARANTINE}/_version={batch_id}": deliveries.get_quarantined_records(
                parsed_df
            ),
        }
        for name, df in outputs.items():
            if not store.has(name):
                df.write.mode("overwrite").parquet(store.path(name))

    writer = files_df.writeStream.foreachBatch(append_batch).trigger(**trigger)
    return writer.start(checkpointLocation=store.path(f"{INGESTED_CLEAN}_progress"))


def read_committed_batches(store: ArtifactStore, name: str) -> DataFrame:
    """Read the committed batches of either table written by `start_cleaning_files`."""
    paths = (
        store.path(f"{name}/_version={version}") for version in store.versions(name)
    )
    return store.spark.read.parquet(*paths)


def start_state_rates(
    raw_df: DataFrame,
    table: KeyedTable,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain yearly metrics per state. Late rows count toward their own fiscal year."""
    rates_df = (
        add_row_features(clean(raw_df), settings.features)
        .groupBy(*STATE_RATE_KEYS)
        .agg(
            F.expr("count(*) AS n_filings"),
            *petition_sums(),
            pooled_approval_rate().alias("approval_rate"),
            F.expr("avg(near_perfect) AS near_perfect_share"),
        )
    )
    table.create(empty_df_like(rates_df))
    return start_foreach_batch_sink(
        rates_df, table, lambda changed: changed, table.commit, trigger
    )


def start_city_merged(
    raw_df: DataFrame,
    enrichment_df: DataFrame,
    table: KeyedTable,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the merged city table by joining city aggregates with static indicators.

    Streaming does not support exact distinct counts, so the state holds one row per city and
    employer, plus a city-level rollup row with a null employer. The first occurrence of an
    employer increments the city's stored count.
    """
    indicators_df = checkpoint(cities.roll_up_enrichment(enrichment_df, settings.merge))
    totals_df = (
        add_batch_time(add_row_features(clean(raw_df), settings.features))
        .withColumn("employer", F.expr("explode(array(employer, NULL))"))
        .groupBy(*CITY_KEYS, "employer")
        .agg(*cities.filing_sums(), is_first_batch().alias("is_new"))
    )

    def enrich_cities(sums_df: DataFrame) -> DataFrame:
        return cities.merge(
            cities.derive_city_metrics(sums_df), indicators_df, settings.merge
        )

    def commit(version: int, sums_df: DataFrame) -> None:
        counts_df = add_stored_totals(
            table, sums_df.selectExpr(*CITY_KEYS, "n_newcomers AS n_employers")
        )
        table.commit(version, enrich_cities(sums_df.join(counts_df, list(CITY_KEYS))))

    empty_df = empty_df_like(totals_df).withColumn("n_employers", F.expr("0L"))
    table.create(enrich_cities(empty_df), indicators_df.count())
    return start_foreach_batch_sink(
        totals_df, table, _aggregate_city_changes, commit, trigger
    )


def _aggregate_city_changes(changed: DataFrame) -> DataFrame:
    """Return the running totals and the number of new employers for each changed city."""
    sum_cols = changed.drop(*CITY_KEYS, "employer", "is_new").columns
    return changed.groupBy(*CITY_KEYS).agg(
        F.expr("count_if(is_new AND employer IS NOT NULL) AS n_newcomers"),
        *(
            F.expr(f"max({name}) FILTER (WHERE employer IS NULL) AS {name}")
            for name in sum_cols
        ),
    )
