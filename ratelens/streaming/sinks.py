"""Streaming sinks that update a stored table with exactly-once semantics.

Micro-batch n is committed as table version n + 1; version 0 is the table's initial snapshot.
Spark replays an incomplete batch with the same ID, and commits are idempotent per version,
so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.sources.keyed_table import KeyedTable

Trigger = Mapping[str, object]

# Process all available data, then stop. `{"processingTime": "1 minute"}` keeps a stream running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# There is no watermark, so state is never evicted and must be able to grow beyond the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch_sink(
    stream_df: DataFrame,
    table: KeyedTable,
    summarize: Callable[[DataFrame], DataFrame],
    commit: Callable[[int, DataFrame], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """For each micro-batch, `summarize` new or changed rows and call `commit(version, summary)`.

    The checkpoint is stored in the table's directory, since neither is valid without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state while evaluating a batch, so evaluate it fully and exactly once.
        summary_df = summarize(batch_df)
        staging_path = f"{table.path}/pending"
        summary_df.write.mode("overwrite").parquet(staging_path)
        commit(
            batch_id + 1,
            table.spark.read.schema(summary_df.schema).parquet(staging_path),
        )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return writer.start(checkpointLocation=f"{table.path}/progress")


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark logs and reuses on replay."""
    return stream_df.withColumn(
        "batch_time", F.expr("unix_micros(current_timestamp())")
    )


def is_first_batch() -> Column:
    """Return an aggregate that flags groups first seen in this batch. Requires `add_batch_time`.

    This detects first occurrences like `dropDuplicates`, but partial aggregation combines
    duplicates before the shuffle, so a skewed key does not overload a single task.
    """
    return F.expr("min(batch_time) = max(batch_time)")


def add_stored_totals(table: KeyedTable, increments_df: DataFrame) -> DataFrame:
    """Return the stored totals plus the increments, for the keys in `increments_df`."""
    candidates_df = table.read(near=increments_df).select(*increments_df.columns)
    stored_df = candidates_df.join(increments_df, table.keys, "left_semi")
    sums = (
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.keys
    )
    return stored_df.unionByName(increments_df).groupBy(*table.keys).agg(*sums)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
