"""Test that streams match batch results for any micro-batch split and recover after a restart."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratelens.schemas import CITY_KEYS, FILING_HEADERS
from ratelens.sources import keyed_table
from ratelens.sources.keyed_table import KeyedTable
from ratelens.sources.tables import load, load_stream
from ratelens.streaming import filings, updates
from tests import awkward
from tests.support import (
    assert_same_rows,
    column,
    append_table_file,
    run_reference_query,
    records,
    write_tables,
)

TABLES = awkward.make_tables(seed=2, n_filings=300)

# Maps each job to (source table, output keys, function that starts the query).
JOBS: dict[str, tuple[str, tuple[str, ...], Callable]] = {
    "stream_rate_by_state": (
        "filings_raw",
        filings.STATE_RATE_KEYS,
        lambda stream_df, load_static, sink: filings.start_state_rates(stream_df, sink),
    ),
    "stream_city_merged": (
        "filings_raw",
        CITY_KEYS,
        lambda stream_df, load_static, sink: filings.start_city_merged(
            stream_df, load_static("enrichment_raw"), sink
        ),
    ),
    "stream_employer_totals": (
        "filing_updates",
        ("employer",),
        lambda stream_df, load_static, sink: updates.start_employer_totals(
            load_static("filings_raw"), stream_df, sink
        ),
    ),
    "stream_weekly_updates": (
        "filing_updates",
        updates.WEEKLY_KEYS,
        lambda stream_df, load_static, sink: updates.start_weekly_counts(
            stream_df, sink
        ),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_out_of_order_input_restart_and_crash(
    spark, configure, monkeypatch, tmp_path, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 100)
    source, keys, start_query = JOBS[name]
    full_data_dir = write_tables(tmp_path / "whole", **TABLES)
    rows = [{"filing_id": i, **row} for i, row in enumerate(TABLES[source], start=1)]
    random.Random(0).shuffle(rows)
    landing_dir = tmp_path / "arriving"

    def run_stream() -> KeyedTable:
        table = KeyedTable(spark, str(tmp_path / "result"), keys, compact_every=2)
        stream_df = load_stream(spark, str(landing_dir), source, bytes_per_batch=1)
        start_query(
            stream_df, lambda table_name: load(spark, full_data_dir, table_name), table
        ).awaitTermination()
        return table

    append_table_file(landing_dir, source, rows[:100])
    partial_data_dir = write_tables(
        tmp_path / "so_far", **TABLES | {source: rows[:100]}
    )
    assert_same_rows(
        records(run_stream().read()), run_reference_query(name, partial_data_dir)
    )

    append_table_file(landing_dir, source, rows[100:200])
    append_table_file(landing_dir, source, rows[200:])
    original_commit = KeyedTable.commit

    def commit_then_crash(table: KeyedTable, version: int, changes) -> None:
        original_commit(table, version, changes)
        if version == 2:
            raise OSError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "commit", commit_then_crash)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_stream()

    table = run_stream()
    assert table.version() == 3
    assert_same_rows(records(table.read()), run_reference_query(name, full_data_dir))


def test_each_file_is_ingested_exactly_once(spark, store, tmp_path):
    # Inputs: a synthetic release with one valid and one over-long record, and a non-UTF-16 file.
    csv_text = ",".join(FILING_HEADERS) + "\n1,2025,A,,,B,CA,,,,,,3,1\n" + "," * 16
    release_bytes = b"\xff\xfe" + csv_text.encode("utf-16-le")

    def run_stream() -> None:
        stream_df = load_stream(spark, str(tmp_path), "filing_files")
        filings.start_cleaning_files(stream_df, store).awaitTermination()

    append_table_file(
        tmp_path, "filing_files", [{"content": release_bytes}, {"content": b"junk"}]
    )
    run_stream()
    for commit_file in Path(store.root).glob("arrived/*_progress/commits/*"):
        commit_file.unlink()
    Path(store.path(filings.INGESTED_QUARANTINE), "_version=0", "_SUCCESS").unlink()
    append_table_file(
        tmp_path, "filing_files", [{"file_id": 3, "content": release_bytes}]
    )
    run_stream()

    clean_df = filings.read_committed_batches(store, filings.INGESTED_CLEAN)
    assert column(clean_df, "file_id", "file_id") == [1, 3]
    quarantined_df = filings.read_committed_batches(store, filings.INGESTED_QUARANTINE)
    assert column(quarantined_df, "status", "file_id") == [
        "too_long",
        "bad_encoding",
        "too_long",
    ]
