"""Test table upserts, yearly partitions, report formats and the checkpoint directory."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from ratelens.functions.literals import create_local_df
from ratelens.operators.cleaning import clean
from ratelens.plans import corrections, releases
from ratelens.queries import employers, steps
from ratelens.sources import keyed_table, scratch, tables
from ratelens.sources.keyed_table import KeyedTable
from ratelens.sources.store import ArtifactStore
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_filing,
    create_raw_filings_df,
    records,
    create_table_df,
    update,
    write_tables,
)


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("compact_every", "expected_rows"), [(2, 0), (20, 0), (2, 10**8)]
)
def test_keyed_table_returns_latest_committed_row_per_key(
    spark, tmp_path, compact_every, expected_rows
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every)

    def commit(version: int, *rows: tuple) -> None:
        table.commit(
            version,
            create_local_df(spark, rows, "key string, value int, _deleted boolean"),
        )

    initial_df = create_local_df(
        spark, [("a", 0), ("b", 0), (None, 0), ("z", 0)], "key string, value int"
    )
    table.create(initial_df, expected_rows)
    initial_snapshot_df = table.read()
    commit(1, ("a", 1, False), ("b", None, True), (None, 1, False))
    commit(2, ("a", None, True), ("b", 2, False))
    commit(2, ("z", 99, False))
    commit(10, ("c", 3, False))
    assert dict(table.read().collect()) == {"b": 2, None: 1, "c": 3, "z": 0}
    assert set(dict(initial_snapshot_df.collect()).values()) == {0}

    (tmp_path / "changes" / "_version=10" / "_SUCCESS").unlink()
    assert "c" not in dict(table.read().collect())
    commit(10, ("d", 4, False))
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert dict(reopened.read().collect()) == {"b": 2, None: 1, "d": 4, "z": 0}


def test_upsert_reads_and_rewrites_only_affected_key_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_RANGE", 20)
    table = KeyedTable(spark, str(tmp_path), ["filing_id"], compact_every=1)
    corrections.initialize_filing_table(
        table, create_raw_filings_df(spark, [make_filing()] * 199)
    )
    updates_df = create_table_df(
        spark, "filing_updates", [update(1, 7, day=1, employer="Renamed")]
    )

    # Temporarily corrupt the other ranges' files so the upsert fails if it reads them.
    (affected_range,) = (
        Path(name).parent.name for name in table.read(near=updates_df).inputFiles()
    )
    other_files = {
        p: p.read_bytes()
        for p in tmp_path.rglob("*.parquet")
        if p.parent.name != affected_range
    }
    for path in other_files:
        path.write_bytes(b"unreadable")
    corrections.upsert_batch(table, 1, updates_df)
    for path, content in other_files.items():
        path.write_bytes(content)

    assert len(other_files) == 9
    assert {
        path.parent.name
        for path in get_parquet_mtimes(f"{tmp_path}/snapshots/_version=1")
    } == {affected_range}
    employer_by_filing = dict(table.read().select("filing_id", "employer").collect())
    assert employer_by_filing == dict.fromkeys(range(1, 200), "Acme") | {7: "Renamed"}


def test_stale_update_does_not_restore_withdrawn_filing(spark, store):
    table = corrections.get_filing_table(store)
    corrections.initialize_filing_table(
        table,
        create_raw_filings_df(spark, [make_filing(), make_filing(), make_filing()]),
    )
    first_batch = [
        update(10, 1, day=5, withdrawn=True),
        update(11, 2, day=5, withdrawn=True),
    ]
    second_batch = [
        update(12, 1, day=4),
        update(13, 2, day=5, employer=None),
        update(14, 9, 1, True),
    ]
    for batch_id, batch in (
        (1, first_batch),
        (2, second_batch),
        (2, second_batch),
        (3, first_batch),
    ):
        corrections.upsert_batch(
            table, batch_id, create_table_df(spark, "filing_updates", batch)
        )

    active_df = corrections.read_active_filings(table).select(
        "filing_id", "update_id", "employer"
    )
    assert sorted(active_df.collect()) == [(2, 13, None), (3, None, "Acme")]


def test_refresh_writes_only_affected_cities_and_is_idempotent(spark, store):
    input_tables = awkward.make_tables(n_filings=200)
    raw_df = create_raw_filings_df(
        spark, [make_filing(city="Metropolis"), *input_tables["filings_raw"]]
    )
    enrichment_df = create_table_df(
        spark, "enrichment_raw", input_tables["enrichment_raw"]
    )
    updates_df = create_table_df(
        spark, "filing_updates", [update(1, 1, day=1, city="Aa")]
    )

    table = corrections.get_city_table(store)
    corrections.initialize_city_table(table, raw_df, enrichment_df)
    corrections.refresh_cities(table, raw_df, updates_df, enrichment_df)
    changes_df = spark.read.parquet(f"{table.path}/changes").select("state", "city")
    assert sorted(changes_df.collect()) == [("CA", "AA"), ("CA", "METROPOLIS")]

    first_refresh_rows = records(table.read())
    corrections.refresh_cities(table, raw_df, updates_df, enrichment_df)
    assert_same_rows(records(table.read()), first_refresh_rows)


def test_release_overwrites_only_its_year_partitions(spark, store):
    def create_filings_df(*years: str | None):
        return clean(
            create_raw_filings_df(
                spark, [make_filing(fiscal_year=year) for year in years]
            )
        )

    releases.initialize_yearly_table(
        create_filings_df("2023", "2024", "2024", None), store
    )
    unaffected_partition = store.path(f"{releases.BY_YEAR}/fiscal_year=2023")
    original_mtimes = get_parquet_mtimes(unaffected_partition)
    for _ in range(2):
        releases.load_release(create_filings_df("2024", "2025", None, None), store)

    totals_df = releases.compute_yearly_totals(ArtifactStore(spark, store.root))
    assert sorted(row[:3] for row in totals_df.collect()) == [
        (2023, "history", 1),
        (2024, "release", 1),
        (2025, "release", 1),
    ]
    assert original_mtimes and original_mtimes == get_parquet_mtimes(
        unaffected_partition
    )
    assert store.read_table("set_aside/undated_release").count() == 2


def test_csv_report_round_trips_edge_case_labels(spark, store):
    labels = ["", None, " a ", "a,b", '"', 'a\\"', "a\nb", "a\r\nb", "a\rb"]
    labels += ["#", "é", "null", "label", "\0"]
    df = create_local_df(
        spark, [(label, 0.1 + 0.2) for label in labels], "label string, rate double"
    )
    assert store.write_csv("report", df) == len(labels)
    assert records(store.read_csv("report", df.schema), "label") == records(df, "label")


def test_metrics_json_sink_preserves_all_city_study_results(spark, tmp_path, reported):
    results = [
        {"spec": "structural", "model": "OLS", "r2": 0.25},
        {"spec": "enriched", "model": None, "r2": 0.9},
        {"spec": "enriched", "model": "OLS", "r2": 0.5},
        {"spec": "enriched", "model": "OLS", "r2": 0.5},
    ]
    bodies = [
        json.dumps({"n_cities": 12, "results": results}),
        '{"results": [{"model": "OLS"}]}',
    ]
    data_dir = write_tables(
        tmp_path, metric_docs=[{"body": text} for text in (*bodies, "{", None)]
    )

    (document,) = records(steps.sink_metrics_json(spark, data_dir))
    null_fields = dict.fromkeys(("mae", "n_train", "n_test"))
    assert document["n_cities"] == 12 and document["results"] == [
        r | null_fields for r in results
    ]
    assert [(gain["model"], gain["delta"]) for gain in document["delta_r2"]] == [
        ("OLS", 0.25)
    ]
    assert reported("unreadable") == [{"n_docs": 4, "n_unreadable": 2}]


def test_prior_denial_history_reports_count_and_correlation(spark, small_dir, reported):
    history_pdf = (
        employers.prior_denial_history(spark, small_dir)
        .dropna(subset="prior_rate")
        .toPandas()
    )
    r = np.corrcoef(history_pdf.prior_rate, history_pdf.approval_rate)[0, 1]
    assert reported("have a history") == [
        {"n_known": len(history_pdf), "r": pytest.approx(r)}
    ]


def test_reading_table_without_success_marker_raises(spark, store):
    store.write_table("numbers", spark.range(3))
    Path(store.path("numbers"), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        store.read_table("numbers")


def test_timezone_aware_timestamps_are_read_as_utc(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    updates_df = create_table_df(spark, "filing_updates", [update(1, 1, day=1)]).drop(
        "issued_at"
    )
    tz_aware_df = updates_df.selectExpr(
        "*", "TIMESTAMP '2025-01-05 23:30:00Z' AS issued_at"
    )
    tz_aware_df.write.parquet(str(tmp_path / "filing_updates.parquet"))
    loaded_df = tables.load(spark, str(tmp_path), "filing_updates")
    assert loaded_df.first().issued_at == datetime(2025, 1, 5, 23, 30)


def test_scratch_paths_are_under_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
