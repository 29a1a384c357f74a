"""End-to-end tests for the four pipeline stages, using the sample corpus plus synthetic rows."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ratelens.sources.store import ArtifactStore
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import read_records


def write_corpus(output_dir: Path, sample_dir: str, rows: list[dict]) -> str:
    table = pa.Table.from_pylist(
        rows, pq.read_schema(f"{sample_dir}/documents.parquet")
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    shutil.copyfile(f"{sample_dir}/labels.parquet", output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, medium_dir, tmp_path, store, monkeypatch
):
    sample = read_records(medium_dir, "documents")
    labels = {row["doc_id"]: row for row in read_records(medium_dir, "labels")}
    clean_ids = {
        doc_id for doc_id, row in labels.items() if row["quality"] and not row["toxic"]
    }
    longest = max(
        (row for row in sample if row["doc_id"] in clean_ids),
        key=lambda r: r["n_chars"],
    )
    # Synthetic rows: unknown script, null text, no letters, toxic text, an exact duplicate text,
    # a near-duplicate text and a repeated row.
    synthetic_rows = [
        {
            "doc_id": 9000,
            "text": "Это обычный текст о погоде и о жизни в большом городе.",
        },
        {"doc_id": 9001, "text": None},
        {"doc_id": 9002, "text": "12 345 !!"},
        {
            "doc_id": 9003,
            "text": "The thing is that the stupid idiot was a pathetic loser.",
        },
        {"doc_id": 9004, "text": longest["text"]},
        {"doc_id": 9005, "text": longest["text"].replace(" ", "  ") + " the"},
        longest,
    ]
    monkeypatch.setattr(ArtifactStore, "scratch", lambda *args: store)
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, medium_dir, sample + synthetic_rows)
    )

    *filtered_dfs, _ = (store.read_table(name) for name, _ in corpus_pipeline.STAGES)
    assert all(df.columns == [*sample[0], *CONFLICTING_COLUMNS] for df in filtered_dfs)
    known_lang_ids, non_toxic_ids, deduplicated_ids = (
        df.toArrow()["doc_id"].to_pylist() for df in filtered_dfs
    )
    assert len(known_lang_ids) == len(sample + synthetic_rows) - 3 and not {
        9000,
        9001,
        9002,
    } & set(known_lang_ids)
    assert 9003 not in non_toxic_ids and {9004, 9005} < set(non_toxic_ids) < set(
        known_lang_ids
    )
    assert len(clean_ids - set(non_toxic_ids)) < 0.02 * len(clean_ids)
    assert (
        len(deduplicated_ids) == len(set(deduplicated_ids)) > 0.85 * len(non_toxic_ids)
        and max(deduplicated_ids) < 9000
    )
    assert {row.doc_id for row in pieces.collect()} == set(deduplicated_ids)


def test_empty_corpus_produces_no_pieces(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, small_dir, [])).collect()
        == []
    )
