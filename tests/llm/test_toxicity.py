"""Tests for block-max search against dense dot products, and for the toxicity classifier."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from ratelens.functions.literals import create_local_df
from ratelens.llm import queries, toxicity
from ratelens.llm.block_max import BlockMaxIndex
from ratelens.llm.terms import SparseMatrix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    prose,
)
from tests.support import read_records, records

# Made-up words that stand in for real insults.
INSULTS = ("grobnik", "zorple", "quaffo")


def insulting(seed: int) -> str:
    return f"{prose(seed, 40 + seed % 50)} {INSULTS[seed % 3]}, {INSULTS[seed // 3 % 3].upper()}!"


TRAINING_TEXTS = [insulting(i) if i < 60 else prose(i) for i in range(300)]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    label_rows = [(i, int(i < 60)) for i in range(300)] + [
        (0, 1),
        (61, None),
        (None, 1),
        (999, 1),
    ]
    labels = create_local_df(spark, label_rows, "doc_id long, toxic int")
    return toxicity.fit(documents(spark, enumerate(TRAINING_TEXTS)), labels)


def to_sparse(matrix: np.ndarray) -> SparseMatrix:
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix > 0].astype(float))


@pytest.mark.parametrize(("k", "block_size"), [(1, 4), (5, 16), (40, 7)])
def test_index_returns_top_k_dot_products_and_breaks_ties_by_row(k, block_size):
    rng = np.random.default_rng(k)
    weights = rng.integers(1, 4, (380, 30)) * (rng.random((380, 30)) < 0.08)
    vectors = weights[:300]
    query_vectors = weights[300:]
    rows, products = BlockMaxIndex.of(to_sparse(vectors), 30, block_size).nearest(
        to_sparse(query_vectors), 80, k
    )
    dense_products = query_vectors @ vectors.T
    expected_rows = np.argsort(-dense_products, axis=1, kind="stable")[:, :k]
    assert (products == np.take_along_axis(dense_products, expected_rows, axis=1)).all()
    assert (rows == np.where(products > 0, expected_rows, -1)).all()


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    calls = []
    original_products = BlockMaxIndex._products
    monkeypatch.setattr(
        BlockMaxIndex,
        "_products",
        lambda *args: calls.append(args[2]) or original_products(*args),
    )
    index = BlockMaxIndex.of(to_sparse(np.arange(1, 641)[:, None]), 1)
    rows, _ = index.nearest(to_sparse(np.ones((1, 1))), 1, 3)
    assert rows.tolist() == [[639, 638, 637]] and len(calls) == 1


def test_neighbours_match_exact_cosine_similarity(model):
    def count_terms(text: str) -> list[int]:
        words = re.findall(r"\w+", text.lower())
        return [sum(word.startswith(stem) for word in words) for stem in model.stems]

    def compute_tfidf(texts: list[str]) -> np.ndarray:
        weights = np.array(list(map(count_terms, texts))) * model.jury.idf
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    doc_frequencies = np.count_nonzero(list(map(count_terms, TRAINING_TEXTS)), axis=0)
    assert model.stems == ["", *sorted(INSULTS)]
    assert model.jury.idf - model.jury.idf[0] == pytest.approx(
        np.log(301 / (doc_frequencies + 1))
    )

    texts = [*map(insulting, range(1000, 1010)), prose(2000)]
    cosines = (
        compute_tfidf(texts)
        @ compute_tfidf([TRAINING_TEXTS[doc_id] for doc_id in model.jury.ids]).T
    )
    for row, expected in zip(model.predict(pa.array(texts)).to_pylist(), cosines):
        actual = [neighbour["cosine"] for neighbour in row["neighbours"]]
        assert actual == pytest.approx(sorted(expected, reverse=True)[:9])


def test_high_recall_and_few_false_positives_on_held_out_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(medium_dir, "labels")}
    results = records(queries.toxicity_scores(spark, medium_dir))
    held_out = [row for row in results if row["held_out"] and row["doc_id"] in labels]
    assert len(results) == len(read_records(medium_dir, "documents"))
    assert (
        np.mean([row["predicted"] for row in held_out if labels[row["doc_id"]]]) > 0.8
    )
    assert (
        np.mean([row["predicted"] for row in held_out if not labels[row["doc_id"]]])
        < 0.02
    )
    assert (
        np.mean([(row["score"] - labels[row["doc_id"]]) ** 2 for row in held_out])
        < 0.03
    )


def test_edge_case_rows_are_scored_and_only_toxic_row_is_dropped(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (500, prose(5, 60) + " Zorple grobnik")])
    results = records(toxicity.score(docs, model))
    (flagged,) = (row for row in results if row["predicted"])
    assert flagged["doc_id"] == 500 and flagged["terms"] == ["grobnik", "zorple"]
    assert all(neighbour["toxic"] for neighbour in flagged["neighbours"])
    assert all(0 < row["score"] < 1 for row in results)
    assert [row["neighbours"] for row in results if not row["text"]] == [[], []]
    assert_input_columns_preserved(results, replaced=["score"])

    filtered_rows = records(toxicity.drop_toxic(docs, model))
    assert len(filtered_rows) == len(EDGE_CASE_ROWS)
    assert_input_columns_preserved(filtered_rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, "!?")], EDGE_CASE_ROWS], ids=["none", "wordless", "odd"]
)
def test_model_without_toxic_examples_flags_nothing(spark, rows):
    docs = documents(spark, rows)
    untrained = toxicity.fit(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert toxicity.drop_toxic(docs, untrained).count() == len(rows)
    assert untrained.predict(pa.array(["grobnik"]))[0]["score"].as_py() <= 0.5
