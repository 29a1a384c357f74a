"""Tests for the compression-based quality classifier and shared sampling and calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ratelens.functions.literals import create_local_df
from ratelens.llm import quality, queries
from ratelens.llm.calibration import Sigmoid
from ratelens.llm.examples import sample_examples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    prose,
)
from tests.support import read_records, records


def generate_low_quality_text(seed: int, n_words: int = 120) -> str:
    """Generate uppercase text with punctuation noise between words."""
    return prose(seed, n_words).upper().replace(" ", "!!$ ")


@pytest.fixture(scope="module")
def model(spark) -> quality.CompressionModel:
    docs = documents(
        spark,
        [(i, prose(i) if i % 3 else generate_low_quality_text(i)) for i in range(150)],
    )
    return quality.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    )


def test_classifies_held_out_documents_by_quality(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(medium_dir, "labels")
    }
    results = records(queries.quality_scores(spark, medium_dir))
    held_out = [row for row in results if row["held_out"] and row["doc_id"] in labels]
    assert len(results) == len(read_records(medium_dir, "documents"))
    assert (
        np.mean([row["predicted"] for row in held_out if labels[row["doc_id"]]]) > 0.95
    )
    assert (
        np.mean([row["predicted"] for row in held_out if not labels[row["doc_id"]]])
        < 0.2
    )


def test_long_low_quality_text_scores_low_despite_clean_prefix(model):
    texts = [prose(500, 9000), prose(500, 500) + generate_low_quality_text(501, 9000)]
    clean_score, noisy_score = model.predict(pa.array(texts)).field("score").to_pylist()
    assert noisy_score < 0.3 and clean_score > 0.7


def test_edge_case_rows_are_scored_and_empty_texts_have_zero_margin(spark, model):
    results = records(quality.score(documents(spark, EDGE_CASE_ROWS), model))
    assert len(results) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in results
    )
    assert [row["margin"] for row in results if not row["text"]] == [0, 0]
    assert len({row["score"] for row in results if row["text"] == prose(1)}) == 1
    assert_input_columns_preserved(results, replaced=["score"])
    assert quality.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(0, 1), (4, 1), (3, 0), (5, None), (None, 0)]])
def test_insufficient_labels_produce_neutral_scores(spark, marks):
    labels = create_local_df(spark, marks, "doc_id long, quality int")
    untrained = quality.fit(documents(spark, EDGE_CASE_ROWS), labels)
    assert untrained.predict(pa.array(["", "word"])).field("score").to_pylist() == [
        0.5,
        0.5,
    ]


def test_sampling_respects_limits_and_preserves_full_texts_and_label_proportions(spark):
    texts = [prose(i // 2, 30) for i in range(2000)]
    docs = documents(spark, enumerate(texts))
    labels = docs.selectExpr("doc_id", "int(doc_id < 100) AS rare")
    sample = sample_examples(docs, labels, "rare", max_rows=80, max_bytes=8000)

    sampled_texts = sample.texts.to_pylist()
    assert (
        sampled_texts == [texts[doc_id] for doc_id in sample.ids]
        and len(set(sampled_texts)) == len(sampled_texts) <= 80
    )
    assert 7000 < sum(map(len, sampled_texts)) <= 8000
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([1900, 100])


def test_calibration_recovers_true_parameters_from_weighted_sample():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    labels = (rng.random(len(margins)) < Sigmoid(2, -3)(margins)).astype(int)
    in_sample = (labels == 1) | (np.arange(len(labels)) % 4 == 0)
    fitted = Sigmoid.fit(
        margins[in_sample], labels[in_sample], np.where(labels[in_sample], 1.0, 4.0)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -3), abs=0.1)


def test_calibration_slope_is_never_negative():
    margins = np.r_[np.zeros(97), np.ones(3)]
    labels = np.r_[np.ones(10), np.zeros(90)]
    fitted = Sigmoid.fit(margins, labels, np.ones(100))
    assert fitted.slope == 0 and fitted(margins) == pytest.approx(0.1, abs=0.01)
