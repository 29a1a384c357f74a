"""Tests for the byte-level language classifier: gradients, held-out accuracy and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_input_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import read_records, records

FAST_SETTINGS = language.LanguageSettings(steps=60)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(prose(i, 40, lang), lang) for lang in SYLLABLES for i in range(20)]
    rows += [(None, "xx"), ("123", "yy"), (prose(0), None)]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)] + [(None, prose(1), "zz")]
    df = create_local_df(
        spark, rows_with_ids * 2, "doc_id long, text string, lang string"
    )
    return add_conflicting_columns(df)


@pytest.fixture(scope="module")
def network(labelled) -> language.ByteNetwork:
    return language.fit(labelled, FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    network = language.ByteNetwork(
        ["a", "b"], 8, kernels, rng.normal(size=(6, 2)), np.zeros(2)
    )
    windows = rng.integers(250, 256, (5, 8), np.uint8)
    targets = np.array([0, 1, 1, 0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), targets]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, targets)
    ):
        delta = 1e-7 * rng.normal(size=parameter.shape)
        loss_before = compute_loss()
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    langs = {
        row["doc_id"]: row["lang"] for row in read_records(medium_dir, "documents")
    }
    results = records(queries.document_languages(spark, medium_dir))
    held_out = {row["doc_id"]: row["lang_pred"] for row in results if row["held_out"]}
    assert len(results) == len(langs)
    assert held_out.keys() == {
        doc_id for doc_id in langs if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert np.mean([lang == langs[doc_id] for doc_id, lang in held_out.items()]) > 0.98


def test_fit_ignores_invalid_rows_row_order_and_partitioning(labelled, network):
    refitted = language.fit(
        labelled.orderBy(F.desc("text")).repartition(3), FAST_SETTINGS
    )
    assert network.languages == sorted(SYLLABLES)
    assert all(map(np.array_equal, network.parameters, refitted.parameters))


def test_start_and_end_of_long_text_are_weighted_equally(spark, network):
    text = prose(1, 3000, "en") + " " + prose(2, 6000, "de")
    (row,) = language.identify_language(
        documents(spark, [(1, text)]), network
    ).collect()
    assert row.lang_pred == "de" and 0.6 < row.score < 0.75


def test_texts_without_letters_are_undetermined_and_dropped(spark, network):
    docs = documents(spark, EDGE_CASE_ROWS)
    results = records(language.identify_language(docs, network))
    assert len(results) == len(EDGE_CASE_ROWS)
    for row in results:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 1 / 3 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert_input_columns_preserved(results, replaced=["score"])

    filtered_rows = records(language.filter_by_language_score(docs, network))
    assert len(filtered_rows) == len(EDGE_CASE_ROWS) - 4
    assert_input_columns_preserved(filtered_rows)


def test_unknown_script_letters_do_not_count_towards_any_language(spark, network):
    unknown = [
        "这是一个关于天气的普通文本。",
        "Αυτό είναι ένα κείμενο. ",
        "هذا نص عادي عن الطقس ",
    ]
    known = [
        prose(7, lang="ru"),
        prose(8) + " “—” 😀" * 300,
        prose(9, lang="de") + unknown[0],
    ]
    docs = documents(spark, enumerate([*(text * 20 for text in unknown), *known]))
    results = language.identify_language(docs, network).orderBy("doc_id").collect()
    assert all(row.lang_pred in SYLLABLES and row.score == 0 for row in results[:3])
    assert results[3].score > 0.9 and 0.8 < results[5].score < 0.99
    assert {
        row.doc_id for row in language.filter_by_language_score(docs, network).collect()
    } == {3, 4, 5}


def test_untrained_model_predicts_undetermined(spark, labelled):
    untrained = language.fit(labelled.limit(0))
    assert (
        language.identify_language(documents(spark, [(1, "word")]), untrained)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(documents(spark, []), untrained).collect() == []
