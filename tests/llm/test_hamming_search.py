"""Test that multi-index hashing exactly matches brute-force nearest-neighbour search."""

from __future__ import annotations

import logging
import random

import pytest

from ratelens.functions.literals import create_local_df
from ratelens.llm import hamming_search, queries
from tests.llm.corpus import add_conflicting_columns
from tests.support import read_records


def brute_force_knn(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    return sorted(
        (query_id, rank, key, distance)
        for query_id, query in query_rows
        for rank, (distance, key) in enumerate(
            sorted(((query ^ code).bit_count(), key) for key, code in rows)[:k], start=1
        )
    )


def codes(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, code string")
    )


def test_search_has_full_recall_on_sample_embeddings(spark, medium_dir):
    rows = [
        (
            row["vec_id"],
            int("".join(str(int(value > 0)) for value in row["embedding"]), 2),
        )
        for row in read_records(medium_dir, "embeddings")
    ]
    expected = brute_force_knn([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert sorted(queries.nearest_embeddings(spark, medium_dir).collect()) == expected


def test_breaks_ties_by_key_with_skewed_codes(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (key, 0xABCDE if key % 3 == 0 else rng.getrandbits(20)) for key in range(900)
    ]
    df = codes(spark, [(key, f"{code:05x}") for key, code in rows])
    result_df = hamming_search.nearest(
        df.filter("vec_id < 60"), df, k=7, segment_bits=8
    )
    assert sorted(result_df.collect()) == brute_force_knn(rows[:60], rows, 7)


def test_search_stops_once_radius_covers_kth_distance(spark, caplog):
    rows = [
        (key, f"{value:032x}")
        for key, value in enumerate([0, 1, 3, 2**127, 2**128 - 1])
    ]
    with caplog.at_level(logging.INFO, "ratelens"):
        result_df = hamming_search.nearest(
            codes(spark, rows[:1]), codes(spark, rows), k=4
        )
    assert [row.distance for row in sorted(result_df.collect())] == [0, 1, 1, 2]
    assert caplog.messages == ["0 queries are open after segment radius 0"]


def test_handles_nulls_duplicates_short_codes_and_fewer_than_k_rows(spark):
    df = codes(
        spark, [(1, "F0"), (1, "F0"), (2, "f"), (3, ""), (4, None), (None, "00")]
    )
    valid_rows = [(1, 0xF0), (2, 0xF0), (3, 0)]
    assert sorted(hamming_search.nearest(df, df).collect()) == brute_force_knn(
        valid_rows, valid_rows, 10
    )


@pytest.mark.parametrize(("asked", "rows"), [([], [(1, "ff")]), ([(1, "ff")], [])])
def test_empty_queries_or_corpus_return_no_results(spark, asked, rows):
    assert (
        hamming_search.nearest(codes(spark, asked), codes(spark, rows)).collect() == []
    )


def test_sign_code_sets_bits_only_for_positive_elements(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0, float("nan"), None, 0.5], [], None]
    df = create_local_df(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    )
    actual = df.select(hamming_search.sign_code("vector")).collect()
    assert [code for (code,) in actual] == ["92", "0", None]
