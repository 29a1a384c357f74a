"""Test SimHash and block-table search against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.llm import fingerprints
from ratelens.llm.block_tables import search_buckets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    distance,
    documents,
    prose,
    generate_nearby_fingerprints,
)


def reference_simhash(text: str | None) -> str:
    bit_weights = [0] * 64
    lowercased = "".join(char.lower()[0] for char in text or "")
    for word, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", lowercased)
    ).items():
        word_hash = xxhash.xxh3_64_intdigest(word.encode())
        weight = min(len(word), 8) * count.bit_length()
        for bit in range(64):
            bit_weights[bit] += weight if word_hash >> bit & 1 else -weight
    return f"{sum(1 << bit for bit in range(64) if bit_weights[bit] > 0):016x}"


@pytest.fixture(scope="module")
def values() -> list[int]:
    rng = random.Random(0)
    clusters = [
        generate_nearby_fingerprints(rng.getrandbits(64), 12, 64, rng)
        for _ in range(25)
    ]
    return sum(
        clusters, generate_nearby_fingerprints(rng.getrandbits(64), 400, 64, rng)
    )


def create_fingerprint_df(spark, values):
    return create_local_df(
        spark, [(value, 7) for value in values], "fingerprint long, slot int"
    )


def test_simhash_matches_reference(spark):
    result_df = documents(spark, EDGE_CASE_ROWS).select(
        "text", fingerprints.to_hex(fingerprints.simhash())
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (t, reference_simhash(t)) for _, t in EDGE_CASE_ROWS
    )
    assert reference_simhash(None) == reference_simhash(" !") == "0" * 16


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rows = [
        (
            prose(seed, 300),
            prose(seed, n_shared) + prose(-seed, 300 - n_shared),
            n_shared,
        )
        for seed in range(1, 20)
        for n_shared in (0, 200, 300)
    ]
    similarity = fingerprints.hamming_similarity(
        fingerprints.simhash("a"), fingerprints.simhash("b")
    )
    df = create_local_df(spark, rows, "a string, b string, kept int")
    means = dict(
        df.select("kept", similarity.alias("x")).groupBy("kept").avg("x").collect()
    )
    assert means[0] + 0.1 < means[200] < means[300] == 1


@pytest.mark.parametrize(
    ("radius", "max_bucket_rows"), [(0, 4096), (3, 4096), (3, 150), (6, 4096)]
)
def test_finds_each_near_pair_exactly_once(spark, values, radius, max_bucket_rows):
    df = create_fingerprint_df(spark, [*values, None])
    actual = fingerprints.find_near_pairs(
        df, radius, max_bucket_rows=max_bucket_rows
    ).collect()
    pairs = ((a, b, distance(a, b)) for a, b in combinations(sorted(set(values)), 2))
    assert sorted(actual) == [pair for pair in pairs if pair[2] <= radius]


def test_near_duplicate_counts_include_exact_duplicates(spark, as_if_large, values):
    actual = fingerprints.count_near_duplicates(
        create_fingerprint_df(spark, [*values, None])
    ).collect()
    assert sorted(actual) == [
        (value, n_rows, sum(distance(value, other) <= 3 for other in values) - 1)
        for value, n_rows in sorted(Counter(values).items())
    ]


def test_splits_oversized_buckets(spark):
    def get_max_bucket_size(buckets) -> pa.Table:
        return pa.table({"n": [max(Counter(buckets.ends.tolist()).values())]})

    # Only every fourth bit varies, so three of the six tables hold all rows in one bucket.
    df = spark.range(2000).selectExpr("bigint(conv(bin(id), 16, 10)) AS fingerprint")
    sizes_df = search_buckets(
        df, 2000, 2, get_max_bucket_size, "n long", max_bucket_rows=256
    )
    assert sizes_df.agg(F.max("n")).first()[0] <= 256


def test_empty_input_returns_no_near_duplicates(spark):
    empty_df = documents(spark, []).withColumn("fingerprint", fingerprints.simhash())
    assert fingerprints.count_near_duplicates(empty_df).collect() == []
