"""Tests for SimHash fingerprints, bit-sliced comparison and grouping against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.llm import near_duplicates, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    distance,
    documents,
    prose,
    generate_nearby_fingerprints,
)
from tests.support import get_physical_plan, read_records, records


def fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    simhashes: dict[int, int], radius: int = 2
) -> dict[int, int]:
    components = {}
    for root in sorted(simhashes):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            unvisited = simhashes.keys() - components.keys()
            neighbours = [
                other
                for other in unvisited
                if distance(simhashes[node], simhashes[other]) <= radius
            ]
            components |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return components


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 33])
def test_bit_sliced_pairs_match_brute_force_hamming_distance(radius):
    rng = random.Random(radius)
    sizes = [1, 2, 61, 64, 1, 65, 1100]
    buckets = [
        generate_nearby_fingerprints(rng.getrandbits(64), size, 64, rng)
        for size in sizes
    ]
    buckets[3] = [rng.getrandbits(63) for _ in range(64)]
    values = np.array(sum(buckets, [])).view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)

    pair_counts = np.zeros((len(values), len(values)), int)
    for left, right in near_duplicates.bit_sliced_pairs(values, bucket_ends, radius):
        np.add.at(pair_counts, (left, right), 1)
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    assert (
        pair_counts == np.triu(within_radius & (bucket_ends[:, None] == bucket_ends), 1)
    ).all()


def test_groups_chains_dense_clusters_and_exact_duplicates_without_broadcasts(
    spark, as_if_large
):
    rng = random.Random(1)
    chain = [(1 << 2 * step) - 1 for step in range(31)]
    values = (
        chain
        + generate_nearby_fingerprints(rng.getrandbits(64), 500, 40, rng)
        + [-7] * 300
    )
    values += [rng.getrandbits(63) for _ in range(50)]
    rng.shuffle(values)
    simhashes_df = create_local_df(
        spark, enumerate(values), "member long, fingerprint long"
    )
    groups_df = near_duplicates.with_group_representatives(
        simhashes_df, 2, max_bucket_rows=100
    ).select("member", "leader")
    assert sorted(groups_df.collect()) == sorted(
        reference_connected_components(dict(enumerate(values))).items()
    )


def test_sample_corpus_groups_match_brute_force(spark, medium_dir):
    simhashes = {
        r["doc_id"]: fingerprint(r["text"])
        for r in read_records(medium_dir, "documents")
    }
    groups = reference_connected_components(simhashes)
    results = queries.near_duplicate_groups(spark, medium_dir).collect()
    assert sorted(results) == [
        (doc_id, f"{simhashes[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(simhashes)
    ]
    assert len(set(groups.values())) < len(simhashes)


def test_incrementally_edited_texts_are_grouped_transitively(spark):
    words = prose(9, 3000).split()
    texts = [" ".join(words[start:]) for start in range(80)]
    simhashes = dict(enumerate(map(fingerprint, texts)))
    groups = reference_connected_components(simhashes)
    groups_df = near_duplicates.find_duplicate_groups(
        documents(spark, enumerate(texts))
    )
    assert dict(groups_df.drop("fingerprint").collect()) == groups
    assert (
        max(
            distance(simhashes[doc_id], simhashes[root])
            for doc_id, root in groups.items()
        )
        > 2
    )


def test_edge_case_rows_get_fingerprint_and_group(spark):
    results = near_duplicates.find_duplicate_groups(
        documents(spark, EDGE_CASE_ROWS)
    ).collect()
    expected = [(doc_id, fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(
        (doc_id, value % 2**64) for doc_id, value, _ in results
    ) == Counter(expected)
    duplicates = {(doc_id, group) for doc_id, _, group in results if doc_id != group}
    assert duplicates == {(1, 0), (2, 0), (100, -5), (None, 101)}


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    results = records(deduplicated_df)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [0, *range(3, 11), -5, 101, 101, None]
    assert Counter(row["doc_id"] for row in results) == Counter(expected_ids)
    assert_input_columns_preserved(results)


def test_deduplication_shuffles_texts_once(spark, as_if_large):
    plan = get_physical_plan(
        near_duplicates.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS[:5]))
    )
    assert plan[: plan.index("LocalTableScan")].count("Exchange") == 1, plan


def test_deduplication_handles_empty_corpus(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).collect() == []
