"""Near-duplicate detection by Hamming distance between SimHash fingerprints of word shingles.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. Block tables
assign candidates to buckets, a bit-sliced comparison finds the matching pairs in each bucket, and
each task emits only a spanning forest of those edges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.batches import concat_ranges, make_text_udf, to_utf8_bytes
from ratelens.llm.block_tables import BITS, MAX_BUCKET_ROWS, Buckets, search_buckets
from ratelens.llm.columns import column, sanitize_text, unwrap_rows, wrap_rows
from ratelens.operators.components import connected_components
from ratelens.operators.lookup import join_lookup
from ratelens.sources.scratch import materialize_and_count

SEED = 42
_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PROBES_PER_BATCH = 1024
_PLANES_BETWEEN_CHECKS = 8
# Matches a chunk ending on a word boundary, to limit how many words are in memory at once.
_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)


def shingle_fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: the bitwise majority of the XXH64 hashes of the text's shingles.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. A text shorter than a shingle is treated as one shingle; a null or blank text
    has fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, size=shingle_words), "bigint")(
        sanitize_text(text)
    )


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return the `key`, `fingerprint` and `component_id` of each input row.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the smallest key in the connected component. It is null only if all of those keys are null.
    Null and blank texts are duplicates of each other. Long texts are hashed in full, tied SimHash
    bits are 0, and duplicate rows share a group. Other columns are ignored, and empty input gives
    an empty result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words, key, text)
    return with_group_representatives(
        fingerprints, max_distance, max_bucket_rows
    ).select(
        F.col("member.key").alias(key),
        "fingerprint",
        F.col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each `find_duplicate_groups` group.

    Exactly one row per group is kept, even if keys or entire rows are duplicated or null.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words, key, text)
    representatives = (
        with_group_representatives(fingerprints, max_distance)
        .filter("member = leader")
        .select("member")
    )
    # Cast to the exact stored type so that deduplication and the join share one shuffle of the texts.
    member_key = _member_key(key, text).cast(fingerprints.schema["member"].dataType)
    deduplicated = wrap_rows(docs, member=member_key).dropDuplicates(["member"])
    return unwrap_rows(
        deduplicated.join(representatives.distinct(), "member", "semi"), docs
    )


def with_group_representatives(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Add a `leader` column with the smallest `member` of each row's near-duplicate group.

    `fingerprints` should be materialised and have `member` and `fingerprint` columns.
    """
    exact_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("first"), F.count("*").alias("n_rows")
    )
    exact_groups, n_distinct = materialize_and_count(
        exact_groups, "fingerprint-classes"
    )
    edges = search_buckets(
        exact_groups.select("fingerprint"),
        n_distinct,
        max_distance,
        partial(_spanning_links, radius=max_distance),
        "link bigint, node bigint",
        max_bucket_rows,
    )
    components = connected_components(
        materialize_and_count(edges.distinct(), "links")[0]
    )
    duplicates, _ = materialize_and_count(
        exact_groups.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n_rows > 1 OR component IS NOT NULL")
        .withColumn("component", F.expr("coalesce(component, string(fingerprint))")),
        "shared-classes",
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("n_classes")
    )
    representative_lookup = join_lookup(
        duplicates, representatives, ["component"], group_size="n_classes"
    )
    representative_lookup = representative_lookup.select(
        "fingerprint", "leader", "n_rows"
    )
    members = join_lookup(
        fingerprints, representative_lookup, ["fingerprint"], group_size="n_rows"
    )
    return members.withColumn("leader", F.coalesce("leader", "member"))


def bit_sliced_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ends[i] whose values differ in at most `radius` bits.

    The values are stored as 64 bit planes, so a machine word holds one bit from each of 64 values
    in a block, and a single operation updates a probe's distance to all of them.
    """
    planes = _to_bit_planes(values)
    probe_indices = np.flatnonzero(ends > np.arange(len(values)) + 1)
    for start in range(0, len(probe_indices), _PROBES_PER_BATCH):
        rows = probe_indices[start : start + _PROBES_PER_BATCH]
        first_block = (rows + 1) // _LANES
        n_blocks = (ends[rows] - 1) // _LANES - first_block + 1
        rows = np.repeat(rows, n_blocks)
        blocks = concat_ranges(first_block, n_blocks)
        lane_masks = _lane_mask_from(rows + 1 - blocks * _LANES) & ~_lane_mask_from(
            ends[rows] - blocks * _LANES
        )
        matches, lane_masks = _within_radius(
            planes, values[rows], blocks, lane_masks, radius
        )
        match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield rows[matches[match_indices]], blocks[
            matches[match_indices]
        ] * _LANES + lanes


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block pairs with a match within `radius`.

    Each lane has a bit-sliced mismatch counter, with one word per counter bit. The counter is
    initialised to overflow at `radius + 1` mismatches, which clears the lane from the mask.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = 2**counter_width - 1 - radius
    counter_bits = [
        np.full_like(lane_masks, _ALL_LANES if initial_count >> i & 1 else 0)
        for i in range(counter_width)
    ]
    pair_indices = np.arange(len(lane_masks))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[i, blocks] ^ (probes >> i & 1) * _ALL_LANES for i in (bit, bit + 1)
        )
        # Add two planes to the lowest counter bit with a carry-save adder, then propagate the carry.
        half_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | half_sum & counter_bits[0]
        counter_bits[0] ^= half_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry

        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            pair_indices, probes, blocks, lane_masks, *counter_bits = (
                array[active]
                for array in (pair_indices, probes, blocks, lane_masks, *counter_bits)
            )
            if not len(pair_indices):
                break
    return pair_indices, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(values, (0, -len(values) % _LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shift = np.clip(first_lane, 0, _LANES - 1).astype(np.uint64)
    return np.where(first_lane < _LANES, _ALL_LANES << shift, np.uint64(0))


def _spanning_links(buckets: Buckets, radius: int) -> pa.Table:
    """Return an edge from each matched fingerprint (`node`) to its local union-find root (`link`)."""
    fingerprints = buckets.fingerprints
    roots = np.arange(len(fingerprints))
    for left, right in bit_sliced_pairs(fingerprints, buckets.ends, radius):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_match = np.bincount(roots)[roots] > 1
    signed = fingerprints.view(np.int64)
    return pa.table({"link": signed[roots[has_match]], "node": signed[has_match]})


def _member_key(key: str, text: str) -> Column:
    """Build a composite key that disambiguates duplicate keys by text hash and sorts nulls last."""
    return F.struct(
        column(key).isNull().alias("unnamed"),
        column(key).alias("key"),
        F.xxhash64(column(text)).alias("digest"),
    ).alias("member")


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, key: str, text: str
) -> DataFrame:
    fingerprint = shingle_fingerprint(text, shingle_words).alias("fingerprint")
    return materialize_and_count(
        docs.select(_member_key(key, text), fingerprint), "shingle-prints"
    )[0]


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    byte_offsets = np.arange(0, 8 * 256, 256)
    fingerprint_bits = np.zeros((len(texts), 8, 8), bool)
    for bits, text in zip(fingerprint_bits, to_utf8_bytes(texts)):
        counts, n_hashes = np.zeros(8 * 256), 0
        for shingles in _iter_shingles(text, size):
            hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
            bins = (
                np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8) + byte_offsets
            )
            counts += np.bincount(bins.ravel(), minlength=len(counts))
            n_hashes += len(bins)
        bits[:] = 2 * (counts.reshape(8, 256) @ byte_to_bits) > n_hashes
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield all shingles of a text, in one batch per chunk."""
    words, n_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - size + 1, 0) :
        ] + chunk_words, n_words + len(chunk_words)
        yield zip(*(words[i:] for i in range(size)))
    if 0 < n_words < size:
        yield [words]
