"""Document-level SimHash fingerprints (Charikar, 2002) and near-duplicate search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.batches import make_text_udf, to_utf8_bytes
from ratelens.llm.block_tables import BITS, MAX_BUCKET_ROWS, Buckets, search_buckets
from ratelens.llm.columns import column, sanitize_text
from ratelens.llm.terms import count_words
from ratelens.sources.scratch import materialize_and_count

FULL_WEIGHT_LENGTH = 8


def simhash(text_col: str = "text") -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint.

    Each distinct word adds its weight to the bits set in its hash and subtracts it from the rest.
    The weight is the word's length, capped at `FULL_WEIGHT_LENGTH`, times the bit length of its
    count. Length is a proxy for rarity, so a fingerprint depends only on its own text and is
    comparable across corpora. Tied bits are 0, as are all bits for null texts and texts with no
    words. Texts are never truncated, and duplicate rows get the same fingerprint.
    """
    return make_text_udf(simhashes, "bigint")(sanitize_text(text_col))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_pairs(
    df: DataFrame,
    radius: int = 3,
    fingerprint_col: str = "fingerprint",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Find each pair of distinct fingerprints within Hamming distance `radius` exactly once.

    Returns `fingerprint`, `other` (the larger of the two) and `distance`. Input rows are
    deduplicated by fingerprint. Null fingerprints and all other columns are ignored, and empty
    input produces no pairs.
    """
    schema = "fingerprint bigint, other bigint, distance int"
    return _search_fingerprints(
        df, fingerprint_col, radius, _list_pairs, schema, max_bucket_rows
    )[1]


def count_near_duplicates(
    df: DataFrame,
    radius: int = 3,
    fingerprint_col: str = "fingerprint",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Count the rows (`n_rows`) and near-duplicates (`n_near`) of each distinct `fingerprint`.

    `n_near` is the number of other rows within Hamming distance `radius`, including exact
    duplicates. Pairs are counted in the task that finds them and are never shuffled. Null
    fingerprints are ignored.
    """
    schema = "fingerprint bigint, n_near bigint"
    distinct_df, near_df = _search_fingerprints(
        df, fingerprint_col, radius, _count_pairs, schema, max_bucket_rows
    )
    return (
        distinct_df.withColumn("n_near", F.col("n_rows") - 1)
        .unionByName(near_df, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_near").alias("n_near"))
    )


def simhashes(texts: pa.Array) -> pa.Array:
    """Compute SimHash fingerprints for a batch of texts."""
    words, counts = count_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words)), "<u8", len(words)
    )
    lengths = np.minimum(pc.utf8_length(words).to_numpy(), FULL_WEIGHT_LENGTH)
    weights = (lengths[counts.term] * np.frexp(counts.value)[1]).astype(np.float64)

    # Sum the weights by hash byte value first, then expand each value into eight signed bit sums.
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    row_offsets = counts.row * 256
    bit_sums = [
        np.bincount(row_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ signs
        for byte in hashes[counts.term].view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(np.packbits(np.hstack(bit_sums) > 0).view("<i8"))


def _search_fingerprints(
    df: DataFrame,
    fingerprint_col: str,
    radius: int,
    search_fn: Callable,
    schema: str,
    max_bucket_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints and the result of applying `search_fn` to their buckets."""
    counts_df = df.groupBy(column(fingerprint_col).alias("fingerprint")).agg(
        F.count("*").alias("n_rows")
    )
    distinct_df, n_distinct = materialize_and_count(counts_df, "fingerprints")
    distinct_df = distinct_df.dropna()
    radius_search = partial(search_fn, radius=radius)
    return distinct_df, search_buckets(
        distinct_df, n_distinct, radius, radius_search, schema, max_bucket_rows
    )


def _iter_near_pairs(
    buckets: Buckets, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of pairs within `radius`, comparing each bucket's rows at offsets 1, 2, etc."""
    fingerprints = buckets.fingerprints
    indices = np.arange(len(fingerprints))
    for offset in count(1):
        indices = indices[indices + offset < buckets.ends[indices]]
        diff_bits = fingerprints[indices] ^ fingerprints[indices + offset]
        is_near = np.bitwise_count(diff_bits) <= radius
        matches = indices[is_near][
            buckets.is_first_meeting(indices[is_near], diff_bits[is_near])
        ]
        yield matches, matches + offset
        if not len(indices):
            return


def _list_pairs(buckets: Buckets, radius: int) -> pa.Table:
    left, right = (
        buckets.fingerprints[np.concatenate(indices)]
        for indices in zip(*_iter_near_pairs(buckets, radius))
    )
    smaller, larger = np.sort([left.view(np.int64), right.view(np.int64)], axis=0)
    distances = np.bitwise_count(left ^ right).astype(np.int32)
    return pa.table({"fingerprint": smaller, "other": larger, "distance": distances})


def _count_pairs(buckets: Buckets, radius: int) -> pa.Table:
    row_counts = buckets.rows["n_rows"].to_numpy()
    n_near = np.zeros_like(row_counts)
    for left, right in _iter_near_pairs(buckets, radius):
        n_near[left] += row_counts[right]
        n_near[right] += row_counts[left]
    near_counts = pa.table(
        {"fingerprint": buckets.rows["fingerprint"], "n_near": n_near}
    )
    return near_counts.filter(n_near > 0)
