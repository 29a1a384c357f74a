"""Candidate generation for Hamming-radius search over 64-bit fingerprints.

The bits are split into `radius + 2` blocks. Two fingerprints within the radius match on at least
two whole blocks, so they share a prefix in one of the sorted, permuted tables that move two blocks
to the front (Manku, Jain and Das Sarma, 2007). A table's rows with the same prefix form a bucket.

Near-duplicates skew the bucket sizes. The same argument applies to the bits outside a bucket's
prefix, so oversized buckets are recursively split into child tables. Fingerprints are distinct,
so a bucket with f free bits has at most 2**f rows and the recursion terminates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal
from ratelens.operators.lookup import SizedLookup, join_lookup

BITS = 64
MAX_BUCKET_ROWS = 4096
_LEADING_BLOCKS = 2
# Never reached for radii up to 3. Past this limit, oversized buckets are searched unsplit.
_MAX_TABLES = 50_000


@dataclass(frozen=True)
class _TableSpec:
    """The prefix bitmask of a permuted table, and the masks of the tables that precede it."""

    leading: int = 0
    earlier: tuple[int, ...] = ()

    def divided(self, radius: int) -> list[_TableSpec]:
        free_bits = [1 << bit for bit in range(BITS) if not self.leading >> bit & 1]
        n_blocks = radius + _LEADING_BLOCKS
        blocks = [sum(free_bits[i::n_blocks]) for i in range(n_blocks)]
        masks = [
            self.leading | sum(prefix)
            for prefix in combinations(blocks, _LEADING_BLOCKS)
        ]
        return [
            _TableSpec(mask, (*self.earlier, *masks[:i]))
            for i, mask in enumerate(masks)
        ]


@dataclass(frozen=True)
class Buckets:
    """A batch of complete, contiguous buckets. `ends[i]` is the exclusive end of row i's bucket."""

    rows: pa.Table
    ends: np.ndarray
    earlier: np.ndarray

    @property
    def fingerprints(self) -> np.ndarray:
        return self.rows["fingerprint"].to_numpy().view(np.uint64)

    def is_first_meeting(
        self, indices: np.ndarray, diff_bits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs, given by row index and XOR, that match in no earlier table."""
        masks = self.earlier[self.rows["table"].to_numpy()[indices]]
        return (masks & diff_bits[:, None]).all(axis=1)


def search_buckets(
    distinct_df: DataFrame,
    n_rows: int,
    radius: int,
    search_fn: Callable[[Buckets], pa.Table],
    schema: str,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Apply `search_fn` to the buckets of all permuted tables and union the results.

    `distinct_df` is a materialised table of `n_rows` distinct, non-null `fingerprint` values; other
    columns are passed through. Most buckets are tiny, so they are hashed into slots and searched
    one slot at a time.
    """
    if not 0 <= radius <= BITS - _LEADING_BLOCKS:
        raise ValueError(
            f"the radius must be from 0 to {BITS - _LEADING_BLOCKS}, not {radius}"
        )
    fan_out = math.comb(radius + _LEADING_BLOCKS, _LEADING_BLOCKS)
    child_table_ids = F.expr(
        f"explode(sequence(table * {fan_out}, (table + 1) * {fan_out} - 1))"
    )
    tables, df, results = [_TableSpec()], distinct_df.withColumn("table", F.lit(0)), []
    while True:
        tables = [child for table in tables for child in table.divided(radius)]
        masks = np.array([table.leading for table in tables], np.uint64).view(np.int64)
        mask = F.get(array_literal(masks.tolist(), "bigint"), "table")
        bucket_key = mask.bitwiseAND(F.col("fingerprint"))
        n_slots = 4 * n_rows * fan_out // max_bucket_rows + 1
        df = df.withColumn("table", child_table_ids)
        df = df.withColumn(
            "slot", F.pmod(F.xxhash64("table", bucket_key), F.lit(n_slots))
        )

        n_free_bits = BITS - min(table.leading.bit_count() for table in tables)
        if 2**n_free_bits <= max_bucket_rows or len(tables) * fan_out > _MAX_TABLES:
            break
        skewed_slots = SizedLookup.of(
            df.groupBy("slot").count().filter(F.col("count") > max_bucket_rows)
        )
        if not skewed_slots.n_bytes:
            break
        n_rows = skewed_slots.table.agg(F.sum("count")).first()[0]
        skew_flags = skewed_slots.part("slot", "count", "true AS crowded")
        flagged_df = join_lookup(df, skew_flags, ["slot"], group_size="count")
        results.append(
            _search_tables(
                flagged_df.filter("crowded IS NULL"), tables, search_fn, schema
            )
        )
        df = flagged_df.filter("crowded").drop("crowded")
    return reduce(
        DataFrame.union, results, _search_tables(df, tables, search_fn, schema)
    )


def _search_tables(
    df: DataFrame,
    tables: list[_TableSpec],
    search_fn: Callable[[Buckets], pa.Table],
    schema: str,
) -> DataFrame:
    prefix_masks = np.array([table.leading for table in tables], np.uint64)
    earlier_masks = np.full(
        (len(tables), len(tables[-1].earlier)), 2**BITS - 1, np.uint64
    )
    for masks, table in zip(earlier_masks, tables):
        masks[: len(table.earlier)] = table.earlier

    def search_slot(slot: pa.Table) -> pa.Table:
        table_ids = slot["table"].to_numpy()
        fingerprints = slot["fingerprint"].to_numpy().view(np.uint64)
        bucket_keys = fingerprints & prefix_masks[table_ids]
        # Sort each table in permuted fingerprint order: prefix first, then the remaining bits.
        order = np.lexsort((fingerprints, bucket_keys, table_ids))
        is_boundary = (np.diff(bucket_keys[order]) != 0) | (
            np.diff(table_ids[order]) != 0
        )
        bucket_ids = np.concatenate([[0], np.cumsum(is_boundary)])
        return search_fn(
            Buckets(
                slot.take(order),
                np.searchsorted(bucket_ids, bucket_ids, "right"),
                earlier_masks,
            )
        )

    return df.groupBy("slot").applyInArrow(search_slot, schema)
