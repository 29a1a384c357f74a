"""Deterministic random splits based only on row keys.

`randomSplit` gives inexact sizes and depends on the partitioning, so rows are sampled by a
seeded hash of their key instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.settings import HoldoutConfig

_HASH_BITS = 64
_BITS_PER_PASS = 10
MAX_SORTED_ROWS = 100_000


@dataclass(frozen=True)
class Split:
    """Rows with an `is_test` flag, plus the train and test row counts."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")


def train_test_split(
    df: DataFrame, keys: Sequence[str], holdout: HoldoutConfig = HoldoutConfig()
) -> Split:
    """Assign the configured percentage of rows (rounded up) to the test set, lowest hashes first.

    The cutoff is found without a full sort or shuffle: counts per hash prefix narrow the
    candidates about 1000x per pass, until few enough remain to sort. The test size is exact if
    `keys` are unique; rows that share a key are always assigned to the same set.
    """
    key_hash = F.xxhash64(F.lit(holdout.seed), *keys)
    candidates = df.select(key_hash.alias("_draw"), *keys)
    shift = _HASH_BITS - _BITS_PER_PASS
    counts = _prefix_counts(candidates, shift)
    n_rows = sum(bucket_size for _, bucket_size in counts)
    n_test = -(-n_rows * holdout.test_percent // 100)
    if not n_test:
        return Split(df.withColumn("is_test", F.lit(False)), tuple(keys), n_rows, 0)

    n_remaining = n_test
    while True:
        for prefix, bucket_size in counts:
            if n_remaining <= bucket_size:
                break
            n_remaining -= bucket_size
        candidates = candidates.filter(F.shiftright("_draw", shift) == prefix)
        if bucket_size <= MAX_SORTED_ROWS or shift < _BITS_PER_PASS:
            break
        shift -= _BITS_PER_PASS
        counts = _prefix_counts(candidates, shift)

    selected = candidates.orderBy(*candidates.columns).limit(
        min(n_remaining, MAX_SORTED_ROWS)
    )
    (cutoff_row,) = selected.agg(F.max(F.struct("*"))).first()
    cutoff = F.struct(
        *(F.lit(cutoff_row[name]).alias(name) for name in candidates.columns)
    )
    is_test = F.struct(key_hash.alias("_draw"), *keys) <= cutoff.cast(
        candidates.schema.simpleString()
    )
    return Split(
        df.withColumn("is_test", is_test), tuple(keys), n_rows - n_test, n_test
    )


def _prefix_counts(candidates: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(candidates.groupBy(F.shiftright("_draw", shift)).count().collect())


def fold(group_col: str, n_folds: int, seed: int) -> Column:
    """Return a hash-based fold index that is the same for all rows in a group."""
    return F.expr(f"int(pmod(xxhash64({seed}, {group_col}), {n_folds}))")
