"""Skew-aware joins that attach group aggregates to rows, for any number and size of groups.

A window partitioned by group, or a plain shuffle join, sends the largest employer or city to one
task. Adaptive query execution does not fix this skew when one side is aggregated on the join key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ratelens.functions.literals import map_literal
from ratelens.session import get_shuffle_partitions
from ratelens.sources.scratch import checkpoint, checkpoint_and_observe

BROADCAST_SETTING = "spark.ratelens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
# Hot keys are salted finely enough that this many salted groups fit in an average task.
SALTS_PER_TASK = 4
# Hash buckets per salt when counting keys, so a typical bucket is well below the hot threshold.
BUCKETS_PER_SALT = 4


@dataclass(frozen=True)
class SizedLookup:
    """A checkpointed lookup table with an upper bound, `n_bytes`, on its hash table size."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> SizedLookup:
        table, metrics = checkpoint_and_observe(
            df, n_bytes=F.sum(estimate_row_bytes(df))
        )
        return cls(table, metrics["n_bytes"] or 0)

    def part(self, *columns: str, where: str = "true") -> SizedLookup:
        """Filter and project the lookup, reusing the existing size estimate."""
        return SizedLookup(self.table.filter(where).selectExpr(*columns), self.n_bytes)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedLookup,
    keys: Sequence[str],
    how: str = "left",
    group_size: str | None = None,
) -> DataFrame:
    """Join `lookup`, which has one row per key, to `df`; `how` is "left" or "inner".

    The lookup is materialized once and its size estimated. Small lookups are broadcast; larger
    ones use a salted join. `group_size` names a lookup column with the row count for each key,
    which is dropped from the result. Without it, detecting hot keys requires an extra scan of
    `df`. If `keys` is empty, the lookup must have one row, whose values are added as literals.
    """
    if not keys:
        return _add_literal_columns(
            df, lookup.drop(group_size) if group_size else lookup
        )

    if not isinstance(lookup, SizedLookup):
        lookup = SizedLookup.of(lookup)
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if lookup.n_bytes <= broadcast_threshold:
        joined = df.join(F.broadcast(lookup.table), list(keys), how)
    else:
        joined = _salted_join(df, lookup.table, keys, how, group_size)
    lookup_cols = (
        name for name in lookup.table.columns if name not in (*keys, group_size)
    )
    return joined.selectExpr(*(f"`{name}`" for name in (*df.columns, *lookup_cols)))


def _add_literal_columns(df: DataFrame, lookup: DataFrame) -> DataFrame:
    (row,) = lookup.take(2)
    return df.withColumns(
        {
            field.name: F.lit(row[field.name]).cast(field.dataType)
            for field in lookup.schema
        }
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's hash table size: 8 bytes per field, overhead and variable-length data."""
    size_exprs = [f"{8 * len(df.columns) + 24}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"ifnull(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"ifnull(octet_length(string(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def salt_count_per_key(
    df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    size: str = "count",
) -> Column:
    """Return the number of salts for each key, which is 1 unless the key is hot.

    `key_counts` has each key's row count in its `size` column and is computed if omitted. Only a
    few keys per task can exceed the target rows per salt, so they are inlined in the query plan.
    Hot keys are matched by hash; a collision only causes an extra key to be salted.
    """
    dtypes = dict(df.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"cast(`{key}` AS {dtypes[key]})" for key in keys)
    )
    if key_counts is None:
        key_counts = checkpoint(df.groupBy(*keys).agg(F.count("*").alias(size)))
    (n_rows,) = key_counts.agg(F.sum(size)).first()
    rows_per_salt = max(
        (n_rows or 0) / (SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)), 1
    )
    hot_keys = (
        key_counts.filter(F.col(size) > rows_per_salt)
        .select(size, F.expr(key_hash))
        .collect()
    )
    if not hot_keys:
        return F.lit(1)
    salt_counts = {
        key: math.ceil(n / rows_per_salt) for n, key in sorted(hot_keys, reverse=True)
    }
    is_hot = F.expr(f"{key_hash} IN ({', '.join(map(str, salt_counts))})")
    return F.when(
        is_hot, map_literal(salt_counts, "bigint", "int")[F.expr(key_hash)]
    ).otherwise(1)


def is_hot_key_candidate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows whose key is hot or shares a hash bucket with a hot key.

    Counting by bucket instead of by key scans the key columns but shuffles very little data.
    """
    n_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), BUCKETS_PER_SALT * n_salts)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(bucket_counts.values()) / n_salts, 1)
    hot_buckets = sorted(
        bucket_id for bucket_id, n in bucket_counts.items() if n > rows_per_salt
    )
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    group_size: str | None,
) -> DataFrame:
    """Join with hot keys salted in proportion to their size, replicating lookup rows per salt.

    The salt is derived from the input partition ID, so it is deterministic across task retries.
    """
    n_salts = salt_count_per_key(
        df, keys, *((lookup, group_size) if group_size else ())
    )
    salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return df.withColumn("_salt", F.spark_partition_id() % n_salts).join(
        lookup.withColumn("_salt", salts), [*keys, "_salt"], how
    )
