"""Exact ranks and running totals without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.evaluation import with_pushdown_barrier
from ratelens.functions.literals import array_literal
from ratelens.sources.scratch import checkpoint_and_observe

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def add_running_total(
    df: DataFrame, order: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of an integer `weight` in `order`, including the current row.

    Rows are range-partitioned and summed within each partition, then offset by the total of all
    preceding partitions. Range bounds are sampled, so the partitioned data is checkpointed before
    it is read twice. `order` should be unique, which also keeps the partitions balanced.
    """
    partitioned, metrics = checkpoint_and_observe(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        last_range=F.max("_range"),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _range_offset(partitioned, metrics["last_range"], weight) + F.sum(
        weight
    ).over(window)
    return partitioned.withColumn(name, total).drop("_range")


def add_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number according to `order`."""
    return add_row_number_and_observe(df, order, name)[0]


def add_row_number_and_observe(
    df: DataFrame, order: Sequence[Column | str], name: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Add a global row number with a single shuffle, and evaluate `aggregates` in the same pass."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned, metrics = checkpoint_and_observe(
        sorted_df.withColumns(id_cols), last_range=F.max("_range"), **aggregates
    )
    offset = _range_offset(partitioned, metrics.pop("last_range"), F.lit(1))
    row_number = offset + F.col("_row") % 2**_ROW_BITS + 1
    return partitioned.withColumn(name, row_number).drop(*id_cols), metrics


def _range_offset(
    df: DataFrame, max_partition_id: int | None, weight: Column
) -> Column:
    totals = (
        dict(df.groupBy("_range").agg(F.sum(weight)).collect())
        if max_partition_id
        else {}
    )
    preceding_totals = (
        totals.get(index) or 0 for index in range(max_partition_id or 0)
    )
    return F.get(
        array_literal(accumulate(preceding_totals, initial=0), "bigint"), "_range"
    )


def add_bucket_index(
    df: DataFrame, value_col: str, bounds: Column, size: int, name: str
) -> DataFrame:
    """Add column `name` with the number of `bounds` less than or equal to `value_col`.

    `bounds` is a sorted array of length `size`. Binary search keeps this efficient for long
    arrays. Null values get index 0, and null bounds are not counted.
    """
    df = df.withColumn("_reached", F.lit(0))
    index = F.col("_reached")
    for step in (2**power for power in reversed(range(size.bit_length()))):
        should_advance = F.get(bounds, index + step - 1) <= F.col(value_col)
        df = df.withColumn(
            "_reached", index + F.when(should_advance, step).otherwise(0)
        )
    return with_pushdown_barrier(df.withColumn(name, index).drop("_reached"), name)


def add_quantile_bucket(
    df: DataFrame, value_col: str, n_buckets: int, name: str, size: str | None = None
) -> DataFrame:
    """Assign rows to `n_buckets` roughly equal-sized quantile buckets of an integer column.

    With a `size` column, a row gains one unit of weight for each multiple of half the mean size.
    Split points are estimated once and inlined as literals, so buckets are stable on recomputation.
    """
    values = df
    if size:
        (mean_size,) = df.agg(F.avg(size)).first()
        copies = F.array_repeat(
            value_col, (1 + 2 * (F.col(size) / (mean_size or 1))).cast("int")
        )
        values = df.select(F.explode(copies).alias(value_col))
    probabilities = array_literal((i / n_buckets for i in range(n_buckets)), "double")
    (splits,) = values.agg(
        F.percentile_approx(value_col, probabilities, max(10_000, 10 * n_buckets))
    ).first()
    splits = (splits or [])[1:]
    return add_bucket_index(
        df, value_col, array_literal(splits, "bigint"), len(splits), name
    )


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their `rank`.

    Spark also applies a constant limit on `row_number` before the shuffle, so each task shuffles
    at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
