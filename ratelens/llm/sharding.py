"""Shard a corpus along a Hilbert curve over its metadata columns.

Rows that are close on the curve are close in every dimension. A file holding a contiguous range of
the curve therefore spans a narrow range of each, so a filter on any dimension can skip most files
using min/max statistics. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.concurrency import map_concurrently
from ratelens.functions.evaluation import pushdown_barrier
from ratelens.functions.literals import array_literal
from ratelens.llm.columns import column, unwrap_rows, wrap_rows
from ratelens.operators.ranking import (
    add_bucket_index,
    add_quantile_bucket,
    add_running_total,
)
from ratelens.session import get_shuffle_partitions

OUTPUT_COLUMNS = ("curve_index", "shard", "slot")
# Keep curve positions below 2**52 so that quantile sketches can still distinguish them.
_POSITION_BITS = 52
_MIN_TIE_BITS = 12


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    size: Column | None = None,
    bits: int = 8,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add or replace `curve_index`, `shard` and `slot` (the 0-based row number within the shard).

    Each of the `dimensions` is quantised by rank to `bits` bits, nulls first. Rows are ordered by
    curve index, then by a hash of `key_col`, so even a skewed cell can be split across tasks.

    Shard row counts differ by at most one. With an integer `weight`, shard totals instead differ
    from the mean by less than the largest row weight; null and negative weights count as 0.
    Duplicate rows get consecutive slots. The result is independent of input partitioning.
    Other columns pass through unchanged, including null and long texts; empty input stays empty.

    Full rows are shuffled once and returned in curve order; earlier passes read only metadata.
    A length dimension clusters long texts together; pass an estimated row `size` to avoid skew.
    """
    tie_bits = _POSITION_BITS - bits * len(dimensions)
    if n_shards < 1 or bits < 1 or not dimensions or tie_bits < _MIN_TIE_BITS:
        raise ValueError(
            f"need a shard, and from 1 to {_POSITION_BITS - _MIN_TIE_BITS} bits in all"
        )
    axes = {f"axis_{i}": column(name) for i, name in enumerate(dimensions)}
    weight, size = (
        F.lit(1) if expr is None else F.greatest(expr.cast("long"), F.lit(0))
        for expr in (weight, size)
    )
    df = wrap_rows(docs, key=column(key_col), weight=weight, size=size, **axes)
    bounds = map_concurrently(
        docs.sparkSession, lambda axis: _cell_bounds(df, axis, bits), axes
    )
    for axis, lower_bounds in zip(axes, bounds):
        df = add_bucket_index(df, axis, lower_bounds, 2**bits - 1, axis)
    tiebreaker = F.pmod(F.xxhash64("key"), F.lit(2**tie_bits))
    df = with_hilbert_index(df, list(axes), bits).drop(*axes)
    df = df.withColumn("place", F.shiftleft("curve_index", tie_bits) + tiebreaker)
    return unwrap_rows(_split_into_shards(df, n_shards), docs, OUTPUT_COLUMNS)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add `curve_index`, the Hilbert index of the `axes` coordinates. Overwrites the axis columns.

    Follows Skilling (2004): from the highest bit down, each axis inverts or swaps the lower bits
    of the first axis. Interleaving the bits then gives the Gray code of the index.
    """
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            xor_masks = {axis: f"if({is_set}, 0, {swap_mask})"}
            xor_masks[first_axis] = f"if({is_set}, {low_mask}, {swap_mask})"
            df = df.withColumns(
                {name: F.expr(f"{name} ^ {mask}") for name, mask in xor_masks.items()}
            )

    interleaved = " + ".join(
        f"shiftleft(bigint(getbit({axis}, {bit})), {bit * len(axes) + i})"
        for bit in range(bits)
        for i, axis in enumerate(reversed(axes))
    )
    df = df.select("*", pushdown_barrier(curve_index=F.expr(interleaved)))
    for step in range((bits * len(axes) - 1).bit_length()):
        df = df.withColumn(
            "curve_index", F.expr(f"curve_index ^ (curve_index >> {2**step})")
        )
    return df


def _cell_bounds(df: DataFrame, axis: str, bits: int) -> Column:
    """Bucket values by mid-rank and return the minimum in or after each cell except the first."""
    counts = df.groupBy(axis).count()
    ranked = add_running_total(counts, [axis], F.col("count"), "through")
    n_rows = ranked.agg(F.max("through")).first()[0] or 1
    cell = F.expr(f"(2 * through - count) * {2 ** (bits - 1)} div {n_rows}")
    min_by_cell = dict(ranked.groupBy(cell).agg(F.min(axis)).collect())
    bounds = [None]
    for cell_id in range(2**bits - 1, 0, -1):
        bounds.append(
            bounds[-1] if min_by_cell.get(cell_id) is None else min_by_cell[cell_id]
        )
    return F.lit(bounds[:0:-1]).cast(
        f"array<{df.schema[axis].dataType.simpleString()}>"
    )


def _split_into_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` and `slot` in `place` order, with one contiguous curve range per partition."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    df = add_quantile_bucket(df, "place", n_partitions, "run", size="size")
    counts = [0] * n_partitions
    weights = [0] * n_partitions
    for partition_id, n_rows, weight in (
        df.groupBy("run").agg(F.count("*"), F.sum("weight")).collect()
    ):
        counts[partition_id], weights[partition_id] = n_rows, weight

    window = Window.partitionBy("run").orderBy("place", "key", "weight")
    running_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = df.repartitionById(n_partitions, "run").withColumns(
        {
            "position": _partition_offset(counts) + F.row_number().over(window),
            "before": _partition_offset(weights) + running_weight - F.col("weight"),
        }
    )
    shard_expr = f"cast(before AS decimal(20)) * {n_shards} div {sum(weights) or 1}"
    numbered = numbered.withColumn(
        "shard", F.expr(f"int(least({shard_expr}, {n_shards - 1}))")
    )
    start_by_shard = dict(numbered.groupBy("shard").agg(F.min("position")).collect())
    shard_start = F.get(
        array_literal(map(start_by_shard.get, range(n_shards)), "bigint"), "shard"
    )
    return numbered.withColumn("slot", F.col("position") - shard_start)


def _partition_offset(totals: list[int]) -> Column:
    return F.get(array_literal(accumulate(totals, initial=0), "bigint"), "run")
