"""Equal-width histograms, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.lookup import join_lookup


def compute_histogram(
    df: DataFrame, value_col: str, n_bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count a column of finite values in `n_bins` equal-width bins spanning each group's range.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are
    included in the result. If all values are equal, the range is padded by 0.5 on each side.
    """
    values = df.selectExpr(*group_cols, f"{value_col} AS x")
    padding = "if(min(x) = max(x), 0.5D, 0D)"
    ranges = values.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"min(x) - {padding} AS lo"),
        F.expr(f"max(x) + {padding} AS hi"),
    )

    def edge_sql(index: str) -> str:
        return f"(lo + ({index}) * ((hi - lo) / {n_bins}))"

    # Floating-point division can assign a value on a bin edge to the adjacent bin. For those few
    # values, fall back to counting edges so that counts always agree with the reported edges.
    estimated_bin = (
        f"int(least(floor(try_divide(x - lo, hi - lo) * {n_bins}), {n_bins - 1}))"
    )
    exact_bin = (
        f"array_size(filter(sequence(0, {n_bins - 1}), i -> {edge_sql('i')} <= x)) - 1"
    )
    is_in_bin = f"{edge_sql('guess')} <= x AND (guess = {n_bins - 1} OR x < {edge_sql('guess + 1')})"
    return (
        join_lookup(values, ranges, group_cols, group_size="n_rows")
        .withColumn("guess", F.expr(estimated_bin))
        .groupBy(
            *group_cols,
            "lo",
            "hi",
            F.expr(f"if({is_in_bin}, guess, {exact_bin}) AS bin"),
        )
        .count()
        .groupBy(*group_cols, "lo", "hi")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .withColumn("bin", F.expr(f"explode(sequence(0, {n_bins - 1}))"))
        .selectExpr(
            *group_cols,
            "bin",
            f"{edge_sql('bin')} AS bin_lo",
            f"if(bin = {n_bins - 1}, hi, {edge_sql('bin + 1')}) AS bin_hi",
            "coalesce(try_element_at(counts, bin), 0) AS n",
        )
    )
