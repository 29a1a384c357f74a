"""Binned training data for tree models. Rows that are identical after binning form a weighted cell.

Each categorical feature is stored as one column of codes, and a split on one of its one-hot
features separates that code from the rest. The cost of a pass therefore scales with the number of
columns, not the number of encoded features.
"""

from __future__ import annotations

import math
import pickle
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.models import nodes
from ratelens.sources.scratch import materialize_and_count

# The sample is only used for bin edges. Splits and leaf values use all rows.
BINNING_SAMPLE_ROWS = 50_000
MAX_CELLS_PER_BLOCK = 500_000
SMALL_BLOCK_COUNT = 12
_BATCHES_PER_PREDICTION = 25


@dataclass(frozen=True)
class Bins:
    """Bin edges for each numeric feature and one-hot index ranges for each categorical feature."""

    edges: Sequence[Sequence[float]]
    categories: Sequence[range]

    def codes(self, source: str = "numbers") -> list[str]:
        """Return SQL for each column's code, from `source` and `slots`. A null slot maps to code 0.

        The lambdas keep the comparisons out of codegen. Inlining them would make the generated
        per-row method too large for the JVM to compile.
        """
        numeric_exprs = (
            f"transform(array({source}[{i}]), number -> {_bin_index_sql('number', edges)})[0]"
            for i, edges in enumerate(self.edges)
        )
        categorical_exprs = (
            f"ifnull(slots[{i}] - {slots.start} + 1, 0)"
            for i, slots in enumerate(self.categories)
        )
        return [*numeric_exprs, *categorical_exprs]

    def table(self) -> np.ndarray:
        """Return the candidate split and feature index for every code."""
        splits = [
            (column, 0, code, column)
            for column, edges in enumerate(self.edges)
            for code in range(len(edges) + 1)
        ]
        for column, slots in enumerate(self.categories, start=len(self.edges)):
            splits += [
                (column, code, code, slot) for code, slot in enumerate([-1, *slots])
            ]
        return np.array(splits, nodes.BIN_DTYPE)

    def code_type(self) -> np.dtype:
        """Return the smallest unsigned dtype whose maximum value exceeds every code."""
        return np.min_scalar_type(max(map(len, [*self.edges, *self.categories])) + 1)


@dataclass(frozen=True)
class TrainingData:
    """Rows of `numbers`, `slots`, `label` and `draw`, a deterministic pseudorandom integer."""

    rows: DataFrame
    categories: Sequence[range]
    n_rows: int
    low: float
    high: float

    @property
    def unit(self) -> float:
        """Power-of-two fixed-point scale that keeps label and residual sums well within 64 bits."""
        return 2.0 ** (math.frexp(max(-self.low, self.high) * self.n_rows)[1] - 57)

    def bins(self, max_bins: int) -> Bins:
        """Compute up to `max_bins` quantile bins per numeric feature, as balanced as ties allow."""
        sampled_rows = self.rows.filter(
            f"pmod(draw, {math.ceil(self.n_rows / BINNING_SAMPLE_ROWS)}) = 0"
        )
        sample = sampled_rows.select("numbers").toArrow()["numbers"].combine_chunks()
        matrix = (
            sample.flatten().to_numpy(zero_copy_only=False).reshape(len(sample), -1)
        )
        return Bins(
            [_compute_bin_edges(values, max_bins) for values in matrix.T],
            self.categories,
        )

    def blocks(self, bins: Bins, min_cells: int = MAX_CELLS_PER_BLOCK) -> RDD:
        """Pack cells into one (block ID, codes, row counts, labels) block per partition.

        Block contents and order depend only on the data, so a seed gives the same model on any
        cluster, even when a lost block is recomputed.
        """
        codes = {f"code_{i}": F.expr(expr) for i, expr in enumerate(bins.codes())}
        code_columns = list(codes)
        code_type = bins.code_type()
        cell_counts = (
            self.rows.withColumns(codes).groupBy(*code_columns, "label").count()
        )
        cells, n_cells = materialize_and_count(cell_counts, "cells")
        min_blocks = min(SMALL_BLOCK_COUNT, max(2, n_cells // min_cells))
        n_blocks = max(min_blocks, math.ceil(n_cells / MAX_CELLS_PER_BLOCK))

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                block = (
                    table["block"][0].as_py(),
                    np.array(
                        [table[name].to_numpy() for name in code_columns], code_type
                    ),
                    table["count"].to_numpy(),
                    table["label"].to_numpy(),
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        serialized = (
            cells.withColumn("draw", F.xxhash64(*code_columns, "label"))
            .withColumn("block", F.expr(f"int(pmod(draw, {n_blocks}))"))
            .repartitionById(n_blocks, "block")
            .sortWithinPartitions("count", "draw", *code_columns, "label")
            .mapInArrow(serialize_partition, "block binary")
        )
        return serialized.rdd.map(lambda row: pickle.loads(row.block))


class TreeEstimator(Estimator["TreeModel"]):
    """Base estimator that fits trees to `TrainingData` or MLlib `features` and `label` columns."""

    @abstractmethod
    def grow(self, training: TrainingData) -> TreeModel:
        """Fit to training data whose categorical features are stored as slot indices."""

    def _fit(self, dataset: DataFrame) -> TreeModel:
        df = dataset.select(
            vector_to_array("features").alias("numbers"),
            F.expr("double(label) AS label"),
            F.expr("xxhash64(monotonically_increasing_id()) AS draw"),
        )
        label_stats = df.agg(F.count("*"), F.min("label"), F.max("label")).first()
        model = self.grow(TrainingData(df, (), *label_stats))
        model.reads_vectors = True
        return model


class TreeModel(Model):
    """An additive tree ensemble. Expects the same input format it was trained on."""

    reads_vectors = False

    def __init__(self, trees: Sequence[np.ndarray], bins: Bins) -> None:
        super().__init__()
        self.trees, self.bins = list(trees), bins

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_trees = dataset.sparkSession.sparkContext.broadcast(self.trees)
        codes = self.bins.codes("_numbers" if self.reads_vectors else "numbers")
        n_columns = len(codes)
        code_type = self.bins.code_type()

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for group in batched(batches, _BATCHES_PER_PREDICTION):
                flat_codes = (
                    pa.concat_arrays(group).flatten().to_numpy().astype(code_type)
                )
                rows = flat_codes.view(f"V{n_columns * flat_codes.itemsize}")
                cells, cell_indices = np.unique(rows, return_inverse=True)
                codes_by_column = cells.view(code_type).reshape(-1, n_columns).T.copy()
                yield pa.array(
                    nodes.predict(broadcast_trees.value, codes_by_column)[cell_indices]
                )

        df = dataset
        if self.reads_vectors:
            df = df.withColumn("_numbers", vector_to_array("features"))
        return df.withColumn("prediction", predict(F.array(*map(F.expr, codes)))).drop(
            "_numbers"
        )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Return quantile edges midway between distinct values, moving duplicates to adjacent gaps."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    edge_indices = np.arange(min(max_bins, len(distinct)) - 1)
    quantile_indices = np.searchsorted(
        counts.cumsum(), (edge_indices + 1) * counts.sum() / max_bins
    )
    lower_indices = edge_indices + np.minimum(
        np.maximum.accumulate(quantile_indices - edge_indices),
        len(distinct) - 1 - len(edge_indices),
    )
    return (distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2).tolist()


def _bin_index_sql(value_expr: str, edges: Sequence[float], offset: int = 0) -> str:
    """Build SQL that finds a value's bin index (the number of edges below it) by binary search."""
    if not edges:
        return str(offset)
    middle = len(edges) // 2
    lower = _bin_index_sql(value_expr, edges[:middle], offset)
    upper = _bin_index_sql(value_expr, edges[middle + 1 :], offset + middle + 1)
    return f"if({value_expr} <= {edges[middle]!r}D, {lower}, {upper})"
