"""Gradient boosting with squared-error loss, in about one Spark job per tree.

Each tree level needs an aggregation over all cells, so one job per level would mean thousands of
sequential jobs. Instead, training is pipelined: consecutive trees share jobs, each one level behind
the previous tree. Splits are chosen on the residuals of all earlier trees, some only partly grown.
Those are all complete by a tree's last level, so its leaves are fitted to the exact residuals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize

from ratelens.models import nodes
from ratelens.models.cells import TrainingData, TreeEstimator, TreeModel

MIN_CELLS_PER_BLOCK = 50_000
MIN_CELLS_TO_BUNDLE = 25_000
TREES_PER_CACHE = 8
TREES_PER_CHECKPOINT = 5 * TREES_PER_CACHE
_BLOCKS_PER_REDUCE = 32


class BoostedTrees(TreeEstimator, HasMaxIter, HasStepSize, HasSeed):
    """Gradient-boosted trees with `GBTRegressor` parameters. The first tree has no shrinkage."""

    maxDepth = Param(Params._dummy(), "maxDepth", "most splits on the way to a leaf")
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a number")
    subsamplingRate = Param(
        Params._dummy(), "subsamplingRate", "share of rows drawn per tree"
    )
    featureSubsetStrategy = Param(
        Params._dummy(),
        "featureSubsetStrategy",
        "share of inputs drawn per split, as text",
    )
    minInstancesPerNode = Param(
        Params._dummy(), "minInstancesPerNode", "fewest rows in a leaf"
    )

    def __init__(self, **params: float | str) -> None:
        super().__init__()
        self._set(**params)

    def grow(self, training: TrainingData) -> TreeModel:
        n_trees = self.getMaxIter()
        depth = max(self.getOrDefault("maxDepth"), 1)
        bins = training.bins(self.getOrDefault("maxBins"))
        bin_table = bins.table()
        blocks = training.blocks(bins, MIN_CELLS_PER_BLOCK)
        cached = [self._advance(_bundle_blocks(blocks, bin_table, depth), [], 0, depth)]
        trees = [nodes.root((training.low + training.high) / 2)] + [nodes.root(0.0)] * (
            n_trees - 1
        )
        # The first tree changes the residuals the most, so finish it before starting the others.
        schedule = [range(1)] * depth
        schedule += [
            range(max(i - depth, 1), min(i, n_trees)) for i in range(2, n_trees + depth)
        ]
        n_subtracted = 0
        try:
            for active in filter(None, schedule):
                if active.start - n_subtracted == TREES_PER_CACHE:
                    finished_trees = trees[n_subtracted : active.start]
                    cached.append(
                        self._advance(cached[-1], finished_trees, active.start, depth)
                    )
                    n_subtracted = active.start
                    if n_subtracted % TREES_PER_CHECKPOINT == 0:
                        cached[-1].checkpoint()
                finished_trees = trees[n_subtracted : active.start]
                active_trees = {i: trees[i] for i in active}
                histograms = self._sums(
                    cached[-1], finished_trees, active_trees, bin_table, training.unit
                )
                for i, histogram in zip(active, histograms, strict=True):
                    trees[i] = self._deepen(
                        i, trees[i], histogram, bin_table, training.unit
                    )
                if len(cached) > 1:
                    cached.pop(0).unpersist()
        finally:
            for blocks in cached:
                blocks.unpersist()
        return TreeModel(trees, bins)

    def _advance(
        self, blocks: RDD, finished_trees: list[np.ndarray], start: int, depth: int
    ) -> RDD:
        """Update each block's residuals and row samples, and persist the result.

        Subtracts the predictions of `finished_trees` and samples rows for the next trees from index
        `start`. Rows within a cell are sampled independently, and all levels of a tree share one
        sample.
        """
        seed = self.getSeed() % 2**64
        subsampling_rate = self.getOrDefault("subsamplingRate")
        tree_indices = range(
            start, min(start + TREES_PER_CACHE + depth - 1, self.getMaxIter())
        )

        def update_block(block: tuple) -> tuple:
            block_id, codes, counts, residuals, bundles, cached_weights = block

            def sample_rows(tree_index: int) -> list[np.ndarray]:
                rng = np.random.default_rng([seed, tree_index, block_id])
                return nodes.downcast_weights(
                    rng.binomial(np.concatenate(counts, dtype=int), subsampling_rate)
                )

            sample_weights = {
                i: cached_weights.get(i) or sample_rows(i) for i in tree_indices
            }
            residuals = residuals - nodes.predict(finished_trees, codes)
            return block_id, codes, counts, residuals, bundles, sample_weights

        return blocks.map(update_block).persist(StorageLevel.MEMORY_AND_DISK)

    def _sums(
        self,
        blocks: RDD,
        finished_trees: list[np.ndarray],
        active_trees: dict[int, np.ndarray],
        bin_table: np.ndarray,
        unit: float,
    ) -> list[np.ndarray]:
        """Compute residual histograms by leaf and bin for all active trees in one Spark job."""

        def build_block_histograms(block: tuple) -> list[np.ndarray]:
            _, codes, _, residuals, bundles, sample_weights = block
            residuals = residuals - nodes.predict(finished_trees, codes)
            histograms = []
            traverse = nodes.make_cached_traversal(codes)
            for i, tree in active_trees.items():
                leaf_ids = traverse(tree)
                cell_stats = (np.concatenate(sample_weights[i]), residuals / unit)
                histograms.append(
                    nodes.build_histograms(
                        tree, leaf_ids, codes, *cell_stats, bin_table, bundles
                    )
                )
                residuals -= nodes.take_unchecked(tree["value"], leaf_ids)
            return histograms

        return blocks.map(build_block_histograms).treeReduce(
            lambda left, right: list(map(nodes.add, left, right)),
            depth=math.ceil(
                math.log(blocks.getNumPartitions() + 1, _BLOCKS_PER_REDUCE)
            ),
        )

    def _deepen(
        self,
        tree_index: int,
        tree: np.ndarray,
        histogram: np.ndarray,
        bin_table: np.ndarray,
        unit: float,
    ) -> np.ndarray:
        n_features = bin_table["input"].max() + 1
        n_sampled = math.ceil(
            n_features * float(self.getOrDefault("featureSubsetStrategy"))
        )
        rng = np.random.default_rng([self.getSeed() % 2**64, tree_index, 0, 1])
        feature_mask = rng.permuted(
            np.tile(np.arange(n_features) < n_sampled, (len(tree), 1)), axis=1
        )
        feature_mask[tree["depth"] >= self.getOrDefault("maxDepth")] = False
        step_size = 2 * self.getStepSize() if tree_index else 1.0
        min_leaf_rows = self.getOrDefault("minInstancesPerNode")
        return nodes.split_leaves(
            tree, histogram, bin_table, unit, step_size, min_leaf_rows, feature_mask
        )


def _bundle_blocks(blocks: RDD, bin_table: np.ndarray, depth: int) -> RDD:
    """Bundle the columns of blocks large enough to benefit, and initialise empty sample weights.

    Bundle cardinality is capped so that its histogram across all leaves has fewer entries than the
    block has cells.
    """
    min_cells = MIN_CELLS_TO_BUNDLE

    def bundle_block(block: tuple) -> tuple:
        block_id, codes, counts, labels = block
        is_large = len(counts) >= min_cells
        bundles = (
            nodes.bundle_columns(codes, bin_table, len(counts) // 2**depth)
            if is_large
            else ()
        )
        return block_id, codes, nodes.downcast_weights(counts), labels, bundles, {}

    return blocks.map(bundle_block)
