"""Random forest and gradient-boosted trees as MLlib estimators, and forest feature importances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from operator import itemgetter

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal, create_local_df
from ratelens.models import nodes
from ratelens.models.boosting import BoostedTrees
from ratelens.models.cells import Bins, TrainingData, TreeEstimator, TreeModel
from ratelens.models.design import Design
from ratelens.settings import BoostingConfig, RandomForestConfig

# Caching histograms for the next level only pays off if rescanning the rows would cost more.
MIN_ROWS_TO_KEEP_SUMS = 100_000
MAX_CACHED_SUMS_PER_TREE = 16_384


class RandomForest(TreeEstimator):
    """Random forest trained on bootstrap samples, considering every feature at every split.

    Each job adds one level to all trees. A task builds histograms from one block of cells for one
    group of trees, and the histograms are shuffled by tree. Every block emits histograms for every
    leaf, so blocks are large and the tree groups provide the parallelism.

    Most splits are unbalanced. The larger child's histogram is derived by subtracting the smaller
    child's from the parent's, so each level aggregates only a small fraction of the cells.
    """

    def __init__(self, settings: RandomForestConfig) -> None:
        super().__init__()
        self.settings = settings

    def grow(self, training: TrainingData) -> ForestModel:
        bins = training.bins(self.settings.max_bins)
        bin_table = bins.table()
        bags = self._bags(training.blocks(bins))
        root = nodes.root((training.low + training.high) / 2)
        plans = dict.fromkeys(range(self.settings.n_trees), (root, np.ones(1, bool)))
        level = bags.context.emptyRDD()
        with ExitStack() as cleanup:
            cleanup.callback(bags.unpersist)
            for _ in range(max(self.settings.max_depth, 1)):
                # Recomputing a lost level needs its broadcast plans, so destroy them only at the end.
                plans_bc, prev_level = bags.context.broadcast(plans), level
                cleanup.callback(plans_bc.destroy)
                level = self._next_level(
                    prev_level, plans_bc, bags, bin_table, training
                )
                cleanup.callback(level.unpersist)
                plans = level.mapValues(itemgetter(0)).collectAsMap()
                prev_level.unpersist()
                plans_bc.unpersist()
        trees = [plans[tree_id][0] for tree_id in sorted(plans)]
        return ForestModel(trees, bins, training.low, training.high)

    def _bags(self, blocks: RDD) -> RDD:
        """Return a cached RDD of codes, labels and bootstrap weights per block and tree group."""
        seed = self.settings.seed % 2**64
        n_trees = self.settings.n_trees
        n_groups = min(self.settings.n_groups, n_trees)

        def replicate_block(block: tuple) -> Iterator[tuple[int, tuple]]:
            return ((block[0] * n_groups + group, block) for group in range(n_groups))

        def bootstrap_block(task: tuple[int, tuple]) -> tuple:
            task_id, (block_id, codes, counts, labels) = task
            n_single, weights = np.searchsorted(counts, 2), {}
            for tree_id in range(task_id % n_groups, n_trees, n_groups):
                # Each row is sampled Poisson(1) times. For single-row cells, which come first,
                # sampling indices is faster.
                rng = np.random.default_rng([seed, tree_id, block_id])
                indices = rng.integers(max(n_single, 1), size=rng.poisson(n_single))
                single_weights = np.bincount(indices, minlength=n_single)
                weights[tree_id] = nodes.downcast_weights(
                    np.append(single_weights, rng.poisson(counts[n_single:]))
                )
            return codes, labels, weights

        tasks = blocks.flatMap(replicate_block).partitionBy(
            blocks.getNumPartitions() * n_groups, int
        )
        return tasks.map(bootstrap_block).persist(StorageLevel.MEMORY_AND_DISK)

    def _next_level(
        self,
        prev_level: RDD,
        plans_bc: Broadcast,
        bags: RDD,
        bin_table: np.ndarray,
        training: TrainingData,
    ) -> RDD:
        """Return a cached RDD of each tree's plan (tree, nodes to aggregate) and retained histograms."""
        eligible = (
            None if self.settings.max_depth else np.zeros((1, len(bin_table)), bool)
        )
        max_cached = (
            MAX_CACHED_SUMS_PER_TREE if training.n_rows >= MIN_ROWS_TO_KEEP_SUMS else 0
        )
        unit = training.unit

        def build_bag_histograms(bag: tuple) -> Iterator[tuple[int, np.ndarray]]:
            codes, labels, weights_by_tree = bag
            targets = labels / unit
            traverse = nodes.make_cached_traversal(codes)
            for tree_id, weight_chunks in weights_by_tree.items():
                (tree, node_mask), weights = plans_bc.value[tree_id], np.concatenate(
                    weight_chunks
                )
                leaf_ids = traverse(tree)
                indices = np.flatnonzero(
                    nodes.take_unchecked(node_mask, leaf_ids) & (weights > 0)
                )
                cells = (
                    nodes.take_unchecked(arr, indices)
                    for arr in (leaf_ids, codes, weights, targets)
                )
                yield tree_id, nodes.build_histograms(tree, *cells, bin_table)

        def add_tree_level(entry: tuple[int, np.ndarray]) -> tuple[int, tuple]:
            tree_id, (tree, node_mask) = entry[0], plans_bc.value[entry[0]]
            histograms = nodes.derive_sibling_histograms(
                tree, node_mask, entry[1], bin_table
            )
            tree = nodes.split_leaves(
                tree, histograms, bin_table, unit, eligible=eligible
            )
            node_mask, cached_histograms = nodes.plan_next_level(
                tree, histograms, bin_table, max_cached
            )
            return tree_id, ((tree, node_mask), cached_histograms)

        histograms = bags.flatMap(build_bag_histograms)
        if max_cached:
            histograms = histograms.union(prev_level.mapValues(itemgetter(1)))
        n_reducers = min(self.settings.n_trees, bags.getNumPartitions())
        level = histograms.reduceByKey(nodes.add, n_reducers).map(add_tree_level)
        return level.persist(StorageLevel.MEMORY_AND_DISK)


class ForestModel(TreeModel):
    """Averages tree predictions, clipped to the training target range to guard against rounding."""

    def __init__(
        self, trees: Sequence[np.ndarray], bins: Bins, low: float, high: float
    ) -> None:
        super().__init__(trees, bins)
        self.low, self.high = low, high

    def importances(self) -> list[float]:
        """Return each feature's share of squared error reduction, averaged over trees with splits."""
        gain_shares = np.zeros(self.bins.table()["input"].max() + 1)
        split_trees = [tree for tree in self.trees if len(tree) > 1]
        for tree in split_trees:
            np.add.at(gain_shares, tree["input"], tree["gain"] / tree["gain"].sum())
        return (gain_shares / max(len(split_trees), 1)).tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean = F.col("prediction") / len(self.trees)
        clipped = F.least(F.greatest(mean, F.lit(self.low)), F.lit(self.high))
        return super()._transform(dataset).withColumn("prediction", clipped)


def boosted_trees(settings: BoostingConfig) -> BoostedTrees:
    """Build a gradient-boosted trees estimator with squared error loss.

    As in MLlib, the step size applies to the gradient, which is twice the residual. It is
    therefore half the fraction of the residual that each tree should correct.
    """
    return BoostedTrees(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        stepSize=settings.step / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )


def importances(forest: Transformer | None, design: Design, k: int) -> DataFrame:
    """Return the forest's top `k` features by importance. Importances are not renormalized."""
    slot_importances = forest.importances() if isinstance(forest, ForestModel) else []
    importance = F.coalesce(
        F.get(array_literal(slot_importances, "double"), "slot"), F.lit(0.0)
    )
    by_feature = (
        design.encoding.inputs()
        .groupBy("feature")
        .agg(F.sum(importance).alias("importance"))
    )
    top_features = by_feature.orderBy(F.desc("importance"), "feature").take(
        k if forest else 0
    )
    spec = design.encoding.features.name
    return create_local_df(
        design.split.rows.sparkSession,
        [(spec, rank, *row) for rank, row in enumerate(top_features, start=1)],
        "spec string, rank int, feature string, importance double",
    )
