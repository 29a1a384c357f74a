"""Tests that per-level training optimizations leave the trees unchanged. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from ratelens.models import cells, nodes, trees
from ratelens.settings import RandomForestConfig
from tests.growing import make_synthetic_design


def find_leaf(tree: np.ndarray, cell: np.ndarray) -> int:
    node_id = 0
    while tree["child"][node_id] != node_id:
        node = tree[node_id]
        node_id = node["child"] + (node["low"] <= cell[node["column"]] <= node["high"])
    return node_id


@pytest.mark.parametrize(
    ("max_kept", "most_summed"), [(0, 1.0), (300, 0.9), (10**6, 0.5)]
)
def test_histogram_subtraction_builds_same_tree_from_fewer_cells(max_kept, most_summed):
    rng = np.random.default_rng(1)
    n_cells = 2_003
    depth = 9
    bin_table = cells.Bins([range(7), range(11)], [range(2, 21)]).table()
    codes = rng.integers([[8], [12], [20]], size=(3, n_cells)).astype(np.uint8)
    weights = rng.integers(1, 4, n_cells)
    targets = rng.integers(30, size=n_cells) * codes[0]
    baseline = tree = nodes.root(0.0)
    needs_histogram, cached_histograms, n_aggregated = (
        np.ones(1, bool),
        np.empty(0, nodes.HISTOGRAM_DTYPE),
        0,
    )
    for _ in range(depth):
        histograms = nodes.build_histograms(
            baseline,
            nodes.traverse_tree(baseline, codes),
            codes,
            weights,
            targets,
            bin_table,
        )
        baseline = nodes.split_leaves(baseline, histograms, bin_table, 1.0)

        leaf_ids = nodes.traverse_tree(tree, codes)
        subset = [
            array[..., needs_histogram[leaf_ids]]
            for array in (leaf_ids, codes, weights, targets)
        ]
        histograms = nodes.add(
            nodes.build_histograms(tree, *subset, bin_table), cached_histograms
        )
        histograms = nodes.derive_sibling_histograms(
            tree, needs_histogram, histograms, bin_table
        )
        tree = nodes.split_leaves(tree, histograms, bin_table, 1.0)
        needs_histogram, cached_histograms = nodes.plan_next_level(
            tree, histograms, bin_table, max_kept
        )
        n_aggregated += len(subset[0])
        assert len(cached_histograms) <= max_kept
    assert tree.tolist() == baseline.tolist() and tree["depth"].max() == depth
    assert n_aggregated <= most_summed * depth * n_cells
    assert nodes.traverse_tree(tree, codes).tolist() == [
        find_leaf(tree, cell) for cell in codes.T
    ]


def test_histogram_caching_builds_same_forest_and_unpersists_rdds(spark, monkeypatch):
    design = make_synthetic_design(spark)
    estimator = trees.RandomForest(RandomForestConfig(n_trees=3, max_depth=4))
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    expected_trees = design.fit(estimator).trees
    monkeypatch.setattr(trees, "MIN_ROWS_TO_KEEP_SUMS", 0)
    for tree, expected in zip(design.fit(estimator).trees, expected_trees, strict=True):
        split_fields = [*nodes.BIN_DTYPE.names, "child"]
        assert tree[split_fields].tolist() == expected[split_fields].tolist()
        assert tree["value"] == pytest.approx(expected["value"], abs=1e-12)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("min_rows", [0, 100])
def test_forest_retains_trees_that_stop_splitting_early(spark, monkeypatch, min_rows):
    monkeypatch.setattr(trees, "MIN_ROWS_TO_KEEP_SUMS", min_rows)
    estimator = trees.RandomForest(
        RandomForestConfig(n_trees=40, max_depth=4, n_groups=2)
    )
    forest = make_synthetic_design(spark, n_rows=3).fit(estimator)
    assert len(forest.trees) == 40 and {len(tree) for tree in forest.trees} == {1, 3, 5}
