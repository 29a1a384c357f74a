"""Tests for the random forest, compared with MLlib, and its aggregated training rows (cells)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from ratelens.models import cells, nodes, trees
from ratelens.settings import RandomForestConfig
from tests.growing import count_jobs, make_synthetic_design
from tests.support import column


@pytest.fixture(scope="module")
def design(spark):
    return make_synthetic_design(spark)


def test_forest_runs_one_job_per_level(spark, design):
    estimator = trees.RandomForest(RandomForestConfig(n_trees=16, max_depth=5))
    assert 5 < count_jobs(spark, lambda: design.fit(estimator)) < 25


def test_duplicate_rows_aggregate_into_one_cell_preserving_counts(design, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELLS_PER_BLOCK", 100)
    df = design.encoding.with_slots(design.split.rows).selectExpr(
        "numbers",
        "slots",
        "double(filing_id % 2) AS label",
        "xxhash64(filing_id) AS draw",
    )
    training = cells.TrainingData(
        df, [design.encoding.categories["kind"].slots], 3_000, 0.0, 1.0
    )
    counts = [block[2] for block in training.blocks(training.bins(32)).collect()]
    assert sum(map(len, counts)) == df.drop("draw").distinct().count()
    assert sum(map(sum, counts)) == 3_000 and max(map(len, counts)) < 150


def test_forest_matches_mllib(design):
    forest = design.fit(trees.RandomForest(RandomForestConfig(n_trees=60, max_depth=5)))
    mllib_forest = design.fit(
        RandomForestRegressor(
            numTrees=60, maxDepth=5, featureSubsetStrategy="all", seed=1
        )
    )
    actual, expected = (
        column(design.predict(m), "y_pred", "filing_id") for m in (forest, mllib_forest)
    )
    assert np.abs(np.subtract(actual, expected)).mean() < 0.003
    assert forest.importances() == pytest.approx(
        mllib_forest.featureImportances.toArray(), abs=0.02
    )


def test_sparse_histograms_match_dense_for_high_cardinality_feature(monkeypatch):
    rng = np.random.default_rng(0)
    bins = cells.Bins([[0.5]], [range(1, 1001)])
    codes = rng.integers([[2], [1001]], size=(2, 500)).astype(bins.code_type())
    tree, bin_table = nodes.root(0.0), bins.table()
    histogram_args = (np.ones(500), rng.integers(100, size=500), bin_table)
    for _ in range(3):
        dense = nodes.build_histograms(
            tree, nodes.traverse_tree(tree, codes), codes, *histogram_args
        )
        with monkeypatch.context() as patch:
            patch.setattr(nodes, "_MAX_DENSE_SUMS", 0)
            sparse = nodes.build_histograms(
                tree, nodes.traverse_tree(tree, codes), codes, *histogram_args
            )
        assert sparse.tolist() == dense.tolist()
        tree = nodes.split_leaves(tree, dense, bin_table, 1.0)
    assert tree["depth"].max() == 3
