"""Tests for gradient boosting: parity with MLlib and Spark job count."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from ratelens.models import nodes, trees
from ratelens.settings import BoostingConfig
from tests.growing import count_jobs, make_synthetic_design
from tests.support import column


@pytest.fixture(scope="module")
def design(spark):
    return make_synthetic_design(spark)


def predictions(design, estimator) -> np.ndarray:
    return np.array(
        column(design.predict(design.fit(estimator)), "y_pred", "filing_id")
    )


def make_boosting_without_subsampling(n_trees: int, depth: int):
    return trees.boosted_trees(
        BoostingConfig(n_trees, depth, row_share=1.0, feature_share=1.0)
    )


def test_boosting_job_count_scales_with_trees_not_levels(spark, design):
    estimator = trees.boosted_trees(BoostingConfig(n_trees=20, max_depth=6))
    assert 20 < count_jobs(spark, lambda: design.fit(estimator)) < 60


@pytest.mark.parametrize(("n_trees", "depth"), [(1, 4), (10, 1)])
def test_boosting_matches_mllib_when_tree_training_does_not_overlap(
    design, n_trees, depth
):
    expected = predictions(
        design, GBTRegressor(maxIter=n_trees, maxDepth=depth, stepSize=0.025)
    )
    assert predictions(
        design, make_boosting_without_subsampling(n_trees, depth)
    ) == pytest.approx(expected, abs=1e-9)


def test_trees_reach_max_depth_and_leaves_fit_exact_residuals(design):
    model = design.fit(make_boosting_without_subsampling(43, 3))
    encoded_df = design.encoding.with_slots(design.split.rows)
    residuals, *codes = np.array(
        encoded_df.selectExpr("approval_rate", *model.bins.codes()).collect()
    ).T
    assert [tree["depth"].max() for tree in model.trees] == [3] * 43
    for tree_index, tree in enumerate(model.trees):
        leaf_ids = nodes.traverse_tree(tree, np.array(codes, np.uint8))
        expected = (
            np.bincount(leaf_ids, residuals)[leaf_ids]
            / np.bincount(leaf_ids)[leaf_ids]
            * (0.05 if tree_index else 1)
        )
        assert np.abs(tree["value"][leaf_ids] - expected).max() < 1e-9
        residuals = residuals - expected
