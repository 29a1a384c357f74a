"""Tests for building histograms of bundled columns in a single pass, on synthetic cells."""

from __future__ import annotations

import numpy as np
import pytest

from ratelens.models import boosting, cells, nodes, trees
from ratelens.settings import BoostingConfig
from tests.growing import make_synthetic_design
from tests.support import column


@pytest.mark.parametrize(("max_width", "n_sweeps"), [(0, 4), (300, 2), (10_000, 1)])
def test_bundling_builds_same_histograms_in_fewer_passes(max_width, n_sweeps):
    rng = np.random.default_rng(2)
    bins = cells.Bins([range(5), range(3)], [range(2, 301), range(301, 303)])
    codes = rng.integers([[6], [4], [300]], size=(3, 20_000))
    codes = np.vstack([codes, codes[2] // 100]).astype(bins.code_type())
    bin_table = bins.table()
    histogram_args = (
        rng.integers(3, size=20_000),
        rng.integers(-50, 50, size=20_000),
        bin_table,
    )
    tree = nodes.root(0.0)
    bundles = nodes.bundle_columns(codes, bin_table, max_width)
    assert len(bundles[0]) == n_sweeps
    for _ in range(4):
        leaf_ids = nodes.traverse_tree(tree, codes)
        histograms = nodes.build_histograms(tree, leaf_ids, codes, *histogram_args)
        assert (
            nodes.build_histograms(
                tree, leaf_ids, codes, *histogram_args, bundles
            ).tolist()
            == histograms.tolist()
        )
        tree = nodes.split_leaves(tree, histograms, bin_table, 1.0)


def test_bundling_does_not_change_boosting_predictions(spark, monkeypatch):
    design = make_synthetic_design(spark)
    estimator = trees.boosted_trees(BoostingConfig(10, max_depth=2))
    expected = column(design.predict(design.fit(estimator)), "y_pred", "filing_id")
    monkeypatch.setattr(boosting, "MIN_CELLS_TO_BUNDLE", 0)
    actual = column(design.predict(design.fit(estimator)), "y_pred", "filing_id")
    assert actual == pytest.approx(expected, abs=1e-12)
