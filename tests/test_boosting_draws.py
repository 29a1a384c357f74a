"""Tests for per-tree row subsampling in gradient boosting, on synthetic filings."""

from __future__ import annotations

import numpy as np

from ratelens.models import trees
from ratelens.settings import BoostingConfig
from tests.growing import make_synthetic_design


def test_every_tree_level_reuses_precomputed_row_sample(spark, monkeypatch):
    estimator = trees.boosted_trees(BoostingConfig(n_trees=12, max_depth=3))
    seen_tree_indices = []
    original_sums = estimator._sums

    def sums_with_sample_check(blocks, finished_trees, unfinished_trees, *args):
        for block_id, _, counts, *_, sampled_counts in blocks.collect():
            for tree_index in unfinished_trees:
                rng = np.random.default_rng([42, tree_index, block_id])
                expected = rng.binomial(np.concatenate(counts), 0.9)
                assert (
                    np.concatenate(sampled_counts[tree_index]).tolist()
                    == expected.tolist()
                )
        seen_tree_indices.extend(unfinished_trees)
        return original_sums(blocks, finished_trees, unfinished_trees, *args)

    monkeypatch.setattr(estimator, "_sums", sums_with_sample_check)
    make_synthetic_design(spark).fit(estimator)
    assert np.bincount(seen_tree_indices).tolist() == [3] * 12
