"""Helpers for the tree model tests: synthetic training data and a Spark job counter."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np

from ratelens.functions.literals import create_local_df
from ratelens.models.design import Design
from ratelens.settings import FeatureSet

FEATURES = FeatureSet("made_up", ("a", "b"), ("kind",), min_frequency=1)


def make_synthetic_design(spark, n_rows: int = 3_000) -> Design:
    """Build a design whose rate depends on two discrete features and a nullable category."""
    rng = np.random.default_rng(3)
    a, b, kind = (rng.integers(size, size=n_rows) for size in (9, 5, 6))
    rate = np.round(
        0.07 * a * (kind == 2) + 0.04 * b + 0.02 * kind + rng.random(n_rows) / 4, 2
    )
    kind_labels = [f"kind {code}" if code else None for code in kind]
    rows = zip(range(n_rows), a.tolist(), b.tolist(), kind_labels, rate.tolist())
    schema = "filing_id long, a int, b int, kind string, approval_rate double"
    return Design.of_all(create_local_df(spark, rows, schema), FEATURES)


def count_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
