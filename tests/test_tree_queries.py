"""Test the tree ensemble queries on the sample tables."""

from __future__ import annotations

import inspect

import numpy as np
import pytest

from ratelens.concurrency import map_concurrently
from ratelens.models import trees
from ratelens.queries import models, stages, steps
from ratelens.settings import DEFAULTS, ECONOMY_COLUMNS, RandomForestConfig
from tests.support import FAST_SETTINGS, run_reference_query, records

FIT_FUNCTIONS = {
    "OLS": lambda spark, data_dir, settings: models.fit_ols(spark, data_dir),
    "RandomForest": models.fit_random_forest,
    "GBT": models.fit_boosted_trees,
}
STUDIES = (
    stages.run_findings,
    stages.run_all_stages,
    stages.compare_models,
    stages.compare_feature_sets,
    steps.residuals,
    models.feature_importance,
    models.city_feature_importance,
)


def run_queries(spark, data_dir: str, queries, settings) -> dict:
    results = map_concurrently(
        spark, lambda query: records(query(spark, data_dir, settings)), queries
    )
    return dict(zip(queries, results))


def compute_residuals(rows: list[dict], is_test: bool) -> np.ndarray:
    return np.array(
        [row["y_true"] - row["y_pred"] for row in rows if row["is_test"] == is_test]
    )


@pytest.fixture(scope="module")
def quick(spark, small_dir) -> dict:
    return run_queries(
        spark, small_dir, [*STUDIES, *FIT_FUNCTIONS.values()], FAST_SETTINGS
    )


def test_queries_default_to_full_ensembles(spark):
    for query in (*STUDIES, models.fit_random_forest, models.fit_boosted_trees):
        assert inspect.signature(query).parameters["settings"].default is DEFAULTS
    expected_params = {
        DEFAULTS.filing_study: (200, 400, 6),
        DEFAULTS.city_study: (300, 500, 5),
    }
    for study, (n_trees, n_rounds, depth) in expected_params.items():
        assert study.forest == RandomForestConfig(n_trees, max_depth=12, seed=42)
        gbt = trees.boosted_trees(study.boosting)
        param_names = "maxIter maxDepth stepSize subsamplingRate featureSubsetStrategy seed".split()
        assert list(map(gbt.getOrDefault, param_names)) == [
            n_rounds,
            depth,
            0.025,
            0.9,
            "0.9",
            42,
        ]


def test_full_ensembles_fit_at_least_as_well_as_ols(spark, medium_dir):
    ols_rows, *ensemble_results = run_queries(
        spark, medium_dir, FIT_FUNCTIONS.values(), DEFAULTS
    ).values()
    assert len(compute_residuals(ols_rows, is_test=False)) > 10_000
    for rows in ensemble_results:
        assert np.mean(compute_residuals(rows, False) ** 2) <= np.mean(
            compute_residuals(ols_rows, False) ** 2
        )
        assert (
            np.abs(compute_residuals(rows, True)).mean()
            <= 1.05 * np.abs(compute_residuals(ols_rows, True)).mean()
        )


def test_comparison_scores_and_best_model_residuals_match_individual_fits(quick):
    scores = quick[stages.compare_models]
    assert sorted(row["model"] for row in scores) == sorted(FIT_FUNCTIONS)
    for row in scores:
        assert row["mae"] == pytest.approx(
            np.abs(compute_residuals(quick[FIT_FUNCTIONS[row["model"]]], True)).mean()
        )

    best = max(scores, key=lambda row: row["r2"])
    residuals = quick[steps.residuals]
    assert best["is_best"] and {row["model"] for row in residuals} == {best["model"]}
    expected = sorted(
        compute_residuals(quick[FIT_FUNCTIONS[best["model"]]], is_test=True)
    )
    assert sorted(row["residual"] for row in residuals) == pytest.approx(expected)


def test_importances_are_ranked_and_normalized_per_feature_set(quick):
    city_importances = quick[models.city_feature_importance]
    structural = [row for row in city_importances if row["spec"] == "structural"]
    enriched = [row for row in city_importances if row["spec"] == "enriched"]
    for rows, max_features in (
        (quick[models.feature_importance], 30),
        (structural, 20),
        (enriched, 20),
    ):
        ranked = sorted(rows, key=lambda row: (-row["importance"], row["feature"]))
        assert [row["rank"] for row in ranked] == list(range(1, len(rows) + 1))
        assert len(rows) <= max_features and sum(
            row["importance"] for row in rows
        ) == pytest.approx(1)
    assert not {row["feature"] for row in structural} & {
        f"num__{name}" for name in ECONOMY_COLUMNS
    }


def test_full_pipeline_matches_individual_stage_results(quick, small_dir):
    findings = {
        (row["section"], row["label"]): row for row in quick[stages.run_findings]
    }
    stage_results = {
        **{("employer", row["model"]): row for row in quick[stages.compare_models]},
        **{
            (row["spec"], row["model"]): row
            for row in quick[stages.compare_feature_sets]
        },
        ("join", "cities"): run_reference_query("join_coverage", small_dir)[0],
        **{
            ("variance", r["grouping"]): r
            for r in run_reference_query("variance_decomposition", small_dir)
        },
    }
    assert len(quick[stages.run_findings]) == len(stage_results) == 14
    for (section, label), stage_row in stage_results.items():
        row, expected = findings[section, label], stage_row | {
            "section": section,
            "label": label,
        }
        assert row == pytest.approx({name: expected.get(name) for name in row})

    row_counts = {
        row["artifact"]: row["n_rows"] for row in quick[stages.run_all_stages]
    }
    assert (row_counts["metrics"], row_counts["city_metrics"]) == (3, 6)
    assert row_counts["residuals"] == findings["employer", "OLS"]["n_test"]
