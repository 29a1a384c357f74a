"""Test trees and classifiers on synthetic data, and effects and shrinkage against direct solutions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.models import classifiers, effects, shrinkage, trees
from ratelens.models.comparison import build_city_designs, compare_on_cities
from ratelens.queries import build_catalog, models
from ratelens.settings import (
    DEFAULTS,
    ENRICHED_FEATURES,
    BoostingConfig,
    apply_overrides,
)
from tests.support import (
    column,
    run_reference_query,
    make_filing,
    records,
    write_tables,
)

# Small ensembles are enough to recover the synthetic signal.
SMALL_STUDY = apply_overrides(
    DEFAULTS.city_study,
    {
        "forest": {"n_trees": 8, "max_depth": 4},
        "boosting": {"n_trees": 4, "max_depth": 3},
    },
)


@pytest.fixture(scope="module")
def cities(spark):
    """Return synthetic cities where wage drives approval rate and population drives volume."""
    rng = np.random.default_rng(0)
    numeric_data = {name: rng.random(500) for name in ENRICHED_FEATURES.numeric}
    numeric_data["approval_rate"] = 0.5 * numeric_data["log_wage"] + rng.normal(
        0.4, 0.01, 500
    )
    volume = (1 + 20 * numeric_data["log_population"] ** 3).astype(int).tolist()
    rows = [
        (
            f"S{i % 4}",
            f"City {i}",
            "West",
            volume[i],
            *(float(v[i]) for v in numeric_data.values()),
        )
        for i in range(500)
    ]
    schema = "state string, city string, region string, total_petitions long, "
    df = create_local_df(
        spark, rows, schema + ", ".join(f"{name} double" for name in numeric_data)
    )
    return df.withColumn(
        "unemployed_z", F.expr("if(city = 'City 0', NULL, unemployed_z)")
    )


def test_predictive_enrichment_improves_every_model(cities):
    comparison = compare_on_cities(cities, SMALL_STUDY)
    scores = records(comparison.scores, "position")
    assert [(row["spec"], row["model"]) for row in scores] == [
        (spec, model)
        for spec in ("structural", "enriched")
        for model in ("OLS", "RandomForest", "GBT")
    ]
    for row in scores:
        assert (row["n_train"], row["n_test"]) == (399, 100)
        assert row["r2"] > 0.9 if row["spec"] == "enriched" else row["r2"] < 0.1
        assert row["delta"] > 0.8

    top_features = records(comparison.importances.filter("spec = 'enriched'"), "rank")
    assert top_features[0]["feature"] == "num__log_wage"
    assert sum(row["importance"] for row in top_features) == pytest.approx(1)
    assert comparison.importances.filter(
        "spec = 'structural' AND feature LIKE '%wage'"
    ).isEmpty()


def test_comparison_accepts_custom_mllib_regressor(cities):
    comparison = compare_on_cities(
        cities, rivals={"Ridge": LinearRegression(regParam=0.05)}
    )
    best_flags = (
        comparison.scores.filter("spec = 'enriched'")
        .select("model", "is_best")
        .collect()
    )
    assert dict(best_flags) == {"OLS": True, "Ridge": False}


@contextmanager
def cores(spark, n_cores: int) -> Iterator[None]:
    """Temporarily override the running session's default parallelism."""
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.default.parallelism", str(n_cores))
    try:
        assert spark.sparkContext.defaultParallelism == n_cores
        yield
    finally:
        conf.remove("spark.default.parallelism")


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_tree_fits_are_independent_of_test_targets_partitioning_and_cores(
    spark, cities, kind
):
    build_estimator = {"forest": trees.RandomForest, "boosting": trees.boosted_trees}[
        kind
    ]

    def fit_predict(design) -> list[float]:
        model = design.fit(build_estimator(getattr(SMALL_STUDY, kind)))
        return column(design.predict(model), "y_pred", "city")

    _, design = build_city_designs(cities)
    corrupted_target = F.expr("if(is_test, 9D, approval_rate)")
    _, perturbed_design = build_city_designs(
        design.split.rows.withColumn("approval_rate", corrupted_target).repartition(5)
    )
    with cores(spark, 1):
        expected = fit_predict(design)
    with cores(spark, 64):
        assert fit_predict(perturbed_design) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("n_cities", [2, 3])
def test_city_models_fit_smallest_splittable_datasets(cities, n_cities):
    subset_df = cities.filter(
        F.col("city").isin([f"City {i + 1}" for i in range(n_cities)])
    )
    study = apply_overrides(
        SMALL_STUDY, {"forest": {"n_trees": 40}, "boosting": {"row_share": 0.2}}
    )
    comparison = compare_on_cities(subset_df, study)
    targets = column(
        build_city_designs(subset_df)[0].split.train, "approval_rate", "city"
    )

    assert column(comparison.scores, "r2", "position") == [None] * 6
    for row in records(comparison.predictions):
        assert math.isfinite(row["y_pred"])
        assert row["model"] != "RandomForest" or min(targets) <= row["y_pred"] <= max(
            targets
        )
    importances = column(
        comparison.importances.filter("spec = 'enriched'"), "importance", "rank"
    )
    assert importances and sum(importances) == pytest.approx(n_cities - 2)
    assert classifiers.classify_city_demand(subset_df).dropna().count() == n_cities


def test_boosting_scales_residual_correction_by_learning_rate(spark):
    grid_df = create_local_df(spark, [(0, 0), (0, 1), (1, 0), (1, 1)], "a int, b int")
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        grid_df
    )
    train_df = train_df.withColumn("label", F.expr("10 * a + 2 * b"))
    config = BoostingConfig(
        n_trees=2, max_depth=1, step=0.05, row_share=1.0, feature_share=1.0
    )
    model = trees.boosted_trees(config).fit(train_df)
    assert model.transform(train_df).filter(
        "label = 12"
    ).first().prediction == pytest.approx(11.05)


def test_city_demand_is_predicted_from_economic_features(cities):
    predictions = records(classifiers.classify_city_demand(cities))
    volume_by_city = dict(cities.select("city", "total_petitions").collect())
    sorted_volumes = sorted(volume_by_city[row["city"]] for row in predictions)
    low, medium = (
        sorted_volumes[math.ceil(k * len(sorted_volumes) / 3) - 1] for k in (1, 2)
    )
    for row in predictions:
        petitions = volume_by_city[row["city"]]
        assert (
            row["demand"]
            == classifiers.DEMAND_LABELS[(petitions > low) + (petitions > medium)]
        )
    assert (
        np.mean(
            [row["predicted"] == row["demand"] for row in predictions if row["is_test"]]
        )
        > 0.9
    )


def test_denial_probabilities_are_calibrated_and_beat_size_baseline(spark, medium_dir):
    size_by_filing = {
        row["filing_id"]: row["size_bucket"]
        for row in run_reference_query("size_bucket", medium_dir)
    }
    predictions = records(models.denial_classifier(spark, medium_dir))
    is_test, denied, probability = (
        np.array([row[name] for row in predictions])
        for name in ("is_test", "any_denial", "probability")
    )
    sizes = np.array([size_by_filing[row["filing_id"]] for row in predictions])
    denial_rates = {
        bucket: denied[~is_test & (sizes == bucket)].mean() for bucket in set(sizes)
    }
    baseline = np.array([denial_rates[bucket] for bucket in sizes])

    assert (
        len(predictions) == len(size_by_filing)
        and 0 <= probability.min() <= probability.max() <= 1
    )
    assert probability[is_test].mean() == pytest.approx(
        denied[is_test].mean(), abs=0.03
    )
    assert np.mean((denied - probability)[is_test] ** 2) < np.mean(
        (denied - baseline)[is_test] ** 2
    )


def test_denial_probability_is_zero_without_denials(spark, tmp_path):
    data_dir = write_tables(tmp_path, filings_raw=[make_filing()] * 3)
    assert column(models.denial_classifier(spark, data_dir), "probability") == [0.0] * 3


@pytest.mark.parametrize(
    "name",
    [
        "fit_ols",
        "fit_random_forest",
        "fit_boosted_trees",
        "feature_importance",
        "compare_models",
        "denial_classifier",
        "yearly_backtest",
        "city_ols_predictions",
        "city_feature_importance",
        "city_feature_ablation",
        "city_demand_classifier",
        "compare_feature_sets",
    ],
)
def test_single_row_input_returns_no_rows(spark, tmp_path, name):
    indicators = (
        "population",
        "density",
        "avg_rent_2022",
        "employed_pct",
        "unemployed_z",
    )
    wages = {
        "employer_state": "CA",
        "employer_city": "Springfield",
        "avg_annual_wage": 9e4,
    }
    enrichment = [wages | dict.fromkeys(indicators, 1.0)]
    data_dir = write_tables(
        tmp_path, filings_raw=[make_filing()], enrichment_raw=enrichment
    )
    assert build_catalog()[name](spark, data_dir).collect() == []


def test_effects_match_closed_form_ridge_solution(spark, monkeypatch, reported):
    monkeypatch.setattr(effects, "MAX_LINKS_PER_SHARD", 5)
    rng = np.random.default_rng(1)
    rows = [("GIANT", "CA", "HUB", 0.5)] * 400
    rows += [
        (
            f"E{rng.zipf(1.5) % 40}",
            ("CA", "NY")[i % 2],
            f"C{rng.zipf(1.4) % 15}",
            rng.random(),
        )
        for i in range(700)
    ]
    rows += [("GIANT", "NY", f"C{i}", 1.0) for i in range(15)] + [
        ("ALONE", "TX", "", 0.0)
    ]
    schema = "employer string, state string, city string, approval_rate double"
    df = create_local_df(spark, rows, schema)
    fitted = effects.fit_effects(df)

    edges = [
        (("employer", None, name), ("city", state, city))
        for name, state, city, _ in rows
    ]
    filing_counts = Counter(node for edge in edges for node in edge)
    design = np.array(
        [[node in edge for node in filing_counts] for edge in edges], dtype=float
    )
    rates = np.array([row[-1] for row in rows])
    regularized_gram = design.T @ design + 10 * np.eye(len(filing_counts))
    expected = dict(
        zip(
            filing_counts,
            np.linalg.solve(regularized_gram, design.T @ (rates - rates.mean())),
        )
    )

    actual = {row[:3]: row for row in fitted.table.collect()}
    assert fitted.converged and fitted.error_bound <= 1e-4
    assert {node: row.n_filings for node, row in actual.items()} == filing_counts
    assert (
        max(abs(row.effect - expected[node]) for node, row in actual.items())
        <= fitted.error_bound
    )
    assert not effects.fit_effects(df, max_iterations=0).converged
    assert [status for status, *_ in reported("effects")] == [
        "converged",
        "did not converge",
    ]


def create_city_counts_df(spark, pairs: list[tuple[int, int]]):
    rows = [("CA", str(i), a, d, a + d, a / (a + d)) for i, (a, d) in enumerate(pairs)]
    counts_ddl = "total_approvals long, total_denials long, total_petitions long"
    return create_local_df(
        spark, rows, f"state string, city string, {counts_ddl}, approval_rate double"
    )


def sample_beta_binomial() -> list[tuple[int, int]]:
    rng = np.random.default_rng(2)
    petitions = np.minimum(rng.zipf(1.3, 200), 10**6)
    approvals = rng.binomial(petitions, rng.beta(30, 2, 200))
    return list(zip(approvals.tolist(), (petitions - approvals).tolist()))


@pytest.mark.parametrize(
    "pairs",
    [
        sample_beta_binomial(),
        [(9, 1), (90, 10), (900, 100)],
        [(5, 0), (70, 0)],
        [(8, 0), (0, 3)],
    ],
    ids=["overdispersed", "one_common_rate", "no_denials", "all_or_nothing"],
)
def test_fitted_prior_maximizes_likelihood(spark, pairs, reported):
    def log_likelihood(alpha: float, beta: float) -> float:
        def log_beta(a: float, b: float) -> float:
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        return np.mean([log_beta(a + alpha, d + beta) for a, d in pairs]) - log_beta(
            alpha, beta
        )

    actual = records(
        shrinkage.shrink_rates(create_city_counts_df(spark, [*pairs, (5, -1)]))
    )
    alpha = actual[0]["alpha"]
    beta = actual[0]["beta"]
    scales = (0.5, 0.98, 1, 1.02, 2)
    candidates = [
        (a, b) for a in np.logspace(-3, 6, 28) for b in np.logspace(-3, 6, 28)
    ]
    candidates += [
        np.clip((alpha * s, beta * t), 1e-3, 1e6) for s in scales for t in scales
    ]

    assert len(actual) == len(pairs)
    assert reported("fitted") == [(shrinkage.Prior(alpha, beta, converged=True),)]
    assert 1e-3 <= min(alpha, beta) and max(alpha, beta) <= 1e6
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(*prior) for prior in candidates) - 1e-7
    )
    for row in actual:
        low, high = sorted([row["approval_rate"], alpha / (alpha + beta)])
        assert low - 1e-12 <= row["shrunk_rate"] <= high + 1e-12


def test_representative_counts_are_compact_and_accurate(spark):
    count_exprs = (
        "id AS total_approvals",
        "id AS total_denials",
        "2 * id AS total_petitions",
    )
    kinds, values, weights = shrinkage._representative_counts(
        spark.range(10**6).selectExpr(*count_exprs)
    )
    denial_mask = kinds == "total_denials"
    assert denial_mask.sum() < 15_000
    assert weights[denial_mask] @ np.log1p(values[denial_mask]) == pytest.approx(
        math.lgamma(10**6 + 1), rel=1e-13
    )


@pytest.mark.parametrize(
    "query",
    [
        models.employer_city_effects,
        models.shrunk_city_rates,
        models.cross_validated_ols,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
