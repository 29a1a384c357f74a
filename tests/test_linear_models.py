"""Splits, encoding and least squares, against dense NumPy versions."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.models import petitions, split, validation
from ratelens.models.design import Design
from ratelens.models.encoding import PooledEncoder, describe_levels, describe_rows
from ratelens.operators.features import add_features
from ratelens.queries import maintenance, models, stages
from ratelens.schemas import SEGMENT_COLUMNS
from ratelens.settings import (
    EMPLOYER_FEATURES,
    ENRICHED_FEATURES,
    STRUCTURAL_FEATURES,
    FeatureSet,
)
from tests import awkward
from tests.support import (
    FAST_SETTINGS,
    assert_same_rows,
    column,
    run_reference_query,
    make_filing,
    get_physical_plan,
    records,
    write_tables,
)


class DenseModel:
    """Pooled one-hot encoding and least squares, written out on a dense matrix."""

    def __init__(self, train: list[dict], features: FeatureSet) -> None:
        self.features = features
        self.names = [f"num__{name}" for name in features.numeric]
        self.feature_of = {}
        for name in features.categorical:
            counts = Counter(row[name] for row in train)
            rare = {level for level, n in counts.items() if n < features.min_frequency}
            for level in sorted(counts, key=lambda level: (level in rare, level)):
                feature = f"cat__{name}_{'infrequent' if level in rare else level}"
                self.feature_of[name, level] = feature
                self.names += [] if feature in self.names else [feature]
        self.centre = self.matrix(train).mean(axis=0)
        self.mean = get_targets(train).mean()
        centred = self.matrix(train) - self.centre
        pseudoinverse = np.linalg.pinv(centred, rcond=1e-10)
        self.weights = pseudoinverse @ (get_targets(train) - self.mean)
        self.projection = pseudoinverse @ centred

    def ones(self, row: dict) -> list[str]:
        encoded = (
            self.feature_of.get((name, row[name])) for name in self.features.categorical
        )
        return [feature for feature in encoded if feature]

    def matrix(self, rows: list[dict]) -> np.ndarray:
        matrix = np.zeros((len(rows), len(self.names)))
        for vector, row in zip(matrix, rows):
            vector[: len(self.features.numeric)] = [
                row[name] for name in self.features.numeric
            ]
            vector[list(map(self.names.index, self.ones(row)))] = 1
        return matrix

    def predict(self, rows: list[dict]) -> np.ndarray:
        return self.mean + (self.matrix(rows) - self.centre) @ self.weights

    def check(self, rows: list[dict]) -> None:
        """Assert `y_pred` is finite, and matches this model where estimable from the training data."""
        matrix = self.matrix(rows) - self.centre
        is_estimable = np.abs(matrix @ self.projection - matrix).max(axis=1) < 1e-7
        actual = np.array([row["y_pred"] for row in rows])
        assert np.isfinite(actual).all() and is_estimable.mean() > 0.5
        np.testing.assert_allclose(
            actual[is_estimable], self.predict(rows)[is_estimable], atol=1e-7
        )


def get_targets(rows: list[dict]) -> np.ndarray:
    return np.array([row["approval_rate"] for row in rows])


def compute_r2(rows: list[dict], predictions: np.ndarray) -> float:
    return float(
        1 - np.mean((get_targets(rows) - predictions) ** 2) / get_targets(rows).var()
    )


def compute_r2_and_mae(rows: list[dict]) -> list[float]:
    predictions = np.array([row["y_pred"] for row in rows])
    return [
        compute_r2(rows, predictions),
        np.abs(get_targets(rows) - predictions).mean(),
    ]


def join_with_inputs(inputs: list[dict], result_df, *join_keys: str) -> list[dict]:
    """Merge each result row with the input row that matches on the join keys."""
    by_key = {tuple(row[key] for key in join_keys): row for row in inputs}
    return [
        by_key[tuple(row[key] for key in join_keys)] | row for row in records(result_df)
    ]


def get_training_rows(rows: list[dict]) -> list[dict]:
    return [row for row in rows if not row["is_test"]]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.make_tables(n_filings=700)
    )


@pytest.fixture(scope="module")
def sample_features(medium_dir) -> list[dict]:
    return run_reference_query("filing_features", medium_dir)


def get_holdout_ids(df) -> set[int]:
    return {
        row.id
        for row in split.train_test_split(df, ["id"]).rows.filter("is_test").collect()
    }


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (2, 1), (15, 3), (3968, 794)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, n_rows, n_test):
    assert len(get_holdout_ids(spark.range(n_rows))) == n_test


def test_split_is_uniform_and_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = spark.range(20_000)
    holdout_ids = get_holdout_ids(df)
    for n_holdout in Counter(key // 1000 for key in holdout_ids).values():
        assert n_holdout / 1000 == pytest.approx(0.2, abs=0.05)
    assert get_holdout_ids(df.repartition(7)) == holdout_ids
    monkeypatch.setattr(split, "MAX_SORTED_ROWS", 2)
    assert get_holdout_ids(df) == holdout_ids


LETTER_FEATURES = FeatureSet(
    "letters", numeric=(), categorical=("letter",), min_frequency=20
)


def create_letters_df(spark, text: str):
    return create_local_df(spark, enumerate(text), "id int, letter string")


def test_encoder_pools_rare_levels_and_ignores_unseen_levels(
    spark, tmp_path, as_if_large
):
    encoding = PooledEncoder(LETTER_FEATURES).fit(
        create_letters_df(spark, "m" * 25 + "a" * 20 + "b" * 19 + "cd")
    )
    names = column(encoding.inputs(), "feature", "slot")
    assert names == ["cat__letter_a", "cat__letter_m", "cat__letter_infrequent"]

    PipelineModel([encoding]).save(str(tmp_path / "saved"))
    for model in (encoding, PipelineModel.load(str(tmp_path / "saved"))):
        vectors = column(
            model.transform(create_letters_df(spark, "ambdz")), "features", "id"
        )
        assert [list(v.toArray()) for v in vectors] == [
            [1, 0, 0],
            [0, 1, 0],
            [0, 0, 1],
            [0, 0, 1],
            [0, 0, 0],
        ]


def test_high_cardinality_encoding_assigns_unique_slots_via_hash_join(spark):
    names = sorted(map(str, range(20_100)))
    df = spark.range(20 * len(names) + 2).selectExpr(
        "id",
        "CASE id WHEN 0 THEN 'new' WHEN 1 THEN 'rare' ELSE string(id % 20100) END AS letter",
    )
    levels_df = describe_levels(df, F.expr("id = 0"), LETTER_FEATURES).select(
        "level", "feature", "slot"
    )
    assert sorted(levels_df.collect()) == [
        *((name, f"cat__letter_{name}", slot) for slot, name in enumerate(names)),
        ("new", None, None),
        ("rare", "cat__letter_infrequent", len(names)),
    ]

    design_df = describe_rows(
        df.filter("id < 3"), PooledEncoder(LETTER_FEATURES).fit(df.filter("id > 0"))
    )
    assert column(design_df, "slots", "id") == [[], [len(names)], [names.index("2")]]
    assert design_df.first().n_features == len(names) + 1
    assert "BroadcastHashJoin" in get_physical_plan(design_df)


def test_design_matrix_uses_shared_split_and_fits_on_training_rows(spark, awkward_dir):
    features = run_reference_query("filing_features", awkward_dir)
    rows = join_with_inputs(
        features, models.design_matrix(spark, awkward_dir), "filing_id"
    )
    assert len(rows) == len(features)
    is_test_by_id = {row["filing_id"]: row["is_test"] for row in rows}
    assert is_test_by_id == dict(models.holdout_split(spark, awkward_dir).collect())

    dense = DenseModel(get_training_rows(rows), EMPLOYER_FEATURES)
    for row in rows:
        assert row["numbers"] == pytest.approx(
            [row[name] for name in EMPLOYER_FEATURES.numeric]
        )
        assert (
            row["ones"]
            == dense.ones(row)
            == [dense.names[slot] for slot in row["slots"]]
        )
        assert row["n_features"] == len(dense.names)


def test_ols_matches_reference_and_reports_meeting_tolerance(
    spark, awkward_dir, reported
):
    features = run_reference_query("filing_features", awkward_dir)
    rows = join_with_inputs(features, models.fit_ols(spark, awkward_dir), "filing_id")
    dense = DenseModel(get_training_rows(rows), EMPLOYER_FEATURES)
    dense.check(rows)
    assert reported("least squares") == [
        (len(dense.names), "meets", pytest.approx(0, abs=1e-6))
    ]


def test_ols_preserves_precision_with_large_feature_values(spark):
    df = create_letters_df(spark, "ab" * 40).selectExpr(
        "*", "if(id % 8 = 0, 1e12, id) AS x"
    )
    df = df.selectExpr("*", "if(letter = 'a', 0.25D, 0.5D) + x / 4e12 AS approval_rate")
    design = Design.of(
        split.train_test_split(df, ["id"]), replace(LETTER_FEATURES, numeric=("x",))
    )
    for row in records(design.predict(design.fit_least_squares())):
        assert row["y_pred"] == pytest.approx(row["y_true"], abs=1e-12)


def test_ols_predicts_training_mean_for_constant_features(spark, tmp_path):
    filings = [make_filing(i % 4, 3 - i % 4) for i in range(60)]
    rows = records(models.fit_ols(spark, write_tables(tmp_path, filings_raw=filings)))
    mean = np.mean([row["y_true"] for row in get_training_rows(rows)])
    assert [row["y_pred"] for row in rows] == pytest.approx([mean] * 60)


def test_ols_reports_missed_tolerance_for_nearly_collinear_features(spark, reported):
    df = spark.range(100).selectExpr(
        "id",
        "double(id) AS x",
        "id + 5e-5 * (id % 2) AS z",
        "double(id % 2) AS approval_rate",
    )
    Design.of(
        split.train_test_split(df, ["id"]), FeatureSet("", ("x", "z"), (), 1)
    ).fit_least_squares()
    assert [status for _, status, _ in reported("least squares")] == ["misses"]


@pytest.fixture(scope="module")
def wide(spark):
    """Return synthetic filings with 4,200 industries and a rate exactly linear in the features."""
    numeric_cols = ENRICHED_FEATURES.numeric + ("log_employer_total", "total_petitions")
    df = spark.range(4200 * 60).selectExpr(
        "id AS filing_id",
        "string(id div 4200) AS employer",
        "2020 + id div (4200 * 30) AS fiscal_year",
        "string(id % 4200) AS naics_code",
        "id % 2 AS is_stem",
        "string(pmod(hash(id), 6)) AS state",
        "string(pmod(hash(id), 2)) AS region",
        "string(pmod(hash(id, 0), 3)) AS size_bucket",
        *(f"hash(id, '{name}') / 1e9 AS {name}" for name in numeric_cols),
    )
    rate_expr = "hash(naics_code) / 1e10 + int(state) / 50 + log_petitions / 10"
    return df.withColumn("approval_rate", F.expr(rate_expr))


def test_fit_and_validation_stay_exact_with_thousands_of_features(wide):
    design = Design.of(split.train_test_split(wide, ["filing_id"]), EMPLOYER_FEATURES)
    assert design.encoding.n_inputs > 4200
    for predictions_df in (
        design.predict(design.fit_least_squares()),
        validation.cross_validate(wide),
    ):
        assert predictions_df.selectExpr("max(abs(y_true - y_pred))").first()[0] < 1e-9
    (year_metrics,) = validation.backtest(wide).collect()
    assert (
        year_metrics.n_scored == year_metrics.n_train == 4200 * 30
        and year_metrics.rmse < 1e-9
    )


def test_ablation_handles_thousands_of_states(wide):
    cities_df = wide.withColumns(
        {"state": F.col("naics_code"), "city": F.col("employer")}
    )
    cities_df = cities_df.withColumn(
        "approval_rate", F.expr("hash(state) / 1e10 + log_wage / 10")
    )
    r2 = dict(validation.ablate_features(cities_df).select("dropped", "r2").collect())
    assert (r2["none"], r2["region"]) == pytest.approx((1, 1), abs=1e-9)
    assert r2["state"] == pytest.approx(
        cities_df.corr("log_wage", "approval_rate") ** 2, abs=1e-4
    )


def test_cross_validation_groups_folds_by_employer(
    spark, medium_dir, sample_features, reported
):
    rows = join_with_inputs(
        sample_features, models.cross_validated_ols(spark, medium_dir), "filing_id"
    )
    assert len(rows) == len(sample_features)
    folds = {(row["employer"], row["fold"]) for row in rows}
    assert len(folds) == len(dict(folds))
    for test_fold, n_employers in Counter(fold for _, fold in folds).items():
        assert n_employers / len(folds) == pytest.approx(0.2, abs=0.05)
        dense = DenseModel(
            [row for row in rows if row["fold"] != test_fold], EMPLOYER_FEATURES
        )
        dense.check([row for row in rows if row["fold"] == test_fold])

    assert len(reported("fold")) == 6
    for test_fold, *scores in reported("fold"):
        assert scores == pytest.approx(
            compute_r2_and_mae([r for r in rows if test_fold in ("all", r["fold"])])
        )


def test_cross_validation_predicts_null_for_single_employer(spark, tmp_path):
    data_dir = write_tables(tmp_path, filings_raw=[make_filing(), make_filing(1, 1)])
    assert column(models.cross_validated_ols(spark, data_dir), "y_pred") == [None, None]


def test_backtest_refits_on_all_earlier_years(spark, medium_dir, sample_features):
    dated_rows = [row for row in sample_features if row["fiscal_year"] is not None]
    expected = []
    for year in {row["fiscal_year"] for row in dated_rows}:
        train = [row for row in dated_rows if row["fiscal_year"] < year]
        if len(train) < 1000:
            continue
        dense = DenseModel(train, EMPLOYER_FEATURES)
        rows = [row for row in dated_rows if row["fiscal_year"] == year]
        scored = [
            row
            for row in rows
            if all((s, row[s]) in dense.feature_of for s in SEGMENT_COLUMNS)
        ]
        errors = get_targets(scored) - dense.predict(scored)
        expected.append(
            {
                "fiscal_year": year,
                "n_train": len(train),
                "n_unseen": len(rows) - len(scored),
                "n_scored": len(scored),
                "rmse": math.sqrt(np.mean(errors**2)),
                "mae": float(np.abs(errors).mean()),
                "baseline_rmse": math.sqrt(
                    np.mean((get_targets(scored) - get_targets(train).mean()) ** 2)
                ),
            }
        )
    assert any(row["n_unseen"] for row in expected)
    assert_same_rows(records(models.yearly_backtest(spark, medium_dir)), expected)


def test_saved_model_scores_new_release(spark, small_dir, reported):
    release = records(add_features(stages.clean_filing_files(spark, small_dir)))
    rows = join_with_inputs(
        release, maintenance.score_new_release(spark, small_dir), "file_id", "record_no"
    )
    dense = DenseModel(
        run_reference_query("filing_features", small_dir), EMPLOYER_FEATURES
    )
    dense.check(rows)
    assert len(rows) == len(release)
    assert [row["unseen"] for row in rows] == [len(dense.ones(row)) < 4 for row in rows]
    (scores,) = reported("saved model")
    assert [scores["r2"], scores["mae"]] == pytest.approx(compute_r2_and_mae(rows))


def test_city_models_use_same_cities_and_split(spark, medium_dir, reported):
    merged = run_reference_query("city_merged", medium_dir)
    complete_rows = [row for row in merged if None not in row.values()]
    is_test_by_city = {
        row[:2]: row.is_test
        for row in models.city_holdout_split(spark, medium_dir).collect()
    }
    assert len(merged) > len(is_test_by_city) == len(complete_rows)
    assert sum(is_test_by_city.values()) == math.ceil(len(complete_rows) / 5)
    assert reported("dropped") == [
        {"n_cities": len(merged), "n_dropped": len(merged) - len(is_test_by_city)}
    ]

    predictions = join_with_inputs(
        complete_rows, models.city_ols_predictions(spark, medium_dir), "state", "city"
    )
    comparison_df = stages.compare_feature_sets(
        spark, medium_dir, FAST_SETTINGS
    ).filter("model = 'OLS'")
    scores = {row["spec"]: row for row in records(comparison_df)}
    for features in (STRUCTURAL_FEATURES, ENRICHED_FEATURES):
        rows = [row for row in predictions if row["spec"] == features.name]
        assert {
            (row["state"], row["city"]): row["is_test"] for row in rows
        } == is_test_by_city
        dense = DenseModel(get_training_rows(rows), features)
        dense.check(rows)
        test = [row for row in rows if row["is_test"]]
        assert scores[features.name]["r2"] == pytest.approx(
            compute_r2(test, dense.predict(test))
        )


def test_ablation_matches_refitting_without_each_feature(spark, medium_dir):
    cities = [
        row
        for row in run_reference_query("city_merged", medium_dir)
        if None not in row.values()
    ]

    def drop_feature(name: str) -> FeatureSet:
        return replace(
            ENRICHED_FEATURES,
            numeric=tuple(
                feature for feature in ENRICHED_FEATURES.numeric if feature != name
            ),
            categorical=tuple(
                feature for feature in ENRICHED_FEATURES.categorical if feature != name
            ),
        )

    feature_sets = {
        name: drop_feature(name) for name in ("none", *ENRICHED_FEATURES.columns)
    }
    feature_sets["enrichment"] = STRUCTURAL_FEATURES
    scores = {
        name: compute_r2(cities, DenseModel(cities, feature_sets[name]).predict(cities))
        for name in feature_sets
    }
    expected = [
        {
            "dropped": name,
            "n": len(cities),
            "r2": score,
            "r2_loss": scores["none"] - score,
        }
        for name, score in scores.items()
    ]
    assert_same_rows(records(models.city_feature_ablation(spark, medium_dir)), expected)


def test_petition_coefficients_match_dense_newton_fit(spark, tmp_path, reported):
    # A frequent industry named "infrequent" collides with the pooled level and shares its feature.
    colliding_filings = [
        make_filing(naics="infrequent", initial_approval="3", continuing_denial="1")
    ] * 20
    filings = awkward.make_tables(n_filings=700)["filings_raw"] + colliding_filings
    data_dir = write_tables(tmp_path, filings_raw=filings)
    rows = [
        row
        for row in run_reference_query("filing_features", data_dir)
        if min(row[name] for name in petitions.KIND_COUNTS) >= 0
    ]
    dense = DenseModel(
        [row | {"is_initial": 0} for row in rows], petitions.PETITION_FEATURES
    )
    observations = [(row, kind) for row in rows for kind in ("initial", "continuing")]
    design = dense.matrix(
        [row | {"is_initial": kind == "initial"} for row, kind in observations]
    )
    design = np.column_stack([design, np.ones(len(design))])
    approved, denied = (
        np.array([row[f"{kind}_{outcome}"] for row, kind in observations])
        for outcome in ("approval", "denial")
    )

    by_feature = {
        row.feature: row
        for row in models.petition_approval_model(spark, data_dir).collect()
    }
    actual = [by_feature.pop(name) for name in (*dense.names, "intercept")]
    assert not by_feature and reported("petition model converged")
    assert [row.n_denials for row in actual] == (denied @ (design != 0)).tolist()
    assert [row.n_petitions for row in actual] == (
        (approved + denied) @ (design != 0)
    ).tolist()

    weights = np.array([row.coefficient for row in actual])
    p_approval, p_denial = (
        1 / (1 + np.exp(sign * design @ weights)) for sign in (-1, 1)
    )
    gradient = design.T @ (approved * p_denial - denied * p_approval) - weights
    hessian = design.T * (
        (approved + denied) * p_approval * p_denial
    ) @ design + np.eye(len(weights))
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-6
    assert [row.odds_ratio for row in actual] == pytest.approx(np.exp(weights))


def test_petition_model_reports_non_convergence_at_max_passes(
    spark, small_dir, reported
):
    model = petitions.fit_petition_model(
        stages.filing_features(spark, small_dir), max_passes=1
    )
    assert not model.converged and reported("did not converge") == [(1,)]


def test_petition_model_is_empty_without_initial_or_continuing_petitions(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, filings_raw=[make_filing()])
    assert models.petition_approval_model(spark, data_dir).collect() == []
