"""Compare model families on filings and feature sets on cities.

The goal is not to build a good predictor, but to bound how much of the variance in approval rate
any of three quite different models can explain from these features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.concurrency import map_concurrently
from ratelens.models import trees
from ratelens.models.design import Design, split_cities, split_filings
from ratelens.operators import scoring
from ratelens.operators.union import union_by_name
from ratelens.schemas import SEGMENT_COLUMNS
from ratelens.settings import DEFAULTS, CityStudyConfig, FilingStudyConfig
from ratelens.sources.scratch import checkpoint, materialize_table

OLS = "OLS"
FOREST = "RandomForest"
BOOSTING = "GBT"


@dataclass(frozen=True)
class Comparison:
    """Test scores per `spec` and `model`, test predictions, and top random forest importances."""

    scores: DataFrame
    predictions: DataFrame
    importances: DataFrame

    def best_residuals(self) -> DataFrame:
        """Return the test rows and residuals for each feature set's best model."""
        return scoring.best_residuals(self.predictions, self.scores, ["spec"])


def compare_on_filings(
    features: DataFrame,
    study: FilingStudyConfig = DEFAULTS.filing_study,
    rivals: Mapping[str, Estimator] | None = None,
) -> Comparison:
    """Compare the OLS baseline with `rivals` (default: random forest and GBT) on the same split."""
    design = Design.of(split_filings(features, study), study.features)
    return _compare_models([design], study, rivals, keep=SEGMENT_COLUMNS)


def compare_on_cities(
    merged: DataFrame,
    study: CityStudyConfig = DEFAULTS.city_study,
    rivals: Mapping[str, Estimator] | None = None,
) -> Comparison:
    """Fit every model with and without enrichment. Scores include the R-squared gain as `delta`."""
    result = _compare_models(build_city_designs(merged, study), study, rivals)
    gains = scoring.compute_r2_gain(result.scores, study=study)
    return Comparison(
        result.scores.join(gains, "model"), result.predictions, result.importances
    )


def build_city_designs(
    merged: DataFrame, study: CityStudyConfig = DEFAULTS.city_study
) -> list[Design]:
    """Build one design per feature set, all sharing the same cities and train/test split."""
    split = split_cities(merged, study)
    return [Design.of(split, features) for features in study.feature_sets]


def _compare_models(
    designs: Sequence[Design],
    study: FilingStudyConfig | CityStudyConfig,
    rivals: Mapping[str, Estimator] | None,
    keep: Sequence[str] = (),
) -> Comparison:
    if rivals is None:
        rivals = {
            FOREST: trees.RandomForest(study.forest),
            BOOSTING: trees.boosted_trees(study.boosting),
        }
    model_names = [OLS, *rivals]
    split = designs[0].split

    def fit_model(task: tuple[int, str]) -> Transformer | None:
        design, name = designs[task[0]], task[1]
        return (
            design.fit_least_squares()
            if name == OLS
            else design.fit(rivals[name].copy())
        )

    tasks = list(product(range(len(designs)), model_names))
    models = dict(
        zip(
            tasks,
            map_concurrently(split.rows.sparkSession, fit_model, tasks),
            strict=True,
        )
    )

    predictions = [
        designs[design_index]
        .predict(model, test_only=True)
        .select(
            F.lit(designs[design_index].encoding.features.name).alias("spec"),
            F.lit(name).alias("model"),
            F.lit(position).alias("position"),
            *split.keys,
            "y_true",
            "y_pred",
            *keep,
        )
        for position, ((design_index, name), model) in enumerate(
            models.items(), start=1
        )
    ]
    all_predictions = materialize_table(union_by_name(predictions), "predictions")
    scores = scoring.score_models(all_predictions, ["spec"], "position").selectExpr(
        "*", f"{split.n_train}L AS n_train", f"{split.n_test}L AS n_test"
    )
    importances = [
        trees.importances(
            models.get((design_index, FOREST)), design, study.n_top_features
        )
        for design_index, design in enumerate(designs)
    ]
    return Comparison(checkpoint(scores), all_predictions, union_by_name(importances))
