"""The train/test split and feature encoding shared by all models in a comparison."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.models import linear
from ratelens.models.cells import TrainingData, TreeEstimator, TreeModel
from ratelens.models.encoding import Encoding, PooledEncoder
from ratelens.models.moments import compute_moments
from ratelens.models.split import Split, train_test_split
from ratelens.schemas import (
    CITY_KEYS,
    SEGMENT_COLUMNS,
    get_filing_keys,
    require_columns,
)
from ratelens.settings import (
    DEFAULTS,
    TARGET,
    CityStudyConfig,
    FeatureSet,
    FilingStudyConfig,
    HoldoutConfig,
)
from ratelens.sources.scratch import checkpoint_and_observe, materialize_table

log = logging.getLogger(__name__)

# Tree training runs thousands of short jobs, so each task needs enough rows to justify its
# scheduling overhead while still fitting in memory after binning and bagging. As data grows, scale
# up to SMALL_TASK_COUNT tasks, then fill them to MAX_ROWS_PER_TASK, and only then add more.
MIN_ROWS_PER_TASK = 3_000
MAX_ROWS_PER_TASK = 2_000_000
SMALL_TASK_COUNT = 8


def model_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and the target, deduplicating the column names."""
    required_columns = list(dict.fromkeys([*columns, TARGET]))
    require_columns(df, required_columns, "model input")
    return df.select(*required_columns)


def split_filings(
    features: DataFrame,
    study: FilingStudyConfig = DEFAULTS.filing_study,
    keep: Sequence[str] = (),
) -> Split:
    """Materialize the filing-level model columns, plus `keep`, and split into train and test."""
    keys = get_filing_keys(features)
    model_input = model_columns(
        features, *keys, *study.features.columns, *SEGMENT_COLUMNS, *keep
    )
    return train_test_split(
        materialize_table(model_input, "model-rows"), keys, study.holdout
    )


def filter_usable_cities(
    merged: DataFrame, study: CityStudyConfig = DEFAULTS.city_study
) -> DataFrame:
    """Drop cities with any null feature, so all feature sets are evaluated on the same cities."""
    feature_columns = [
        name for features in study.feature_sets for name in features.columns
    ]
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in feature_columns)
    )
    cities, counts = checkpoint_and_observe(
        model_columns(merged, *CITY_KEYS, *feature_columns, "total_petitions"),
        n_cities=F.count("*"),
        n_dropped=F.count_if(~is_complete),
    )
    log.info(
        "dropped %(n_dropped)d of %(n_cities)d merged cities as incomplete", counts
    )
    return cities.filter(is_complete)


def split_cities(
    merged: DataFrame, study: CityStudyConfig = DEFAULTS.city_study
) -> Split:
    """Split the output of `filter_usable_cities` into train and test sets."""
    return train_test_split(
        filter_usable_cities(merged, study), CITY_KEYS, study.holdout
    )


@dataclass(frozen=True)
class Design:
    """A train/test split and an encoding fitted on its training rows only.

    If the training set is empty, the fit methods return None and `predict(None)` returns no rows.
    """

    split: Split
    encoding: Encoding

    @classmethod
    def of(cls, split: Split, features: FeatureSet) -> Design:
        return cls(split, PooledEncoder(features).fit(split.train))

    @classmethod
    def of_all(cls, filings: DataFrame, features: FeatureSet) -> Design:
        """Build a design that uses every filing for training."""
        return cls.of(
            train_test_split(
                filings, get_filing_keys(filings), HoldoutConfig(test_percent=0)
            ),
            features,
        )

    def fit_least_squares(self) -> Transformer | None:
        """Fit ordinary least squares with an exact solver."""
        if not self.split.n_train:
            return None
        moments = compute_moments(
            self.encoding.with_slots(self.split.train), self.encoding
        )
        return linear.LinearModel.of(linear.solve(moments), self.encoding)

    def fit(self, estimator: Estimator, label: str = TARGET) -> Transformer | None:
        """Fit any MLlib estimator that reads `features`, `label` and an optional `weight` column.

        If the label is constant, return a constant model, since several estimators would fail.
        """
        if not self.split.n_train:
            return None
        if isinstance(estimator, TreeEstimator):
            return self._fit_trees(estimator, label)
        vectors, label_range = checkpoint_and_observe(
            self._training_vectors(label),
            low=F.min("label"),
            high=F.max("label"),
        )
        if label_range["low"] == label_range["high"]:
            return linear.LinearModel.constant(label_range["low"], self.encoding)
        return estimator.fit(vectors)

    def fit_linear(
        self, estimator: Estimator, label: str = TARGET
    ) -> Transformer | None:
        """Fit an MLlib linear model and keep only its weights, so scoring needs no vectors."""
        model = self.fit(estimator, label)
        if not hasattr(model, "coefficients"):
            return model
        weights = np.append(model.coefficients.toArray(), model.intercept)
        return linear.LinearModel.of(weights, self.encoding)

    def predict(self, model: Transformer | None, test_only: bool = False) -> DataFrame:
        """Return the rows with `y_true`, `y_pred` and any other model output columns."""
        df = self.split.rows.filter("is_test") if test_only else self.split.rows
        if model is None:
            predictions = df.filter("false").withColumn(
                "prediction", F.expr("double(NULL)")
            )
        elif isinstance(model, (linear.LinearModel, TreeModel)):
            predictions = model.transform(self.encoding.with_slots(df))
        else:
            predictions = model.transform(self.encoding.transform(df))
        return predictions.withColumnsRenamed(
            {TARGET: "y_true", "prediction": "y_pred"}
        )

    def _fit_trees(self, estimator: TreeEstimator, label: str) -> Transformer:
        """Fit trees to the unweighted rows, using slot indices instead of feature vectors."""
        train = self.split.train.withColumn("label", F.col(label).cast("double"))
        min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return linear.LinearModel.constant(min_label, self.encoding)
        encoded = self.encoding.with_slots(train).select(
            "numbers", "slots", "label", F.xxhash64(*self.split.keys).alias("draw")
        )
        categories = [category.slots for category in self.encoding.categories.values()]
        return estimator.grow(
            TrainingData(encoded, categories, self.split.n_train, min_label, max_label)
        )

    def _training_vectors(self, label: str) -> DataFrame:
        """Build training vectors whose partitioning and order depend only on row count and keys.

        MLlib samples rows by their position in a partition. With a fixed, checkpointed layout,
        a seed gives the same model on any cluster, even when lost partitions are recomputed.
        """
        n_rows = self.split.n_train
        min_partitions = min(SMALL_TASK_COUNT, max(2, n_rows // MIN_ROWS_PER_TASK))
        n_partitions = max(min_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))
        keys = self.split.keys
        weight_columns = {"weight"}.intersection(self.split.rows.columns)
        return (
            self.encoding.transform(self.split.train)
            .repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
            .selectExpr("features", f"double({label}) AS label", *weight_columns)
        )
