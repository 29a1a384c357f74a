"""Classifiers for two categorical targets: whether a filing has any denial, and city demand."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal
from ratelens.models.design import Design, split_cities, split_filings
from ratelens.operators.ranking import add_running_total
from ratelens.schemas import CITY_KEYS
from ratelens.settings import (
    DEFAULTS,
    ECONOMY_COLUMNS,
    CityStudyConfig,
    FeatureSet,
    FilingStudyConfig,
    RandomForestConfig,
)

DEMAND_LABELS = ("low", "medium", "high")
DEMAND_FEATURES = FeatureSet(
    "demand", numeric=ECONOMY_COLUMNS, categorical=(), min_frequency=1
)
DEMAND_FOREST = RandomForestConfig(n_trees=100, max_depth=6)


def predict_denial_probability(
    features: DataFrame,
    study: FilingStudyConfig = DEFAULTS.filing_study,
    penalty: float = 1e-3,
) -> DataFrame:
    """Fit logistic regression on the training set and predict each filing's denial probability.

    The small ridge `penalty` keeps the coefficients finite for category levels with no denials.
    """
    split = split_filings(features, study, keep=["any_denial"])
    (positive_rate,) = split.train.agg(F.avg("any_denial")).first()
    if positive_rate in (None, 0.0, 1.0):
        scored = split.rows.withColumn(
            "probability", F.lit(positive_rate).cast("double")
        ).dropna()
    else:
        design = Design.of(split, study.features)
        logit_model = design.fit_linear(
            LogisticRegression(regParam=penalty, tol=1e-4), "any_denial"
        )
        scored = design.predict(logit_model).selectExpr(
            "*", "1 / (1 + exp(-y_pred)) AS probability"
        )
    return scored.select(*split.keys, "is_test", "any_denial", "probability")


def classify_city_demand(
    merged: DataFrame,
    study: CityStudyConfig = DEFAULTS.city_study,
    forest: RandomForestConfig = DEMAND_FOREST,
) -> DataFrame:
    """Return each city's petition-volume tercile and its prediction from wage and economic data.

    Many cities tie on volume, which makes the terciles imbalanced, so balanced class weights are
    used.
    """
    split = split_cities(merged, study)
    lower_cutoff, upper_cutoff = _tercile_boundaries(
        split.rows, split.n_train + split.n_test
    )
    volume = F.col("total_petitions")
    labelled = split.rows.withColumn(
        "third",
        (volume > F.lit(lower_cutoff)).cast("int")
        + (volume > F.lit(upper_cutoff)).cast("int"),
    )
    class_counts = dict(
        labelled.filter("NOT is_test").groupBy("third").count().collect()
    )
    class_weights = [
        split.n_train / class_counts.get(tercile, 1)
        for tercile in range(len(DEMAND_LABELS))
    ]
    weighted = labelled.withColumn(
        "weight", F.get(array_literal(class_weights, "double"), "third")
    )

    design = Design.of(replace(split, rows=weighted), DEMAND_FEATURES)
    classifier = RandomForestClassifier(
        numTrees=forest.n_trees,
        maxDepth=forest.max_depth,
        maxBins=forest.max_bins,
        seed=forest.seed,
        weightCol="weight",
    )
    labels = array_literal(DEMAND_LABELS, "string")
    return design.predict(design.fit(classifier, label="third")).select(
        *CITY_KEYS,
        "is_test",
        F.get(labels, "third").alias("demand"),
        F.get(labels, F.expr("int(y_pred)")).alias("predicted"),
    )


def _tercile_boundaries(cities: DataFrame, n_cities: int) -> tuple[int, int]:
    """Return the exact 1/3 and 2/3 quantiles of petition volume across cities."""
    volume_counts = cities.groupBy("total_petitions").count()
    cumulative = add_running_total(
        volume_counts, ["total_petitions"], F.col("count"), "place"
    )
    ranks = (math.ceil(k * n_cities / 3) for k in (1, 2))
    cutoff_exprs = (
        f"min(total_petitions) FILTER (WHERE place >= {rank})" for rank in ranks
    )
    return tuple(cumulative.selectExpr(*cutoff_exprs).first())
