"""Linear model validation: cross-validation by employer, yearly backtests and feature ablation.

Each method needs many fits, all derived from a single aggregation of the rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.aggregates import (
    mean_absolute_error,
    r_squared,
    root_mean_square,
)
from ratelens.functions.literals import create_local_df
from ratelens.models import linear
from ratelens.models.design import model_columns, filter_usable_cities
from ratelens.models.encoding import PooledEncoder
from ratelens.models.moments import Moments, compute_moments, compute_moments_by_group
from ratelens.models.split import fold
from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.schemas import SEGMENT_COLUMNS, get_filing_keys
from ratelens.settings import (
    DEFAULTS,
    EMPLOYER_FEATURES,
    TARGET,
    CityStudyConfig,
    FeatureSet,
)
from ratelens.sources.scratch import checkpoint, materialize_rows

log = logging.getLogger(__name__)

_WEIGHTS_PER_BATCH = 2**21


def cross_validate(
    features: DataFrame,
    feature_set: FeatureSet = EMPLOYER_FEATURES,
    n_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return out-of-fold predictions, with folds grouped by employer, and log the scores."""
    keys = get_filing_keys(features)
    with_folds = features.withColumn("fold", fold("employer", n_folds, seed))
    df = checkpoint(model_columns(with_folds, *keys, "fold", *feature_set.columns))
    encoding = PooledEncoder(feature_set).fit(df)
    encoded = encoding.with_slots(df)
    by_fold = dict(compute_moments_by_group(encoded, encoding, "fold"))

    def fit_excluding_fold(test_fold: int) -> list[float] | None:
        train_moments = [
            moments for fold_id, moments in by_fold.items() if fold_id != test_fold
        ]
        return (
            linear.solve_pooled(reduce(add, train_moments)).tolist()
            if train_moments
            else None
        )

    model_rows = [
        (fold_id, moments.n_rows, fit_excluding_fold(fold_id))
        for fold_id, moments in by_fold.items()
    ]
    models = create_local_df(
        df.sparkSession, model_rows, "fold int, _n long, weights array<double>"
    )
    with_weights = join_lookup(encoded, models, ["fold"], group_size="_n")
    predictions = linear.predict_with_row_weights(with_weights, encoding).selectExpr(
        *keys, "fold", f"{TARGET} AS y_true", "prediction AS y_pred"
    )
    scores = predictions.dropna().rollup("fold").agg(r_squared(), mean_absolute_error())
    for fold_id, r2, mae in scores.collect():
        log.info(
            "fold %s: r2 %s, mae %s", "all" if fold_id is None else fold_id, r2, mae
        )
    return predictions


def backtest(
    features: DataFrame,
    feature_set: FeatureSet = EMPLOYER_FEATURES,
    min_training_rows: int = 1000,
) -> DataFrame:
    """Score each fiscal year with a model trained on all prior years, using their mean as baseline.

    Filings with a state, industry or size unseen in prior years are counted but not scored.
    """
    columns = (
        *get_filing_keys(features),
        "fiscal_year",
        *feature_set.columns,
        *SEGMENT_COLUMNS,
    )
    df = checkpoint(model_columns(features.filter("fiscal_year IS NOT NULL"), *columns))
    encoding = PooledEncoder(feature_set).fit(df)
    by_year = compute_moments_by_group(encoding.with_slots(df), encoding, "fiscal_year")
    models = materialize_rows(
        df.sparkSession,
        _fit_yearly_models(by_year, min_training_rows),
        "fiscal_year long, _n long, n_train long, mean double, weights array<double>",
        rows_at_once=_WEIGHTS_PER_BATCH // (encoding.n_inputs + 1) + 1,
    )
    encoded = encoding.with_slots(_with_first_seen_year(df))
    with_weights = join_lookup(
        encoded, models, ["fiscal_year"], "inner", group_size="_n"
    )
    return (
        linear.predict_with_row_weights(with_weights, encoding)
        .withColumn("y", F.expr(f"if(debut < fiscal_year, {TARGET}, NULL)"))
        .groupBy("fiscal_year", "n_train")
        .agg(
            F.expr("count_if(y IS NULL) AS n_unseen"),
            F.expr("count(y) AS n_scored"),
            root_mean_square("y - prediction").alias("rmse"),
            F.expr("avg(abs(y - prediction)) AS mae"),
            root_mean_square("y - mean").alias("baseline_rmse"),
        )
    )


def _fit_yearly_models(
    by_year: Iterable[tuple[int, Moments]], min_rows: int
) -> Iterator[tuple]:
    """Yield each year's row count and a model fitted on the cumulative moments of prior years."""
    cumulative = None
    for year, moments in by_year:
        if cumulative and cumulative.n_rows >= min_rows:
            weights = linear.solve_pooled(cumulative).tolist()
            yield year, moments.n_rows, cumulative.n_rows, cumulative.mean_target, weights
        cumulative = cumulative + moments if cumulative else moments


def _with_first_seen_year(df: DataFrame) -> DataFrame:
    """Add `debut`, the latest first-seen year among the row's segment values."""
    first_seen = SizedLookup.of(
        df.unpivot("fiscal_year", list(SEGMENT_COLUMNS), "segment", "level")
        .groupBy("segment", "level")
        .agg(F.expr("min(fiscal_year) AS debut"), F.expr("count(*) AS _n"))
    )
    for name in SEGMENT_COLUMNS:
        columns = (f"level AS {name}", f"debut AS {name}_debut", "_n")
        levels = first_seen.part(*columns, where=f"segment = '{name}'")
        df = join_lookup(df, levels, [name], group_size="_n")
    return df.withColumn(
        "debut", F.greatest(*(f"{name}_debut" for name in SEGMENT_COLUMNS))
    )


def ablate_features(
    merged: DataFrame, config: CityStudyConfig = DEFAULTS.city_study
) -> DataFrame:
    """Refit the enriched linear model without each feature in turn and report in-sample R-squared."""
    schema = "dropped string, n long, r2 double, r2_loss double"
    cities = filter_usable_cities(merged, config)
    n_cities, target_varies = cities.selectExpr(
        "count(*)", f"min({TARGET}) < max({TARGET})"
    ).first()
    if n_cities < 2:
        return create_local_df(cities.sparkSession, [], schema)

    encoding = PooledEncoder(config.enriched).fit(cities)
    numeric_cols = config.enriched.numeric
    ablations = {
        "none": [],
        **{name: [slot] for slot, name in enumerate(numeric_cols)},
        **{name: category.slots for name, category in encoding.categories.items()},
        "enrichment": [
            i
            for i, name in enumerate(numeric_cols)
            if name not in config.structural.numeric
        ],
    }
    if not target_varies:
        results = [(name, n_cities, None, None) for name in ablations]
    else:
        moments = compute_moments(encoding.with_slots(cities), encoding)
        r2 = {
            name: linear.r_squared(moments, linear.solve(moments, excluded_slots))
            for name, excluded_slots in ablations.items()
        }
        results = [
            (name, n_cities, r2[name], r2["none"] - r2[name]) for name in ablations
        ]
    return create_local_df(cities.sparkSession, results, schema)
