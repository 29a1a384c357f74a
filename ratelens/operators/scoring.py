"""Evaluation of new or archived predictions. Inputs have `model`, `y_true` and `y_pred` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.aggregates import (
    mean_absolute_error,
    r_squared,
    root_mean_square,
)
from ratelens.functions.numbers import finite_or_null
from ratelens.operators.lookup import join_lookup
from ratelens.operators.ranking import get_top_k_per_group
from ratelens.schemas import SEGMENT_COLUMNS
from ratelens.settings import DEFAULTS, CityStudyConfig, ReportConfig, Settings
from ratelens.sources.scratch import checkpoint

# Scores within this tolerance are tied: summation order can change the score of equal predictions.
_TIE_TOLERANCE = 1e-12


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows whose actual and predicted values are both finite."""
    return predictions.filter(
        F.isnotnull(finite_or_null("y_true")) & F.isnotnull(finite_or_null("y_pred"))
    )


def score_models(
    predictions: DataFrame,
    group_cols: Sequence[str],
    order: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Score each model within each group, and flag the one with the highest R-squared.

    Ties go to the model with the smallest value in the `order` column, which is returned as
    `position`. The selection window runs over only a few aggregated rows per group. `extra_aggs`
    may reference `residual` and are computed in the same pass.
    """
    scores = (
        filter_finite_predictions(predictions)
        .withColumn("residual", F.expr("y_true - y_pred"))
        .groupBy(*group_cols, "model")
        .agg(
            F.expr("count(*) AS n"),
            r_squared().alias("r2"),
            mean_absolute_error().alias("mae"),
            F.expr("avg(y_true) AS mean_target"),
            F.expr("stddev_samp(y_true) AS std_target"),
            F.min(order).alias("position"),
            *extra_aggs,
        )
        .withColumns(
            {
                name: finite_or_null(name)
                for name in ("r2", "mae", "mean_target", "std_target")
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    is_top_score = (
        f"top IS NULL OR r2 >= top - {_TIE_TOLERANCE}D * greatest(1D, abs(top))"
    )
    best_position = F.min(F.expr(f"if({is_top_score}, position, NULL)")).over(
        group_window
    )
    return (
        scores.withColumn("top", F.max("r2").over(group_window))
        .withColumn("is_best", F.col("position") == best_position)
        .drop("top")
    )


def best_residuals(
    predictions: DataFrame, scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return finite predictions of each group's best model, with `residual` = y_true - y_pred."""
    best_models = (
        scores.filter("is_best")
        .groupBy(*group_cols)
        .agg(F.expr("max(model) AS _best"), F.expr("max(n) AS _n"))
    )
    return (
        join_lookup(
            filter_finite_predictions(predictions),
            best_models,
            group_cols,
            "inner",
            group_size="_n",
        )
        .filter("model = _best")
        .drop("_best")
        .withColumn("residual", F.expr("y_true - y_pred"))
    )


def _error_metrics(config: ReportConfig) -> list[Column]:
    return [
        root_mean_square("residual").alias("rmse"),
        F.expr(f"avg(double(abs(residual) > {config.large_residual}D)) AS share_large"),
    ]


def residual_summary(
    residuals: DataFrame,
    group_cols: Sequence[str] = (),
    config: ReportConfig = DEFAULTS.report,
) -> DataFrame:
    """Compute the root mean squared error and the share of large residuals."""
    return residuals.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"), *_error_metrics(config)
    )


def summarize_best_model_residuals(
    predictions: DataFrame,
    group_cols: Sequence[str],
    order: str,
    config: ReportConfig = DEFAULTS.report,
) -> DataFrame:
    """Compute the `residual_summary` metrics for each group's best model in the scoring pass."""
    scores = score_models(predictions, group_cols, order, _error_metrics(config))
    return scores.filter("is_best").select(
        *group_cols, "model", "n", "rmse", "share_large"
    )


def summarize_residuals_by_segment(
    residuals: DataFrame,
    group_cols: Sequence[str] = (),
    config: ReportConfig = DEFAULTS.report,
) -> DataFrame:
    """Compute bias, error metrics and share of total squared error by state, industry and size."""
    segments = checkpoint(
        residuals.unpivot(
            [*group_cols, "residual"], list(SEGMENT_COLUMNS), "grouping", "level"
        )
        .groupBy(*group_cols, "grouping", "level")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(residual) AS mean_residual"),
            *_error_metrics(config),
            F.expr("sum(pow(residual, 2)) AS squares"),
        )
    )
    totals = segments.groupBy(*group_cols, "grouping").agg(
        F.expr("sum(squares) AS all_squares"), F.expr("count(*) AS n_levels")
    )
    return (
        join_lookup(segments, totals, [*group_cols, "grouping"], group_size="n_levels")
        .withColumn("error_share", F.try_divide("squares", "all_squares"))
        .drop("squares", "all_squares")
    )


def compute_r2_gain(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    study: CityStudyConfig = DEFAULTS.city_study,
) -> DataFrame:
    """Return each model's R-squared with and without enrichment, and the gain as `delta`."""
    specs = {"structural": study.structural.name, "enriched": study.enriched.name}
    spec, r2 = F.col("spec"), F.col("r2")
    return (
        scores.filter(F.isnotnull("model") & spec.isin(*specs.values()))
        .groupBy(*group_cols, "model")
        .agg(
            *(
                F.max(F.when(spec == name, r2)).alias(alias)
                for alias, name in specs.items()
            )
        )
        .withColumn("delta", F.expr("enriched - structural"))
    )


def top_features(
    importances: DataFrame,
    group_cols: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top features of each `spec`, with their `rank` and a `shown` flag for charts.

    Duplicate features are deduplicated by keeping the highest importance.
    """
    is_filing_spec = F.col("spec") == settings.filing_study.features.name
    filing_limit = settings.filing_study.n_top_features
    city_limit = settings.city_study.n_top_features
    deduplicated = (
        importances.filter(F.isnotnull(finite_or_null("importance")))
        .groupBy(*group_cols, "spec", "feature")
        .agg(F.expr("max(importance) AS importance"))
    )
    order = [F.desc("importance"), "feature"]
    rank = F.col("rank")
    return (
        get_top_k_per_group(
            deduplicated, [*group_cols, "spec"], order, max(filing_limit, city_limit)
        )
        .filter(rank <= F.when(is_filing_spec, filing_limit).otherwise(city_limit))
        .withColumn(
            "shown", is_filing_spec & (rank <= settings.report.n_shown_features)
        )
    )
