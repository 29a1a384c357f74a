"""Queries over archived model runs: predictions, feature importances and metric documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import bootstrap, scoring
from ratelens.operators.histogram import compute_histogram
from ratelens.plans import stages
from ratelens.settings import DEFAULTS
from ratelens.sources import metric_docs
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load

_RUN_KEYS = ("run_id",)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set metrics per run and model, and flag each run's best model."""
    return _score_runs(load(spark, data_dir, "holdout_predictions")).drop("position")


def bootstrap_metric_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap standard errors for the regression metrics."""
    predictions = load(spark, data_dir, "holdout_predictions")
    return bootstrap.score_with_standard_errors(
        predictions, [*_RUN_KEYS, "model"], "prediction_id"
    )


def best_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test predictions and residuals of each run's best model."""
    store = ArtifactStore.scratch(spark, "residuals")
    store.write_table(stages.RESIDUALS, _compute_best_residuals(spark, data_dir))
    return store.read_table(stages.RESIDUALS)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a residual histogram with 60 equal-width bins for each run's best model."""
    return compute_histogram(
        _compute_best_residuals(spark, data_dir),
        "residual",
        DEFAULTS.report.residual_bins,
        _RUN_KEYS,
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's best-model residuals and how often they exceed 5 percentage points."""
    predictions = load(spark, data_dir, "holdout_predictions")
    return scoring.summarize_best_model_residuals(
        predictions, _RUN_KEYS, "prediction_id"
    )


def residuals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's best-model residuals by state, industry and size."""
    return scoring.summarize_residuals_by_segment(
        _compute_best_residuals(spark, data_dir), _RUN_KEYS
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most important features of each archived random forest."""
    return scoring.top_features(
        load(spark, data_dir, "importance_scores"), ["study_id"]
    )


def read_metric_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON metric documents of both studies into one table."""
    return metric_docs.model_scores(load(spark, data_dir, "metric_docs"))


def r2_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived model's R-squared with and without enrichment features."""
    return scoring.compute_r2_gain(read_metric_docs(spark, data_dir), ["doc_id"])


def write_metric_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON metric document per run and read the documents back."""
    scores = _score_runs(load(spark, data_dir, "holdout_predictions"))
    documents = metric_docs.build_model_documents(scores, _RUN_KEYS)
    store = ArtifactStore.scratch(spark, "metric-docs")
    store.write_json(stages.METRICS, documents)
    return store.read_json(stages.METRICS, documents.schema)


def _score_runs(predictions: DataFrame) -> DataFrame:
    return scoring.score_models(predictions, _RUN_KEYS, order="prediction_id")


def _compute_best_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = load(spark, data_dir, "holdout_predictions")
    return scoring.best_residuals(predictions, _score_runs(predictions), _RUN_KEYS)
