"""Queries that run the six pipeline stages, individually or end to end."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ratelens.functions.literals import create_local_df
from ratelens.operators import scoring
from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_row_features
from ratelens.plans import analysis, findings, ingest, reports, stages
from ratelens.queries import inputs
from ratelens.settings import DEFAULTS, Settings, apply_overrides
from ratelens.sources.deliveries import add_source_order
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load, ensure_parallelism

log = logging.getLogger(__name__)


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw filings and write those that have an outcome and a state code."""
    raw = ensure_parallelism(load(spark, data_dir, "filings_raw"))
    return stages.write_clean_filings(raw, ArtifactStore.scratch(spark, "clean"))


def clean_filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the release files, clean their records and write the clean table."""
    store = ArtifactStore.scratch(spark, "clean-files")
    records = ingest.ingest_filings(load(spark, data_dir, "filing_files"), store)
    return stages.write_clean_filings(records, store)


def filing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sector, region, petition mix, size, employer volume and outcome flags to stored filings."""
    store = ArtifactStore.scratch(spark, "features")
    stages.write_clean_filings(
        ensure_parallelism(load(spark, data_dir, "filings_raw")), store
    )
    return stages.write_features(store)


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate linear, random forest and boosted models of filing approval rate on the same split."""
    store = _create_store_with_features(spark, data_dir, settings)
    return stages.write_filing_models(store, settings.filing_study).select(
        "model",
        "n_train",
        "n_test",
        "r2",
        "mae",
        "mean_target",
        "std_target",
        "is_best",
    )


def city_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join filing and enrichment aggregates by city, and write the cities with complete data."""
    store = _create_store_with_features(spark, data_dir)
    enrichment = load(spark, data_dir, "enrichment_raw")
    return stages.write_city_merged(
        store.read_table(stages.FEATURES), enrichment, store
    )


def city_merged_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the merged city table directly from the filing and enrichment files."""
    store = ArtifactStore.scratch(spark, "merged-files")
    filings = ingest.ingest_filings(load(spark, data_dir, "filing_files"), store)
    enrichment = ingest.ingest_enrichment(
        load(spark, data_dir, "enrichment_files"), store
    )
    features = add_row_features(clean(filings))
    return stages.write_city_merged(features, add_source_order(enrichment), store)


def compare_feature_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate three models on the same cities, with and without enrichment features."""
    store = ArtifactStore.scratch(spark, "city-models")
    enrichment = load(spark, data_dir, "enrichment_raw")
    features = inputs.load_row_features(spark, data_dir, settings)
    stages.write_city_merged(features, enrichment, store, settings.merge)
    return stages.write_city_models(store, settings.city_study).selectExpr(
        "spec", "model", "n_train", "n_test", "r2", "mae", "delta AS delta_r2"
    )


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV reports and the data for each figure, then read the reports back."""
    store = _create_store_with_features(spark, data_dir)
    store.write_note(
        stages.RAW_COUNT, {"n_raw": load(spark, data_dir, "filings_raw").count()}
    )
    enrichment = load(spark, data_dir, "enrichment_raw")
    stages.write_city_merged(store.read_table(stages.FEATURES), enrichment, store)
    predictions = load(spark, data_dir, "holdout_predictions")
    scores = scoring.score_models(predictions, ["run_id"], "prediction_id")
    archived_outputs = reports.ModelOutputs(
        documents=load(spark, data_dir, "metric_docs"),
        importances=load(spark, data_dir, "importance_scores"),
        residuals=scoring.best_residuals(predictions, scores, ["run_id"]),
    )
    reports.write_reports(store, outputs=archived_outputs)
    return reports.read_reports(store)


def run_all_stages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline, from raw data to models and reports, and return artifact row counts."""
    store = ArtifactStore.scratch(spark, "analysis")
    analysis.run(_build_inputs(spark, data_dir), store, settings)
    return analysis.count_artifact_rows(store)


def run_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline and return scores, R-squared gains, join coverage and variance shares."""
    store = ArtifactStore.scratch(spark, "analysis")
    analysis.run(_build_inputs(spark, data_dir), store, settings)
    findings_df = findings.read_findings(store)
    log.info("the run found:\n%s", findings.format_findings(findings_df))
    return findings_df


def resume_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage statuses and row counts for a partial run, a resume and a lower-wage-cap rerun."""
    store = ArtifactStore.scratch(spark, "resume")
    lower_cap_settings = apply_overrides(DEFAULTS, {"merge": {"wage_cap": 100_000.0}})
    run_options = (
        {"stop_after": analysis.FILING_FEATURES.name},
        {"resume": True},
        {"restart_at": analysis.CITY_MERGED.name, "settings": lower_cap_settings},
    )
    plan = analysis.WITHOUT_MODELS
    history = []
    for run_no, options in enumerate(run_options, start=1):
        statuses = analysis.run(
            _build_inputs(spark, data_dir), store, plan=plan, **options
        )
        row_counts = dict(
            analysis.count_artifact_rows(store, plan)
            .groupBy("stage")
            .sum("n_rows")
            .collect()
        )
        history += [
            (run_no, name, status, row_counts.get(name))
            for name, status in statuses.items()
        ]
    return create_local_df(
        spark, history, "run_no int, stage string, status string, n_rows long"
    )


def _build_inputs(spark: SparkSession, data_dir: str) -> analysis.Inputs:
    return analysis.Inputs(
        filings=lambda: ensure_parallelism(load(spark, data_dir, "filings_raw")),
        enrichment=lambda: load(spark, data_dir, "enrichment_raw"),
    )


def _create_store_with_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> ArtifactStore:
    store = ArtifactStore.scratch(spark, "analysis")
    store.write_table(stages.FEATURES, inputs.features(spark, data_dir, settings))
    return store
