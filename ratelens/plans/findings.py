"""Summarize a stored run: model scores, R-squared gains, join coverage and variance shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratelens.functions.literals import create_local_df
from ratelens.operators.union import union_by_name
from ratelens.plans import analysis, reports, stages
from ratelens.sources.store import ArtifactStore

FINDINGS_SCHEMA = (
    "section string, label string, n_test bigint, r2 double, mae double, is_best boolean, "
    "delta_r2 double, n_merged_cities bigint, coverage double, n_groups bigint, "
    "between_variance_share double"
)
_RESULTS_SCHEMA = "results array<struct<spec string, model string, r2 double, mae double, n_test long>>"


def read_findings(store: ArtifactStore) -> DataFrame:
    """Read one row per section and label from the stored artifacts, without fitting any models.

    Stages that have not run, or whose artifacts are stale, contribute no rows.
    """
    readers = {
        stages.METRICS: _read_filing_scores,
        stages.CITY_METRICS: _read_city_scores,
        stages.CITY_MERGED: _read_join_coverage,
        reports.VARIANCE_REPORT: _read_variance_shares,
    }
    current_artifacts = analysis.get_current_artifacts(store)
    sections = (
        read(store)
        for artifact, read in readers.items()
        if artifact in current_artifacts
    )
    return union_by_name([create_local_df(store.spark, [], FINDINGS_SCHEMA), *sections])


def format_findings(findings: DataFrame) -> str:
    """Format the findings as text, one line per row."""
    lines = []
    for row in findings.collect():
        metrics = (
            f"{name} {value:.4f}" if isinstance(value, float) else f"{name} {value}"
            for name, value in list(row.asDict().items())[2:]
            if value is not None
        )
        lines.append(f"{row.section:<11} {row.label:<13} {', '.join(metrics)}")
    return "\n".join(lines)


def _read_filing_scores(store: ArtifactStore) -> DataFrame:
    document = store.read_json(stages.METRICS, f"best_model string, {_RESULTS_SCHEMA}")
    return document.selectExpr("best_model", "inline(results)").selectExpr(
        "'employer' AS section",
        "model AS label",
        f"{store.read_table(stages.RESIDUALS).count()}L AS n_test",
        "r2",
        "mae",
        "model = best_model AS is_best",
    )


def _read_city_scores(store: ArtifactStore) -> DataFrame:
    gains_schema = "delta_r2 array<struct<model: string, delta: double>>"
    return (
        store.read_json(stages.CITY_METRICS, f"{_RESULTS_SCHEMA}, {gains_schema}")
        .selectExpr("map_from_entries(delta_r2) AS gains", "inline(results)")
        .selectExpr(
            "spec AS section",
            "model AS label",
            "n_test",
            "r2",
            "mae",
            "gains[model] AS delta_r2",
        )
    )


def _read_join_coverage(store: ArtifactStore) -> DataFrame:
    coverage_stats = store.read_note(stages.COVERAGE)
    row = (
        "join",
        "cities",
        coverage_stats.get("n_merged_cities"),
        coverage_stats.get("coverage"),
    )
    schema = "section string, label string, n_merged_cities bigint, coverage double"
    return create_local_df(store.spark, [row], schema)


def _read_variance_shares(store: ArtifactStore) -> DataFrame:
    return reports.read_report(store, reports.VARIANCE_REPORT).selectExpr(
        "'variance' AS section",
        "grouping AS label",
        "n_groups",
        "between_variance_share",
    )
