"""End-to-end tests for the analysis pipeline: artifacts, stopping, resuming and the CLI."""

from __future__ import annotations

import csv
import json
import math
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from ratelens import cli, session
from ratelens.plans import analysis, findings, reports, stages
from ratelens.queries import build_catalog
from ratelens.settings import DEFAULTS, apply_overrides
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load
from ratelens.streaming.jobs import StreamingJobs
from tests.support import (
    FAST_SETTINGS,
    FAST_OVERRIDES,
    assert_same_rows,
    append_table_file,
    run_reference_query,
    make_filing,
    read_records,
    records,
    write_tables,
)

FILING_FIGURES = (
    "rate_extremes",
    "rate_by_industry",
    "rate_histogram",
    "target_summary",
    "wage_rate_points",
    "wage_rate_correlation",
)
MODEL_FIGURES = ("r2_delta", "top_features", "residual_histogram", "residual_summary")


@pytest.fixture(scope="module")
def finished(spark, small_dir, tmp_path_factory) -> ArtifactStore:
    store = ArtifactStore(spark, str(tmp_path_factory.mktemp("run")))
    inputs = analysis.Inputs(
        lambda: load(spark, small_dir, "filings_raw"),
        lambda: load(spark, small_dir, "enrichment_raw"),
    )
    analysis.run(inputs, store, FAST_SETTINGS)
    return store


def read_single_file(store: ArtifactStore, name: str) -> str:
    (path,) = (
        path for path in Path(store.path(name)).glob("part-*") if path.stat().st_size
    )
    return path.read_text(encoding="utf-8")


def test_run_writes_all_artifacts(finished, small_dir):
    n_filings = len(run_reference_query("clean_filings", small_dir))
    row_counts = analysis.count_artifact_rows(finished).collect()
    assert {row.artifact: (row.stage_no, row.n_rows) for row in row_counts} == {
        "clean": (1, n_filings),
        "features": (2, n_filings),
        "metrics": (3, 3),
        "residuals": (3, math.ceil(n_filings / 5)),
        "city_merged": (4, len(run_reference_query("city_merged", small_dir))),
        "city_metrics": (5, 6),
        "approval_by_state": (6, len(run_reference_query("rate_by_state", small_dir))),
        "approval_by_industry": (
            6,
            len(run_reference_query("rate_by_industry", small_dir)),
        ),
        "variance_decomposition": (6, 4),
    }


def test_stored_residuals_reproduce_best_model_metrics(finished):
    metrics = json.loads(read_single_file(finished, stages.METRICS))
    assert [result["model"] for result in metrics["results"]] == [
        "OLS",
        "RandomForest",
        "GBT",
    ]
    best = max(metrics["results"], key=lambda result: result["r2"])
    assert metrics["best_model"] == best["model"]

    residuals = finished.read_table(stages.RESIDUALS).toPandas()
    assert (
        " ".join(residuals)
        == "filing_id y_true y_pred state naics_code size_bucket residual"
    )
    assert best["mae"] == pytest.approx(residuals.residual.abs().mean())
    unexplained_variance_ratio = np.mean(residuals.residual**2) / np.var(
        residuals.y_true
    )
    assert best["r2"] == pytest.approx(1 - unexplained_variance_ratio)
    assert best["std_target"] == pytest.approx(residuals.y_true.std())


def test_city_metrics_contain_results_and_r2_deltas(finished):
    metrics = json.loads(read_single_file(finished, stages.CITY_METRICS))
    r2 = {
        (result["spec"], result["model"]): result["r2"] for result in metrics["results"]
    }
    assert (
        list(metrics) == ["n_cities", "results", "delta_r2"]
        and len(metrics["delta_r2"]) == 3
    )
    for entry in metrics["delta_r2"]:
        assert (
            entry["delta"]
            == r2["enriched", entry["model"]] - r2["structural", entry["model"]]
        )


def test_reports_are_sorted_csv_with_header(finished, small_dir):
    header, *rows = csv.reader(
        read_single_file(finished, reports.INDUSTRY_REPORT).splitlines()
    )
    expected = sorted(
        run_reference_query("rate_by_industry", small_dir),
        key=lambda row: row["position"],
    )
    assert header == ["naics_label", "petitions", "approvals", "approval_rate"]
    assert [row[0] for row in rows] == [row["naics_label"] for row in expected]

    header, *rows = csv.reader(
        read_single_file(finished, stages.IMPORTANCE).splitlines()
    )
    importances = [float(importance) for _, importance in rows]
    assert header == ["feature", "importance"]
    assert len(importances) == 30 and importances == sorted(importances, reverse=True)


def test_figures_are_built_from_run_outputs(finished, small_dir):
    def read_figure(name: str) -> list[dict]:
        return records(finished.read_table(f"figures/{name}"))

    for name in FILING_FIGURES:
        assert_same_rows(read_figure(name), run_reference_query(name, small_dir))
    assert (len(read_figure("model_scores")), len(read_figure("r2_delta"))) == (9, 3)
    assert sum(row["shown"] for row in read_figure("top_features")) == 15
    _, *city_importances = csv.reader(
        read_single_file(finished, stages.CITY_IMPORTANCE).splitlines()
    )
    spec_counts = Counter(row["spec"] for row in read_figure("top_features"))
    assert len(spec_counts) == 3 and spec_counts == Counter(
        (row[0] for row in city_importances), employer=30
    )
    (summary,) = read_figure("residual_summary")
    assert sum(row["n"] for row in read_figure("residual_histogram")) == summary["n"]


def test_figures_match_reference_queries(
    spark, small_dir, store, monkeypatch, reported
):
    monkeypatch.setattr(ArtifactStore, "scratch", lambda *args: store)
    build_catalog()["report_tables"](spark, small_dir)
    queries = {name: name for name in FILING_FIGURES + MODEL_FIGURES}
    for figure, query in (queries | {"model_scores": "read_metric_docs"}).items():
        assert_same_rows(
            records(store.read_table(f"figures/{figure}")),
            run_reference_query(query, small_dir),
        )
    assert_same_rows(
        reported("share of petitions"), run_reference_query("join_coverage", small_dir)
    )


def test_run_on_new_input_excludes_stale_model_results(finished, store, tmp_path):
    shutil.copytree(finished.root, store.root)
    assert findings.read_findings(store).count() == 14

    new_data_dir = write_tables(
        tmp_path, filings_raw=[make_filing(), make_filing(1, 1)]
    )
    inputs = analysis.Inputs(
        lambda: load(store.spark, new_data_dir, "filings_raw"),
        lambda: load(store.spark, new_data_dir, "enrichment_raw"),
    )
    analysis.run(inputs, store, stop_after="clean_filings")
    assert findings.read_findings(store).collect() == []

    analysis.run(inputs, store, plan=analysis.WITHOUT_MODELS, resume=True)
    assert {row.section for row in findings.read_findings(store).collect()} == {
        "join",
        "variance",
    }
    for figure in (*MODEL_FIGURES, "model_scores"):
        assert store.read_table(f"figures/{figure}").isEmpty()


def test_resume_reuses_stages_and_lower_wage_cap_triggers_rebuild(spark, small_dir):
    stage_rows = records(build_catalog()["resume_stages"](spark, small_dir))
    assert " ".join(row["status"] for row in stage_rows) == (
        "built built not_run not_run reused reused built built reused reused built built"
    )
    merged_counts = [
        row["n_rows"] for row in stage_rows if row["stage"] == "city_merged"
    ]
    assert (
        merged_counts[0] is None
        and merged_counts[1]
        == len(run_reference_query("city_merged", small_dir))
        > merged_counts[2]
    )


class StubPipeline:
    """Pipeline with the real stage names, artifacts and settings but stubbed build functions."""

    def __init__(self, store: ArtifactStore) -> None:
        self.store = store
        self.failing = None
        self.plan = [
            replace(s, build=self._builder(s)) for s in analysis.WITHOUT_MODELS[:3]
        ]

    def _builder(self, stage: analysis.Stage):
        def build(inputs, store, settings) -> None:
            store.write_table(stage.artifacts[0], store.spark.range(1, numPartitions=1))
            if stage.name == self.failing:
                raise OSError("disk full")

        return build

    def run(self, settings=DEFAULTS, **options) -> str:
        statuses = analysis.run(None, self.store, settings, plan=self.plan, **options)
        return " ".join(statuses.values())


def test_stage_failure_reports_stage_name_and_aborts_run(store):
    pipeline = StubPipeline(store)
    pipeline.failing = "filing_features"
    with pytest.raises(analysis.StageFailedError, match="filing_features"):
        pipeline.run()
    assert not store.has(stages.CITY_MERGED)

    pipeline.failing = None
    assert pipeline.run(resume=True) == "reused built built"


def test_only_stale_stages_are_rebuilt(store):
    pipeline = StubPipeline(store)
    assert pipeline.run() == pipeline.run() == "built built built"
    clean_files = set(Path(store.path(stages.CLEAN)).iterdir())

    assert pipeline.run(resume=True) == "reused reused reused"
    lower_cap_settings = apply_overrides(DEFAULTS, {"merge": {"wage_cap": 1e5}})
    assert pipeline.run(lower_cap_settings, resume=True) == "reused reused built"
    second_stage_only = {
        "restart_at": "filing_features",
        "stop_after": "filing_features",
    }
    assert (
        pipeline.run(lower_cap_settings, **second_stage_only) == "reused built not_run"
    )
    assert pipeline.run(lower_cap_settings, resume=True) == "reused reused built"
    Path(store.path(stages.FEATURES), "_SUCCESS").unlink()
    assert pipeline.run(lower_cap_settings, resume=True) == "reused built built"
    assert set(Path(store.path(stages.CLEAN)).iterdir()) == clean_files


@pytest.fixture
def command_line(spark, monkeypatch):
    """Run CLI commands in the test SparkSession without changing its configuration."""
    monkeypatch.setattr(session, "RECOMMENDED_SETTINGS", {})
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_runs_from_raw_csv_files(command_line, small_dir, store, tmp_path):
    for table_name in ("filing_files", "enrichment_files"):
        (tmp_path / table_name).mkdir()
        for file in read_records(small_dir, table_name):
            (tmp_path / table_name / f"{file['file_id']:05}.csv").write_bytes(
                file["content"] or b""
            )

    exit_code = command_line(
        *("run", "--store", store.root, "--settings", json.dumps(FAST_OVERRIDES)),
        *(
            "--filings",
            tmp_path / "filing_files",
            "--enrichment",
            tmp_path / "enrichment_files",
        ),
        *("--stop-after", "city_merged"),
    )
    assert (
        exit_code == 0
        and store.has(stages.METRICS)
        and not store.has(stages.CITY_METRICS)
    )
    expected_df = build_catalog()["city_merged_from_files"](store.spark, small_dir)
    assert_same_rows(
        records(store.read_table(stages.CITY_MERGED)), records(expected_df)
    )


def test_cli_prints_stored_findings(command_line, finished, capsys):
    assert command_line("findings", "--store", finished.root) == 0
    lines = capsys.readouterr().out.splitlines()
    r2 = json.loads(read_single_file(finished, stages.METRICS))["results"][0]["r2"]
    assert (
        len(lines) == 14
        and lines[0].startswith("employer")
        and f"r2 {r2:.4f}" in lines[0]
    )


def test_model_stages_log_scores_and_r2_deltas(finished, store, reported):
    shutil.copytree(finished.root, store.root)
    filing_scores = records(
        stages.write_filing_models(store, FAST_SETTINGS.filing_study), "position"
    )
    city_scores = records(
        stages.write_city_models(store, FAST_SETTINGS.city_study), "position"
    )
    assert reported("on filings") == filing_scores and len(filing_scores) == 3
    assert [row["delta"] for row in reported("on cities")] == [
        row["delta"] for row in city_scores
    ]


def test_cli_reports_failed_stage(command_line, small_dir, store, caplog):
    wrong_schema_path = f"{small_dir}/enrichment_raw.parquet"
    args = (
        "--format",
        "parquet",
        "--filings",
        wrong_schema_path,
        "--enrichment",
        wrong_schema_path,
    )
    assert command_line("run", "--store", store.root, *args) == 1
    assert (
        "stage clean_filings failed" in caplog.text and "total_denials" in caplog.text
    )


def test_cli_lists_and_runs_queries(command_line, small_dir, capsys):
    command_line("list")
    assert len(capsys.readouterr().out.splitlines()) == len(build_catalog())
    command_line("query", "rate_by_state", "--data", small_dir)
    assert "approval_rate" in capsys.readouterr().out


def test_cli_resumes_stream(command_line, store, tmp_path):
    for approvals in (3, 4):
        append_table_file(tmp_path, "filings_raw", [make_filing(approvals)])
        assert (
            command_line(
                "stream", "state_rates", "--data", tmp_path, "--store", store.root
            )
            == 0
        )
    (row,) = StreamingJobs(str(tmp_path), store).state_rates().collect()
    assert (row.n_filings, row.petitions) == (2, 7)


def test_run_on_empty_tables_writes_empty_artifacts(spark, tmp_path):
    row_counts = build_catalog()["run_all_stages"](
        spark, write_tables(tmp_path)
    ).collect()
    assert len(row_counts) == 9
    assert {row.artifact: row.n_rows for row in row_counts if row.n_rows} == {
        reports.VARIANCE_REPORT: 4
    }
