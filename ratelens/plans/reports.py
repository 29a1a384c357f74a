"""Final pipeline stage: write three CSV reports and the data tables for the eight figures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.concurrency import map_concurrently
from ratelens.functions.literals import array_literal, empty_df_like
from ratelens.operators import rates, scoring, variance, wages
from ratelens.operators.histogram import compute_histogram
from ratelens.operators.ranking import add_row_number
from ratelens.operators.union import union_by_name
from ratelens.plans import stages
from ratelens.settings import DEFAULTS, Settings
from ratelens.sources import metric_docs
from ratelens.sources.csv_files import file_order
from ratelens.sources.scratch import checkpoint
from ratelens.sources.store import ArtifactStore

log = logging.getLogger(__name__)

STATE_REPORT = "approval_by_state"
INDUSTRY_REPORT = "approval_by_industry"
VARIANCE_REPORT = "variance_decomposition"

_RATE_COLUMNS = {"petitions": "long", "approvals": "long", "approval_rate": "double"}
REPORT_COLUMNS = {
    STATE_REPORT: {"state": "string", **_RATE_COLUMNS},
    INDUSTRY_REPORT: {"naics_label": "string", **_RATE_COLUMNS},
    VARIANCE_REPORT: {
        "grouping": "string",
        "between_variance_share": "double",
        "n_groups": "long",
    },
}


@dataclass(frozen=True)
class ModelOutputs:
    """Model outputs from a single run, or from an archive with `run_id` and `study_id` columns."""

    documents: DataFrame | None = None
    importances: DataFrame | None = None
    residuals: DataFrame | None = None

    @classmethod
    def stored_in(
        cls,
        store: ArtifactStore,
        current_artifacts: Container[str],
        settings: Settings = DEFAULTS,
    ) -> ModelOutputs:
        """Load the model outputs listed in `current_artifacts` from `store`."""
        metric_paths = [
            store.path(n)
            for n in (stages.METRICS, stages.CITY_METRICS)
            if n in current_artifacts
        ]
        importance_dfs = []
        schema = "feature string, importance double"
        if stages.IMPORTANCE in current_artifacts:
            spec = F.lit(settings.filing_study.features.name)
            importance_dfs.append(
                store.read_csv(stages.IMPORTANCE, schema).withColumn("spec", spec)
            )
        if stages.CITY_IMPORTANCE in current_artifacts:
            importance_dfs.append(
                store.read_csv(stages.CITY_IMPORTANCE, f"spec string, {schema}")
            )
        return cls(
            documents=(
                metric_docs.read_documents(store.spark, metric_paths)
                if metric_paths
                else None
            ),
            importances=union_by_name(importance_dfs) if importance_dfs else None,
            residuals=(
                store.read_table(stages.RESIDUALS)
                if stages.RESIDUALS in current_artifacts
                else None
            ),
        )


def write_reports(
    store: ArtifactStore,
    settings: Settings = DEFAULTS,
    outputs: ModelOutputs = ModelOutputs(),
) -> None:
    """Stage 6: write the reports, plus each figure's data under `figures/`.

    Figures with missing input are skipped, and their tables from any earlier run are truncated.
    """
    writer = _ReportWriter(store, settings)
    features = store.read_table(stages.FEATURES)
    merged_cities = (
        store.read_table(stages.CITY_MERGED) if store.has(stages.CITY_MERGED) else None
    )
    tasks = [
        (writer.states, features, ["rate_extremes"]),
        (writer.industries, features, ["rate_by_industry"]),
        (writer.variance, features, []),
        (writer.target, features, ["rate_histogram", "target_summary"]),
        (writer.model_scores, outputs.documents, ["model_scores", "r2_delta"]),
        (writer.importances, outputs.importances, ["top_features"]),
        (
            writer.residuals,
            outputs.residuals,
            ["residual_histogram", "residual_summary"],
        ),
        (writer.wages, merged_cities, ["wage_rate_points", "wage_rate_correlation"]),
    ]
    map_concurrently(store.spark, lambda task: writer.write(*task), tasks)


def read_report(store: ArtifactStore, name: str) -> DataFrame:
    """Read a CSV report with its declared schema."""
    columns = REPORT_COLUMNS[name].items()
    return store.read_csv(
        name, ", ".join(f"{column} {data_type}" for column, data_type in columns)
    )


def read_reports(store: ArtifactStore) -> DataFrame:
    """Read and union the three reports, adding each row's `position` within its report."""

    def read_with_position(name: str) -> DataFrame:
        report_df = read_report(store, name)
        numbered_df = add_row_number(
            report_df.withColumn("_order", file_order()), ["_order"]
        )
        label_col, *metric_cols = report_df.columns
        return numbered_df.selectExpr(
            f"'{name}' AS report", "position", f"{label_col} AS label", *metric_cols
        )

    return union_by_name(
        map_concurrently(store.spark, read_with_position, REPORT_COLUMNS)
    )


class _ReportWriter:
    """Report writer with one method per topic, which writes any CSV report and returns the figure tables."""

    def __init__(self, store: ArtifactStore, settings: Settings) -> None:
        self.store = store
        self.settings = settings
        self.rules = settings.report

    def write(
        self, build_tables: Callable, source: DataFrame | None, figures: Sequence[str]
    ) -> None:
        names = [f"figures/{figure}" for figure in figures]
        if source is None:
            log.info("skipped figures whose input is absent: %s", ", ".join(figures))
            names = list(filter(self.store.has, names))
            tables = [empty_df_like(self.store.read_table(name)) for name in names]
        else:
            tables = build_tables(source)
        for name, table in zip(names, tables, strict=True):
            self.store.write_table(name, table)

    def states(self, features: DataFrame) -> list[DataFrame]:
        ranked = checkpoint(rates.rank_states_by_rate(features))
        self._report(STATE_REPORT, ranked)
        return [rates.get_top_and_bottom_states(ranked, self.rules)]

    def industries(self, features: DataFrame) -> list[DataFrame]:
        ranked = rates.rank_industries_by_rate(features, self.rules)
        self._report(INDUSTRY_REPORT, ranked)
        return [ranked]

    def variance(self, features: DataFrame) -> list[DataFrame]:
        grouping_order = array_literal(variance.GROUPINGS, "string")
        position = F.array_position(grouping_order, F.col("grouping"))
        self._report(
            VARIANCE_REPORT,
            variance.decompose_variance(features).withColumn("position", position),
        )
        return []

    def target(self, features: DataFrame) -> list[DataFrame]:
        n_raw = self.store.read_note(stages.RAW_COUNT).get("n_raw")
        return [
            rates.rate_histogram(features, self.rules),
            rates.target_summary(features, n_raw),
        ]

    def model_scores(self, documents: DataFrame) -> list[DataFrame]:
        scores = metric_docs.model_scores(documents)
        return [
            scores,
            scoring.compute_r2_gain(scores, ["doc_id"], self.settings.city_study),
        ]

    def importances(self, importances: DataFrame) -> list[DataFrame]:
        group_cols = [name for name in importances.columns if name == "study_id"]
        return [scoring.top_features(importances, group_cols, self.settings)]

    def residuals(self, residuals: DataFrame) -> list[DataFrame]:
        group_cols = [name for name in residuals.columns if name in ("run_id", "model")]
        residuals = checkpoint(residuals.select(*group_cols, "residual"))
        histogram = compute_histogram(
            residuals, "residual", self.rules.residual_bins, group_cols[:1]
        )
        return [histogram, scoring.residual_summary(residuals, group_cols, self.rules)]

    def wages(self, merged_cities: DataFrame) -> list[DataFrame]:
        points = wages.wage_rate_points(merged_cities, self.rules)
        return [points, wages.wage_rate_correlation(points)]

    def _report(self, name: str, df: DataFrame) -> None:
        self.store.write_csv(name, df.orderBy("position").select(*REPORT_COLUMNS[name]))
