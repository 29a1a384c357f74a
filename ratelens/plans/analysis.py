"""Orchestrate the six-stage analysis pipeline, with support for stopping and resuming."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.union import union_by_name
from ratelens.plans import reports, stages
from ratelens.settings import DEFAULTS, Settings
from ratelens.sources.store import ArtifactStore

log = logging.getLogger(__name__)

BUILT = "built"
REUSED = "reused"
NOT_RUN = "not_run"


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"stage {stage} failed")
        self.stage = stage


@dataclass(frozen=True)
class Inputs:
    """Lazy loaders for the two raw tables, each called only when a stage that reads it is built."""

    filings: Callable[[], DataFrame]
    enrichment: Callable[[], DataFrame]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, its output artifacts, and the settings section it depends on."""

    name: str
    build: Callable[[Inputs, ArtifactStore, Settings], object]
    artifacts: tuple[str, ...]
    section: str | None = None

    @property
    def receipt(self) -> str:
        return f"receipts/{self.name}"


CLEAN_FILINGS = Stage(
    "clean_filings",
    lambda inputs, store, settings: stages.write_clean_filings(inputs.filings(), store),
    (stages.CLEAN,),
)
FILING_FEATURES = Stage(
    "filing_features",
    lambda inputs, store, settings: stages.write_features(store, settings.features),
    (stages.FEATURES,),
    "features",
)
COMPARE_MODELS = Stage(
    "compare_models",
    lambda inputs, store, settings: stages.write_filing_models(
        store, settings.filing_study
    ),
    (stages.METRICS, stages.RESIDUALS, stages.IMPORTANCE),
    "filing_study",
)
CITY_MERGED = Stage(
    "city_merged",
    lambda inputs, store, settings: stages.write_city_merged(
        store.read_table(stages.FEATURES), inputs.enrichment(), store, settings.merge
    ),
    (stages.CITY_MERGED,),
    "merge",
)
COMPARE_FEATURE_SETS = Stage(
    "compare_feature_sets",
    lambda inputs, store, settings: stages.write_city_models(
        store, settings.city_study
    ),
    (stages.CITY_METRICS, stages.CITY_IMPORTANCE),
    "city_study",
)
REPORT_TABLES = Stage(
    "report_tables",
    lambda inputs, store, settings: reports.write_reports(
        store,
        settings,
        reports.ModelOutputs.stored_in(store, get_current_artifacts(store), settings),
    ),
    tuple(reports.REPORT_COLUMNS),
    "report",
)

ALL_STAGES = (
    CLEAN_FILINGS,
    FILING_FEATURES,
    COMPARE_MODELS,
    CITY_MERGED,
    COMPARE_FEATURE_SETS,
    REPORT_TABLES,
)
WITHOUT_MODELS = (CLEAN_FILINGS, FILING_FEATURES, CITY_MERGED, REPORT_TABLES)


def run(
    inputs: Inputs,
    store: ArtifactStore,
    settings: Settings = DEFAULTS,
    *,
    plan: Sequence[Stage] = ALL_STAGES,
    resume: bool = False,
    restart_at: str | None = None,
    stop_after: str | None = None,
) -> dict[str, str]:
    """Run the stages of `plan` in order and return the status of each.

    By default every stage is built. With `resume`, a stage is reused if it completed with the
    same settings and the same upstream build, so changing a setting rebuilds its stage and all
    downstream stages. `restart_at` also resumes, but forces a rebuild from the named stage
    onward; use it when the input data has changed.
    """
    statuses = dict.fromkeys((stage.name for stage in plan), NOT_RUN)
    for name in (restart_at, stop_after):
        if name is not None and name not in statuses:
            raise ValueError(f"no stage {name!r}; choose from {', '.join(statuses)}")

    previous_build_id = None
    for stage in plan:
        cache_key = {
            "settings": (
                repr(getattr(settings, stage.section)) if stage.section else None
            ),
            "after": previous_build_id,
        }
        may_reuse = (resume or restart_at is not None) and stage.name != restart_at
        previous_build_id = (
            _get_cached_build_id(store, stage, cache_key) if may_reuse else None
        )
        statuses[stage.name] = REUSED if previous_build_id else BUILT
        previous_build_id = previous_build_id or _build_stage(
            inputs, store, settings, stage, cache_key
        )
        log.info("stage %s: %s", stage.name, statuses[stage.name])
        if stage.name == stop_after:
            break
    return statuses


def get_current_artifacts(store: ArtifactStore) -> set[str]:
    """Return the artifact names of completed stages whose upstream builds are still current.

    Other artifacts are stale: they come from a run on different input or predate an upstream rebuild.
    """
    build_ids, artifacts = {None}, set()
    for stage in ALL_STAGES:
        manifest = _read_manifest(store, stage)
        if manifest and manifest["conditions"]["after"] in build_ids:
            build_ids.add(manifest["build"])
            artifacts.update(stage.artifacts)
    return artifacts


def _build_stage(
    inputs: Inputs,
    store: ArtifactStore,
    settings: Settings,
    stage: Stage,
    cache_key: dict,
) -> str:
    """Build a stage and return its build ID. The manifest is cleared first and written only on success."""
    store.write_note(stage.receipt, {})
    try:
        stage.build(inputs, store, settings)
    except Exception as error:
        raise StageFailedError(stage.name) from error
    build_id = uuid.uuid4().hex
    store.write_note(stage.receipt, {"build": build_id, "conditions": cache_key})
    return build_id


def _read_manifest(store: ArtifactStore, stage: Stage) -> dict:
    """Read the stage's build manifest, or return an empty dict if the build is incomplete."""
    return (
        store.read_note(stage.receipt) if all(map(store.has, stage.artifacts)) else {}
    )


def _get_cached_build_id(
    store: ArtifactStore, stage: Stage, cache_key: dict
) -> str | None:
    """Return the stage's stored build ID if that build is complete and matches `cache_key`."""
    manifest = _read_manifest(store, stage)
    return manifest["build"] if manifest.get("conditions") == cache_key else None


def count_artifact_rows(
    store: ArtifactStore, plan: Sequence[Stage] = ALL_STAGES
) -> DataFrame:
    """Count the rows in each stage's main artifacts, or the `results` entries for JSON documents."""
    counts = [
        _read_artifact_rows(store, name).agg(
            F.lit(name).alias("artifact"),
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage.name).alias("stage"),
            F.count("*").alias("n_rows"),
        )
        for stage_no, stage in enumerate(plan, start=1)
        for name in stage.artifacts
        if name not in (stages.IMPORTANCE, stages.CITY_IMPORTANCE) and store.has(name)
    ]
    return union_by_name(counts)


def _read_artifact_rows(store: ArtifactStore, name: str) -> DataFrame:
    if name in reports.REPORT_COLUMNS:
        return reports.read_report(store, name)
    if name in (stages.METRICS, stages.CITY_METRICS):
        return store.read_json(name, "results array<string>").select(
            F.explode("results")
        )
    return store.read_table(name)
