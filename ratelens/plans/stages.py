"""The first five pipeline stages. Each reads from and writes to an artifact store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.models.comparison import compare_on_cities, compare_on_filings
from ratelens.operators import cities
from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_features
from ratelens.settings import (
    DEFAULTS,
    CityStudyConfig,
    FeatureConfig,
    FilingStudyConfig,
    MergeConfig,
)
from ratelens.sources import metric_docs
from ratelens.sources.scratch import observe
from ratelens.sources.store import ArtifactStore

log = logging.getLogger(__name__)

CLEAN = "clean"
FEATURES = "features"
METRICS = "metrics"
IMPORTANCE = "feature_importance"
RESIDUALS = "residuals"
CITY_MERGED = "city_merged"
CITY_METRICS = "city_metrics"
CITY_IMPORTANCE = "city_feature_importance"
RAW_COUNT = "notes/raw_count"
COVERAGE = "notes/join_coverage"


def write_clean_filings(raw: DataFrame, store: ArtifactStore) -> DataFrame:
    """Stage 1: clean the raw filings and record the raw row count. Returns the stored table."""
    raw, observation = observe(raw, n_raw=F.count("*"))
    store.write_table(CLEAN, clean(raw))
    store.write_note(RAW_COUNT, observation.get)
    return store.read_table(CLEAN)


def write_features(
    store: ArtifactStore, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Stage 2: add feature columns to the stored clean filings. Returns the stored table."""
    store.write_table(FEATURES, add_features(store.read_table(CLEAN), config))
    return store.read_table(FEATURES)


def write_filing_models(
    store: ArtifactStore, config: FilingStudyConfig = DEFAULTS.filing_study
) -> DataFrame:
    """Stage 3: compare model families on filings. Returns their scores.

    Writes the scores as a JSON document, the random forest's feature importances (regardless
    of which model scores best), and the best model's test residuals.
    """
    comparison = compare_on_filings(store.read_table(FEATURES), config)
    store.write_json(METRICS, metric_docs.build_model_documents(comparison.scores))
    ranked = comparison.importances.orderBy("rank")
    store.write_csv(IMPORTANCE, ranked.select("feature", "importance"))
    residuals = comparison.best_residuals()
    store.write_table(RESIDUALS, residuals.drop("spec", "model", "position"))
    for score in comparison.scores.orderBy("position").collect():
        log.info("%(model)s on filings: r2 %(r2)s, mae %(mae)s", score.asDict())
    return comparison.scores


def write_city_merged(
    features: DataFrame,
    enrichment: DataFrame,
    store: ArtifactStore,
    config: MergeConfig = DEFAULTS.merge,
) -> DataFrame:
    """Stage 4: aggregate both inputs by city and join them. Returns the stored table.

    Join coverage is observed during the write, so reporting it needs no extra pass.
    """
    joined = cities.outer_join_cities(
        cities.roll_up_filings(features), cities.roll_up_enrichment(enrichment, config)
    )
    joined, coverage = observe(joined, **cities.coverage_metrics(config))
    store.write_table(CITY_MERGED, joined.filter(cities.is_merged(config)))
    store.write_note(COVERAGE, coverage.get)
    log.info(
        "merged %(n_filing_cities)d filing cities and %(n_enrichment_cities)d enrichment cities "
        "into %(n_merged_cities)d; share of petitions retained: %(coverage)s",
        coverage.get,
    )
    return store.read_table(CITY_MERGED)


def write_city_models(
    store: ArtifactStore, config: CityStudyConfig = DEFAULTS.city_study
) -> DataFrame:
    """Stage 5: compare feature sets on the merged city table. Returns the scores."""
    comparison = compare_on_cities(store.read_table(CITY_MERGED), config)
    scores = comparison.scores.withColumn("n_cities", F.expr("n_train + n_test"))
    store.write_json(
        CITY_METRICS, metric_docs.build_feature_set_documents(scores, gains=scores)
    )
    write_city_importances(comparison.importances, store)
    for score in scores.orderBy("position").collect():
        message = (
            "%(model)s on cities, %(spec)s: r2 %(r2)s, mae %(mae)s, gain %(delta)s"
        )
        log.info(message, score.asDict())
    return comparison.scores


def write_city_importances(importances: DataFrame, store: ArtifactStore) -> None:
    """Write the top feature importances of all feature sets as one CSV table."""
    ranked = importances.orderBy("spec", "rank")
    store.write_csv(CITY_IMPORTANCE, ranked.select("spec", "feature", "importance"))
