"""Load new yearly releases and score them with a saved model."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.aggregates import mean_absolute_error, petition_sums, r_squared
from ratelens.models.design import Design, model_columns
from ratelens.models.linear import LinearModel
from ratelens.schemas import get_filing_keys
from ratelens.settings import EMPLOYER_FEATURES, TARGET, FeatureSet
from ratelens.sources.scratch import checkpoint, checkpoint_and_observe
from ratelens.sources.store import ArtifactStore

log = logging.getLogger(__name__)

BY_YEAR = "filings_by_year"
LINEAR_MODEL = "linear_model"
_ID_COLUMNS = ("filing_id", "file_id", "record_no")


def initialize_yearly_table(filings: DataFrame, store: ArtifactStore) -> None:
    """Create or overwrite the yearly table from clean filings, partitioned by fiscal year."""
    yearly_rows = _prepare_yearly_rows(filings, "history", store)
    store.write_table(BY_YEAR, yearly_rows, partition_by=["fiscal_year"])


def load_release(filings: DataFrame, store: ArtifactStore) -> None:
    """Overwrite only the fiscal year partitions present in the cleaned release."""
    store.replace_partitions(
        BY_YEAR, _prepare_yearly_rows(filings, "release", store), ["fiscal_year"]
    )


def compute_yearly_totals(store: ArtifactStore) -> DataFrame:
    """Aggregate filing, employer and petition counts by fiscal year and origin."""
    return (
        store.read_table(BY_YEAR)
        .groupBy(F.col("fiscal_year").cast("long").alias("fiscal_year"), "origin")
        .agg(
            F.expr("count(*) AS n_filings"),
            F.expr("count(DISTINCT employer) AS n_employers"),
            *petition_sums(),
        )
    )


def _prepare_yearly_rows(
    filings: DataFrame, origin: str, store: ArtifactStore
) -> DataFrame:
    """Quarantine rows with a null fiscal year and conform the rest to the yearly table's schema."""
    store.write_table(
        f"set_aside/undated_{origin}", filings.filter("fiscal_year IS NULL")
    )
    missing_id_exprs = (
        f"bigint(NULL) AS {name}" for name in _ID_COLUMNS if name not in filings.columns
    )
    return filings.filter("fiscal_year IS NOT NULL").selectExpr(
        "*", *missing_id_exprs, f"'{origin}' AS origin"
    )


def write_linear_model(
    features: DataFrame,
    store: ArtifactStore,
    feature_set: FeatureSet = EMPLOYER_FEATURES,
) -> None:
    """Fit the encoding and the linear model to all filings, and save both as an MLlib pipeline."""
    training_df = checkpoint(
        model_columns(features, *get_filing_keys(features), *feature_set.columns)
    )
    design = Design.of_all(training_df, feature_set)
    model = design.fit_least_squares() or LinearModel.constant(0.0, design.encoding)
    PipelineModel([design.encoding, model]).write().overwrite().save(
        store.path(LINEAR_MODEL)
    )


def score_release(features: DataFrame, store: ArtifactStore) -> DataFrame:
    """Score a release with the saved model, without refitting, and log R-squared and MAE."""
    encoding, model = PipelineModel.load(store.path(LINEAR_MODEL)).stages
    predictions, metrics = checkpoint_and_observe(
        model.transform(encoding.with_slots(features)).selectExpr(
            *get_filing_keys(features),
            "exists(slots, slot -> slot IS NULL) AS unseen",
            f"{TARGET} AS y_true",
            "prediction AS y_pred",
            f"{TARGET} - prediction AS residual",
        ),
        r2=r_squared(),
        mae=mean_absolute_error(),
    )
    log.info("the saved model scores r2 %(r2)s and mae %(mae)s on the release", metrics)
    return predictions
