"""Publish supplementary tables: employer history and petition model coefficients."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.aggregates import pearson_correlation
from ratelens.models.petitions import fit_petition_model
from ratelens.operators.employers import HISTORY_COLUMNS, add_employer_history
from ratelens.schemas import get_filing_keys
from ratelens.sources.scratch import observe
from ratelens.sources.store import ArtifactStore

log = logging.getLogger(__name__)

HISTORY = "employer_history"
PETITION_COEFFICIENTS = "petition_coefficients"


def write_employer_history(filings: DataFrame, store: ArtifactStore) -> DataFrame:
    """Write each clean filing's employer history and log the correlation of prior and current rates."""
    columns = (
        *get_filing_keys(filings),
        "fiscal_year",
        "approval_rate",
        *HISTORY_COLUMNS,
    )
    history, observation = observe(
        add_employer_history(filings).select(*columns),
        n_known=F.count("prior_rate"),
        r=pearson_correlation(
            "prior_rate", "if(prior_rate IS NULL, NULL, approval_rate)"
        ),
    )
    store.write_table(HISTORY, history)
    log.info(
        "%(n_known)d filings have a history; its rate correlates at %(r)s",
        observation.get,
    )
    return store.read_table(HISTORY)


def write_petition_model(features: DataFrame, store: ArtifactStore) -> DataFrame:
    """Fit the petition-level model, write its coefficients and return the stored table."""
    store.write_table(PETITION_COEFFICIENTS, fit_petition_model(features).table)
    return store.read_table(PETITION_COEFFICIENTS)
