"""Petition-level logistic regression on approval decisions.

A filing's approval rate does not reflect its number of decisions. This model weights every
petition equally without needing one row each: petitions with identical features are aggregated
into a single row of approval and denial counts.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal, empty_df_like, create_local_df
from ratelens.models import linear
from ratelens.models.encoding import Encoding, PooledEncoder
from ratelens.models.moments import Objective, compute_moments
from ratelens.operators.decisions import KIND_COUNTS, unpivot_by_kind, has_valid_counts
from ratelens.settings import EMPLOYER_FEATURES, FeatureSet
from ratelens.sources.scratch import checkpoint, checkpoint_and_observe

log = logging.getLogger(__name__)

# The petition's own type (`is_initial`) replaces the filing-level share of renewals.
PETITION_FEATURES = replace(
    EMPLOYER_FEATURES,
    name="petition",
    numeric=("is_initial", "log_petitions", "log_employer_total", "is_stem"),
)
TOLERANCE = 1e-5

# The negative log-likelihood at the log-odds `prediction`, in overflow-safe form.
_LOG_LOSS = Objective(
    weight="(approvals + denials) / (2 + 2 * cosh(prediction))",
    pull="approvals / (1 + exp(prediction)) - denials / (1 + exp(-prediction))",
    loss="(approvals + denials) * log1p(exp(-abs(prediction)))"
    " + abs(prediction) * if(prediction > 0, denials, approvals)",
)


@dataclass(frozen=True)
class PetitionModel:
    """Each feature's `coefficient`, `odds_ratio` and counts of petitions where it is non-zero."""

    table: DataFrame
    converged: bool


def fit_petition_model(
    features_df: DataFrame,
    feature_set: FeatureSet = PETITION_FEATURES,
    penalty: float = 1.0,
    max_passes: int = 100,
) -> PetitionModel:
    """Fit a logistic regression for approval with the L2 term `penalty * ||weights||^2 / 2`.

    The penalty makes the optimum unique. Filings with a negative count are excluded, and the
    result table is empty if there are no petitions.
    """
    required_cols = [
        name for name in (*feature_set.columns, *KIND_COUNTS) if name != "is_initial"
    ]
    filings_df = checkpoint(
        features_df.filter(has_valid_counts()).select(*required_cols)
    )
    encoding = PooledEncoder(feature_set).fit(filings_df).one_input_per_name()
    decisions_df = unpivot_by_kind(filings_df).withColumn(
        "is_initial", F.expr("int(kind = 'initial')")
    )
    sum_exprs = {name: F.sum(name) for name in ("approvals", "denials")}
    grouped_df, totals = checkpoint_and_observe(
        encoding.with_slots(decisions_df)
        .groupBy("numbers", "slots")
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items())),
        **sum_exprs,
    )
    weights = np.zeros(encoding.n_inputs + 1)
    if totals["approvals"] is None:
        return PetitionModel(
            empty_df_like(_describe_coefficients(grouped_df, encoding, weights)),
            converged=True,
        )

    weights[-1] = math.log((totals["approvals"] + 1) / (totals["denials"] + 1))
    weights, converged = _maximize_likelihood(
        grouped_df, encoding, weights, penalty, max_passes
    )
    return PetitionModel(
        _describe_coefficients(grouped_df, encoding, weights), converged
    )


def _maximize_likelihood(
    grouped_df: DataFrame,
    encoding: Encoding,
    weights: np.ndarray,
    penalty: float,
    max_passes: int,
) -> tuple[np.ndarray, bool]:
    """Run Newton's method with one aggregation per pass, halving any step that raises the loss."""
    step, best_loss = np.zeros_like(weights), math.inf
    for n_passes in range(1, max_passes + 1):
        candidate = weights + step
        moments = compute_moments(
            linear.LinearModel.of(candidate, encoding).transform(grouped_df),
            encoding,
            _LOG_LOSS,
        )
        loss = moments.column(-1)[-1] + penalty * candidate @ candidate / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights = candidate
        best_loss = loss
        step = linear.newton_step(moments, candidate, penalty)
        if np.abs(step).max() <= TOLERANCE:
            log.info("the petition model converged in %d passes", n_passes)
            return weights + step, True
    log.warning("the petition model did not converge in %d passes", max_passes)
    return weights, False


def _describe_coefficients(
    grouped_df: DataFrame, encoding: Encoding, weights: np.ndarray
) -> DataFrame:
    numeric_slots_sql = (
        "transform(numbers, (value, slot) -> if(value != 0, slot, NULL))"
    )
    active_slot = F.expr(
        f"explode(concat({numeric_slots_sql}, slots, array({encoding.n_inputs})))"
    )
    counts_df = (
        grouped_df.withColumn("slot", active_slot)
        .groupBy("slot")
        .sum("approvals", "denials")
    )
    intercept_rows = [(encoding.n_inputs, "intercept")]
    return (
        encoding.inputs()
        .union(
            create_local_df(
                grouped_df.sparkSession, intercept_rows, "slot int, feature string"
            )
        )
        .join(counts_df.toDF("slot", "approvals", "denials"), "slot", "left")
        .withColumn(
            "coefficient", F.get(array_literal(weights.tolist(), "double"), "slot")
        )
        .selectExpr(
            "feature",
            "coalesce(approvals + denials, 0) AS n_petitions",
            "coalesce(denials, 0) AS n_denials",
            "coefficient",
            "exp(coefficient) AS odds_ratio",
        )
    )
