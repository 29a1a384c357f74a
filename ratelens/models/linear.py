"""Ordinary least squares from aggregated sums, by one exact method for any number of inputs.

No level is dropped and a state determines its region, so the design is always rank-deficient.
MLlib then falls back on an approximate solver and needs a pass per fit. Here the levels of the
widest category, which never meet in a row, are eliminated one by one. That leaves a small dense
system in the other inputs, however many industry codes there are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal
from ratelens.models.encoding import Encoding
from ratelens.models.moments import Moments

log = logging.getLogger(__name__)

TOLERANCE = 1e-4
# Scaled eigenvalues below this threshold are treated as floating-point noise.
_NOISE_THRESHOLD = 1e-12
_ROUND_OFF = 1e-15
_CELLS_PER_BATCH = 2**24


class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds `prediction` to rows with `numbers` and `slots`."""

    weights = Param(
        Params._dummy(),
        "weights",
        "one per input, then the intercept",
        TypeConverters.toListFloat,
    )
    shape = Param(
        Params._dummy(),
        "shape",
        "numbers and categories of a row",
        TypeConverters.toListInt,
    )

    @classmethod
    def of(cls, weights: np.ndarray, encoding: Encoding) -> LinearModel:
        return cls()._set(weights=weights.tolist(), shape=_feature_counts(encoding))

    @classmethod
    def constant(cls, value: float, encoding: Encoding) -> LinearModel:
        return cls.of(np.append(np.zeros(encoding.n_inputs), value), encoding)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = array_literal(self.getOrDefault(self.weights), "double")
        return _with_prediction(dataset, weights, *self.getOrDefault(self.shape))


def predict_with_row_weights(encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Replace each row's `weights` with its `prediction`, which is null if `weights` is null."""
    return _with_prediction(
        encoded_df, F.col("weights"), *_feature_counts(encoding)
    ).drop("weights")


def _feature_counts(encoding: Encoding) -> list[int]:
    return [len(encoding.features.numeric), len(encoding.features.categorical)]


def _with_prediction(
    encoded_df: DataFrame, weights: Column, n_numeric: int, n_categorical: int
) -> DataFrame:
    terms = [
        "element_at(_weights, -1)",
        *(f"numbers[{i}] * _weights[{i}]" for i in range(n_numeric)),
        *(f"coalesce(get(_weights, slots[{i}]), 0D)" for i in range(n_categorical)),
    ]
    weighted_df = encoded_df.withColumn("_weights", weights)
    return weighted_df.withColumn("prediction", F.expr(" + ".join(terms))).drop(
        "_weights"
    )


def solve(moments: Moments, excluded_slots: Iterable[int] = ()) -> np.ndarray:
    """Return the minimum-norm least-squares weights, intercept last. `excluded_slots` get weight 0.

    Logs the prediction error implied by the residual of the normal equations. This is a warning
    if it exceeds `TOLERANCE`, which can happen with nearly collinear features.
    """
    equations = _NormalEquations(moments, excluded_slots)
    rhs = moments.column(-1)[:-1]
    is_identifiable = equations.strengths > _NOISE_THRESHOLD
    weights = equations.solution(rhs, is_identifiable)
    if not is_identifiable.all():
        null_basis = np.column_stack(
            [equations.extended(axis) for axis in equations.axes.T[~is_identifiable]]
        )
        weights -= (
            null_basis @ np.linalg.lstsq(null_basis[:-1], weights[:-1], rcond=None)[0]
        )

    residual = rhs - moments.times(weights)
    error = np.sqrt(abs(residual @ equations.solution(residual)) / moments.n_rows)
    log_level, status = (
        (logging.INFO, "meets") if error <= TOLERANCE else (logging.WARNING, "misses")
    )
    message = "least squares on %d inputs %s its tolerance: root mean square error %.1e"
    log.log(log_level, message, len(weights) - 1, status, error)
    return weights


def solve_pooled(moments: Moments) -> np.ndarray:
    """Run `solve` as if the encoding had been fitted only on the rows aggregated in `moments`.

    A level that is frequent in the full dataset can be rare in a subset. It is pooled by summing
    the rows and columns of the moment matrix for all levels that would share its slot.
    """
    slot_map = np.arange(moments.size)
    counts = moments.column(-2)
    for category in moments.encoding.categories.values():
        slots = np.array(category.slots, int)
        is_rare = counts[slots] < moments.encoding.features.min_frequency
        is_rare[category.n_frequent :] = True
        slot_map[slots[is_rare]] = slots[is_rare].max(initial=0)
    return solve(replace(moments, i=slot_map[moments.i], j=slot_map[moments.j]))[
        slot_map[:-1]
    ]


def newton_step(moments: Moments, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Return the L2-penalised Newton step from the Hessian and negative gradient at `weights`."""
    return _NormalEquations(moments, penalty=penalty).solution(
        moments.column(-1)[:-1] - penalty * weights
    )


def r_squared(moments: Moments, weights: np.ndarray) -> float:
    """Return the in-sample R-squared. `weights` must have been fitted on the same `moments`."""
    centered_products = moments.column(-1) - moments.column(-2) * moments.mean_target
    return float(weights[:-1] @ centered_products[:-2] / centered_products[-1])


class _NormalEquations:
    """Normal equations with the largest categorical block eliminated and the rest diagonalised.

    The eigenvalues (`strengths`) are scaled by the features' sums of squares to be unit-free.
    """

    def __init__(
        self, moments: Moments, excluded_slots: Iterable[int] = (), penalty: float = 0.0
    ) -> None:
        self.sums = moments
        self.diagonal = moments.diagonal()[:-1] + penalty
        active = np.setdiff1d(np.flatnonzero(self.diagonal), list(excluded_slots))
        category_slots = (
            active[np.isin(active, cat.slots)]
            for cat in moments.encoding.categories.values()
        )
        self.wide = max(category_slots, key=len, default=active[:0])
        self.rest = np.setdiff1d(active, self.wide)

        schur_complement = moments.block(self.rest, self.rest) + penalty * np.eye(
            len(self.rest)
        )
        n_chunks = len(self.wide) * len(self.rest) // _CELLS_PER_BATCH + 1
        for levels in np.array_split(self.wide, n_chunks):
            cross_block = moments.block(levels, self.rest)
            schur_complement -= cross_block.T / self.diagonal[levels] @ cross_block
        scale = np.sqrt(self.diagonal[self.rest])
        self.strengths, eigenvectors = np.linalg.eigh(
            schur_complement / np.outer(scale, scale)
        )
        self.axes = eigenvectors / scale[:, None]

    def solution(
        self, rhs: np.ndarray, axis_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Solve for the right-hand side `rhs`, using only the eigenvectors in `axis_mask`."""
        reduced_rhs = rhs - self.sums.times(self.extended(0.0, rhs))
        coordinates = (
            reduced_rhs[self.rest] @ self.axes / np.maximum(self.strengths, _ROUND_OFF)
        )
        return self.extended(self.axes @ (coordinates * axis_mask), rhs)

    def extended(
        self, reduced_weights: np.ndarray | float, rhs: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the full weight vector, back-substituting for the eliminated block."""
        weights = np.zeros(len(self.diagonal))
        weights[self.rest] = reduced_weights
        residual = rhs - self.sums.times(weights)
        weights[self.wide] = residual[self.wide] / self.diagonal[self.wide]
        return weights
