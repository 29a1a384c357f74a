"""Empirical Bayes shrinkage of low-volume cities' approval rates toward the prior mean.

Approvals are modelled as beta-binomial with one prior for all cities, fitted by maximum likelihood.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.schemas import CITY_KEYS
from ratelens.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SMALLEST, LARGEST = 1e-3, 1e6
_COUNT_COLUMNS = ("total_approvals", "total_denials", "total_petitions")
_BINS_PER_DOUBLING = 512
_TOLERANCE = 1e-7
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class Prior:
    """A beta prior with pseudo-counts of `alpha` approvals and `beta` denials per city."""

    alpha: float
    beta: float
    converged: bool


def shrink_rates(cities_df: DataFrame) -> DataFrame:
    """Return the fitted prior and posterior mean rate per city, excluding negative counts."""
    valid_df = cities_df.filter("total_approvals >= 0 AND total_denials >= 0")
    valid_df = checkpoint(valid_df.select(*CITY_KEYS, *_COUNT_COLUMNS, "approval_rate"))
    prior = fit_prior(valid_df)
    log.log(logging.INFO if prior.converged else logging.WARNING, "fitted %s", prior)
    return valid_df.withColumns(
        {"alpha": F.lit(prior.alpha), "beta": F.lit(prior.beta)}
    ).selectExpr(
        *CITY_KEYS,
        "total_petitions",
        "approval_rate",
        "alpha",
        "beta",
        "(total_approvals + alpha) / (total_petitions + alpha + beta) AS shrunk_rate",
    )


def fit_prior(cities_df: DataFrame) -> Prior:
    """Fit the maximum-likelihood prior within the parameter bounds, using a single aggregation.

    The likelihood is unimodal for a fixed concentration, alpha + beta. The concentration itself
    is found by grid search and then refined.
    """
    kinds, counts, n_cities = _representative_counts(cities_df)
    if not len(kinds):
        return Prior(1.0, 1.0, converged=True)
    approval_term, denial_term, petition_term = (
        _mean_log_rising_factorial(counts[kinds == kind], n_cities[kinds == kind])
        for kind in _COUNT_COLUMNS
    )

    def to_alpha_beta(concentration: float, log_odds: float) -> tuple[float, float]:
        probs = (1 / (1 + math.exp(-log_odds)), 1 / (1 + math.exp(log_odds)))
        return tuple(
            min(max(concentration * prob, SMALLEST), LARGEST) for prob in probs
        )

    def log_likelihood(alpha: float, beta: float) -> float:
        return approval_term(alpha) + denial_term(beta) - petition_term(alpha + beta)

    def fit_alpha_beta(log_concentration: float) -> tuple[float, float]:
        concentration = math.exp(log_concentration)
        min_param = max(SMALLEST, concentration - LARGEST)
        bound = abs(math.log((concentration - min_param) / min_param))
        optimum = _golden_section_search(
            lambda logit: log_likelihood(*to_alpha_beta(concentration, logit)),
            -bound,
            bound,
        )
        return to_alpha_beta(concentration, optimum)

    def profile_loglik(log_concentration: float) -> float:
        return log_likelihood(*fit_alpha_beta(log_concentration))

    grid = np.linspace(math.log(2 * SMALLEST), math.log(2 * LARGEST), 28)
    scores = [profile_loglik(point) for point in grid]
    best_idx = int(np.argmax(scores))
    optimum = _golden_section_search(
        profile_loglik,
        grid[max(best_idx - 1, 0)],
        grid[min(best_idx + 1, len(grid) - 1)],
    )
    return Prior(
        *fit_alpha_beta(optimum),
        converged=bool(profile_loglik(optimum) >= scores[best_idx] - _TOLERANCE),
    )


def _representative_counts(
    cities_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summarise city counts as arrays of count kind, representative value and number of cities.

    The log-likelihood is a sum of smooth functions of individual counts. Spark groups the counts
    into log-spaced bins, at most 32,257 per kind for any data. Each bin is approximated by two
    points matching its mean, variance and skewness, with a relative error below 1e-14.
    """
    bins_df = (
        cities_df.unpivot([], list(_COUNT_COLUMNS), "kind", "k")
        .groupBy("kind", F.floor(F.log2(F.col("k") + 1) * _BINS_PER_DOUBLING))
        .agg(
            F.count("*"),
            F.avg("k"),
            F.stddev_pop("k"),
            F.coalesce(F.skewness("k"), F.lit(0.0)),
        )
    )
    kinds, _, sizes, means, stddevs, skews = (
        column.to_numpy() for column in bins_df.toArrow().columns
    )
    z_scores = skews / 2 + np.outer([-1, 1], np.sqrt(1 + skews**2 / 4))
    return (
        np.tile(kinds, 2),
        (means + stddevs * z_scores).ravel(),
        (sizes / (1 + z_scores**2)).ravel(),
    )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of `objective` between `low` and `high` by golden-section search."""
    best_x = high - _INVERSE_GOLDEN_RATIO * (high - low)
    best_value = objective(best_x)
    while abs(high - low) > _TOLERANCE:
        probe = low + _INVERSE_GOLDEN_RATIO * (high - low)
        value = objective(probe)
        if value > best_value:
            low, best_x, best_value = best_x, probe, value
        else:
            low, high = probe, low
    return best_x


def _mean_log_rising_factorial(
    counts: np.ndarray, n_cities: np.ndarray
) -> Callable[[float], float]:
    """Return the mean over cities of ln(a (a + 1) ... (a + k - 1) / k!), as a function of a.

    For large k the two log-gamma terms nearly cancel, so their difference is computed directly
    from Stirling's series.
    """
    weights = n_cities / n_cities.sum()
    is_small = counts < 32
    small_pairs = list(
        zip(counts[is_small].tolist(), weights[is_small].tolist(), strict=True)
    )
    x = counts[~is_small] + 1.0
    large_weights = weights[~is_small]

    def stirling_correction(z: np.ndarray) -> np.ndarray:
        return 1 / (12 * z) - 1 / (360 * z * z * z)

    def compute_mean(a: float) -> float:
        shift = a - 1
        series = (x - 0.5) * np.log1p(shift / x) + shift * (np.log(x + shift) - 1)
        large_sum = large_weights @ (
            series + stirling_correction(x + shift) - stirling_correction(x)
        )
        small_sum = sum(
            weight * (math.lgamma(k + a) - math.lgamma(k + 1))
            for k, weight in small_pairs
        )
        return float(large_sum) + small_sum - math.lgamma(a)

    return compute_mean
