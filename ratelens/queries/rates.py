"""Approval rate aggregations and variance decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import rates, variance
from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_row_features
from ratelens.queries import inputs
from ratelens.sources.tables import load


def rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by pooled approval rate, lowest first."""
    return rates.rank_states_by_rate(inputs.filings(spark, data_dir))


def rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries with at least 100 petitions by pooled approval rate."""
    return rates.rank_industries_by_rate(inputs.filings(spark, data_dir))


def rate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top and bottom ten states by approval rate, with the mean across all states."""
    return rates.get_top_and_bottom_states(rate_by_state(spark, data_dir))


def state_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year trend in each state's approval rate and rank."""
    return rates.compute_state_trend(inputs.filings(spark, data_dir))


def rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates and employer counts by year, region, industry and size, with all subtotals."""
    return rates.cube(inputs.load_row_features(spark, data_dir))


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of filing approval rates with 50 equal-width bins."""
    return rates.rate_histogram(inputs.filings(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise approval rates: counts, mean and pooled rate, dispersion and share near 100%."""
    raw = load(spark, data_dir, "filings_raw")
    return rates.target_summary(add_row_features(clean(raw)), raw.count())


def variance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the between-group variance share for state, region, industry and size."""
    shares = variance.decompose_variance(inputs.load_row_features(spark, data_dir))
    return shares.select("grouping", "between_variance_share", "n_groups")


def variance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly variance shares and chance baselines, including for ZIP area and employer."""
    return variance.decompose_variance_by_year(
        inputs.load_row_features(spark, data_dir)
    )


def aggregation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose variance across the nested state, city, employer and filing levels."""
    return variance.decompose_nested_variance(inputs.filings(spark, data_dir))


def attach_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's rate with the group means for its state, region, industry and size."""
    with_means = variance.add_group_means(inputs.load_row_features(spark, data_dir))
    return with_means.select(
        "filing_id", "approval_rate", *variance.GROUP_MEANS.values()
    )


def group_mean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate leave-one-out group means as baseline predictors for model comparison."""
    return variance.score_leave_one_out_baselines(
        inputs.load_row_features(spark, data_dir)
    )
