"""Employer-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import decisions, employers, estimates
from ratelens.plans import extracts
from ratelens.queries import inputs
from ratelens.sources.store import ArtifactStore


def employer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each named employer's volume, approval rate, locations, years and main industry."""
    return employers.build_employer_profiles(inputs.filings(spark, data_dir))


def top_employers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's top ten employers by volume, with its approval rate excluding each one."""
    return employers.get_top_employers_by_state(inputs.filings(spark, data_dir))


def employer_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for lower approval rates at small employers, controlling for state, industry and year."""
    return decisions.audit_by_employer_size(inputs.features(spark, data_dir))


def prior_denial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each filing with its employer's history from prior years."""
    store = ArtifactStore.scratch(spark, "history")
    return extracts.write_employer_history(inputs.filings(spark, data_dir), store)


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name variants that refer to the same employer."""
    return employers.cluster_employer_names(inputs.filings(spark, data_dir))


def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employer count per city, per state and overall."""
    return estimates.estimate_distinct_employers(inputs.filings(spark, data_dir))


def approx_heavy_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: employers that file at least 0.2% of all petitions."""
    return estimates.find_heavy_hitter_employers(inputs.filings(spark, data_dir))
