"""Data quality checks on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import city_audit, estimates, quality
from ratelens.operators.cleaning import clean
from ratelens.plans import ingest
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load, ensure_parallelism


def rejected_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw filings dropped during cleaning, each with its rejection reason."""
    raw = load(spark, data_dir, "filings_raw")
    return ingest.quarantine_rejected(
        raw, ArtifactStore.scratch(spark, "rejected")
    ).select(
        "filing_id",
        "reason",
        "unreadable_total",
        "employer",
        "state",
        "total_approvals",
        "total_denials",
    )


def filing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, padded, unparseable and distinct values per raw column and year."""
    return quality.profile_columns(
        ensure_parallelism(load(spark, data_dir, "filings_raw"))
    )


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List filings whose totals or published rate do not reconcile with their counts."""
    return quality.find_inconsistent_counts(load(spark, data_dir, "filings_raw"))


def repeated_filing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (employer, city, year) keys and the overcount from exact duplicates."""
    return quality.find_duplicate_keys(
        clean(ensure_parallelism(load(spark, data_dir, "filings_raw")))
    )


def enrichment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cities whose source rows have conflicting values for an indicator."""
    return city_audit.find_indicator_conflicts(load(spark, data_dir, "enrichment_raw"))


def wage_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-state impact of excluding wages above the cap."""
    return city_audit.wage_cap_effect(load(spark, data_dir, "enrichment_raw"))


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the uncapped wages to assess the cap and detect mixed units."""
    return estimates.estimate_wage_quantiles(load(spark, data_dir, "enrichment_raw"))
