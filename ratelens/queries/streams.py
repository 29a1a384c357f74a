"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.aggregates import petition_sums
from ratelens.sources.store import ArtifactStore
from ratelens.streaming.jobs import StreamingJobs


def stream_filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean release files as they arrive and aggregate the clean filings per file."""
    clean_df = _create_streaming_jobs(spark, data_dir).clean_files()
    return clean_df.groupBy("file_id").agg(
        F.expr("count(*) AS n_filings"),
        *petition_sums(),
        F.expr("max(record_no) AS last_record_no"),
    )


def stream_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update approval rates by state and year from the raw filings stream."""
    return _create_streaming_jobs(spark, data_dir).state_rates()


def stream_city_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the merged city table from the raw filings stream."""
    return _create_streaming_jobs(spark, data_dir).city_merged()


def stream_employer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each employer's petition total from the update feed."""
    return _create_streaming_jobs(spark, data_dir).employer_totals()


def stream_weekly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the update feed by week of issue and region for monitoring."""
    return _create_streaming_jobs(spark, data_dir).weekly_updates()


def _create_streaming_jobs(spark: SparkSession, data_dir: str) -> StreamingJobs:
    return StreamingJobs(data_dir, ArtifactStore.scratch(spark, "stream"))
