"""Intermediate results, persisted in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure the session has a checkpoint directory and return its path.

    Only local mode, where all tasks share a disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratelens-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/ratelens/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_observe(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate aggregates over it in the same pass."""
    observed_df, observation = observe(df, **aggregates)
    return checkpoint(observed_df), observation.get


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a scratch Parquet table so later scans benefit from column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_observe(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` as a scratch table and evaluate aggregates over it in the same pass.

    Unlike a checkpoint, a table has actual size statistics. Iterative self-joins need them
    because size estimates would otherwise multiply on every iteration.
    """
    observed_df, observation = observe(df, **aggregates)
    return materialize_table(observed_df, label), observation.get


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` as a scratch table and return the table and its row count."""
    materialized_df, metrics = materialize_and_observe(df, label, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, rows_at_once: int
) -> DataFrame:
    """Write `rows` to a scratch table in batches, so they need not all fit in memory."""
    paths = []
    for batch in batched(rows, rows_at_once):
        paths.append(new_scratch_path(spark, "rows"))
        create_local_df(spark, batch, schema).write.parquet(paths[-1])
    return spark.read.schema(schema).parquet(*paths)


def observe(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to be evaluated by the next action on the returned DataFrame."""
    observation = Observation()
    columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *columns), observation
