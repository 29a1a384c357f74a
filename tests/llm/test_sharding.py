"""Tests for Hilbert curve indexing, shard balance and data skipping."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_ROWS, assert_input_columns_preserved, documents
from tests.support import get_physical_plan, read_records, records


def collect_validated_shards(df) -> dict[int, list[dict]]:
    """Return rows grouped by shard, asserting slots are contiguous and in Hilbert curve order."""
    rows = records(df, "shard", "slot")
    shards = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(rows))
    return shards


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{i}" for i in range(n_axes)]
    cells = create_local_df(
        spark, product(range(2**bits), repeat=n_axes), " int, ".join(axes) + " int"
    )
    indexed_df = sharding.with_hilbert_index(
        cells.withColumn("cell", F.array(*axes)), axes, bits
    )
    rows = records(indexed_df, "curve_index")
    assert [row["curve_index"] for row in rows] == list(range(2 ** (bits * n_axes)))
    assert (
        np.abs(np.diff([row["cell"] for row in rows], axis=0)).sum(axis=1) == 1
    ).all()


def test_sample_corpus_shards_have_balanced_row_counts(spark, medium_dir):
    shards = collect_validated_shards(queries.shard_manifest(spark, medium_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(medium_dir, "documents")
    }
    actual = [
        (r["doc_id"], r["size"], r["text_crc32"])
        for rows in shards.values()
        for r in rows
    ]
    assert sorted(actual) == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert (
        sorted(shards) == list(range(24))
        and np.ptp(list(map(len, shards.values()))) <= 1
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "id div 64 AS y"
    )
    sharded_df = sharding.assign_shards(grid, ["x", "y"], 16, bits=6)
    plan = get_physical_plan(sharded_df)
    assert (
        plan.count("Exchange") == 1
        and "Python" not in plan
        and "SinglePartition" not in plan
    )

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("*.parquet")
    ]
    for column_index, value in ((1, np.exp(20.5)), (2, 40)):
        ranges = [
            (group.column(column_index).statistics, group.num_rows)
            for group in row_groups
        ]
        assert (
            sum(n for stats, n in ranges if stats.min <= value <= stats.max) <= 4096 / 4
        )


def test_skewed_cell_is_split_by_weight_regardless_of_partitioning(spark, configure):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 2000, 0, id) AS x", "id % 50 AS w"
    )
    sharded_df = sharding.assign_shards(df, ["x"], 7, weight=F.col("w"), bits=3)
    shards = collect_validated_shards(sharded_df)
    shard_weights = [
        sum(row["w"] for row in shard_rows) for shard_rows in shards.values()
    ]
    assert (
        len(shard_weights) == 7
        and np.abs(shard_weights - np.mean(shard_weights)).max() < 49
    )
    assert (
        max(n for _, n in sharded_df.groupBy(F.spark_partition_id()).count().collect())
        < 400
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    resharded_df = sharding.assign_shards(
        df.repartition(5), ["x"], 7, weight=F.col("w"), bits=3
    )
    assert collect_validated_shards(resharded_df) == shards


def test_large_rows_clustered_on_curve_are_balanced_across_tasks(spark):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 20 = 0, 9000, 100) AS n_chars"
    )
    sharded_df = sharding.assign_shards(df, ["n_chars"], 4, size=F.col("n_chars"))
    task_assignments = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    chars_per_task = task_assignments.groupby("task").n_chars.sum()
    assert (
        len(chars_per_task) == 8 and chars_per_task.max() < 1.6 * chars_per_task.mean()
    )


def test_assigns_slots_to_edge_case_rows_with_null_and_nan_dimensions(spark):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*",
        "string(NULL) AS nothing",
        "if(doc_id = 3, double('NaN'), length(text)) AS size",
    )
    shards = collect_validated_shards(
        sharding.assign_shards(docs, ["nothing", "size", "a.b"], 24, bits=2)
    )
    assert [len(rows) for rows in shards.values()] == [1] * len(EDGE_CASE_ROWS)
    assert_input_columns_preserved(sum(shards.values(), []), replaced=["shard"])


def test_empty_corpus_produces_empty_manifest(spark, small_dir, tmp_path):
    empty_df = queries.table(spark, small_dir, "documents").limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.shard_manifest(spark, str(tmp_path)).collect() == []
