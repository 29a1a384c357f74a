"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from ratelens.operators.cleaning import clean
from ratelens.operators.features import add_row_features
from ratelens.queries import build_catalog
from ratelens.sources.tables import load, ensure_parallelism
from tests.support import get_physical_plan

MAX_JIT_METHOD_BYTES = 8000


def test_rate_by_state_uses_column_pruning_and_partial_aggregation(spark, small_dir):
    plan = get_physical_plan(build_catalog()["rate_by_state"](spark, small_dir))
    assert (
        "ReadSchema: struct<state:string,total_approvals:string,total_denials:string>"
        in plan
    )
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "variance_by_year",
        "aggregation_loss",
        "rate_cube",
        "employer_profile",
        "city_filings",
    ],
)
def test_multiple_groupings_share_one_scan_without_joins_or_windows(
    spark, small_dir, name
):
    plan = get_physical_plan(build_catalog()[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Window|Python", plan)


def test_rate_cube_never_partitions_by_employer_alone(spark, small_dir):
    plan = get_physical_plan(build_catalog()["rate_cube"](spark, small_dir))
    assert all(
        "naics_code" in keys for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [("holdout_split", 0), ("residual_summary", 1), ("stage_counts", 2)],
)
def test_no_input_is_scanned_twice(spark, small_dir, name, n_scans):
    assert (
        get_physical_plan(build_catalog()[name](spark, small_dir)).count("FileScan")
        == n_scans
    )


def test_cleaning_avoids_shuffle_when_input_has_enough_splits(
    spark, configure, small_dir
):
    configure({"spark.sql.files.maxPartitionBytes": "128"})
    raw_df = ensure_parallelism(load(spark, small_dir, "filings_raw"))
    assert "Exchange" not in get_physical_plan(add_row_features(clean(raw_df)))


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    add_row_features(clean(load(spark, small_dir, "filings_raw"))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
