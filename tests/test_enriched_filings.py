"""Tests for enriching filings with city aggregates: data skew, null join keys and shuffles."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.operators import cities
from ratelens.operators.lookup import BROADCAST_SETTING
from ratelens.queries.cities import enriched_filings
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    append_table_file,
    run_reference_query,
    make_filing,
    get_physical_plan,
    records,
    create_table_df,
    write_tables,
)

N_FILES = 8
N_FILINGS = 4_000
# Synthetic wage data for one city.
WAGES = [
    {
        "employer_state": "CA",
        "employer_city": "Springfield",
        "avg_annual_wage": 90_000.0,
    }
]


@pytest.fixture
def skewed_dir(tmp_path, configure) -> str:
    """Write skewed synthetic filings: half in one city and a third from one of its employers.

    The broadcast threshold is lowered so that only a lookup table of a few rows is broadcast.
    """
    configure({**LARGE_TABLE_SETTINGS, BROADCAST_SETTING: "4000"})
    configure({"spark.sql.files.minPartitionNum": str(N_FILES)})
    rows = [
        make_filing(
            1 + i % 5,
            i % 7,
            filing_id=i,
            employer="Acme" if i % 6 < 2 else f"Firm {i % 101}" if i % 101 else None,
            city=(
                "Springfield"
                if i % 6 < 3
                else f"Town {i % 202 // 2}" if i % 11 else None
            ),
        )
        for i in range(N_FILINGS)
    ]
    rows_per_file = N_FILINGS // N_FILES
    for start in range(0, N_FILINGS, rows_per_file):
        append_table_file(tmp_path, "filings_raw", rows[start : start + rows_per_file])
    return write_tables(tmp_path, enrichment_raw=WAGES)


def test_city_aggregates_are_shuffled_by_city_not_employer(spark, skewed_dir):
    plan = get_physical_plan(enriched_filings(spark, skewed_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert len(shuffle_keys) == len(re.findall(r"\bSort \[", plan)) == 2
    assert not any("employer" in keys for keys in shuffle_keys)


def test_skewed_city_and_employer_are_split_across_partitions(spark, skewed_dir):
    enriched_df = enriched_filings(spark, skewed_dir)
    actual = records(enriched_df.withColumn("task", F.spark_partition_id()))
    partition_sizes = Counter(row.pop("task") for row in actual)
    assert max(partition_sizes.values()) < N_FILINGS / 4
    assert_same_rows(actual, run_reference_query("enriched_filings", skewed_dir))


@pytest.mark.parametrize("n_other_cities", [0, 500])
def test_null_join_keys_do_not_match_and_duplicates_are_counted(spark, n_other_cities):
    rows = [
        (1, "CA", "SPRINGFIELD", "A", 1, 1),
        (1, "CA", "SPRINGFIELD", "A", 1, 1),
        (2, "CA", "SPRINGFIELD", "", 2, 1),
        (3, "CA", "SPRINGFIELD", None, 2, 0),
        (4, "CA", None, "A", 1, 1),
        (5, None, "SPRINGFIELD", "A", 1, 1),
        (6, "CA", "", "A", 1, 1),
        *((7 + i, "NY", f"TOWN {i}", "A", 1, 1) for i in range(n_other_cities)),
    ]
    key_schema = "filing_id long, state string, city string, employer string"
    filings_df = create_local_df(
        spark, rows, f"{key_schema}, total_petitions long, total_approvals long"
    )
    wages_df = cities.roll_up_enrichment(
        create_table_df(spark, "enrichment_raw", WAGES)
    )
    actual = records(cities.enrich_filings(filings_df, wages_df), "filing_id")
    assert [(row["matched"], row["avg_wage"], row["peer_rate"]) for row in actual] == [
        *[(True, 90_000.0, 0.25)] * 2,
        (True, 90_000.0, 0.5),
        *[(None, None, None)] * 3,
        *[(False, None, None)] * (1 + n_other_cities),
    ]
