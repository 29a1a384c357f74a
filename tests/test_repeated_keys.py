"""Test duplicate filing detection and the shuffles it requires."""

from __future__ import annotations

import re

import pytest

from ratelens.operators import quality
from ratelens.operators.cleaning import clean
from ratelens.operators.lookup import is_hot_key_candidate
from ratelens.queries.quality import repeated_filing_keys
from ratelens.schemas import COUNT_COLUMNS
from ratelens.sources.tables import load
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_filing,
    get_physical_plan,
    create_raw_filings_df,
    records,
    write_tables,
)

# All filings are synthetic. With this many unique keys, a key with a few dozen rows is not hot.
UNIQUE_EMPLOYER_FILINGS = [make_filing(employer=f"Single {i}") for i in range(3000)]


def test_duplicate_detection_shuffles_and_sorts_once_without_derived_columns(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, filings_raw=[*UNIQUE_EMPLOYER_FILINGS, make_filing(), make_filing()]
    )
    plan = get_physical_plan(
        quality.find_duplicate_keys(clean(load(spark, data_dir, "filings_raw")))
    )
    assert plan.count("Exchange") == len(re.findall(r"\bSort \[", plan)) == 1
    assert "naics_label" not in plan


@pytest.mark.parametrize("n_copies", [2, 1000])
def test_duplicates_are_counted_consistently_for_regular_and_hot_keys(
    spark, tmp_path, n_copies
):
    compared_columns = (
        "row_id",
        "tax_id",
        "naics",
        "zip",
        *COUNT_COLUMNS,
        "denial_rate",
    )
    null_fields = dict.fromkeys(
        ("employer", "city", "fiscal_year", "tax_id", "naics", "zip")
    )
    rows = [
        *UNIQUE_EMPLOYER_FILINGS,
        *[make_filing()] * n_copies,
        make_filing(employer=" acme", approval_rate="0.5"),
        *(make_filing(**{name: "7"}) for name in compared_columns),
        *(
            make_filing(naics=naics)
            for naics in ("54 - Trade", "54 -  Services", "", None)
        ),
        *[make_filing(**null_fields)] * 2,
        make_filing(**{**null_fields, "tax_id": ""}),
        make_filing(fiscal_year=None),
    ]
    data_dir = write_tables(tmp_path, filings_raw=rows)
    duplicates_df = repeated_filing_keys(spark, data_dir)
    assert ("Union" in get_physical_plan(duplicates_df)) == (n_copies == 1000)
    actual = records(duplicates_df, "employer")
    assert [(row["n_versions"], row["surplus_petitions"]) for row in actual] == [
        (16, n_copies),
        (2, 1),
    ]
    assert_same_rows(actual, run_reference_query("repeated_filing_keys", data_dir))


def test_counts_rows_with_duplicate_or_null_ids(spark):
    rows = [
        *UNIQUE_EMPLOYER_FILINGS,
        *(make_filing(3, filing_id=filing_id) for filing_id in (9, 9, None)),
    ]
    (row,) = quality.find_duplicate_keys(
        clean(create_raw_filings_df(spark, rows))
    ).collect()
    assert (row.n_rows, row.first_filing_id, row.n_versions, row.surplus_petitions) == (
        3,
        9,
        1,
        6,
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_detects_hot_key_with_few_false_positives(spark, hot_key):
    df = spark.range(10_000).selectExpr(
        "id", f"if(id % 5 = 0, {hot_key}, string(id)) AS key"
    )
    candidates_df = df.filter(is_hot_key_candidate(df, ["key"]))
    assert candidates_df.filter("id % 5 = 0").count() == 2000
    assert candidates_df.count() < 2200
