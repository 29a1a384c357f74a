"""Tests for the cube aggregation: parity with Spark's built-in cube and shuffle volume."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratelens.operators import rates

N_FILINGS = 4_000


@pytest.fixture
def features(spark):
    """Create synthetic filings, two for most employers, some with a null fiscal year."""
    return spark.range(N_FILINGS, numPartitions=2).selectExpr(
        "string(if(id < 200, 0, id DIV 2)) AS employer",
        "nullif(id % 3, 0) AS fiscal_year",
        "string(id % 5 % 2) AS region",
        "string(id % 7 % 2) AS naics_code",
        "string(id % 11 % 2) AS size_bucket",
        "1 + id % 4 AS total_petitions",
        "id % 2 AS total_approvals",
    )


def count_shuffled_rows(plan) -> int:
    """Count the shuffle records written by a plan, which must be executed and have no branches."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    upstream_count = (
        0 if plan.children().isEmpty() else count_shuffled_rows(plan.children().head())
    )
    return upstream_count + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_employers_are_not_shuffled_once_per_grouping_set(features):
    cube_df = rates.cube(features)
    cube_df.collect()
    assert (
        N_FILINGS
        < count_shuffled_rows(cube_df._jdf.queryExecution().executedPlan())
        < 3 * N_FILINGS
    )


@pytest.mark.parametrize(
    "dimensions", [rates.CUBE_DIMENSIONS, ["naics_code"], ["fiscal_year"]]
)
def test_cube_matches_builtin_cube(features, dimensions):
    expected_df = features.cube(*dimensions).agg(
        F.count("*"), F.countDistinct("employer"), F.sum("total_petitions")
    )
    actual_df = rates.cube(features, dimensions).select(
        *dimensions, "n_filings", "n_employers", "petitions"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )


def test_sectors_are_shuffled_in_one_row_per_employer(features):
    sectors_df = features.withColumn(
        "naics_code", F.expr("if(naics_code = '0', '54', '31-33')")
    )
    cube_df = rates.cube(sectors_df)
    cube_df.collect()
    assert (
        count_shuffled_rows(cube_df._jdf.queryExecution().executedPlan())
        < 1.7 * N_FILINGS
    )


def test_free_text_naics_does_not_grow_employer_cell_sets(features):
    high_cardinality_df = features.withColumns(
        {"employer": F.lit("A"), "naics_code": F.expr("uuid()")}
    )
    (max_cells,) = (
        rates.build_employer_cells(high_cardinality_df)
        .agg(F.max(F.size("cells")))
        .first()
    )
    assert (
        max_cells
        == features.select("fiscal_year", "region", "size_bucket").distinct().count()
    )


@pytest.mark.parametrize(
    "dimensions", [rates.CUBE_DIMENSIONS, ["naics_code", "city", "region"]]
)
def test_cube_handles_mixed_sectors_free_text_nulls_and_duplicates(
    features, dimensions
):
    # Synthetic NAICS codes, some intentionally malformed.
    codes = "array('54', '31-33', 'nan', '5415', '54 ', '', NULL)"
    mixed_df = features.withColumns(
        {
            "naics_code": F.expr(f"{codes}[pmod(hash(employer, total_petitions), 7)]"),
            "city": F.expr("nullif(size_bucket, '0')"),
            "employer": F.expr("nullif(right(employer, 3), '7')"),
        }
    )
    mixed_df = mixed_df.union(mixed_df.filter("total_approvals = 1"))
    expected_df = mixed_df.cube(*dimensions).agg(
        F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)),
        F.count("*"),
        F.countDistinct(F.struct("employer")),
        F.sum("total_petitions"),
        F.sum("total_approvals"),
    )
    actual_df = rates.cube(mixed_df, dimensions).replace("all", "", "grouped_by")
    actual_df = actual_df.select(
        *dimensions, "grouped_by", "n_filings", "n_employers", "petitions", "approvals"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )
