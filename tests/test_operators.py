"""Tests for the general-purpose operators against brute-force references."""

from __future__ import annotations

import bisect
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df
from ratelens.operators import bootstrap, estimates, variance
from ratelens.operators.components import connected_components
from ratelens.operators.histogram import compute_histogram
from ratelens.operators.lookup import join_lookup
from ratelens.operators.ranking import get_top_k_per_group, add_running_total
from ratelens.operators.spelling import suggest_city_corrections
from ratelens.queries import employers, quality
from tests.support import (
    assert_same_rows,
    column,
    run_reference_query,
    get_physical_plan,
    records,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows share a hot key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN string(id % 5000) END AS key"
    return spark.range(0, 40_000, numPartitions=16).selectExpr("id", key_expr)


def test_small_lookup_is_broadcast(skewed):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert joined_df.columns == ["id", "key", "count"]


@pytest.mark.parametrize("group_size", ["size", None])
def test_large_lookup_join_salts_hot_key(skewed, as_if_large, group_size):
    lookup_df = skewed.groupBy("key").count().withColumn("size", F.col("count"))
    joined_df = join_lookup(skewed, lookup_df, ["key"], group_size=group_size)
    assert (
        "Broadcast" not in get_physical_plan(joined_df)
        and group_size not in joined_df.columns
    )

    actual = records(joined_df.withColumn("task", F.spark_partition_id()))
    key_counts = Counter(row["key"] for row in actual if row["key"] is not None)
    assert sorted(row["id"] for row in actual) == list(range(40_000))
    assert all(row["count"] == key_counts.get(row["key"]) for row in actual)
    hot_rows_per_partition = Counter(
        row["task"] for row in actual if row["key"] == "hot"
    )
    assert max(hot_rows_per_partition.values()) <= key_counts["hot"] / 2
    other_key_partitions = {
        (row["key"], row["task"]) for row in actual if row["key"] not in ("hot", None)
    }
    assert len(other_key_partitions) == len(key_counts) - 1


def test_running_totals_are_exact_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, rng.randrange(500)]), i, rng.randrange(9)) for i in range(3000)
    ]
    df = create_local_df(spark, rows, "value int, id int, weight int")
    totals_df = add_running_total(df, ["value", "id"], F.col("weight"), "total")
    assert "SinglePartition" not in get_physical_plan(totals_df)
    actual = [row["total"] for row in records(totals_df, "value", "id")]
    assert actual == list(accumulate(weight for _, _, weight in sorted(rows)))


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        get_top_k_per_group(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize(
    "values",
    [
        [step / 100 for step in range(101)],
        [0.0, 0.5, 1.0],
        [0.3] * 4,
        [-2.5, 1e-9, 7.0],
    ],
)
def test_histogram_matches_numpy(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "value double")
    actual = records(compute_histogram(df, "value", 50), "bin")
    counts, edges = np.histogram(values, 50)
    assert [row["n"] for row in actual] == counts.tolist()
    assert [row["bin_lo"] for row in actual] + [actual[-1]["bin_hi"]] == edges.tolist()


def test_histogram_counts_all_values_when_range_is_too_narrow_for_bins(spark):
    df = create_local_df(spark, [(0.3,), (0.1 + 0.2,)], "value double")
    non_empty_bins = [
        row for row in records(compute_histogram(df, "value", 60), "bin") if row["n"]
    ]
    assert [(row["bin_lo"], row["n"]) for row in non_empty_bins] == [
        (0.3, 1),
        (0.1 + 0.2, 1),
    ]


def test_variance_share_uses_sample_variance_as_denominator(spark):
    rows = [("a", 0.0), ("a", 0.0), ("b", 1.0), ("b", 1.0)]
    df = create_local_df(spark, rows, "state string, approval_rate double")
    (row,) = variance.decompose_variance(df, ["state"]).collect()
    assert row.between_variance_share == pytest.approx(0.75)


def test_connected_components_on_chain_clique_star_and_random_graphs(spark):
    rng = random.Random(2)
    memberships = [(i + step, f"chain{i}") for i in range(150) for step in (0, 1)]
    memberships += [(1000 + i, "crowd") for i in range(300)]
    memberships += [
        (node, f"hub{i}") for i in range(1, 100) for node in (2000, 2000 + i)
    ]
    memberships += [
        (-rng.randrange(1, 200), str(rng.randrange(200))) for _ in range(220)
    ]

    groups = [{("node", node), ("link", link)} for node, link in memberships]
    merged = []
    for group in groups:
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    components = [
        sorted(name for kind, name in group if kind == "node") for group in merged
    ]

    actual = defaultdict(list)
    df = create_local_df(spark, memberships, "node long, link string")
    for row in records(connected_components(df), "node"):
        actual[row["component"]].append(row["node"])
    assert sorted(actual.values()) == sorted(
        group for group in components if len(group) > 1
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_city_corrections_count_each_candidate_at_edit_distance_one_once(spark):
    rng = random.Random(4)
    names = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("AB技", repeat=size)
    ]
    rng.shuffle(names)
    unmatched = [*names[:150], "LONG" * 500]
    known = {name: rng.randrange(3) for name in [*names[150:], "LONG" * 499 + "LON"]}

    expected = []
    for name in unmatched:
        similar_length = [other for other in known if abs(len(name) - len(other)) <= 1]
        candidates = [
            other for other in similar_length if edit_distance(name, other) == 1
        ]
        if candidates:
            best = min(candidates, key=lambda other: (-known[other], other))
            expected.append(
                {"city": name, "suggested_city": best, "n_candidates": len(candidates)}
            )

    key_schema = "state string, city string"
    actual_df = suggest_city_corrections(
        create_local_df(
            spark,
            [("CA", name, 1) for name in unmatched],
            f"{key_schema}, total_petitions long",
        ),
        create_local_df(
            spark,
            [(state, *city) for city in known.items() for state in ("CA", "NY", None)],
            f"{key_schema}, lca_applications long",
        ),
    )
    assert_same_rows(records(actual_df.drop("state", "total_petitions")), expected)


def test_bootstrap_standard_errors_match_naive_resampling(spark):
    rng = np.random.default_rng(5)
    y_true = np.where(rng.random(3000) < 0.8, 1.0, rng.random(3000))
    y_pred = 0.7 + 0.2 * y_true + rng.normal(0, 0.03, 3000)
    rows = [("noisy", *pair) for pair in zip(y_true.tolist(), y_pred.tolist())]
    rows += (
        [("constant", 1.0, 0.9)] * 30
        + [("short", 0.5, 0.4)] * 29
        + [("short", None, 0.4)]
    )
    df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id long, model string, y_true double, y_pred double",
    )
    actual = records(bootstrap.score_with_standard_errors(df, ["model"], "id"), "model")
    constant, noisy = actual

    sample_indices = rng.integers(3000, size=(2000, 3000))
    errors = (y_true - y_pred)[sample_indices]
    r2 = 1 - (errors**2).mean(axis=1) / y_true[sample_indices].var(axis=1)
    assert noisy["r2_error"] == pytest.approx(r2.std(), rel=0.15)
    assert noisy["mae_error"] == pytest.approx(
        np.abs(errors).mean(axis=1).std(), rel=0.15
    )
    assert (constant["r2_error"], constant["mae_error"]) == pytest.approx((0, 0))
    assert_same_rows(
        records(
            bootstrap.score_with_standard_errors(df.repartition(5), ["model"], "id")
        ),
        actual,
    )


def test_approx_distinct_employers_are_within_tolerance(spark, medium_dir):
    names_by_group = defaultdict(list)
    for row in run_reference_query("clean_filings", medium_dir):
        for key in ((row["state"], row["city"]), (row["state"], None), (None, None)):
            names_by_group[key].append(row["employer"])

    actual = records(employers.approx_distinct_employers(spark, medium_dir))
    assert len(actual) == len(names_by_group)
    for row in actual:
        names = names_by_group[row["state"], row["city"]]
        assert (
            row["level"]
            == ("city", "state", "all")[[row["state"], row["city"]].count(None)]
        )
        assert row["n_filings"] == len(names)
        assert row["approx_employers"] == pytest.approx(
            len(set(names)), rel=0.05, abs=2
        )


def test_empty_name_counts_as_distinct_employer(spark):
    rows = [("CA", "X", ""), ("CA", "X", "A"), ("CA", "X", "A")]
    df = create_local_df(spark, rows, "state string, city string, employer string")
    assert column(
        estimates.estimate_distinct_employers(df), "approx_employers", "level"
    ) == [2, 2, 2]


def test_approx_heavy_employers_finds_all_heavy_hitters(spark, medium_dir):
    totals = Counter()
    for row in run_reference_query("clean_filings", medium_dir):
        totals[row["employer"]] += row["total_petitions"]
    expected = [
        {"employer": name, "approx_petitions": total, "all_petitions": totals.total()}
        for name, total in totals.items()
        if total >= 0.002 * totals.total()
    ]
    assert_same_rows(
        records(employers.approx_heavy_employers(spark, medium_dir)), expected
    )


def test_approx_wage_quantiles_are_within_rank_error_bound(spark, medium_dir):
    wages = defaultdict(list)
    for row in run_reference_query("tidy_enrichment", medium_dir):
        if row["wage"] is not None:
            for state in {row["state"], None}:
                bisect.insort(wages[state], row["wage"])

    actual = records(quality.approx_wage_quantiles(spark, medium_dir))
    assert len(actual) == len(wages) * len(estimates.WAGE_PERCENTILES)
    for row in actual:
        sorted_wages = wages[row["state"]]
        ranks = [
            rank
            for rank, wage in enumerate(sorted_wages, start=1)
            if wage == row["wage"]
        ]
        rank_error = min(
            abs(rank - len(sorted_wages) * row["percent"] / 100) for rank in ranks
        )
        assert row["n"] == len(sorted_wages)
        assert rank_error <= 0.002 * len(sorted_wages) + 1
