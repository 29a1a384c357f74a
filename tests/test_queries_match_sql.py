"""Compare each query that has a SQL equivalent with DuckDB's result for that SQL.

A single query leaves most cores idle, so the selected test cases run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ratelens.queries import build_catalog, sql, steps
from tests import awkward
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_df_matches_table,
    make_filing,
    run_sql,
    write_tables,
)

QUERIES = build_catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
END_TO_END_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ != steps.__name__
]
STATISTICS_QUERIES = [
    "variance_decomposition",
    "variance_by_year",
    "aggregation_loss",
    "group_mean_baselines",
    "target_summary",
    "rate_histogram",
    "rate_extremes",
]
NON_ANSI_AUCKLAND_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

# Maps each scenario to (dataset name, session settings, queries to check).
SCENARIOS = {
    "sample": ("sample", {}, END_TO_END_QUERIES),
    "awkward_as_if_large": ("awkward", LARGE_TABLE_SETTINGS, QUERIES_WITH_SQL),
    "empty": ("empty", {}, END_TO_END_QUERIES),
    "one_filing": ("one_filing", {}, STATISTICS_QUERIES),
    "equal_rates": ("equal_rates", {}, STATISTICS_QUERIES),
    "without_ansi_or_utc": (
        "awkward",
        NON_ANSI_AUCKLAND_SETTINGS,
        [
            "filing_features",
            "city_merged",
            "residual_histogram",
            "stream_weekly_updates",
        ],
    ),
}
CASES = [
    (scenario, name) for scenario, (_, _, names) in SCENARIOS.items() for name in names
]


@pytest.fixture(scope="module")
def folders(small_dir, tmp_path_factory) -> dict[str, str]:
    equal_rate_filings = [
        make_filing(9, 1, state=f"A{i % 3}", zip=None) for i in range(7)
    ]
    datasets = {
        "awkward": awkward.make_tables(),
        "empty": {},
        "one_filing": {"filings_raw": equal_rate_filings[:1]},
        "equal_rates": {"filings_raw": equal_rate_filings},
    }
    return {
        "sample": small_dir,
        **{
            name: write_tables(tmp_path_factory.mktemp(name), **datasets[name])
            for name in datasets
        },
    }


@pytest.fixture(scope="module")
def checks(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    sessions = {scenario: spark.newSession() for scenario in SCENARIOS}
    for scenario, (_, settings, _) in SCENARIOS.items():
        for key, value in settings.items():
            sessions[scenario].conf.set(key, value)

    def assert_matches_sql(scenario: str, name: str) -> None:
        data_dir = folders[SCENARIOS[scenario][0]]
        actual_df = QUERIES[name](sessions[scenario], data_dir)
        assert_df_matches_table(actual_df, run_sql(sql.build_statement(name), data_dir))

    selected_cases = [
        (item.callspec.params["scenario"], item.callspec.params["name"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(assert_matches_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_query_matches_reference_sql(checks, scenario, name):
    checks[scenario, name].result()
