"""Tests for cleaning and feature rules against hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from ratelens.operators.cleaning import clean, standardize_filings
from ratelens.operators.features import add_features, add_row_features
from ratelens.operators.quality import get_rejected_rows
from ratelens.schemas import FILING_COLUMNS, MissingColumnError
from ratelens.settings import DEFAULTS, FeatureConfig, apply_overrides
from tests.awkward import NO_BREAK_SPACE, IDEOGRAPHIC_SPACE
from tests.support import column, make_filing, create_raw_filings_df, records


def standardise_values(
    spark, input_col: str, cases: dict, output_col: str | None = None
) -> dict:
    """Map each raw `input_col` value in `cases` to its standardized value, or to `output_col` if given."""
    raw_df = create_raw_filings_df(
        spark, [make_filing(**{input_col: value}) for value in cases]
    )
    return dict(
        zip(
            cases,
            column(
                add_row_features(standardize_filings(raw_df)), output_col or input_col
            ),
        )
    )


def test_keys_are_trimmed_and_uppercased_with_unicode_rules(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        f"\t acme{NO_BREAK_SPACE}{IDEOGRAPHIC_SPACE}\n": "ACME",
        "a  b": "A  B",
        "straße": "STRASSE",
        f"x{zero_width}": f"X{zero_width}",
        " ": "",
        None: "NAN",
    }
    assert standardise_values(spark, "employer", cases) == cases


def test_employer_known_is_false_only_for_unknown_placeholder(spark):
    cases = {" unknown": False, None: True, "Unknown Inc": True}
    assert standardise_values(spark, "employer", cases, "employer_known") == cases


def test_counts_are_truncated_and_invalid_values_default_to_zero(spark):
    cases = {
        "7": 7,
        "3.9": 3,
        "-3.9": -3,
        "+2": 2,
        "4e1": 40,
        " 5\n": 5,
        "0000000000008": 8,
    }
    cases |= {"999999999999": 999_999_999_999, "999999999999.9": 999_999_999_999}
    cases |= dict.fromkeys(
        ["1,234", "1d", "1 2", "1e", "1000000000000", "-1e12", "NaN", None], 0
    )
    assert standardise_values(spark, "initial_approval", cases) == cases


def test_unparseable_year_is_null(spark):
    cases = {"2021.0": 2021, " 2021": 2021, "FY21": None, None: None}
    assert standardise_values(spark, "fiscal_year", cases) == cases


def test_naics_is_split_on_first_separator(spark):
    codes = {"62 - Health - Care": "62", "31-33": "31-33", "52 - ": "52", None: "nan"}
    labels = {
        "62 - Health - Care": "Health - Care",
        "31-33": None,
        "52 - ": "",
        None: None,
    }
    assert standardise_values(spark, "naics", codes, "naics_code") == codes
    assert standardise_values(spark, "naics", labels, "naics_label") == labels


def test_zip_codes_are_zero_padded_but_not_truncated(spark):
    cases = {
        "2139.0": "02139",
        "94105-1234": "94105",
        "941051234": "941051234",
        "abc": None,
    }
    assert standardise_values(spark, "zip", cases) == cases


def test_manufacturing_naics_range_is_not_stem(spark):
    cases = {"54 - x": 1, "339015": 1, "31-33 - x": 0, "Other": 0, None: 0}
    assert standardise_values(spark, "naics", cases, "is_stem") == cases


def test_states_map_to_regions(spark):
    cases = {
        "dc": "South",
        "VT": "Northeast",
        "ND": "Midwest",
        "HI": "West",
        "PR": "Other",
    }
    assert standardise_values(spark, "state", cases, "region") == cases


def test_size_buckets_include_upper_bound(spark):
    cases = {"1": "single", "2": "small", "5": "small", "6": "medium", "25": "medium"}
    cases |= {"26": "large", "100": "large", "101": "mega"}
    assert standardise_values(spark, "total_approvals", cases, "size_bucket") == cases


def test_every_raw_filing_is_either_valid_or_rejected(spark):
    raw_df = create_raw_filings_df(
        spark,
        [
            make_filing(3, 1, state=" ca", approval_rate="0.1"),
            make_filing(state="XX"),
            make_filing(state="Texas"),
            make_filing(state=None),
            make_filing(0, 0),
            make_filing("1,234", 0, state=None),
        ],
    )
    assert column(clean(raw_df), "approval_rate") == [0.75, 1.0]
    rejected_rows = records(get_rejected_rows(raw_df), "filing_id")
    assert [
        (row["filing_id"], row["reason"], row["unreadable_total"])
        for row in rejected_rows
    ] == [
        (3, "bad_state", False),
        (4, "bad_state", False),
        (5, "no_outcome", False),
        (6, "no_outcome", True),
    ]
    assert set(FILING_COLUMNS) <= rejected_rows[0].keys()


def test_near_perfect_and_any_denial_can_both_be_set(spark):
    raw_df = create_raw_filings_df(
        spark,
        [
            make_filing(999, 1),
            make_filing(1, employer=" ACME "),
            make_filing(employer="B"),
        ],
    )
    first_row = records(add_features(clean(raw_df)), "filing_id")[0]
    assert (
        first_row["near_perfect"],
        first_row["any_denial"],
        first_row["employer_total"],
    ) == (1, 1, 1001)
    assert first_row["log_employer_total"] == pytest.approx(math.log(1002))


def test_feature_rules_are_configurable(spark):
    config = FeatureConfig(
        stem_prefixes=("31",), size_labels=("few", "many"), size_edges=(2,)
    )
    raw_df = create_raw_filings_df(spark, [make_filing(3, naics="31-33 - Factories")])
    (row,) = records(add_row_features(clean(raw_df), config))
    assert (row["is_stem"], row["size_bucket"]) == (1, "many")


def test_missing_columns_fail_fast_with_column_names(spark):
    with pytest.raises(MissingColumnError, match="tax_id, total_denials"):
        clean(create_raw_filings_df(spark, []).drop("total_denials", "tax_id"))


def test_overrides_apply_to_nested_settings_and_reject_unknown_keys():
    settings = apply_overrides(DEFAULTS, {"city_study": {"forest": {"n_trees": 5}}})
    assert settings.city_study.forest.n_trees == 5
    assert settings.city_study.boosting == DEFAULTS.city_study.boosting
    with pytest.raises(ValueError, match="wage_limit"):
        apply_overrides(DEFAULTS, {"merge": {"wage_limit": 1}})
