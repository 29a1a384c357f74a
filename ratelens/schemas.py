"""Schemas of the input tables and files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Maps release file headers, in published order, to column names.
FILING_HEADERS = {
    "Line by line": "row_id",
    "Fiscal Year": "fiscal_year",
    "Employer (Petitioner) Name": "employer",
    "Tax ID": "tax_id",
    "Industry (NAICS) Code": "naics",
    "Petitioner City": "city",
    "Petitioner State": "state",
    "Petitioner Zip Code": "zip",
    "Initial Approval": "initial_approval",
    "Initial Denial": "initial_denial",
    "Continuing Approval": "continuing_approval",
    "Continuing Denial": "continuing_denial",
    "Total Approvals": "total_approvals",
    "Total Denials": "total_denials",
    "Approval Rate": "approval_rate",
    "Denial Rate": "denial_rate",
}
FILING_COLUMNS = tuple(FILING_HEADERS.values())

COUNT_COLUMNS = (
    "initial_approval",
    "initial_denial",
    "continuing_approval",
    "continuing_denial",
    "total_approvals",
    "total_denials",
)
RATE_COLUMNS = ("approval_rate", "denial_rate")

ENRICHMENT_TYPES = {
    "employer_state": "string",
    "employer_city": "string",
    "avg_annual_wage": "double",
    "lca_applications": "bigint",
    "population": "double",
    "density": "double",
    "avg_rent_2022": "double",
    "employed_pct": "double",
    "unemployed_z": "double",
}
ENRICHMENT_HEADERS = {name.upper(): name for name in ENRICHMENT_TYPES}

CITY_KEYS = ("state", "city")
SEGMENT_COLUMNS = ("state", "naics_code", "size_bucket")

_FILING_TYPES = dict.fromkeys(FILING_COLUMNS, "string")
_FILE_TYPES = {"file_id": "bigint", "content": "binary"}

# Required columns of each input table. Extra columns are allowed.
TABLE_SCHEMAS = {
    "filings_raw": {"filing_id": "bigint", **_FILING_TYPES},
    "filing_updates": {
        "update_id": "bigint",
        "filing_id": "bigint",
        "issued_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **_FILING_TYPES,
    },
    "enrichment_raw": {"source_order": "bigint", **ENRICHMENT_TYPES},
    "filing_files": _FILE_TYPES,
    "enrichment_files": _FILE_TYPES,
    "holdout_predictions": {
        "prediction_id": "bigint",
        "run_id": "bigint",
        "model": "string",
        "y_true": "double",
        "y_pred": "double",
        **dict.fromkeys(SEGMENT_COLUMNS, "string"),
    },
    "importance_scores": {
        "study_id": "bigint",
        "spec": "string",
        "feature": "string",
        "importance": "double",
    },
    "metric_docs": {"doc_id": "bigint", "body": "string"},
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Fail fast with an error listing every required column that is missing from `df`."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(
            f"{input_name}: missing required column(s) {', '.join(missing)}"
        )


def get_filing_keys(filings_df: DataFrame) -> tuple[str, ...]:
    """Return the key columns: `filing_id` if present, otherwise `file_id` and `record_no`."""
    return (
        ("filing_id",)
        if "filing_id" in filings_df.columns
        else ("file_id", "record_no")
    )
