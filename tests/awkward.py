"""Synthetic input tables with edge cases and deliberately malformed values."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from ratelens.schemas import COUNT_COLUMNS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NON_BMP_CHAR = "\N{ROCKET}"

EMPLOYERS = [
    *["Giant Corp"] * 12,
    *(f"Firm {number}" for number in range(14)),
    *[
        " giant corp\t",
        "unknown",
        "",
        " ",
        None,
        "nan",
        'Say "when", Inc',
        "Two\nLines",
        "é技研",
    ],
    "Long " * 900,
]
CITIES = [
    *["Metropolis"] * 6,
    *[
        f"{NO_BREAK_SPACE}metropolis{IDEOGRAPHIC_SPACE}",
        "Metropolsi",
        "Metroppolis",
        "Metropoli",
        "Netropolis",
    ],
    *[
        "Aa",
        "Aaa",
        "Ab",
        "B",
        f"Port {NON_BMP_CHAR}",
        "Cañada",
        "Canada",
        "",
        None,
        "nan",
    ],
]
KNOWN_CITIES = [
    "Metropolis",
    "metropolis ",
    "Aa",
    "A",
    "Port X",
    "Cañada",
    "B",
    "",
    None,
    "nan",
]
STATES = [
    *["CA"] * 6,
    "NY",
    "NY",
    " ny",
    "TX",
    "dc",
    "PR",
    "XX",
    NON_BMP_CHAR * 2,
    "N.Y.",
    "C",
    "",
    None,
]
INDUSTRIES = [
    *["54 - Advice, Research, and Engineering Work for Outside Clients"] * 4,
    "54 - Advice, Research, and Engineering Work for Outside Firms",
    *[
        "31-33 - Factories",
        " 62  -  Clinics - Care ",
        '81 - "Personal" \\ Help',
        "52 - ",
        "Other",
    ],
    *["71 - Two\r\nLines", "# - #hash", " - ", "", None],
]
COUNTS = [
    *["0", "0", "0", "1", "1", "2", "5", "6", "25", "26", "100", "101", "999"],
    *["3.9", "+2", "4e0", " 7 ", f"{NO_BREAK_SPACE}8", ".5", "2.", "-1", "-0.9", "007"],
    *[
        "1,207",
        "1d",
        "0x10",
        "<10",
        "NaN",
        "Infinity",
        "1e12",
        "1e999",
        "٣",
        ".",
        "",
        None,
    ],
]
YEARS = ["2019", "2020", "2022.0", " 2023", "2023", "FY24", None]
ZIPS = ["2139.0", "94105-1234", "941051234", "abroad", "7", "", None]
NON_FINITE = [None, math.nan, math.inf, -math.inf]


def make_tables(seed: int = 1, n_filings: int = 900) -> dict[str, list[dict]]:
    """Generate the input tables, each with duplicate rows and one skewed key."""
    rng = random.Random(seed)
    filings = [_make_filing(rng) for _ in range(n_filings)]
    return {
        "filings_raw": filings + rng.choices(filings, k=n_filings // 10),
        "filing_updates": _make_updates(rng, n_filings),
        "enrichment_raw": [_make_enrichment_row(rng) for _ in range(150)],
        "holdout_predictions": _make_predictions(rng),
        "importance_scores": _make_importances(rng),
        "metric_docs": [{"body": body} for body in _make_documents()],
    }


def _make_filing(rng: random.Random) -> dict:
    return {
        "row_id": rng.choice(["1", "2", None]),
        "fiscal_year": rng.choice(YEARS),
        "employer": rng.choice(EMPLOYERS),
        "tax_id": rng.choice([str(rng.randrange(2000)), "", None]),
        "naics": rng.choice(INDUSTRIES),
        "city": rng.choice(CITIES),
        "state": rng.choice(STATES),
        "zip": rng.choice(ZIPS),
        **{name: rng.choice(COUNTS) for name in COUNT_COLUMNS},
        "approval_rate": rng.choice(["0.999999", "0.5", "97.5%", None]),
        "denial_rate": rng.choice(["0.000001", " x ", None]),
    }


def _make_updates(rng: random.Random, n_filings: int) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 300):
        issued_at = datetime(2024, 12, 29, 12) + timedelta(hours=12 * rng.randrange(40))
        delay = timedelta(
            hours=rng.choice([0, 168, 900]), microseconds=rng.choice([0, 1])
        )
        updates.append(
            {
                "update_id": update_id,
                "filing_id": rng.choice(
                    [7, rng.randrange(100), 5 * 10**9 + rng.randrange(50)]
                ),
                "issued_at": issued_at,
                "received_at": issued_at + delay,
                "withdrawn": rng.random() < 0.25,
                **_make_filing(rng),
            }
        )
    return updates + rng.choices(updates, k=n_filings // 20)


def _make_enrichment_row(rng: random.Random) -> dict:
    def sample_value(*finite_values: float) -> float | None:
        return rng.choice([*finite_values * 4, *NON_FINITE])

    return {
        "employer_state": rng.choice(STATES),
        "employer_city": rng.choice(KNOWN_CITIES),
        "avg_annual_wage": sample_value(
            rng.randrange(30, 200) * 1000.0, 500_000.0, 500_000.5
        ),
        "lca_applications": rng.choice([0, 3, 3, 40, -5, None]),
        "population": sample_value(1000.0, float(rng.randrange(10**6))),
        "density": sample_value(0.0, -0.0, 55.5),
        "avg_rent_2022": sample_value(-999.0, -1.0, 900.0, 1500.0),
        "employed_pct": sample_value(60.0),
        "unemployed_z": sample_value(rng.gauss(0, 1)),
    }


def _make_predictions(rng: random.Random) -> list[dict]:
    def make_rows(run_id: int, model: str, pairs: list[tuple]) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "model": model,
                "y_true": y_true,
                "y_pred": y_pred,
                "state": rng.choice(["CA", "ca", None]),
                "naics_code": rng.choice(["54", ""]),
            }
            for y_true, y_pred in pairs
        ]

    noisy = [
        (rng.choice([0.0, 0.5, 1.0, *NON_FINITE]), rng.random() * 1.1)
        for _ in range(400)
    ]
    on_bin_edges = [(step / 100, 0.0) for step in range(61)]
    tied = [(1.0, 0.75), (0.5, 0.5)]
    return [
        *make_rows(1, "OLS", noisy[:200]),
        *make_rows(1, "GBT", noisy[200:]),
        *make_rows(2, "OLS", [(1.0, 0.95)]),
        *make_rows(2, "GBT", [(1.0, 1.0)]),
        *make_rows(3, "OLS", [(0.9, 0.8)] * 3),
        *make_rows(3, "ols", [(0.9, 0.9)] * 3),
        *make_rows(4, "RandomForest", tied),
        *make_rows(4, "GBT", tied),
        *make_rows(5, "OLS", [(math.nan, 1.0), (1.0, None)]),
        *make_rows(6, "OLS", [(1.0, 0.0)]),
        *make_rows(6, "GBT", on_bin_edges),
    ]


def _make_importances(rng: random.Random) -> list[dict]:
    return [
        {
            "study_id": rng.choice([1, 1, 1, 2]),
            "spec": rng.choice(["employer", "enriched", "Employer"]),
            "feature": f"num__{rng.randrange(45)}",
            "importance": rng.choice([0.0, 0.25, rng.random(), rng.choice(NON_FINITE)]),
        }
        for _ in range(600)
    ]


def _make_documents() -> list[str | None]:
    def make_result(spec: str | None, model: str | None, r2: float | None) -> dict:
        return {
            "spec": spec,
            "model": model,
            "r2": r2,
            "mae": 0,
            "n_train": 8,
            "n_test": 2,
        }

    city = {
        "results": [
            make_result("enriched", "OLS", 0.25),
            make_result("structural", "OLS", -1),
            make_result("structural", "OLS", 0.125),
            make_result("structural", "GBT", None),
            make_result("Enriched", "GBT", 0.5),
            make_result("enriched", None, 0.5),
        ],
        "n_cities": 10,
    }
    filing = {
        "note": {"results": [1]},
        "results": [{"model": "OLS", "std_target": 1e-3}, {}, None],
    }
    body = json.dumps(city, indent=2)
    return [
        *[body, body, json.dumps(filing), f" {json.dumps(filing)}\n"],
        *(body[:length] for length in range(1, len(body), 23)),
        *[
            body[:-1],
            body + "}",
            body + "]",
            body + " x",
            body + body,
            f"{body},{body}",
        ],
        *[
            f"[{body}]",
            body.replace('"', "'"),
            '{"results": null}',
            '{"results": []}',
            "{}",
        ],
        *["null", "7", "", None],
    ]
