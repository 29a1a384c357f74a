"""Tests for CSV ingestion, using Python's csv module as the reference.

The files built here are synthetic, and many are intentionally corrupted.
"""

from __future__ import annotations

import codecs
import csv
import io
import random
from collections import Counter

import pytest

from ratelens.operators.cities import roll_up_enrichment
from ratelens.plans import ingest
from ratelens.queries import files, maintenance, stages, streams
from ratelens.schemas import (
    ENRICHMENT_HEADERS,
    ENRICHMENT_TYPES,
    FILING_COLUMNS,
    FILING_HEADERS,
    MissingColumnError,
)
from ratelens.sources import csv_files, deliveries
from ratelens.sources.csv_files import MISSING_TOKENS
from ratelens.sources.deliveries import ENRICHMENT_LAYOUT, FILINGS_LAYOUT, FileLayout
from tests.awkward import NO_BREAK_SPACE, NON_BMP_CHAR
from tests.support import (
    assert_same_rows,
    column,
    run_reference_query,
    read_records,
    records,
    create_table_df,
    write_tables,
)

HEADER = ",".join(FILING_HEADERS)
FIELDS = [
    *[
        "",
        "x",
        " padded ",
        "NA",
        " NA",
        "#N/A",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "\n",
        "ends\r",
        ",",
        "é技研",
        NON_BMP_CHAR,
        "\N{LINE SEPARATOR}",
    ],
]


def encode_utf16(text: str) -> bytes:
    return codecs.BOM_UTF16_LE + text.encode("utf-16-le")


def to_csv(
    rows: list[list[str]], line_end: str = "\r\n", quote_all: bool = False
) -> str:
    def format_field(field: str) -> str:
        needs_quotes = quote_all or any(char in field for char in ',"\r\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return "".join(",".join(map(format_field, row)) + line_end for row in rows)


def reference_parse_file(
    content: bytes | None, layout: FileLayout
) -> tuple[str, list[dict | None]]:
    """Return a file's status and records, with None for each record that has too many fields."""
    if not content:
        return "empty", []
    if layout is FILINGS_LAYOUT and not content.startswith(codecs.BOM_UTF16_LE):
        return "bad_encoding", []
    try:
        text = content.decode("utf-16" if layout is FILINGS_LAYOUT else "utf-8-sig")
    except UnicodeDecodeError:
        return "bad_encoding", []
    csv.field_size_limit(2**30)
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    header = [name.strip() for name in header]
    if any(header.count(name) != 1 for name in layout.headers):
        return "bad_header", []

    def parse_record(row: list[str]) -> dict:
        values = {
            name: field
            for name, field in zip(header, row)
            if field not in MISSING_TOKENS
        }
        return {
            name: values.get(source_name)
            for source_name, name in layout.headers.items()
        }

    return "ok", [
        parse_record(row) if len(row) <= len(header) else None for row in rows
    ]


def reference_records(input_files: list[dict], layout: FileLayout) -> list[dict]:
    return [
        {"file_id": file["file_id"], "record_no": record_no, **record}
        for file in input_files
        for record_no, record in enumerate(
            reference_parse_file(file["content"], layout)[1], start=1
        )
        if record is not None
    ]


def reference_enrichment(input_files: list[dict]) -> list[dict]:
    def try_cast(text: str | None, data_type: str | None) -> object:
        if data_type not in ("double", "bigint"):
            return text
        try:
            return float(text) if data_type == "double" else int(float(text))
        except (TypeError, ValueError):
            return None

    return [
        {
            name: try_cast(text, ENRICHMENT_TYPES.get(name))
            for name, text in record.items()
        }
        for record in reference_records(input_files, ENRICHMENT_LAYOUT)
    ]


def reference_file_statuses(input_files: list[dict], layout: FileLayout) -> list[dict]:
    statuses, first_id_by_content = [], {}
    for file in sorted(input_files, key=lambda file: file["file_id"]):
        content = file["content"] or b""
        status, parsed_records = reference_parse_file(content, layout)
        statuses.append(
            {
                "source": layout.source,
                "file_id": file["file_id"],
                "n_bytes": len(content),
                "status": status,
                "n_records": len(parsed_records) if status == "ok" else None,
                "n_too_long": parsed_records.count(None) if status == "ok" else None,
                "copy_of": first_id_by_content.get(content) if content else None,
            }
        )
        first_id_by_content.setdefault(content, file["file_id"])
    return statuses


@pytest.fixture(scope="module")
def odd_releases() -> list[dict]:
    rng = random.Random(3)

    def make_release(n_records: int) -> bytes:
        header = [
            rng.choice(["", " ", NO_BREAK_SPACE]) + name for name in FILING_HEADERS
        ]
        header += rng.choice([[], ["Notes, if\nany", "", ""]])
        rng.shuffle(header)
        widths = [len(header)] * 5 + [0, 1, 3, len(header) + 1]
        rows = [rng.choices(FIELDS, k=rng.choice(widths)) for _ in range(n_records)]
        line_end = rng.choice(["\r\n", "\n"])
        text = to_csv(
            [*rng.choice([[], [[]]]), header, *rows], line_end, rng.random() < 0.3
        )
        return encode_utf16(text.removesuffix(rng.choice(["", line_end])))

    contents = [
        make_release(n)
        for n in (0, 1, *[12] * 25, 2 * deliveries.RECORDS_PER_BLOCK + 400)
    ]
    contents += [
        *[
            None,
            b"",
            b"",
            contents[3],
            contents[3],
            codecs.BOM_UTF16_LE,
            contents[4][:-1],
        ],
        HEADER.encode(),
        codecs.BOM_UTF16_BE + HEADER.encode("utf-16-be"),
        encode_utf16(f"{HEADER}\n{NON_BMP_CHAR}")[:-2],
        encode_utf16(f"{HEADER}\n") + b"\x00\xdcx\x00",
        encode_utf16(f"{HEADER},Tax ID\n1"),
        encode_utf16(f"{HEADER.lower()}\n1"),
        encode_utf16(f'{HEADER}\n \n1,in"ch,x\n2'),
        encode_utf16(
            to_csv([list(FILING_HEADERS), ["1", "2024", 'a "long", name\n' * 30_000]])
        ),
    ]
    return [
        {"file_id": 100 - i, "content": content} for i, content in enumerate(contents)
    ]


def test_ingest_reads_valid_records_and_quarantines_invalid_input(
    spark, store, odd_releases
):
    actual_df = ingest.ingest_filings(
        create_table_df(spark, "filing_files", odd_releases), store
    )
    assert_same_rows(
        records(actual_df), reference_records(odd_releases, FILINGS_LAYOUT)
    )

    statuses = reference_file_statuses(odd_releases, FILINGS_LAYOUT)
    expected = Counter(row["status"] for row in statuses if row["status"] != "ok")
    expected["too_long"] = sum(row["n_too_long"] or 0 for row in statuses)
    quarantine_df = store.read_table(ingest.get_quarantine_name(FILINGS_LAYOUT))
    assert Counter(column(quarantine_df, "status", "file_id")) == expected


def test_file_validation_matches_reference_on_edge_cases(
    spark, as_if_large, odd_releases
):
    actual_df = deliveries.validate_files(
        create_table_df(spark, "filing_files", odd_releases), FILINGS_LAYOUT
    )
    assert_same_rows(
        records(actual_df), reference_file_statuses(odd_releases, FILINGS_LAYOUT)
    )


def test_unclosed_quote_does_not_affect_other_files(spark, store):
    input_files = [
        {"content": encode_utf16(f'{HEADER}\n1,"open\n2,x')},
        {"content": encode_utf16(f"{HEADER}\n3")},
    ]
    actual_df = ingest.ingest_filings(
        create_table_df(spark, "filing_files", input_files), store
    )
    assert column(actual_df.filter("file_id = 2"), "row_id", "record_no") == ["3"]


def test_enrichment_ingest_casts_types_and_nulls_invalid_values(spark, store):
    text = to_csv(
        [
            list(ENRICHMENT_HEADERS),
            [" ca", "Cañada", "$85,000", "3.9", "1e3", " 2 ", "nan", "inf", "-0.5"],
        ],
        quote_all=True,
    )
    contents = [text.encode("utf-8-sig"), text.encode(), text.encode("latin-1")]
    files_df = create_table_df(
        spark, "enrichment_files", [{"content": c} for c in contents]
    )
    actual = records(ingest.ingest_enrichment(files_df, store), "file_id")
    values = (" ca", "Cañada", None, 3, 1000.0, 2.0, None, None, -0.5)
    assert [tuple(row.values()) for row in actual] == [(1, 1, *values), (2, 1, *values)]


@pytest.fixture(scope="module")
def sample(medium_dir, tmp_path_factory) -> dict:
    """Return expected rows by query: sample files parsed in Python, cleaned and merged in SQL."""
    filing_files = read_records(medium_dir, "filing_files")
    enrichment_files = sorted(
        read_records(medium_dir, "enrichment_files"), key=lambda f: f["file_id"]
    )
    raw = reference_records(filing_files, FILINGS_LAYOUT)
    enrichment = reference_enrichment(enrichment_files)
    tmp_dir = tmp_path_factory.mktemp("loaded")
    data_dir = write_tables(tmp_dir, filings_raw=raw, enrichment_raw=enrichment)
    clean = run_reference_query("clean_filings", data_dir)
    for row in clean:
        source = raw[row.pop("filing_id") - 1]
        row.update(file_id=source["file_id"], record_no=source["record_no"])
    return {
        files.read_filing_files: raw,
        files.read_enrichment_files: enrichment,
        files.validate_input_files: [
            *reference_file_statuses(filing_files, FILINGS_LAYOUT),
            *reference_file_statuses(enrichment_files, ENRICHMENT_LAYOUT),
        ],
        stages.clean_filing_files: clean,
        stages.city_merged_from_files: run_reference_query("city_merged", data_dir),
    }


@pytest.mark.parametrize(
    "query",
    [
        files.read_filing_files,
        files.read_enrichment_files,
        files.validate_input_files,
        stages.clean_filing_files,
        stages.city_merged_from_files,
    ],
)
def test_query_matches_reference_on_sample_files(spark, medium_dir, sample, query):
    assert_same_rows(records(query(spark, medium_dir)), sample[query])


@pytest.mark.parametrize(
    "query",
    [
        stages.city_merged_from_files,
        streams.stream_filing_files,
        maintenance.load_release_by_year,
        maintenance.score_new_release,
    ],
)
def test_query_returns_no_rows_without_valid_input(spark, tmp_path, query):
    assert (
        query(spark, write_tables(tmp_path, filing_files=[{"content": b"?"}])).collect()
        == []
    )


def compute_totals(rows: list[dict]) -> dict:
    return {
        "n_filings": len(rows),
        "petitions": sum(row["total_petitions"] for row in rows),
        "approvals": sum(row["total_approvals"] for row in rows),
    }


def group_rows(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(row[key], []).append(row)
    return groups


def test_streaming_totals_match_batch_reference(spark, medium_dir, sample):
    expected = [
        {
            "file_id": file_id,
            **compute_totals(rows),
            "last_record_no": max(r["record_no"] for r in rows),
        }
        for file_id, rows in group_rows(
            sample[stages.clean_filing_files], "file_id"
        ).items()
    ]
    assert_same_rows(records(streams.stream_filing_files(spark, medium_dir)), expected)


def test_release_overwrites_only_its_fiscal_years(spark, medium_dir, sample):
    filings_by_origin = {
        "history": run_reference_query("clean_filings", medium_dir),
        "release": sample[stages.clean_filing_files],
    }
    expected = {
        year: {
            "fiscal_year": year,
            "origin": origin,
            "n_employers": len(group_rows(rows, "employer")),
            **compute_totals(rows),
        }
        for origin, filings in filings_by_origin.items()
        for year, rows in group_rows(filings, "fiscal_year").items()
        if year is not None
    }
    actual_df = maintenance.load_release_by_year(spark, medium_dir)
    assert_same_rows(records(actual_df), list(expected.values()))


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize("split", [False, True])
def test_utf16_csv_read_preserves_rows_and_order(
    spark, configure, tmp_path, line_end, split
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    header = [f"{name}  " for name in FILING_HEADERS]
    rows = [[str(i), "NA", 'x, "é"', *["1"] * 12, "last"] for i in range(1, 301)]
    (tmp_path / "release.csv").write_bytes(
        encode_utf16(to_csv([header, *rows], line_end))
    )

    filings_df = csv_files.read_filings(
        spark, str(tmp_path), line_end if split else None
    )
    assert (filings_df.rdd.getNumPartitions() > 1) == split
    actual = records(ingest.assign_filing_ids(filings_df), "filing_id")
    assert [[row[name] or "NA" for name in FILING_COLUMNS] for row in actual] == rows
    assert actual[0]["fiscal_year"] is None


@pytest.mark.parametrize("splittable", [False, True])
def test_city_rollup_takes_first_non_null_in_file_order(
    spark, configure, tmp_path, splittable
):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    contents = {"a.csv": ["NA"] * 90 + ["20"] + ["10"] * 90, "b.csv": ["5"] * 400}
    for name, populations in contents.items():
        rows = [["CA", "X", "1", "1", population] for population in populations]
        (tmp_path / name).write_bytes(
            to_csv([list(ENRICHMENT_HEADERS), *rows]).encode("utf-8-sig")
        )
    enrichment_df = csv_files.read_enrichment(spark, str(tmp_path), splittable)
    (city,) = roll_up_enrichment(enrichment_df).collect()
    assert (city.population, city.lca_applications) == (20, 581)


def test_csv_read_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "wages.csv").write_text(
        ",".join(list(ENRICHMENT_HEADERS)[:-1]) + "\nCA\n"
    )
    with pytest.raises(MissingColumnError, match="unemployed_z"):
        csv_files.read_enrichment(spark, str(tmp_path))
