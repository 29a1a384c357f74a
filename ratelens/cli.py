"""Measure how much of an approval rate the available data can explain."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratelens import session
from ratelens.plans import analysis, findings, ingest
from ratelens.queries import build_catalog
from ratelens.settings import DEFAULTS, Settings, apply_overrides
from ratelens.sources import csv_files, deliveries, tables
from ratelens.sources.store import ArtifactStore
from ratelens.streaming import jobs

log = logging.getLogger(__name__)

_LINE_ENDINGS = {"crlf": "\r\n", "lf": "\n"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratelens").setLevel(logging.INFO)
    try:
        options.command(options)
    except analysis.StageFailedError as error:
        log.error("%s: %s", error, error.__cause__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    stage_names = [stage.name for stage in analysis.ALL_STAGES]

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder for all tables and reports"
    )
    store_parser.add_argument(
        "--settings",
        type=_parse_settings,
        default=DEFAULTS,
        metavar="JSON",
        help='changes to the defaults, such as \'{"merge": {"wage_cap": 300000}}\'',
    )

    run_parser = subparsers.add_parser(
        "run", parents=[store_parser], help="run the analysis from end to end"
    )
    run_parser.set_defaults(command=_run_pipeline)
    run_parser.add_argument(
        "--filings", required=True, help="file, folder or pattern of raw filings"
    )
    run_parser.add_argument(
        "--enrichment", required=True, help="the same for wage and economy rows"
    )
    run_parser.add_argument(
        "--format",
        choices=["delivered", "csv", "parquet"],
        default="delivered",
        help="CSV files checked one by one (default), well-formed CSV of any size, or Parquet",
    )
    run_parser.add_argument(
        "--split-at",
        choices=_LINE_ENDINGS,
        help="with --format csv: split large files at this line end, which no field may hold",
    )
    run_parser.add_argument(
        "--without-models", action="store_true", help="leave out both model stages"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="reuse the stages that are up to date"
    )
    run_parser.add_argument(
        "--restart-at", choices=stage_names, help="resume, but rebuild from here on"
    )
    run_parser.add_argument(
        "--stop-after", choices=stage_names, help="leave the later stages for later"
    )

    findings_parser = subparsers.add_parser(
        "findings", help="show again what a stored run found"
    )
    findings_parser.set_defaults(command=_print_findings)
    findings_parser.add_argument("--store", required=True, help="folder of the run")

    stream_parser = subparsers.add_parser(
        "stream", parents=[data_parser, store_parser], help="keep a table current"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("job", choices=jobs.JOB_NAMES)
    stream_parser.add_argument(
        "--every", help="an interval such as '1 minute'; default: catch up and end"
    )

    query_parser = subparsers.add_parser(
        "query", parents=[data_parser], help="run one query"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=build_catalog(), metavar="NAME")
    query_parser.add_argument(
        "--out", help="new folder for the result; by default it is shown"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _parse_settings(text: str) -> Settings:
    try:
        return apply_overrides(DEFAULTS, json.loads(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_pipeline(options: argparse.Namespace) -> None:
    spark = session.create_session_builder().getOrCreate()
    store = ArtifactStore(spark, options.store)
    line_ending = _LINE_ENDINGS.get(options.split_at)

    def load_filings() -> DataFrame:
        if options.format == "parquet":
            return tables.ensure_parallelism(
                tables.read_table(spark, options.filings, "filings_raw")
            )
        if options.format == "csv":
            return ingest.assign_filing_ids(
                csv_files.read_filings(spark, options.filings, line_ending)
            )
        return ingest.ingest_filings(
            deliveries.read_binary_files(spark, options.filings), store
        )

    def load_enrichment() -> DataFrame:
        if options.format == "parquet":
            return tables.read_table(spark, options.enrichment, "enrichment_raw")
        if options.format == "csv":
            return csv_files.read_enrichment(
                spark, options.enrichment, splittable=bool(line_ending)
            )
        files_df = deliveries.read_binary_files(spark, options.enrichment)
        return deliveries.add_source_order(ingest.ingest_enrichment(files_df, store))

    plan = analysis.WITHOUT_MODELS if options.without_models else analysis.ALL_STAGES
    analysis.run(
        analysis.Inputs(load_filings, load_enrichment),
        store,
        options.settings,
        plan=plan,
        resume=options.resume,
        restart_at=options.restart_at,
        stop_after=options.stop_after,
    )
    analysis.count_artifact_rows(store, plan).show(truncate=False)
    _print_findings(options)


def _print_findings(options: argparse.Namespace) -> None:
    store = ArtifactStore(session.create_session_builder().getOrCreate(), options.store)
    print(findings.format_findings(findings.read_findings(store)))


def _run_stream(options: argparse.Namespace) -> None:
    store = ArtifactStore(session.create_session_builder().getOrCreate(), options.store)
    streaming_jobs = jobs.StreamingJobs(
        options.data, store, options.settings, options.every
    )
    getattr(streaming_jobs, options.job)().show()


def _run_query(options: argparse.Namespace) -> None:
    result_df = build_catalog()[options.name](
        session.create_session_builder().getOrCreate(), options.data
    )
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(60, truncate=45)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in build_catalog().items():
        print(f"{name:<26} {query.__doc__}")
