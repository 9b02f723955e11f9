"""Build, check and query a football results warehouse on Spark."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchloom.catalog import EXPORT_TABLES, WAREHOUSE_TABLES
from matchloom.plans.export_load import load_exports
from matchloom.plans.export_validation import read_exports, validate_folder
from matchloom.plans.match_files import ReadOptions
from matchloom.plans.publishing import publish_loaded_tables
from matchloom.plans.warehouse import BuildOptions, build_from_folder
from matchloom.registry import find_jobs
from matchloom.session import start_session
from matchloom.sources.database import Database
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.workspace import temporary_tables

VALIDATION_FAILED = 2

_CATALOGS = {"warehouse": WAREHOUSE_TABLES, "exports": EXPORT_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in sorted(find_jobs().items()):
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or start_session()
    with temporary_tables(spark):
        return options.command(spark, options)


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    read_options = ReadOptions(options.exact_headers, options.ids_with_path)
    build_options = BuildOptions(
        options.missing_score, options.keep_stadium_ids, read_options
    )
    return _output_result(
        build_from_folder(spark, options.input, options.output, build_options), options
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    report_df, is_valid = validate_folder(
        spark, options.input, _CATALOGS[options.catalog]
    )
    _output_result(report_df.orderBy(report_df.verdict == "ok", "file_path"), options)
    return 0 if is_valid else VALIDATION_FAILED


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    database = Database.from_settings(spark)
    if options.publish and database is None:
        raise SystemExit("--publish needs the setting spark.matchloom.database.url")
    catalog = _CATALOGS[options.catalog]
    output = OutputFolder(spark, options.output)
    report_df = load_exports(read_exports(spark, options.input), output, catalog)
    if options.publish:
        publish_loaded_tables(output, catalog, database)
    return _output_result(report_df, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = find_jobs()[options.job]
    if options.output is None:
        return _output_result(job(spark, options.input), options)
    if "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no tables; use --save to keep its result"
        )
    return _output_result(job(spark, options.input, options.output), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    list_parser = subparsers.add_parser(
        "list", help="describe the jobs that 'run' offers"
    )
    list_parser.set_defaults(command=None)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="N", help="or print N rows"
        )
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command(
        "build", _build, "build a CSV warehouse from a tree of match files"
    )
    build.add_argument("input", help="folder with matches/ and any master lists")
    build.add_argument("output", help="folder for the warehouse's tables")
    build.add_argument(
        "--missing-score", type=int, help="store this for a missing result"
    )
    build.add_argument(
        "--keep-stadium-ids", action="store_true", help="do not renumber grounds"
    )
    build.add_argument(
        "--exact-headers", action="store_true", help="match whole header names only"
    )
    build.add_argument(
        "--ids-with-path", action="store_true", help="make made-up match ids unique"
    )

    validate = add_command(
        "validate", _validate, "check the headers of a warehouse's CSV files"
    )
    load = add_command(
        "load", _load, "load a warehouse's CSV files into typed Parquet tables"
    )
    for subparser in (validate, load):
        subparser.add_argument(
            "input", help="a folder of CSV tables, or a tree of export folders"
        )
        subparser.add_argument("--catalog", choices=_CATALOGS, default="warehouse")
    load.add_argument("output", help="folder for the typed tables")
    load.add_argument(
        "--publish", action="store_true", help="also replace them in the database"
    )

    run = add_command("run", _run, "run one job on a folder of Parquet input tables")
    run.add_argument("job", choices=sorted(find_jobs()), metavar="job")
    run.add_argument("input", help="folder with the <table>.parquet inputs")
    run.add_argument("--output", help="folder for the tables that the job stores")
    return parser
