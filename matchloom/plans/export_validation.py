"""Validate CSV exports from legacy warehouses against the declared table schemas."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.catalog import EXPORT_TABLES, Catalog
from matchloom.functions.constants import nested_literal
from matchloom.functions.headers import normalize_names
from matchloom.operators.lookup import lookup_join
from matchloom.operators.reshape import with_expensive_columns
from matchloom.sources.csv_files import ACCEPTED, parse_files, reject_non_utf8_files
from matchloom.sources.folders import read_folder
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

_LOG = logging.getLogger(__name__)

EXPORT_FOLDER = "warehouse_output"

# File stems (names without the extension) that map to a differently named table.
STEM_ALIASES = {
    "d_topscorers_alltime": "F_TopScorers_AllTime",
    "d_topscorers_by_season": "F_TopScorers_By_Season",
}
# Suffixes that exports append to a table name, in the order they are stripped.
STEM_SUFFIXES = ("_clean", "_alltime", "_by_season")

OK = "ok"


class ValidationResult(NamedTuple):
    report: DataFrame
    # True if no file failed validation.
    ok: bool


def filter_export_files(files: DataFrame) -> DataFrame:
    """Keep the CSV files directly inside a folder named ``EXPORT_FOLDER``."""
    return files.where(
        F.col("file_path").rlike(rf"(?:\A|/){EXPORT_FOLDER}/[^/]*\.(?i:csv)\z")
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files directly in ``folder``, and those in any export folder below it.

    Spark part files (``<name>/part-*.csv``) get the logical path ``<name>.csv`` in ``stands_for``.
    """
    files = read_folder(spark, folder, "*.[cC][sS][vV]")
    logical_path = F.regexp_replace("file_path", r"(?i:\.csv)?/part-[^/]*\z", ".csv")
    files = files.withColumn("stands_for", logical_path)
    return files.where(
        F.col("stands_for").rlike(rf"(?:\A[^/]*|/{EXPORT_FOLDER})/[^/]*\z")
    )


def route_files(files: DataFrame, catalog: Catalog = EXPORT_TABLES) -> DataFrame:
    """Add each CSV file's folder, its stem and the declared table_name that the stem maps to.

    ``routed_by`` records the matching rule: 'name' (table name), 'map' (alias), 'stripped' (table
    name after removing suffixes) or 'none' (no match).
    """
    path_column = "stands_for" if "stands_for" in files.columns else "file_path"
    table_lookup = nested_literal(
        {name.lower(): name for name in catalog}, "map<string, string>"
    )
    stem = stripped_stem = F.col("stem")
    for suffix in STEM_SUFFIXES:
        stripped_stem = F.replace(stripped_stem, F.lit(suffix))
    routes = {
        "name": table_lookup[stem],
        "map": nested_literal(STEM_ALIASES, "map<string, string>")[stem],
        "stripped": table_lookup[stripped_stem],
    }
    matched_rules = (F.when(table.isNotNull(), rule) for rule, table in routes.items())
    return files.withColumns(
        {
            "folder": F.regexp_replace(path_column, r"/[^/]*\z", ""),
            "stem": F.lower(F.regexp_extract(path_column, r"([^/]*)\.(?i:csv)\z", 1)),
        }
    ).withColumns(
        {
            "table_name": F.coalesce(*routes.values()),
            "routed_by": F.coalesce(*matched_rules, F.lit("none")),
        }
    )


def parse_exports(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Route and parse export files, which must be UTF-8, and add normalised header ``names``."""
    parsed_files = reject_non_utf8_files(parse_files(route_files(files, catalog)))
    return with_expensive_columns(
        parsed_files, names=normalize_names("header", separators=" ")
    )


def validate_exports(
    files: DataFrame, catalog: Catalog = EXPORT_TABLES
) -> ValidationResult:
    """Validate each export file's header against its table schema.

    The verdict is 'unroutable', 'unreadable', 'missing_columns' or 'ok'. ``extra_columns`` is only
    a warning. ``folder_ok`` is true if every file in the folder passes.
    """
    required_columns = _build_column_name_map(catalog, required_only=True)[
        F.col("table_name")
    ]
    declared_columns = _build_column_name_map(catalog, required_only=False)[
        F.col("table_name")
    ]
    is_readable = F.col("verdict") == ACCEPTED

    def format_column_list(names: Column) -> Column:
        return F.when(
            is_readable, F.array_join(F.sort_array(F.array_remove(names, "")), ",")
        )

    status = (
        F.when(F.col("table_name").isNull(), "unroutable")
        .when(~is_readable, "unreadable")
        .when(F.col("missing_columns") != "", "missing_columns")
        .otherwise(OK)
    )
    report_columns = [
        "file_path",
        "table_name",
        "verdict",
        "missing_columns",
        "extra_columns",
    ]
    validated = (
        parse_exports(files, catalog)
        .withColumn(
            "missing_columns",
            format_column_list(F.array_except(required_columns, "names")),
        )
        .withColumn(
            "extra_columns",
            format_column_list(F.array_except("names", declared_columns)),
        )
        .withColumn("verdict", status)
    )
    validated = materialize(
        validated.select("folder", *report_columns), "export-verdicts"
    )
    is_ok = F.col("verdict") == OK
    folder_statuses = validated.groupBy("folder").agg(
        F.bool_and(is_ok).alias("folder_ok")
    )
    report = lookup_join(validated, folder_statuses, "folder").select(
        *report_columns, "folder_ok"
    )
    n_failed = validated.where(~is_ok).count()
    if n_failed:
        _LOG.warning("%d exported file(s) failed validation", n_failed)
    return ValidationResult(report, ok=n_failed == 0)


def validate_folder(
    spark: SparkSession, folder: str, catalog: Catalog = EXPORT_TABLES
) -> ValidationResult:
    """Validate a single export folder or a directory tree containing several."""
    return validate_exports(read_exports(spark, folder), catalog)


def _build_column_name_map(catalog: Catalog, required_only: bool) -> Column:
    columns_by_table = {
        name: [
            field.name for field in table.fields if field.required or not required_only
        ]
        for name, table in catalog.items()
    }
    return nested_literal(columns_by_table, "map<string, array<string>>")


def run_route_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export file to a declared table by file name."""
    routed = route_files(
        filter_export_files(read_table(spark, data_dir, "export_files"))
    )
    return routed.select("file_path", "stem", "table_name", "routed_by")


def run_validate_export_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each exported CSV against its table schema.

    ``validate_folder`` does the same for folders on disk, and also reports whether any file failed.
    """
    return validate_exports(
        filter_export_files(read_table(spark, data_dir, "export_files"))
    ).report
