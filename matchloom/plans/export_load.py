"""Load CSV exports into typed tables, enforcing database-style constraints.

IDs are only unique within an export folder, so every check is scoped to a folder. Rows from all
tables are validated together, as arrays ordered by their table's declared fields: the files are
read once, and the number of shuffles does not depend on the number of tables.
"""

from collections.abc import Callable, Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.catalog import EXPORT_TABLES, SPARK_TYPES, Catalog, Table, get_load_order
from matchloom.functions.constants import nested_literal
from matchloom.functions.headers import extract_cells
from matchloom.functions.keys import UNKNOWN_ID
from matchloom.functions.numbers import extract_integer_digits
from matchloom.operators.lookup import lookup_join
from matchloom.operators.reshape import with_expensive_columns
from matchloom.plans.export_validation import filter_export_files, parse_exports
from matchloom.sources.csv_files import ACCEPTED, explode_records
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

LOADED = "loaded"
# In order of precedence: a row's verdict is the first status that applies.
LOAD_STATUSES = ("bad_type", "missing_value", "duplicate_key", "orphan", LOADED)

# Accepted formats for dates, times and decimals.
_TYPE_PATTERNS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "time": r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
    "decimal": r"\A[+-]?[0-9]{1,3}(?:\.[0-9]{1,6})?\z",
}

_ROW_KEY = ["table_name", "file_path", "row_index"]
_FIELD_TYPE = """struct<name: string, type: string, max_length: int, mandatory: boolean,
    unique: boolean, refers_to: string, written_as: string, in_key: boolean, place: int>"""
_IS_LOADED = f"verdict = '{LOADED}'"


def load_exports(
    files: DataFrame,
    output: OutputFolder,
    catalog: Catalog = EXPORT_TABLES,
    least_stays: bool = False,
) -> DataFrame:
    """Write valid rows to their declared tables and invalid rows to Rejected_Rows.

    Returns row counts by verdict for each folder and table. Unroutable or unreadable files are
    skipped; ``export_validation`` reports them. A table is written only after the tables it
    references. Among rows that share a primary key or unique value, the first is kept or, with
    ``least_stays``, the one whose typed values sort first, nulls last.
    """
    rows = validate_export_rows(files, catalog, least_stays)
    tables = {
        name: _cast_to_table_schema(rows.where(_IS_LOADED), name, table)
        for name, table in catalog.items()
    }
    cells_by_field = F.map_from_arrays(
        _get_declared_fields(catalog)["name"], "cells"
    ).alias("cells")
    rejected = rows.where(f"NOT {_IS_LOADED}").select(
        *_ROW_KEY, "verdict", cells_by_field
    )
    output.write("Rejected_Rows", rejected)
    for level in get_load_order(catalog):
        output.write_all({name: tables[name] for name in level})
    return rows.groupBy("folder", "table_name").agg(
        F.count("verdict").alias("rows_read"),
        *(
            F.count_if(F.col("verdict") == status).alias(status)
            for status in LOAD_STATUSES
        ),
    )


def validate_export_rows(
    files: DataFrame, catalog: Catalog, least_stays: bool = False
) -> DataFrame:
    """Return every data row with its table_name, cells, typed values as strings, and verdict.

    A file with no data rows produces one row with a null verdict.
    """
    fields = _get_declared_fields(catalog)
    rows = _validate_values(
        _extract_rows(parse_exports(files, catalog), fields), fields
    )
    rows = materialize(rows, "export-rows", folders_by=["table_name"])
    sort_key = (
        F.zip_with("values", fields, _build_sort_key) if least_stays else F.lit(0)
    )
    violations = _materialize_violations(
        _find_duplicates(rows, sort_key), "duplicate_key"
    )
    # A row that references a rejected row is also an orphan, so validate parent tables first.
    for level in get_load_order(catalog)[1:]:
        parent_tables = {
            field.refers_to for name in level for field in catalog[name].fields
        } - {None}
        validated = _apply_violations(rows, violations)
        orphans = _find_orphans(
            _filter_by_tables(validated, level),
            _filter_by_tables(validated, parent_tables),
        )
        violations = violations.union(_materialize_violations(orphans, "orphan"))
    return _apply_violations(rows, violations).drop("claims", "references")


def _get_declared_fields(catalog: Catalog) -> Column:
    """Return the declared fields of each row's table."""
    fields_by_table = {
        name: [
            {**asdict(field), "in_key": field.name in table.key, "place": index}
            for index, field in enumerate(table.fields)
        ]
        for name, table in catalog.items()
    }
    return nested_literal(fields_by_table, f"map<string, array<{_FIELD_TYPE}>>")[
        F.col("table_name")
    ]


def _extract_rows(parsed_files: DataFrame, fields: Column) -> DataFrame:
    valid_files = parsed_files.where(F.col("verdict") == ACCEPTED).dropna(
        subset="table_name"
    )

    def find_header_position(field: Column) -> Column:
        candidates = (
            F.array_position("names", name)
            for name in (field["name"], field.written_as)
        )
        return F.coalesce(
            *(F.when(position > 0, position) for position in candidates)
        ).cast("int")

    positions = F.transform(fields, find_header_position)
    rows = explode_records(
        valid_files, "folder", "table_name", positions.alias("positions")
    )
    return with_expensive_columns(rows, cells=extract_cells("cells", "positions")).drop(
        "positions"
    )


def _validate_values(rows: DataFrame, fields: Column) -> DataFrame:
    """Run row-level type and null checks, and collect the keys needed for cross-row checks.

    ``claims`` holds the row's primary key followed by its unique-constrained values.
    ``references`` pairs each foreign key value with its parent table.
    """

    def get_value(field: Column) -> Column:
        return F.col("values")[field.place]

    def select_values(predicate: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(fields, predicate), get_value)

    def nullify_unknown_foreign_key(value: Column, field: Column) -> Column:
        return F.when(field.refers_to.isNull() | (value != str(UNKNOWN_ID)), value)

    rows = with_expensive_columns(
        rows, fitting=F.zip_with("cells", fields, _validate_cell)
    )
    rows = with_expensive_columns(
        rows, values=F.zip_with("fitting", fields, nullify_unknown_foreign_key)
    )
    has_type_error = F.size(F.array_compact("fitting")) < F.size(
        F.array_compact("cells")
    )
    mandatory_values = select_values(lambda field: field.in_key | field.mandatory)
    status = (
        F.when(F.col("row_index").isNull(), None)
        .when(has_type_error, "bad_type")
        .when(F.exists(mandatory_values, lambda value: value.isNull()), "missing_value")
        .otherwise(LOADED)
    )
    primary_key = F.array_join(select_values(lambda field: field.in_key), ",")
    unique_keys = F.array_prepend(
        select_values(lambda field: field.unique), primary_key
    )
    foreign_keys = F.transform(
        F.filter(
            fields,
            lambda field: field.refers_to.isNotNull() & get_value(field).isNotNull(),
        ),
        lambda field: F.struct(
            field.refers_to.alias("parent"), get_value(field).alias("key")
        ),
    )
    validated = rows.withColumns(
        {"verdict": status, "claims": unique_keys, "references": foreign_keys}
    )
    return validated.drop("fitting")


def _validate_cell(cell: Column, field: Column) -> Column:
    """Return the cell if it is valid for its field, else null. Integer strings are normalised."""
    is_valid = (
        F.when(field.type == "text", F.length(cell) <= field.max_length)
        .when(
            field.type == "date",
            cell.rlike(_TYPE_PATTERNS["date"]) & cell.try_cast("date").isNotNull(),
        )
        .when(field.type == "time", cell.rlike(_TYPE_PATTERNS["time"]))
        .otherwise(cell.rlike(_TYPE_PATTERNS["decimal"]))
    )
    digits = extract_integer_digits(cell)
    return (
        F.when(field.type == "int", digits.try_cast("int").cast("string"))
        .when(field.type == "bigint", digits.try_cast("bigint").cast("string"))
        .when(is_valid, cell)
    )


def _build_sort_key(value: Column, field: Column) -> Column:
    number = F.when(
        field.type.isin("int", "bigint", "decimal"), value.try_cast("decimal(25,6)")
    )
    return F.struct(
        value.isNull().alias("is_null"), number.alias("number"), value.alias("text")
    )


def _find_duplicates(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Return valid rows that repeat the primary key or a unique value of an earlier valid row."""
    unique_keys = rows.where(_IS_LOADED).select(
        "folder",
        *_ROW_KEY,
        F.struct(sort_key, *_ROW_KEY).alias("place"),
        F.posexplode("claims").alias("constraint_no", "claimed"),
    )
    key_columns = ["folder", "table_name", "constraint_no", "claimed"]
    first_occurrence = F.min("place").alias("first")
    duplicate_keys = (
        unique_keys.groupBy(*key_columns)
        .agg(first_occurrence, F.count("*").alias("n"))
        .where("n > 1")
    )
    return lookup_join(unique_keys, duplicate_keys, key_columns).where("place != first")


def _find_orphans(rows: DataFrame, parent_rows: DataFrame) -> DataFrame:
    """Return valid rows with a foreign key that matches no loaded parent in the same folder."""
    foreign_keys = rows.where(_IS_LOADED).select(
        "folder", *_ROW_KEY, F.inline("references")
    )
    parent_keys = parent_rows.where(_IS_LOADED).selectExpr(
        "folder", "table_name AS parent", "claims[0] AS key", "true AS held"
    )
    return lookup_join(foreign_keys, parent_keys, ["folder", "parent", "key"]).where(
        "held IS NULL"
    )


def _materialize_violations(invalid_rows: DataFrame, status: str) -> DataFrame:
    """Materialize the invalid rows' keys and status, a small set, to avoid rewriting all rows."""
    return materialize(
        invalid_rows.select(*_ROW_KEY, F.lit(status).alias("fault")).distinct(), status
    )


def _apply_violations(rows: DataFrame, violations: DataFrame) -> DataFrame:
    joined = rows.join(violations, _ROW_KEY, "left")
    return joined.withColumn("verdict", F.coalesce("fault", "verdict")).drop("fault")


def _filter_by_tables(rows: DataFrame, table_names: Iterable[str]) -> DataFrame:
    return rows.where(F.col("table_name").isin(sorted(table_names)))


def _cast_to_table_schema(rows: DataFrame, table_name: str, table: Table) -> DataFrame:
    cast_exprs = (
        f"cast(values[{index}] AS {SPARK_TYPES[field.type]}) AS `{field.name}`"
        for index, field in enumerate(table.fields)
    )
    return _filter_by_tables(rows, [table_name]).selectExpr("folder", *cast_exprs)


def run_load_warehouse_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported CSVs into typed tables and return row counts by verdict.

    Writes every declared table, plus Rejected_Rows.
    """
    files = filter_export_files(read_table(spark, data_dir, "export_files"))
    return load_exports(files, OutputFolder(spark, output_dir))
