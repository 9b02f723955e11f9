"""Helpers for building inputs and comparing results."""

import importlib.util
import math
import unicodedata
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchloom.operators.skew import HOT_KEY_ROWS_SETTING
from matchloom.registry import find_jobs
from matchloom.session import settings
from matchloom.sources.tables import INPUT_SCHEMAS, table_path

JOBS = find_jobs()

# Force large-data code paths on small tables: no broadcast joins, multiple partitions, hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    HOT_KEY_ROWS_SETTING: "5",
}


def get_reference_sql(job_name):
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_input_df(spark, table_name, rows):
    return make_df(spark, INPUT_SCHEMAS[table_name], rows)


def write_inputs(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def sort_rows(rows):
    """Sort rows in a null-safe way, by non-float values first and then by float values."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the ``expected`` rows, in any order."""
    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(sql, data_dir):
    """Run a DuckDB query on the input tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_job_matches_sql(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    columns, expected = run_sql(get_reference_sql(job_name), data_dir)
    assert result_df.columns == columns
    assert_rows(result_df, expected)
    return expected


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the final plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    plans = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    for execution in iter_executions():
        if execution.executionId() <= last_execution_id:
            break
        plans.append(execution.physicalPlanDescription().split("== Initial Plan ==")[0])


def find_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes it wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")
