"""Validation of a build's CSV output against its declared types and key constraints."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.catalog import EXPORT_TABLES, Field, Table
from matchloom.plans.export_load import load_exports
from matchloom.plans.export_validation import ValidationResult, read_exports
from matchloom.plans.warehouse import run_build_warehouse_from_master_lists
from matchloom.sources.filesystem import Location
from matchloom.sources.sinks import OutputFolder

_LOG = logging.getLogger(__name__)

# Maps declared column names to the names used in the build output.
_COLUMN_RENAMES = {"beforeafterindependence": "era"}


def _adapt_table_schema(table: Table) -> Table:
    """Widen ids to bigint to fit master list ids, and drop id_city, which this build omits."""

    def adapt_field(field: Field) -> Field:
        is_id = field.type == "int" and (field.name in table.key or field.refers_to)
        data_type = "bigint" if is_id else field.type
        return replace(
            field, type=data_type, written_as=_COLUMN_RENAMES.get(field.name)
        )

    output_fields = (field for field in table.fields if field.name != "id_city")
    return Table(table.key, tuple(map(adapt_field, output_fields)))


def _make_id_only_schema(*primary_key: str, **foreign_keys: str) -> Table:
    fields = (
        Field(name, "bigint", refers_to=foreign_keys.get(name))
        for name in (*primary_key, *foreign_keys)
    )
    return Table(primary_key, tuple(fields))


BUILT_TABLE_SCHEMAS = {
    **{
        name: _adapt_table_schema(EXPORT_TABLES[name])
        for name in (
            "D_Team",
            "D_Season",
            "D_Stadium",
            "D_Competition",
            "D_Date",
            "F_Match",
        )
    },
    "F_Team_Season": _make_id_only_schema("season_id", "id_team"),
    "D_TopScorers_AllTime": _make_id_only_schema("id_topscorer", id_team="D_Team"),
    "D_TopScorers_By_Season": _make_id_only_schema(
        "id_topscorer_season", season_id="D_Season", id_team="D_Team"
    ),
}


def audit_built_warehouse(warehouse_dir: str, output: OutputFolder) -> ValidationResult:
    """Load a built warehouse into ``output``, enforcing constraints, and count verdicts per table.

    Among rows with a duplicate key or name, the one whose values sort first is kept, so the result
    does not depend on the build's row order or file partitioning. ``ok`` is true if no rows were
    rejected. Rejected rows are written to Rejected_Rows. ``warehouse_dir`` is not modified.
    """
    spark = output.spark
    files_df = read_exports(spark, warehouse_dir)
    counts_df = load_exports(
        files_df, output, BUILT_TABLE_SCHEMAS, least_stays=True
    ).drop("folder")
    table_names_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(BUILT_TABLE_SCHEMAS)))
    )
    all_counts_df = (
        table_names_df.toDF("table_name")
        .join(counts_df, "table_name", "left")
        .fillna(0)
    )
    report_df = output.write("Verdict_Counts", all_counts_df)
    n_rejected = report_df.agg(F.expr("sum(rows_read - loaded)")).first()[0]
    if n_rejected:
        _LOG.warning("%d row(s) of the built warehouse would not load", n_rejected)
    return ValidationResult(report_df, ok=n_rejected == 0)


def run_audit_built_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build from the master lists into built/, then validate the output by loading it into loaded/."""
    built_dir, loaded_dir = map(
        OutputFolder(spark, output_dir).table_path, ("built", "loaded")
    )
    Location(spark, built_dir).make_folder()
    run_build_warehouse_from_master_lists(spark, data_dir, built_dir)
    return audit_built_warehouse(built_dir, OutputFolder(spark, loaded_dir)).report
