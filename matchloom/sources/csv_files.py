"""Parsing of CSV files with differing headers and encodings.

Spark's CSV source binds columns by position and uses one encoding per scan, so it silently
misreads such files. This module takes a *file table*, with one row per file holding its
``file_path`` and full ``file_bytes``, and splits it into records and cells using column
expressions. Headers are treated as data and malformed files are flagged in a ``verdict`` column,
so one query plan reads every layout in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.headers import extract_cells, normalize_names
from matchloom.operators.reshape import with_expensive_columns
from matchloom.operators.skew import repartition_for_parallelism

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
ACCEPTED = "accepted"

# Large files are split into chunks of this many records so they can be processed in parallel.
RECORDS_PER_CHUNK = 1000
# Metadata key on the file_path column, holding the size of a file table that Spark does not scan.
TOTAL_BYTES = "total_bytes"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# A quote opens a quoted cell only at the start of the cell; anywhere else it is a literal.
# Possessive quantifiers keep matching linear in time and avoid stack overflows.
_AT_CELL_START = r"(?<![^,\n])"
_QUOTED_CELL = rf'{_AT_CELL_START}"((?:[^"]+|"")*+)"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]+|{_QUOTED_CELL}|{_LITERAL_QUOTE}|\r(?!\n))++'
_ALL_QUOTES_CLOSED = rf'\A(?:[^"]+|{_QUOTED_CELL}|{_LITERAL_QUOTE})*+\z'
_COMMA_AND_CELL = rf",((?:{_QUOTED_CELL})?+[^,]*)"
# Matches a record or an empty line, including its trailing line feed.
COMPLETE_LINE_PATTERN = (
    rf'(?:[^"\n]+|{_AT_CELL_START}"(?:[^"]+|"")*+"|{_LITERAL_QUOTE})*+\n'
)


def parse_files(files_df: DataFrame, header_marks: Sequence[str] = ()) -> DataFrame:
    """Parse each file's bytes into ``header`` cells and data ``records``, and validate the file.

    ``encoding`` is UTF-8 if the whole file is valid UTF-8, otherwise Latin-1. ``widths`` holds each
    record's cell count. ``verdict`` is the first that applies of 'unreadable' (file_bytes is null),
    'empty', 'unclosed_quote', 'long_row' (a record has more cells than the header) and 'accepted'.

    The header is the first record or, if ``header_marks`` is given, the first record containing one
    of those lower-case column names. Records before the header are dropped.
    """
    files_df = _decode(files_df)
    files_df = with_expensive_columns(
        files_df,
        closed=~F.col("text").contains('"') | F.col("text").rlike(_ALL_QUOTES_CLOSED),
        records=F.regexp_extract_all("text", F.lit(_RECORD), 0),
    ).drop("text")
    if header_marks:
        files_df = with_expensive_columns(
            files_df, records=_slice_from_header("records", header_marks)
        )
    data_records = F.slice("records", 2, F.size("records"))
    files_df = with_expensive_columns(
        files_df,
        header=_split_cells(F.get("records", 0)),
        records=data_records,
        widths=F.transform(data_records, _count_cells),
    )
    verdict = (
        F.when(F.col("closed").isNull(), "unreadable")
        .when(~F.col("closed"), "unclosed_quote")
        .when(F.col("header").isNull(), "empty")
        .when(F.array_max("widths") > F.size("header"), "long_row")
        .otherwise(ACCEPTED)
    )
    return files_df.withColumn("verdict", verdict).drop("closed")


def reject_non_utf8_files(parsed_df: DataFrame) -> DataFrame:
    """Set the verdict to 'invalid_utf8' for files that are not valid UTF-8."""
    verdict = F.when(F.col("encoding") == UTF_8, F.col("verdict")).otherwise(
        "invalid_utf8"
    )
    return parsed_df.withColumn("verdict", verdict)


def explode_records(parsed_df: DataFrame, *file_columns: Column | str) -> DataFrame:
    """Return file_path, verdict, ``file_columns``, row_index and cells for each data record.

    A file that is rejected or has no records produces one row with a null row_index, so a single
    pass yields both the data and the list of files to report.
    """
    chunks = F.transform(
        F.sequence(F.lit(1), F.size("records"), F.lit(RECORDS_PER_CHUNK)),
        lambda start: F.slice("records", start, RECORDS_PER_CHUNK),
    )
    has_rows = (F.col("verdict") == ACCEPTED) & (F.size("records") > 0)
    chunks_df = (
        parsed_df.select("file_path", "verdict", *file_columns, "records")
        .select(
            "*", F.posexplode_outer(F.when(has_rows, chunks)).alias("chunk_no", "chunk")
        )
        .drop("records")
    )
    n_bytes = parsed_df.schema["file_path"].metadata.get(TOTAL_BYTES)
    records_df = repartition_for_parallelism(
        chunks_df, "file_path", "chunk_no", n_bytes=n_bytes
    ).select("*", F.posexplode_outer("chunk").alias("place", "record"))
    return with_expensive_columns(
        records_df.drop("chunk"),
        row_index=F.col("chunk_no").cast("bigint") * RECORDS_PER_CHUNK + F.col("place"),
        cells=_split_cells(F.col("record")),
    ).drop("chunk_no", "place", "record")


def conform_rows(
    parsed_df: DataFrame,
    fields: Sequence[str],
    positions: Column,
    *file_columns: Column | str,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Explode records and extract a trimmed string column for each field by its header position.

    ``positions`` is kept in the result to distinguish a missing column from an empty cell.
    """
    rows_df = explode_records(parsed_df, positions.alias("positions"), *file_columns)
    rows_df = with_expensive_columns(
        rows_df, cells=extract_cells("cells", "positions", null_words)
    )
    field_exprs = (f"cells[{index}] AS {field}" for index, field in enumerate(fields))
    return rows_df.selectExpr("*", *field_exprs).drop("cells")


def data_rows(rows_df: DataFrame) -> DataFrame:
    """Filter an ``explode_records`` result to its data records."""
    return rows_df.where("row_index IS NOT NULL").drop("verdict")


def get_rejected_files(rows_df: DataFrame) -> DataFrame:
    """Return the path and verdict of each rejected file in an ``explode_records`` result."""
    return rows_df.where(F.col("verdict") != ACCEPTED).select("file_path", "verdict")


def _decode(files_df: DataFrame) -> DataFrame:
    content = F.col("file_bytes")
    has_bom = F.substring(content, 1, len(_BYTE_ORDER_MARK)) == F.lit(_BYTE_ORDER_MARK)
    content = F.when(
        has_bom, F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))
    ).otherwise(content)
    is_utf8 = F.is_valid_utf8(F.col("file_bytes").cast("string"))
    files_df = with_expensive_columns(
        files_df, encoding=F.when(is_utf8, UTF_8).otherwise(LATIN_1)
    )
    text = F.when(F.col("encoding") == UTF_8, content.cast("string"))
    text = text.otherwise(F.decode(content, LATIN_1))
    return with_expensive_columns(files_df, text=text).drop("file_bytes")


def _slice_from_header(records_col: str, header_marks: Sequence[str]) -> Column:
    def is_header(record: Column) -> Column:
        return F.arrays_overlap(
            normalize_names(_split_cells(record), ""), F.lit(list(header_marks))
        )

    header_position = F.array_position(F.transform(records_col, is_header), True).cast(
        "int"
    )
    return F.slice(
        records_col, F.nullif(header_position, F.lit(0)), F.size(records_col)
    )


def _count_cells(record: Column) -> Column:
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_CELL, "")
    ).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(cell, rf"(?s){_QUOTED_CELL}(.*)", group)
            for group in (1, 2)
        )
        content = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(cell.startswith('"'), content).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_CELL), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(record, ",")
    )
