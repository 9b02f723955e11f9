"""Tests for parsing CSV files from raw bytes. The malformed contents are synthetic."""

import csv
import io
import random

from pyspark.sql import functions as F

from matchloom.sources.csv_files import (
    RECORDS_PER_CHUNK,
    data_rows,
    explode_records,
    parse_files,
)
from matchloom.sources.folders import read_folder, read_optional_file
from tests.support import assert_rows, make_df, write_files


def make_files_df(spark, contents):
    return make_df(spark, "file_path string, file_bytes binary", contents.items())


def parse_with_stdlib_csv(text):
    """Parse ``text`` with ``csv.reader`` and return the expected verdict and data records."""
    *records, last_record = csv.reader(io.StringIO(f"{text}\nEND", newline=""))
    records = [record for record in records if record]
    if last_record != ["END"]:
        return "unclosed_quote", []
    if not records:
        return "empty", []
    if max(map(len, records)) > len(records[0]):
        return "long_row", []
    return "accepted", records[1:]


def test_parser_matches_stdlib_csv_on_random_text(spark):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = {
        str(i): rng.choice(["", "a,b,c,d\n"]) + "".join(rng.choices(tokens, k=i % 25))
        for i in range(1500)
    }
    parsed_df = parse_files(
        make_files_df(spark, {path: text.encode() for path, text in texts.items()})
    )
    expected = {path: parse_with_stdlib_csv(text) for path, text in texts.items()}
    verdicts = [(path, verdict) for path, (verdict, _) in expected.items()]
    rows = [
        (path, *row)
        for path, (_, records) in expected.items()
        for row in enumerate(records)
    ]
    assert_rows(parsed_df.select("file_path", "verdict"), verdicts)
    assert_rows(data_rows(explode_records(parsed_df)), rows)


def test_latin_1_fallback_applies_to_whole_file(spark):
    contents = {"marked": "é\n".encode("utf-8-sig"), "mixed": "é,".encode() + b"\xe9"}
    parsed_df = parse_files(make_files_df(spark, contents)).select(
        "file_path", "encoding", "header"
    )
    assert_rows(
        parsed_df, [("marked", "UTF-8", ["é"]), ("mixed", "ISO-8859-1", ["Ã©", "é"])]
    )


def test_large_file_spans_partitions_and_preserves_row_order(spark):
    long_cell = 'line ""quoted""\n' * 50_000
    row_count = 12 * RECORDS_PER_CHUNK + 1
    content = "n\n" + "".join(f"{n}\n" for n in range(row_count)) + f'"{long_cell}"'
    records_df = explode_records(
        parse_files(make_files_df(spark, {"big": content.encode()}))
    )
    *rows, last_row = sorted(
        records_df.select("row_index", "cells", F.spark_partition_id()).collect()
    )
    assert [row.cells for row in rows] == [[str(n)] for n in range(row_count)]
    assert last_row[:2] == (row_count, [long_cell.replace('""', '"')])
    assert len({row[2] for row in rows}) > 1


def test_drops_records_before_detected_header(spark):
    contents = {"roll": b"About the season\nEra, SEASON\nx,1931", "none": b"a\nb"}
    parsed_df = parse_files(make_files_df(spark, contents), header_marks=["season"])
    expected = [("roll", "accepted", 0, ["x", "1931"]), ("none", "empty", None, None)]
    assert_rows(explode_records(parsed_df), expected)


def test_read_folder_handles_special_characters_and_empty_files(spark, tmp_path):
    files = {"a b/été (1)%20+.csv": b"x", "a b/no content.csv": b"", "notes.txt": b"y"}
    folder = write_files(tmp_path / "my tree", files)
    files_df = read_folder(spark, folder).select("file_path", "file_bytes")
    assert_rows(
        files_df, [(f"my tree/{name}", content) for name, content in files.items()]
    )
    assert read_optional_file(spark, f"{folder}/absent.csv") is None


def test_read_folder_includes_files_hidden_by_spark(spark, tmp_path):
    names = ["_a.csv", "_old/b.csv", ".c.csv", "x=1/[d]*.csv"]
    folder = write_files(tmp_path / "in box", dict.fromkeys(names, "home\nA"))
    assert_rows(
        read_folder(spark, folder).select("file_path"),
        [(f"in box/{n}",) for n in names],
    )


def test_thousands_of_files_are_listed_and_read_on_executors(
    spark, tmp_path, monkeypatch
):
    files = {f"{i % 30}/{i}.csv": "home\nA" * (i > 0) for i in range(3_000)}
    folder = write_files(tmp_path / "many", files)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    records_df = explode_records(parse_files(read_folder(spark, folder)))
    assert_rows(
        records_df.groupBy("verdict").count(), [("accepted", 2_999), ("empty", 1)]
    )
    assert not any("inputFiles" in call or "getFileStatus" in call for call in calls)


def test_large_file_is_split_at_record_boundaries(spark, tmp_path):
    records = [[str(i), f'line\nbreak, "{i}"', 'plain " quote'] for i in range(200)]
    lines = (f'{i},"line\nbreak, ""{i}""",plain " quote' for i in range(200))
    files = {
        "big.csv": "\ufeff\r\nno,text,more\r\n" + "\r\n".join(lines),
        "open.csv": 'no\n1\n"' + "x\n" * 500,
    }
    splits_df = read_folder(spark, write_files(tmp_path / "in", files), piece_bytes=300)
    records_df = explode_records(parse_files(splits_df))
    assert_rows(
        records_df.dropna(subset="cells").select("cells"),
        [(cells,) for cells in [*records, ["1"]]],
    )
    rejected_df = records_df.where("verdict != 'accepted'").select(
        "file_path", "verdict"
    )
    assert_rows(rejected_df, [("in/open.csv/part-2.open.csv", "unreadable")])
