"""Unit tests for column expressions, using hand-picked values."""

import sys
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from matchloom.functions import dates, headers, numbers, seasons, text
from matchloom.functions.geo import haversine_km
from matchloom.plans.staging import with_path_fields
from tests.support import assert_rows, normalize_text, make_df


def assert_column_function(spark, column_fn, cases, input_type="string"):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_rows(input_df.select("value", column_fn(F.col("value"))), cases.items())


def test_trimming_removes_all_unicode_whitespace_and_nothing_else(spark):
    spaces = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char)[0] == "Z"
    )
    padding = f"{spaces}\t\n\x0b\x0c\r\x85"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {f"{padding}a \tb{padding}": "a \tb", padding: None, "": None, None: None}
    assert_column_function(
        spark, text.trimmed, cases | {zero_width: zero_width, "é": "é"}
    )


def test_normalization_matches_unicode_decomposition_across_scripts(spark):
    names = [
        " Élan ",
        "İSTANBUL",
        "ΟΔΌΣ",
        "Йошкар",
        "서울",
        "Ørsted Łódź",
        "ﬁn",
        "कोच्चि",
        "فَريق",
    ]
    combining_mark = "\N{COMBINING ACUTE ACCENT}"
    cases = {name: normalize_text(name) for name in names} | {
        combining_mark: "",
        " ": None,
        None: None,
    }
    assert_column_function(spark, text.folded, cases)


def test_primary_name(spark):
    cases = {
        "A (80), B (3)": "A",
        "A (1,2)": "A (1",
        "A (x": "A (x",
        "(80)": None,
        ", B": None,
    }
    assert_column_function(spark, text.primary_name, cases)


def test_without_first_word(spark):
    cases = {" Utopia  US\tPort\xa0B ": "US Port B", "Port ": None, None: None}
    assert_column_function(spark, text.without_first_word, cases)


def test_truncated_int(spark):
    valid = {
        "2": 2,
        " 2.0\xa0": 2,
        "2.7": 2,
        "-2.7": -2,
        "+007": 7,
        "-2147483648": -(2**31),
    }
    invalid = ["2147483648", "9" * 40, "2.", ".5", "1e2", "w/o", "٣", "2\n3", "", None]
    assert_column_function(spark, numbers.truncated_int, valid | dict.fromkeys(invalid))


def test_capacity(spark):
    cases = {
        "12 500": 12500,
        "12,5\xa000": 12500,
        "1234567890": None,
        "12.500": None,
        ",": None,
    }
    assert_column_function(spark, numbers.capacity, cases)


def test_parse_leading_score(spark):
    cases = {
        "1–1 (4–2 p)": "1:1",
        " 10-0": "10:0",
        "1-100": "",
        "100-1": "",
        "Round-robin": "",
    }
    assert_column_function(
        spark,
        lambda score: F.concat_ws(":", *numbers.parse_leading_score(score)),
        cases,
    )


def test_rates_round_half_to_even_on_the_scaled_double(spark):
    cases = {5: 0.12, 23: 0.57, -5: -0.12, 15: 0.38}
    assert_column_function(
        spark, lambda goals: numbers.rate_half_even(goals, F.lit(40)), cases, "int"
    )


def test_kickoffs_are_parsed_day_first_without_time_zone(spark):
    valid = {
        "08.06.2011 16:00": datetime(2011, 6, 8, 16),
        " 8/6/2011 6:05:09\t": datetime(2011, 6, 8, 6, 5, 9),
        "8 jUNE 2011": datetime(2011, 6, 8),
        "2020-03-04T00:30": datetime(2020, 3, 4, 0, 30),
        "29.02.2012": datetime(2012, 2, 29),
        # This time falls in a daylight saving gap in the session time zone.
        "27.03.2011 02:30": datetime(2011, 3, 27, 2, 30),
    }
    invalid = [
        *(
            "31.02.2011 16:00",
            "08.06.2011 24:00",
            "08.06.2011 16:60",
            "08.06.2011T16:00",
            "1931",
        ),
        *(
            "8.6/2011",
            "8 Jun 2011",
            "8  June 2011",
            "2011-6-8",
            "01.01.0999 10:00",
            "",
            None,
        ),
    ]
    assert_column_function(spark, dates.parse_kickoff, valid | dict.fromkeys(invalid))


def test_calendar_fields_and_week_start_preserve_wall_clock_time(spark):
    timestamps_df = make_df(
        spark, "at timestamp_ntz", [(datetime(2011, 3, 27, 2, 30),)]
    )
    fields_df = timestamps_df.select(
        *dates.calendar_fields(F.col("at")), dates.week_start(F.col("at"))
    )
    assert_rows(
        fields_df, [("2011-03-27 02:30:00", "02:30:00", 2011, 3, 27, date(2011, 3, 21))]
    )


def test_extracts_competition_and_season_from_paths(spark):
    cases = [
        ("ligue_1/x_1_2000_2001.csv", "ligue_1", "2000-01"),
        ("a\\CUP\\x_1999.csv", "cup", "1999-00"),
        ("ligue_1/x_2019", "ligue_1", "2019"),
        ("cup/supercup/x_2019.csv", "supercup", "2019"),
        ("super_cup/2010_2011/x.csv", "super_cup", None),
        ("cups/x_12010-201 (1).csv", None, "2010-201"),
        ("cup/x_2019.CSV", "cup", None),
    ]
    paths_df = make_df(spark, "source_file string", [case[:1] for case in cases])
    assert_rows(with_path_fields(paths_df), cases)


def test_season_labels_are_normalized(spark):
    valid = dict.fromkeys(
        ["1999", " 1999-00", "1999–00", "1999/00", "1999-2000"], "1999-00"
    )
    invalid = dict.fromkeys(
        ["1999-01", "1999-000", "1999-1900", "3000", "1999_00", "", None]
    )
    assert_column_function(
        spark,
        lambda label: seasons.season_label(seasons.season_start_year(label)),
        valid | invalid,
    )


@pytest.mark.parametrize(
    "exact_only, expected", [(False, [3, 1, None]), (True, [3, None, None])]
)
def test_exact_header_match_takes_precedence_over_substring_match(
    spark, exact_only, expected
):
    header = ["Home.Image", "away", " Home Team", "home_x"]
    files_df = make_df(spark, "header array<string>", [(header,)])
    field_aliases = [("home", "home_team"), ("home",), ("venue",)]
    positions = headers.column_positions(
        headers.normalize_names("header"), field_aliases, exact_only
    )
    assert files_df.select(positions).first()[0] == expected


def test_great_circle_distance(spark):
    def distance_from_origin(longitude):
        origin = F.expr("named_struct('latitude', 0d, 'longitude', 0d)")
        return haversine_km(origin, origin.withField("longitude", longitude))

    cases = {0: 0.0, 90: 10007.543398010286, 180: 20015.086796020572, None: None}
    assert_column_function(spark, distance_from_origin, cases, "int")
