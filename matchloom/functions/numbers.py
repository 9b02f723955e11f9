"""Parse numbers from scraped text and round rates. Unparseable text always yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.text import WHITE_SPACE_PATTERN, regexp_extract_or_null, whole


def truncated_int(text: Column | str, data_type: str = "int") -> Column:
    """Parse a number that fits ``data_type``, truncating any fraction: '2.0' and '2.7' give 2."""
    return regexp_extract_or_null(text, whole(r"([+-]?[0-9]+)(?:\.[0-9]+)?")).try_cast(
        data_type
    )


def extract_integer_digits(text: Column | str) -> Column:
    """Return the sign and digits of an integer of any size, allowing a trailing '.0'."""
    return regexp_extract_or_null(text, whole(r"([+-]?[0-9]+)(?:\.0)?"))


def capacity(text: Column | str) -> Column:
    """Parse a crowd size with thousands separators: '12 500' and '12,500' give 12500."""
    digits = F.regexp_replace(text, f"[,{WHITE_SPACE_PATTERN}]", "")
    return regexp_extract_or_null(digits, r"\A([0-9]{1,9})\z").cast("int")


def parse_statistic(text: Column | str) -> Column:
    """Parse a count or percentage of up to three digits: '41%' gives 41."""
    return regexp_extract_or_null(text, whole(r"([0-9]{1,3})%?")).cast("int")


def parse_score(text: Column | str) -> tuple[Column, Column]:
    """Parse both numbers from a string that contains only a score, such as '4-3'."""
    return _extract_int_pair(text, whole(r"([0-9]{1,2})-([0-9]{1,2})"))


def parse_leading_score(text: Column | str) -> tuple[Column, Column]:
    """Parse the leading score of an annotated string: '1–1 (4–2 p)' gives 1 and 1."""
    return _extract_int_pair(
        text, rf"\A{WHITE_SPACE_PATTERN}*([0-9]{{1,2}})[-–]([0-9]{{1,2}})(?![0-9])"
    )


def rate_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles and round half to even to two decimals, like NumPy: 1/8 gives 0.12."""
    return F.rint(F.try_divide(numerator, denominator) * 100) / 100


def _extract_int_pair(text: Column | str, pattern: str) -> tuple[Column, Column]:
    return regexp_extract_or_null(text, pattern, 1).cast("int"), regexp_extract_or_null(
        text, pattern, 2
    ).cast("int")
