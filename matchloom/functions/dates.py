"""Parse kickoff times as wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.text import stripped, whole

MONTH_NAMES = "january february march april may june july august september october november december"

_YEAR_PATTERN = r"[1-9][0-9]{3}"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"

# Both day-first patterns have the same capture groups: day, separator, month, year and time.
_NUMERIC_DATE_PATTERN = whole(
    rf"([0-9]{{1,2}})([./])([0-9]{{1,2}})\2({_YEAR_PATTERN})( {_TIME_PATTERN})?"
)
_MONTH_NAME_DATE_PATTERN = whole(
    rf"([0-9]{{1,2}})( )([A-Za-z]+) ({_YEAR_PATTERN})( {_TIME_PATTERN})?"
)
_ISO_DATE_PATTERN = whole(
    rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME_PATTERN})?"
)
# Fast path: nearly all dates use 'dd.MM.yyyy HH:mm', which can be reordered by fixed offsets.
_COMMON_DATETIME_PATTERN = (
    rf"\A[0-9][0-9]\.[0-9][0-9]\.{_YEAR_PATTERN} [0-9][0-9]:[0-9][0-9]\z"
)


def parse_kickoff(text: Column | str) -> Column:
    """Parse '8.6.2011', '8/6/2011', '8 June 2011' or '2011-06-08', each with an optional time.

    Return null for anything else, including partial or invalid dates.
    """
    text = F.col(text) if isinstance(text, str) else text
    fast_path_date = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    month_name = F.lower(F.regexp_extract(text, _MONTH_NAME_DATE_PATTERN, 3))
    month = F.array_position(F.split(F.lit(MONTH_NAMES), " "), month_name)
    month_name_date = F.regexp_replace(
        text, _MONTH_NAME_DATE_PATTERN, F.format_string("$4-%d-$1$5", month)
    )
    normalized = (
        F.when(
            text.rlike(_COMMON_DATETIME_PATTERN),
            F.concat(fast_path_date, text.substr(11, 6)),
        )
        .when(
            text.rlike(_NUMERIC_DATE_PATTERN),
            F.regexp_replace(text, _NUMERIC_DATE_PATTERN, "$4-$3-$1$5"),
        )
        .when(text.rlike(_ISO_DATE_PATTERN), stripped(text))
        .when(text.rlike(_MONTH_NAME_DATE_PATTERN), month_name_date)
    )
    return normalized.try_cast("timestamp_ntz")


def calendar_fields(timestamp: Column) -> list[Column]:
    """Return the date_iso, time_of_day, year, month and day columns for a ``timestamp_ntz``."""
    # date_format would apply the session time zone and shift times in a daylight-saving gap.
    text = timestamp.cast("string")
    return [
        F.substring(text, 1, 19).alias("date_iso"),
        F.substring(text, 12, 8).alias("time_of_day"),
        F.year(timestamp).alias("year"),
        F.month(timestamp).alias("month"),
        F.dayofmonth(timestamp).alias("day"),
    ]


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    date = timestamp.cast("date")
    return F.date_sub(date, F.weekday(date))
