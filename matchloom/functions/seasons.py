"""Parse competitions and seasons from file paths and manually maintained lists."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.text import regexp_extract_or_null, whole

LEAGUE = "ligue_1"
CUP = "cup"
SUPER_CUP = "super_cup"

# Folder names that identify a file's competition.
COMPETITION_FOLDERS = (LEAGUE, CUP, SUPER_CUP, "supercup")
# Competitions whose file names may identify a season by its start year alone.
START_YEAR_COMPETITIONS = (CUP, SUPER_CUP)
# Seasons that start in this year or later belong to the era 'After' independence.
FIRST_INDEPENDENT_YEAR = 1955

_SEASON_LABEL_PATTERN = whole(r"([12][0-9]{3}(?:[-–/](?:[0-9]{4}|[0-9]{2}))?)")
_FILE_NAME_YEARS_PATTERN = r"[0-9]{4}(?:[-_][0-9]{2,4}(?=[^/\\]*\z)|(?=(?:\.csv)?\z))"


def competition_from_path(
    path: Column | str, folders: Sequence[str] = COMPETITION_FOLDERS
) -> Column:
    """Return the last ``path`` segment matching one of ``folders`` (ignoring case), lowercased."""
    folder_pattern = "|".join(map(re.escape, folders))
    return F.lower(
        regexp_extract_or_null(
            path, rf"(?s)\A(?:.*[/\\])?((?i:{folder_pattern}))(?:[/\\]|\z)"
        )
    )


def years_from_file_name(path: Column | str) -> Column:
    """Extract a file name's first year range verbatim, falling back to its trailing year."""
    return F.regexp_extract(path, _FILE_NAME_YEARS_PATTERN, 0)


def season_from_years(
    years: Column,
    competition: Column,
    start_year_competitions: Sequence[str] = START_YEAR_COMPETITIONS,
) -> Column:
    """Convert the years from a file name to a season label: '2019_2020' gives '2019-20'.

    A single year gives '2019-20' for a cup and '2019' otherwise; no year gives null.
    """
    length = F.length(years)
    return (
        F.when(length == len("2019_2020"), F.overlay(years, F.lit("-"), 5, 3))
        .when(length > len("2019"), F.overlay(years, F.lit("-"), 5, 1))
        .when(length == 0, None)
        .when(competition.isin(*start_year_competitions), season_label(years))
        .otherwise(years)
    )


def season_start_year(label: Column | str) -> Column:
    """Parse '1999', '1999-00', '1999–00', '1999/00' or '1999-2000' as 1999.

    Return null if the label's two years are not consecutive.
    """
    years = F.regexp_extract(label, _SEASON_LABEL_PATTERN, 1)
    start_year = F.substring(years, 1, 4).try_cast("int")
    end_suffix = F.substring(years, 6, 4)
    # A valid end is the next year, its last two digits or empty, so one suffix check covers all.
    return F.when(
        (years != "") & (start_year + 1).cast("string").endswith(end_suffix), start_year
    )


def season_label(start_year: Column) -> Column:
    """Return the canonical label of the season starting in ``start_year``, such as '1999-00'."""
    end_suffix = F.lpad(((start_year.cast("int") + 1) % 100).cast("string"), 2, "0")
    return F.concat(start_year.cast("string"), F.lit("-"), end_suffix)


def era(start_year: Column) -> Column:
    is_post_independence = start_year >= FIRST_INDEPENDENT_YEAR
    return F.when(is_post_independence, "After").when(~is_post_independence, "Before")
