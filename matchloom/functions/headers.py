"""Map fields to columns in headers that vary between files.

Headers are array columns, so a single query plan handles any number of layouts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.functions.text import stripped


def lowercase_names(header: Column | str) -> Column:
    return F.transform(header, lambda name: F.lower(name))


def normalize_names(header: Column | str, separators: str = " .") -> Column:
    """Trim and lowercase each name, and replace each of ``separators`` with an underscore."""
    underscores = "_" * len(separators)
    return F.transform(
        header,
        lambda name: F.translate(F.lower(stripped(name)), separators, underscores),
    )


def column_positions(
    names: Column | str, fields: Iterable[Sequence[str]], exact_only: bool = False
) -> Column:
    """Return the 1-based position of each field's source column, or null if none matches.

    Each field is a list of candidate names in priority order. Exact matches take precedence over
    substring matches; ties are broken by candidate priority, then by leftmost column.
    """

    def match_candidate(candidate: Column, priority: Column) -> Column:
        return F.transform(
            names,
            lambda name, index: F.when(
                name == candidate if exact_only else name.contains(candidate),
                F.struct(
                    (name != candidate).alias("partial"),
                    priority.alias("preference"),
                    (index + 1).alias("position"),
                ),
            ),
        )

    return F.transform(
        nested_literal(list(fields), "array<array<string>>"),
        lambda candidates: F.array_min(
            F.flatten(F.transform(candidates, match_candidate))
        )["position"],
    )


def extract_cells(
    cells: Column | str, positions: Column | str, null_values: Sequence[str] = ()
) -> Column:
    """Return the trimmed cell at each position; null if missing, blank or in ``null_values``."""
    selected = F.transform(
        positions, lambda position: stripped(F.try_element_at(cells, position))
    )
    return F.transform(
        selected, lambda cell: F.when(~cell.isin("", *null_values), cell)
    )
