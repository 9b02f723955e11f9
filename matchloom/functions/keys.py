"""Helpers for the sentinel id that represents an unknown dimension member."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ID = -1


def has_known_ids(*id_columns: str) -> Column:
    """Return true where none of ``id_columns`` is null or ``UNKNOWN_ID``. Never returns null."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {name} != {UNKNOWN_ID}" for name in id_columns
        )
    )


def null_to_unknown(member_id: Column | str) -> Column:
    """Replace a null id with ``UNKNOWN_ID``."""
    return F.coalesce(member_id, F.lit(UNKNOWN_ID)).cast("bigint")


def unknown_to_null(member_id: Column | str) -> Column:
    """Replace ``UNKNOWN_ID`` with null, which satisfies foreign key constraints."""
    return F.nullif(member_id, F.lit(UNKNOWN_ID))
