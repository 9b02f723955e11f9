"""Trim, normalize and shorten scraped names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def stripped(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trimmed(text: Column | str) -> Column:
    """Strip ``text`` and return null if the result is empty."""
    return F.nullif(stripped(text), F.lit(""))


def folded(text: Column | str) -> Column:
    """Trim, lowercase and remove accents, so that 'Élan ' and 'ELAN' compare equal.

    Spark has no function for Unicode decomposition (NFD), but it bundles ICU. Calling ICU gives
    exact results for every script without a Python UDF. Spark does not allow such a call inside
    a join condition or an aggregate function, so select the normalized column first.
    """
    stripped_text = stripped(F.coalesce(text, F.lit("")))
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.lower(stripped_text),
        F.lit(False),
    )
    is_ascii = F.octet_length(text) == F.length(text)
    unaccented = F.when(is_ascii, F.lower(stripped_text)).otherwise(
        F.regexp_replace(decomposed, r"\p{Mn}", "")
    )
    return F.when(stripped_text != "", unaccented)


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match of ``pattern``, or null if there is none."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def whole(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A{WHITE_SPACE_PATTERN}*(?:{pattern}){WHITE_SPACE_PATTERN}*\z"


def primary_name(text: Column | str) -> Column:
    """Extract the first club from a cell such as 'A (80), B (3)', without the parenthetical."""
    first_entry = F.substring_index(text, ",", 1)
    has_note = first_entry.contains("(") & first_entry.contains(")")
    return trimmed(
        F.when(has_note, F.substring_index(first_entry, "(", 1)).otherwise(first_entry)
    )


def without_first_word(text: Column | str) -> Column:
    """Drop the first word, typically a country, and collapse whitespace. One word gives null."""
    collapsed = F.regexp_replace(stripped(text), f"{WHITE_SPACE_PATTERN}+", " ")
    return regexp_extract_or_null(collapsed, r"(?s) (.*)")
