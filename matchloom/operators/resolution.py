"""Entity resolution of free-text names against a master list, cheapest method first.

Callers pass distinct names, so the cost is independent of how often a name occurs. Only names left
unmatched by every equi-join fall through to substring matching.

A *name lookup* (``lookup_df``) has one row per listed_name, with its member_id and its position in
the master list. When several names match, the first listed is chosen rather than the closest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.keys import UNKNOWN_ID
from matchloom.functions.text import folded, without_first_word
from matchloom.operators.containment import containment_join
from matchloom.operators.edit_distance import edit_distance_join
from matchloom.operators.lookup import lookup_join, lookup_join_many
from matchloom.operators.reshape import union_all
from matchloom.operators.skew import salted_join
from matchloom.sources.workspace import materialize

UNRESOLVED = "unresolved"

# A lookup row packed into a struct. position comes first, so min() returns the first listed entry.
_ENTRY_STRUCT = "struct(position, listed_name, member_id)"


def build_name_lookup(
    entries_df: DataFrame, name_col: str, member_id_col: str, position_col: str
) -> DataFrame:
    """Build a name lookup from a master list. Duplicates keep the first position and last id."""
    return entries_df.groupBy(F.col(name_col).alias("listed_name")).agg(
        F.min(position_col).alias("position"),
        F.max_by(member_id_col, position_col).alias("member_id"),
    )


def resolve_names(names_df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Resolve distinct names by exact match, then ignoring case and accents, then by substring.

    Adds tier ('exact', 'folded', 'contains' or 'unresolved'), listed_name, member_id and
    candidates, the number of listed names that matched in that tier.
    """
    index = _NameIndex(names_df, column, lookup_df, folded(column))
    by_key_df = index.listed.selectExpr("name_key", "entry AS folded", "candidates")
    by_key_df = union_all([by_key_df, index.contained(index.unlisted)])
    by_name_df = index.entries.selectExpr(column, "entry AS exact")
    joined_df = _shuffle_join_names(
        _shuffle_join_names(index.probes, by_name_df, column), by_key_df, "name_key"
    )
    return joined_df.selectExpr(
        *names_df.columns,
        *_first_match_exprs("exact", "folded", "contains"),
        "if(exact IS NULL, coalesce(candidates, 0), 1) AS candidates",
    )


def resolve_with_aliases(
    names_df: DataFrame, column: str, lookup_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Resolve distinct names by exact match, by alias, without their first word, or by substring.

    ``aliases_df`` has one canonical name per alias_name. Substring matching is case-insensitive
    but accent-sensitive here. Adds tier ('exact', 'alias', 'prefix', 'contains' or 'unresolved'),
    listed_name and member_id.
    """
    lookup_df = materialize(lookup_df, "directory")
    variants_df = _shuffle_join_names(
        names_df, aliases_df.withColumnRenamed("alias_name", column), column
    )
    variants_df = variants_df.withColumn("shortened", without_first_word(column))
    variants_df = materialize(variants_df, "spellings")
    tiers = {column: "exact", "canonical": "alias", "shortened": "prefix"}
    lookups = {
        variant_col: _select_entries_as(lookup_df, variant_col, tier)
        for variant_col, tier in tiers.items()
    }
    index = _NameIndex(
        lookup_join_many(variants_df, **lookups), column, lookup_df, F.lower(column)
    )
    unmatched_df = (
        index.probes.where(F.coalesce(*tiers.values()).isNull())
        .select("name_key")
        .distinct()
    )
    joined_df = _shuffle_join_names(
        index.probes, index.contained(unmatched_df), "name_key"
    )
    return joined_df.selectExpr(
        *names_df.columns, *_first_match_exprs(*tiers.values(), "contains")
    )


def find_substring_candidates(
    names_df: DataFrame, column: str, lookup_df: DataFrame
) -> DataFrame:
    """Return every candidate listed name for the names ``resolve_names`` matches by substring.

    Adds the lookup columns and inside_listed, which is true if the name is a substring of the
    listed name rather than the reverse.
    """
    index = _NameIndex(names_df, column, lookup_df, folded(column))
    entries_df = index.entries.selectExpr("name_key AS listed_key", "entry")
    key_pairs_df = index.containing_pairs(index.unlisted)
    candidates_df = materialize(
        salted_join(key_pairs_df, entries_df, ["listed_key"], ["name_key"]),
        "candidates",
    )
    return salted_join(candidates_df, index.probes, ["name_key"], ["entry"]).selectExpr(
        *names_df.columns, "entry.*", "contains(listed_key, name_key) AS inside_listed"
    )


def suggest_nearest_names(
    names_df: DataFrame, column: str, lookup_df: DataFrame
) -> DataFrame:
    """Return the names ``resolve_names`` cannot resolve, each with its nearest listed name.

    Adds listed_name, member_id and distance, all null unless a listed name is within an edit
    distance of 2. Case and accents are ignored, and ties go to the name listed first.
    """
    index = _NameIndex(names_df, column, lookup_df, folded(column))
    unresolved_df = index.unlisted.join(
        index.contained(index.unlisted), "name_key", "left_anti"
    )
    unresolved_df = materialize(unresolved_df, "unresolved-names")
    listed_df = index.listed.selectExpr("name_key AS listed_key", "entry")
    nearest_df = (
        edit_distance_join(unresolved_df, listed_df.select("listed_key"))
        .join(listed_df, "listed_key")
        .groupBy("name_key")
        .agg(F.expr("min(struct(distance, entry)) AS near"))
    )
    suggestions_df = index.probes.join(unresolved_df, "name_key").join(
        nearest_df, "name_key", "left"
    )
    return suggestions_df.select(
        *names_df.columns,
        "near.entry.listed_name",
        "near.entry.member_id",
        "near.distance",
    )


class _NameIndex:
    """The names to resolve (probes) and the lookup entries, materialized with their name_key.

    ``listed`` has one row per key in the lookup, with its first entry and its entry count as
    candidates. ``unlisted`` has the keys that occur only in the probes.
    """

    def __init__(
        self, probes: DataFrame, column: str, lookup_df: DataFrame, key: Column
    ):
        combined_df = union_all(
            [probes, _select_entries_as(lookup_df, column, "entry")]
        )
        combined_df = materialize(combined_df.withColumn("name_key", key), "names")
        keys_df = combined_df.groupBy("name_key").agg(
            F.min("entry").alias("entry"), F.count("entry").alias("candidates")
        )
        keys_df = materialize(keys_df, "name-keys")
        self.probes = combined_df.where("entry IS NULL").drop("entry")
        self.entries = combined_df.where("entry IS NOT NULL")
        self.listed = keys_df.where("candidates > 0")
        self.unlisted = keys_df.where("candidates = 0").select("name_key")

    def containing_pairs(self, keys_df: DataFrame) -> DataFrame:
        pairs_df = containment_join(
            keys_df, self.listed.selectExpr("name_key AS listed_key")
        )
        return materialize(pairs_df, "containing-keys")

    def contained(self, keys_df: DataFrame) -> DataFrame:
        """Return the first entry and the candidate count for each key with a substring match."""
        listed_df = self.listed.withColumnRenamed("name_key", "listed_key")
        pairs_df = lookup_join(self.containing_pairs(keys_df), listed_df, "listed_key")
        return pairs_df.groupBy("name_key").agg(
            F.min("entry").alias("contains"), F.sum("candidates").alias("candidates")
        )


def _shuffle_join_names(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join with a sort-merge hint: both sides grow together, so avoid broadcasting either."""
    return left_df.join(right_df.hint("merge"), join_key, "left")


def _select_entries_as(
    lookup_df: DataFrame, name_column: str, entry_column: str
) -> DataFrame:
    return lookup_df.selectExpr(
        f"listed_name AS {name_column}", f"{_ENTRY_STRUCT} AS {entry_column}"
    )


def _first_match_exprs(*tiers: str) -> list[str]:
    """Build SQL expressions that select the first non-null entry column, each named by its tier."""
    when_clauses = " ".join(f"WHEN {tier} IS NOT NULL THEN '{tier}'" for tier in tiers)
    entry = f"coalesce({', '.join(tiers)})"
    return [
        f"CASE {when_clauses} ELSE '{UNRESOLVED}' END AS tier",
        f"{entry}.listed_name AS listed_name",
        f"coalesce({entry}.member_id, {UNKNOWN_ID}) AS member_id",
    ]
