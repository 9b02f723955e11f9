"""Entity resolution of team names against the master list, and reports for curating that list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.keys import unknown_to_null, null_to_unknown
from matchloom.functions.text import folded, primary_name, trimmed
from matchloom.operators.graphs import connected_components, follow_links
from matchloom.operators.lookup import lookup_join
from matchloom.operators.numbering import number_within_groups
from matchloom.operators.reshape import add_optimizer_barrier
from matchloom.operators.resolution import (
    find_substring_candidates,
    build_name_lookup,
    suggest_nearest_names,
    resolve_names,
    resolve_with_aliases,
)
from matchloom.sources.tables import read_tables
from matchloom.sources.workspace import materialize

_TEAM_COLUMN_RENAMES = {"listed_name": "team_name", "member_id": "id_team"}


def get_valid_team_entries(teams: DataFrame) -> DataFrame:
    """Return the deduplicated master list rows that have both a name and an id."""
    return (
        teams.withColumn("team_name", trimmed("team_name"))
        .dropna(subset=["team_name", "id_team"])
        .groupBy("team_name", "id_team", "location", "stadium_id")
        .agg(F.min("line_no").alias("line_no"))
    )


def build_team_lookup(teams: DataFrame) -> DataFrame:
    return build_name_lookup(
        get_valid_team_entries(teams), "team_name", "id_team", "line_no"
    )


def build_alias_mapping(aliases: DataFrame) -> DataFrame:
    """Map each trimmed alias_name to its last non-blank canonical name, ordered by line_no."""
    cleaned = aliases.withColumns(
        {name: trimmed(name) for name in ("alias_name", "canonical")}
    )
    latest = F.max_by("canonical", "line_no").alias("canonical")
    return (
        cleaned.dropna(subset=["alias_name", "canonical"])
        .groupBy("alias_name")
        .agg(latest)
    )


def count_name_mentions(matches: DataFrame) -> DataFrame:
    """Count occurrences of each trimmed, non-blank home_name or away_name, keyed by raw_name."""
    raw_name = F.explode(F.array(trimmed("home_name"), trimmed("away_name"))).alias(
        "raw_name"
    )
    return (
        matches.select(raw_name)
        .dropna()
        .groupBy("raw_name")
        .agg(F.count("*").alias("mentions"))
    )


def resolve_team_names(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each scraped name to a master list team by exact, normalized, then substring match.

    tier is the method that matched, and candidates is the number of names matched at that tier.
    Unresolved names get the unknown id.
    """
    resolved = resolve_names(
        count_name_mentions(matches), "raw_name", build_team_lookup(teams)
    )
    return resolved.withColumnsRenamed(_TEAM_COLUMN_RENAMES).select(
        "raw_name", "tier", "team_name", "id_team", "candidates", "mentions"
    )


def resolve_club_cells(
    df: DataFrame, columns: list[str], teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve the primary_name of free-text values such as 'A (40), B (7)' to a team.

    These values can use former names or prefix the club with a country, so resolution tries
    aliases and the name without its first word before falling back to substring matching.
    """
    cells = df.select(F.explode(F.array(*columns)).alias("cell")).distinct()
    names = add_optimizer_barrier(
        cells.select(primary_name("cell").alias("primary_name"))
    )
    resolved = resolve_with_aliases(
        names.dropna().distinct(),
        "primary_name",
        build_team_lookup(teams),
        build_alias_mapping(aliases),
    )
    return resolved.withColumnsRenamed(_TEAM_COLUMN_RENAMES)


def find_ambiguous_name_candidates(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """List all candidate teams for names whose substring match is ambiguous.

    candidate_no 1 is the candidate that resolution selects, so the choice can be reviewed.
    """
    names = count_name_mentions(matches).select("raw_name")
    candidates = find_substring_candidates(names, "raw_name", build_team_lookup(teams))
    return (
        number_within_groups(candidates, "raw_name", "candidate_no", ["position"])
        .where("group_size > 1")
        .withColumnsRenamed(_TEAM_COLUMN_RENAMES)
        .withColumn(
            "direction", F.expr("if(inside_listed, 'inside_listed', 'around_listed')")
        )
        .select("raw_name", "team_name", "id_team", "direction", "candidate_no")
    )


def suggest_team_aliases(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Suggest the nearest master list team within edit distance 2, if any, per unresolved name.

    Without this review, every misspelling would become a separate team.
    """
    return (
        suggest_nearest_names(
            count_name_mentions(matches), "raw_name", build_team_lookup(teams)
        )
        .withColumnsRenamed(_TEAM_COLUMN_RENAMES)
        .select("raw_name", "team_name", "id_team", "distance", "mentions")
    )


def follow_alias_chains(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each alias transitively until it reaches a name in the master list.

    outcome is 'resolved', 'dead_end' (neither a master list name nor an alias) or 'cycle'.
    """
    edges = build_alias_mapping(aliases).toDF("start", "target")
    team_lookup = build_team_lookup(teams).selectExpr(
        "listed_name AS target", "member_id"
    )
    alias_flags = edges.selectExpr("start AS target", "true AS is_alias")
    flagged_edges = lookup_join(
        lookup_join(edges, team_lookup, "target"),
        alias_flags,
        "target",
        keys_like=edges,
    )
    is_terminal = F.col("member_id").isNotNull() | F.col("is_alias").isNull()
    chains = follow_links(flagged_edges.withColumn("stops", is_terminal))
    outcome = (
        F.when(F.col("target").isNull(), "cycle")
        .when(F.col("member_id").isNull(), "dead_end")
        .otherwise("resolved")
    )
    return lookup_join(chains, team_lookup, "target").select(
        F.col("start").alias("alias_name"),
        outcome.alias("outcome"),
        F.col("target").alias("final_name"),
        F.col("hops").cast("int"),
        null_to_unknown("member_id").alias("id_team"),
    )


def club_identity_clusters(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cluster normalized names into connected components linked by aliases and shared ids.

    Each cluster is labelled with its lexicographically smallest name. n_team_ids above 1 indicates
    a club that appears in the master list under multiple ids.
    """
    team_nodes = teams.select(
        folded("team_name").alias("node"), unknown_to_null("id_team").alias("id_team")
    )
    team_nodes = materialize(
        team_nodes.dropna(subset="node").distinct(), "listed-names"
    )
    alias_edges = aliases.select(
        folded("alias_name").alias("node"), folded("canonical").alias("other")
    )

    # Link names that share an id to the smallest name in the group rather than pairwise.
    nodes_with_id = team_nodes.dropna()
    min_names = nodes_with_id.groupBy("id_team").agg(F.min("node").alias("other"))
    same_id_edges = lookup_join(nodes_with_id, min_names, "id_team").select(
        "node", "other"
    )
    components = connected_components(same_id_edges.union(alias_edges.dropna()))

    alias_nodes = alias_edges.select(
        F.explode(F.array("node", "other")).alias("node")
    ).dropna()
    nodes = team_nodes.unionByName(alias_nodes, allowMissingColumns=True).distinct()
    members = nodes.join(components, "node", "left").selectExpr(
        "node AS folded_name", "coalesce(root, node) AS cluster_name", "id_team"
    )
    members = materialize(members, "cluster-members")
    clusters = members.groupBy("cluster_name").agg(
        F.count_distinct("folded_name").alias("cluster_size"),
        F.count_distinct("id_team").alias("n_team_ids"),
        F.min("id_team").alias("main_id_team"),
    )
    assignments = members.select("folded_name", "cluster_name").distinct()
    return lookup_join(assignments, clusters, "cluster_name", keys_like=members).select(
        "folded_name", *clusters.columns
    )


def run_resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scraped team name against the master list."""
    return resolve_team_names(*read_tables(spark, data_dir, "match_rows", "teams"))


def run_ambiguous_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate teams for each ambiguous scraped name."""
    return find_ambiguous_name_candidates(
        *read_tables(spark, data_dir, "match_rows", "teams")
    )


def run_suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a master list team for each misspelt name."""
    return suggest_team_aliases(*read_tables(spark, data_dir, "match_rows", "teams"))


def run_follow_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each alias chain to a master list team, a dead end or a cycle."""
    return follow_alias_chains(*read_tables(spark, data_dir, "team_aliases", "teams"))


def run_club_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each club's name variants to detect clubs listed under multiple ids."""
    return club_identity_clusters(
        *read_tables(spark, data_dir, "teams", "team_aliases")
    )
