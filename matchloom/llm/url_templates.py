"""URL filtering based on curated rules and per-host learned path templates.

Each host's paths form a tree with one level per segment. Variable segments are replaced with
wildcards, sibling branches with similar label distributions are merged, and each remaining
root-to-leaf path becomes a template. A template is rejected if nearly all its labelled pages are bad.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.llm.tables import read_corpus_table
from matchloom.operators.lookup import lookup_join
from matchloom.sources.workspace import materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    host: str
    path: str
    verdict: str


class TreeOptions(NamedTuple):
    # Segments seen on fewer pages than this, per host and level, become wildcards.
    min_support: int = 5
    # Minimum number of labels a branch needs to be considered for merging.
    min_labels: int = 5
    # Branches are merged if their bad-page rates differ by at most this many standard errors.
    max_z: float = 2.0
    # Pseudo-count that shrinks a template's bad-page rate towards the prior.
    smoothing: float = 4.0
    min_purity: float = 0.8
    # Maximum tree depth. The last level holds the remainder of a longer path.
    levels: int = 6


EXAMPLE_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PATH_KEY = ["host", "shape"]
_MAX_SYMBOL_RATIO = 0.05


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first '://' up to '/', '?' or '#', lowercasing ASCII only."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    is_bad: Column | str,
    rules: Sequence[UrlRule] = (),
    options: TreeOptions = TreeOptions(),
) -> DataFrame:
    """Assign an 'allow' or 'block' verdict to every row of ``pages`` (page_id, url).

    The longest matching rule applies, with ties broken by the longer host and then in favour of
    blocking. Pages that match no rule get their template's verdict. Templates are learned from all
    pages, labelled by the rule verdict if there is one and otherwise by ``is_bad`` (null if unknown).
    Returns page_id, host, path, rule, verdict, template and purity, the template's smoothed
    bad-page rate. In a template, '#' stands for digits, '?' for a long hexadecimal ID, '*' for any
    rare segment, and '~en' for 'en' and the siblings merged with it.

    A URL that is null or lacks '://' has an empty host and path. Templates with no bad labels are
    allowed. Long URLs are not truncated, duplicate rows are each counted and returned, extra
    columns are ignored, and empty input produces empty output.
    """
    parsed = pages.select("page_id", url_host("url"), url_path("url"), is_bad)
    with_rules = parsed.toDF("page_id", "host", "path", "is_bad").withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "shape": _path_shape(F.col("path"), options.levels),
        }
    )
    labelled = with_rules.withColumn(
        "is_bad", F.coalesce(F.col("rule.verdict") == BLOCK, "is_bad")
    )
    urls = materialize(labelled, "urls")
    with temporary_tables(pages.sparkSession) as persist_result:
        templates = persist_result(_learn_templates(urls, options), "url-templates")
    template_verdict = F.when(F.col("is_rejected"), BLOCK).otherwise(ALLOW)
    return lookup_join(urls, templates, _PATH_KEY).select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return -len(rule.host + rule.path), -len(rule.host), rule.verdict != BLOCK

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.col("path").startswith(rule.path)

    sorted_rules = [rule._asdict() for rule in sorted(rules, key=precedence)]
    rule_array = nested_literal(
        sorted_rules, "array<struct<host: string, path: string, verdict: string>>"
    )
    return F.get(F.filter(rule_array, matches_url), 0)


def _path_shape(path: Column, levels: int) -> Column:
    """Split a path into segments, masking IDs as '?' and numbers as '#' (never valid in a path)."""
    without_ids = F.regexp_replace(
        F.substr(path, F.lit(2)), "[0-9a-fA-F][0-9a-fA-F-]{15,}", "?"
    )
    return F.split(F.regexp_replace(without_ids, "[0-9]+", "#"), "/", levels)


def _label_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]


def _learn_templates(urls: DataFrame, options: TreeOptions) -> DataFrame:
    """Return the template, purity and is_rejected flag for each host and path shape."""
    shape_counts = urls.groupBy(*_PATH_KEY).agg(
        F.count("*").alias("n_pages"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    paths = _with_wildcards(
        materialize(shape_counts, "url-shapes"), options.min_support
    )
    depth, n_labelled, n_bad = paths.agg(F.max(F.size("leaf")), *_label_sums()).first()
    leaves = (
        paths.groupBy("host", "leaf")
        .agg(*_label_sums())
        .withColumn("branch", F.col("leaf"))
    )
    for level in reversed(range(depth or 0)):
        leaves = materialize(_merge_siblings(leaves, level, options), "url-branches")

    def format_segment(level: int) -> Column:
        leaf_segment = F.get("leaf", level)
        branch_segment = F.get("branch", level)
        return F.when(
            F.min(leaf_segment) == F.max(leaf_segment), branch_segment
        ).otherwise(F.concat(F.lit("~"), branch_segment))

    # Cap the prior so that mostly bad labels, as in a blocklist, cannot reject a template by default.
    prior_bad_rate = min(0.5, n_bad / n_labelled) if n_labelled else 0.0
    purity = (F.sum("n_bad") + options.smoothing * prior_bad_rate) / F.greatest(
        F.sum("n_labelled") + options.smoothing, F.lit(1)
    )
    templates = leaves.groupBy("host", "branch").agg(
        F.concat_ws("/", F.lit(""), *map(format_segment, range(depth or 0))).alias(
            "template"
        ),
        purity.alias("purity"),
        ((purity >= options.min_purity) & (F.sum("n_bad") > 0)).alias("is_rejected"),
    )
    leaf_templates = lookup_join(
        leaves.select("host", "leaf", "branch"), templates, ["host", "branch"]
    )
    path_templates = lookup_join(
        paths.select(*_PATH_KEY, "leaf"), leaf_templates, ["host", "leaf"]
    )
    return path_templates.drop("leaf", "branch")


def _with_wildcards(paths: DataFrame, min_support: int) -> DataFrame:
    """Add a leaf column: the path shape with segments below ``min_support`` replaced by '*'."""
    node_key = ["host", "level", "segment"]
    segments = paths.select("*", F.posexplode("shape").alias("level", "segment"))
    support = segments.groupBy(*node_key).agg(F.sum("n_pages").alias("support"))
    masked_segment = (
        F.when(F.col("support").isNotNull(), F.col("segment"))
        .otherwise("*")
        .alias("segment")
    )
    generalized_paths = (
        lookup_join(segments, support.where(F.col("support") >= min_support), node_key)
        .groupBy(*paths.columns)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("level", masked_segment))
            ).segment.alias("leaf")
        )
    )
    return materialize(generalized_paths, "url-leaves")


def _merge_siblings(leaves: DataFrame, level: int, options: TreeOptions) -> DataFrame:
    """Merge branches that differ only at ``level`` into the sibling with the most labels.

    A branch is merged only if a two-proportion z-test finds the two bad-page rates similar.
    """
    sibling_key = F.transform(
        "branch", lambda segment, i: F.when(i == level, "/").otherwise(segment)
    )
    branches = (
        leaves.groupBy("host", "branch")
        .agg(*_label_sums())
        .where(F.col("n_labelled") >= max(options.min_labels, 1))
        .withColumn("rest", sibling_key)
    )
    merge_targets = branches.groupBy("host", "rest").agg(
        F.max(F.struct("n_labelled", "branch", "n_bad")).alias("leader")
    )
    n_branch = F.col("n_labelled")
    n_target = F.col("leader.n_labelled")
    pooled_rate = (F.col("n_bad") + F.col("leader.n_bad")) / (n_branch + n_target)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_target)
    )
    rate_difference = F.abs(
        F.col("n_bad") / n_branch - F.col("leader.n_bad") / n_target
    )
    branch_mapping = (
        lookup_join(branches, merge_targets, ["host", "rest"])
        .where(rate_difference <= options.max_z * standard_error)
        .selectExpr("host", "branch", "leader.branch AS moved")
        .where("moved != branch")
    )
    mapped_leaves = lookup_join(leaves, branch_mapping, ["host", "branch"])
    return mapped_leaves.withColumn("branch", F.coalesce("moved", "branch")).drop(
        "moved"
    )


def is_symbol_spam(html: Column | str) -> Column:
    """Return a weak spam label: whether the page's visible text has a high symbol ratio."""
    visible_text = F.regexp_replace(html, "<[^<>]*+>", "")
    n_symbols = F.length(F.regexp_replace(visible_text, "[^|$%*&#!]+", ""))
    return n_symbols > _MAX_SYMBOL_RATIO * F.length(visible_text)


def run_filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the example rules, falling back to its template's spam rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, is_symbol_spam("html"), EXAMPLE_RULES)


LONGEST_URL_RULES_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(str(tuple(rule)) for rule in EXAMPLE_RULES)}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', 1),
            '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}') AS host
    FROM pages
)
SELECT page_id, u.host, u.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM urls u LEFT JOIN rules r
    ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY ALL
"""
