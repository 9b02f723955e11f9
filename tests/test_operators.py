"""Test DataFrame operators against brute-force implementations on random, skewed data."""

import random
import statistics
import string
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from matchloom.operators.containment import containment_join
from matchloom.operators.edit_distance import generate_blocking_keys, edit_distance_join
from matchloom.operators.graphs import connected_components, follow_links
from matchloom.operators.lookup import lookup_join
from matchloom.operators.numbering import (
    number_first_seen,
    number_distinct_values,
    number_within_groups,
)
from matchloom.operators.ranking import compute_dispersion, with_rank
from matchloom.operators.resolution import (
    build_name_lookup,
    resolve_names,
    resolve_with_aliases,
)
from matchloom.operators.runs import find_consecutive_runs, find_longest_runs
from matchloom.operators.skew import salted_join
from matchloom.plans.team_names import suggest_team_aliases
from matchloom.session import settings
from matchloom.sources.workspace import materialize
from tests.support import (
    assert_rows,
    get_executed_plan,
    make_df,
    make_input_df,
    recorded_plans,
    measure_shuffle_bytes,
)


@pytest.fixture
def draw():
    return random.Random(7)


def column(spark, name, values):
    return materialize(
        make_df(spark, f"{name} string", [(value,) for value in values]), "test"
    )


def words(rng, count, lengths, alphabet="ab𝔉"):
    return {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_number_distinct_values_assigns_consecutive_ids_in_code_point_order(
    spark, draw, any_size
):
    names = list(words(draw, 300, range(1, 6), "aZéｚ𝔉"))
    numbered_df = number_distinct_values(
        column(spark, "name", [*names, *names, None]), "name", "id", 10
    )
    assert_rows(
        numbered_df, [(name, id_) for id_, name in enumerate(sorted(names), start=10)]
    )


def test_number_first_seen_orders_by_first_occurrence(spark):
    rows = [("b", 5), ("a", 7), ("b", 9), (None, 1), ("c", 2)]
    df = make_df(spark, "name string, line int", rows)
    numbered_df = number_first_seen(df, "name", "id", "line")
    assert_rows(numbered_df, [("c", 2, 1), ("b", 5, 2), ("a", 7, 3)])


def test_number_within_groups_handles_group_spanning_partitions(spark, as_if_large):
    rows = [("hot", -n) for n in range(90)] + [("cold", 1), ("warm", 2), ("warm", 1)]
    numbered_df = number_within_groups(
        make_df(spark, "key string, at int", rows), "key", "no", ["at"]
    )
    expected = [("hot", -n, 90 - n, 90) for n in range(90)]
    assert_rows(
        numbered_df,
        [*expected, ("cold", 1, 1, 1), ("warm", 1, 1, 2), ("warm", 2, 2, 2)],
    )


def test_lookup_join_broadcasts_known_small_table(spark):
    lookup_df = make_df(
        spark, "id bigint, name string", [(1, "a"), (None, "never matches")]
    )
    joined_df = lookup_join(
        make_df(spark, "id bigint", [(1,), (1,), (2,), (None,)]), lookup_df, "id"
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert_rows(joined_df, [(1, "a"), (1, "a"), (2, None), (None, None)])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_on_large_table_spreads_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    int_key_expr = f"int(if(id % 2 = 0, {hot_key}, id)) AS id"
    df = spark.range(6000, numPartitions=16).selectExpr(int_key_expr)
    lookup_df = spark.range(6000).selectExpr("id", "-id AS negated")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(df, lookup_df, "id").withColumn(
            "task", F.spark_partition_id()
        )
        assert "Broadcast" not in get_executed_plan(joined_df)
        result = joined_df.collect()
    assert len(result) == 6000
    assert all(row.negated == (row.id and -row.id) for row in result)
    assert max(Counter(row.task for row in result).values()) < 6000 / 5


def test_containment_join_returns_exactly_the_substring_pairs(spark, draw, any_size):
    left = words(draw, 70, range(12)) | {"", "ab" * 200, "b\n" * 20, "x" + "b\n" * 21}
    right = words(draw, 70, range(12)) | {"", "ab" * 150, "b\n" * 20 + "b"}
    pairs_df = containment_join(
        column(spark, "one", left), column(spark, "other", right)
    )
    assert_rows(pairs_df, [(a, b) for a, b in product(left, right) if a in b or b in a])


def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, draw):
    def apply_random_edits(word):
        for _ in range(draw.randrange(4)):
            pos = draw.randrange(len(word) + 1)
            word = (
                word[:pos]
                + draw.choice(["", "x", "𝔉"])
                + word[pos + draw.randrange(2) :]
            )
        return word

    right = words(draw, 70, [*range(30), 47, 130], "abcdé")
    left = {apply_random_edits(word) for word in sorted(right) for _ in range(12)}
    candidates = (
        pair for pair in product(left, right) if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    distances = ((a, b, levenshtein(a, b)) for a, b in candidates)
    pairs_df = edit_distance_join(
        column(spark, "one", left), column(spark, "other", right)
    )
    assert_rows(pairs_df, [pair for pair in distances if pair[2] <= 2])


def test_name_resolution_with_and_without_aliases(spark):
    club_rows = [
        ("US Port", 9, 1),
        ("US Port B", 2, 2),
        ("Étoile Nord", 3, 3),
        ("US Port", 1, 4),
    ]
    clubs_df = make_df(spark, "club string, id bigint, line int", club_rows)
    name_lookup = build_name_lookup(clubs_df, "club", "id", "line")
    aliases_df = make_df(
        spark, "alias_name string, canonical string", [("Star", "Étoile Nord")]
    )
    expected = {
        "US Port B": [("exact", 2), ("exact", 2)],
        "us port b": [("folded", 2), ("contains", 1)],
        "ETOILE NORD": [("folded", 3), ("unresolved", -1)],
        "Port": [("contains", 1), ("contains", 1)],
        "Utopia US Port B": [("contains", 1), ("prefix", 2)],
        "Star": [("unresolved", -1), ("alias", 3)],
    }
    names_df = column(spark, "name", expected)
    results = [
        resolve_names(names_df, "name", name_lookup),
        resolve_with_aliases(names_df, "name", name_lookup, aliases_df),
    ]
    for i, result_df in enumerate(results):
        expected_rows = [
            (name, *resolutions[i]) for name, resolutions in expected.items()
        ]
        assert_rows(result_df.select("name", "tier", "member_id"), expected_rows)


def test_follow_links_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1, node == 39) for node in range(40)]
    cyclic_edges = [
        (100, 101, False),
        (101, 102, False),
        (102, 101, False),
        (200, 200, False),
    ]
    result_df = follow_links(
        make_df(spark, "start int, target int, stops boolean", chain + cyclic_edges)
    )
    expected_cycles = [(start, None, None) for start, _, _ in cyclic_edges]
    assert_rows(
        result_df, [(node, 40, 40 - node) for node in range(40)] + expected_cycles
    )


def test_connected_components_on_path_star_and_random_edges(spark, draw):
    path = draw.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, node) for node in range(100, 150)),
        (7, 7),
        (900, 900),
    ]
    edges += [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(70)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_rows(connected_components(make_df(spark, "a int, b int", edges)), expected)


def test_with_rank_gives_ties_equal_rank_and_leaves_gaps(spark, draw):
    rows = [
        (draw.choice("aab"), draw.randrange(4), draw.randrange(3)) for _ in range(60)
    ]
    df = materialize(make_df(spark, "grp string, first int, second int", rows), "test")

    def compute_rank_and_max(row):
        group_rows = [other for other in rows if other[0] == row[0]]
        return 1 + sum(other > row for other in group_rows), max(group_rows)[1]

    ranked_df = with_rank(df, ["grp"], ["first", "second"])
    assert_rows(ranked_df, [(*row, *compute_rank_and_max(row)) for row in rows])


def test_compute_dispersion_matches_reference_formulas(spark, draw):
    groups = {
        size: [draw.randrange(1, 5) / 3 for _ in range(size)]
        for size in (1, 2, 3, 8, 21)
    }

    def compute_stats(values):
        mean = statistics.mean(values)
        gini = sum(abs(a - b) for a, b in product(values, values)) / (
            2 * len(values) ** 2 * mean
        )
        return (
            len(values),
            mean,
            statistics.pstdev(values),
            statistics.median(values),
            gini,
        )

    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (0, 0.0)
    ]
    result_df = compute_dispersion(
        make_df(spark, "grp int, rate double", rows), ["grp"], "rate"
    )
    expected = [(key, *compute_stats(values)) for key, values in groups.items()]
    assert_rows(result_df, [*expected, (0, 1, 0.0, 0.0, 0.0, None)])


@pytest.mark.parametrize("part", ["int(NULL)", "if(key = 'hot', at div 7, NULL)", "at"])
def test_consecutive_runs_are_independent_of_partition_boundaries(spark, draw, part):
    values = {
        "hot": draw.choices([1, 1, 1, 2, None], k=80),
        "cold": [None, None],
        "single": [3],
    }
    expected = []
    for key, history in values.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(history), start=1):
            end = start + len(list(run))
            next_start = end if end < len(history) else None
            expected.append(
                (key, run_no, value, end - start, start, end - 1, next_start)
            )
            start = end
    rows = [
        (key, pos, value)
        for key, history in values.items()
        for pos, value in enumerate(history)
    ]
    df = make_df(spark, "key string, at int, value int", rows)
    assert_rows(
        find_consecutive_runs(df, "key", "at", ["value"], F.expr(part)), expected
    )


@pytest.mark.parametrize("rows_per_part", [1, 7, 1000])
def test_longest_runs_are_merged_across_partitions(
    spark, draw, as_if_large, rows_per_part
):
    flags = {
        "mostly": draw.choices([True, False], [15, 1], k=150),
        "mixed": draw.choices([True, False], k=60),
        "always": [True] * 30,
        "never": [False] * 12,
    }
    expected = []
    for key, history in flags.items():
        runs = [
            list(run)
            for flag, run in groupby(range(len(history)), history.__getitem__)
            if flag
        ]
        longest = max(runs, key=len, default=[])
        bounds = (longest[0], longest[-1]) if longest else (None, None)
        expected.append((key, "on", len(history), len(longest), *bounds))
    rows = [
        (key, pos, flag)
        for key, history in flags.items()
        for pos, flag in enumerate(history)
    ]
    df = make_df(spark, "key string, at int, flag boolean", rows)
    assert_rows(
        find_longest_runs(df, "key", ["at"], {"on": F.col("flag")}, rows_per_part),
        expected,
    )


def test_longest_runs_scale_partitions_with_row_count_and_ignore_duplicates(spark):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * n_tasks).selectExpr("id div 20 AS key", "id % 10 AS at")
    runs_df = find_longest_runs(
        df, "key", ["at"], {"on": F.expr("at != 3")}, rows_per_task=100
    )
    assert_rows(runs_df, [(key, "on", 10, 6, 4, 9) for key in range(5 * n_tasks)])
    shuffles = [
        line for line in get_executed_plan(runs_df).splitlines() if "Exchange" in line
    ]
    assert shuffles and all(
        f", {n_tasks}), REPARTITION_BY_NUM" in line for line in shuffles
    )


def materialize_texts(spark, col_name, values):
    return materialize(
        make_df(spark, f"{col_name} string", [(value,) for value in values]), "test"
    )


def test_lookup_join_does_not_rewrite_materialized_table(spark, as_if_large):
    lookup_df = materialize(spark.range(10), "test").selectExpr("id", "id * 2 AS twice")
    with recorded_plans(spark) as plans:
        assert_rows(lookup_join(spark.range(2), lookup_df, "id"), [(0, 0), (1, 2)])
    assert "InsertInto" not in "".join(plans)


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    left_df = spark.range(60).selectExpr("if(id < 50, 0, int(id)) AS key", "id AS one")
    right_df = spark.range(55).selectExpr("if(id < 50, 0, id) AS key", "id AS other")
    joined_df = salted_join(left_df, right_df, ["key"], spread_by=["one"])
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 0.8 * 50 * 50


def test_common_name_prefix_does_not_skew_blocking_keys(spark):
    rng = random.Random(0)

    def make_join_inputs(n_names):
        suffix_sets = (
            {
                "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 6)))
                for _ in range(n_names)
            }
            for _ in range(2)
        )
        return [
            materialize_texts(
                spark,
                col_name,
                [f"association sportive de {suffix}" for suffix in suffixes],
            )
            for col_name, suffixes in zip(("one", "other"), suffix_sets)
        ]

    def get_max_pairs_per_key(left_df, right_df):
        pair_count = F.count_if("is_left") * F.count_if(~F.col("is_left"))
        counts_df = (
            generate_blocking_keys(left_df, right_df)
            .groupBy("key")
            .agg(pair_count.alias("pairs"))
        )
        return counts_df.agg(F.max("pairs")).first()[0]

    left_df, right_df = make_join_inputs(400)
    all_pairs_df = left_df.crossJoin(right_df).withColumn(
        "distance", F.levenshtein("one", "other")
    )
    assert_rows(
        edit_distance_join(left_df, right_df),
        all_pairs_df.where("distance <= 2").collect(),
    )
    assert get_max_pairs_per_key(*make_join_inputs(800)) < 2_000


def test_edit_distance_join_finds_all_pairs_when_blocks_are_split_repeatedly(
    spark, draw, as_if_large
):
    short_names = {
        "".join(chars) for length in range(8) for chars in product("a𝔉", repeat=length)
    }
    infix_sets = (words(draw, 400, range(5), string.ascii_lowercase) for _ in range(2))
    left_df, right_df = (
        materialize_texts(
            spark, col_name, short_names | {f"union {infix} nord" for infix in infixes}
        )
        for col_name, infixes in zip(("one", "other"), infix_sets)
    )
    all_pairs_df = left_df.crossJoin(right_df).withColumn(
        "distance", F.levenshtein("one", "other")
    )
    assert_rows(
        edit_distance_join(left_df, right_df),
        all_pairs_df.where("distance <= 2").collect(),
    )


def test_edit_distance_join_shuffle_size_is_small_without_skew(
    spark, draw, as_if_large
):
    names = words(draw, 500, [24], string.ascii_lowercase)
    pairs = [(f"{name[:9]}-{name[10:]}", name, 1) for name in names]
    left_df = materialize_texts(spark, "one", [misspelt for misspelt, _, _ in pairs])
    right_df = materialize_texts(spark, "other", names)
    n_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows(edit_distance_join(left_df, right_df), pairs)
    )
    assert n_bytes / len(names) < 5_000


def test_suggest_team_aliases_handles_blank_names_and_duplicate_rows(spark):
    team_rows = [
        (1, "Étoile", 7),
        (1, "Étoile", 7),
        (2, "Etoila", 8),
        (3, None, 9),
        (4, "Port", None),
    ]
    teams = [dict(zip(("line_no", "team_name", "id_team"), row)) for row in team_rows]
    match_rows = [("Etoilx", None), ("Etoilx", " "), ("Part", "etoile")]
    matches_df = make_df(spark, "home_name string, away_name string", match_rows)
    suggestions_df = suggest_team_aliases(
        matches_df, make_input_df(spark, "teams", teams)
    )
    assert_rows(
        suggestions_df, [("Etoilx", "Étoile", 7, 1, 2), ("Part", None, None, None, 1)]
    )


def test_containment_join_shuffle_size_is_linear_in_name_length(spark, as_if_large):
    def measure_join_shuffle(length):
        name = "".join(random.Random(0).choices(string.ascii_lowercase, k=length))
        pairs = [(name, name[100:110]), (name, name[7:-7])]
        left_df = materialize_texts(spark, "one", [name])
        right_df = materialize_texts(
            spark, "other", [substring for _, substring in pairs]
        )
        return measure_shuffle_bytes(
            spark, lambda: assert_rows(containment_join(left_df, right_df), pairs)
        )

    assert 1.5 < measure_join_shuffle(40_000) / measure_join_shuffle(20_000) < 2.5
