"""Tests that compare approximate aggregations with exact results."""

from collections import Counter, defaultdict

import pytest

from matchloom.plans import estimates
from matchloom.plans.rosters import filter_valid_season_rows
from matchloom.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_input_df, write_inputs


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    tables = generate_edge_case_tables(seed=1) if request.param == "odd" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    fact_rows = read_table(spark, data_dir, "match_facts").collect()
    result = estimates.run_approx_season_cardinalities(spark, data_dir).collect()
    expected_keys = {(False, row.season_id) for row in fact_rows} | {(True, None)}
    assert Counter(row[:2] for row in result) == Counter(expected_keys)
    for actual in result:
        rows = [
            row
            for row in fact_rows
            if actual.is_total or row.season_id == actual.season_id
        ]
        team_sets = [
            frozenset({row.id_home_team, row.id_away_team} - {None, -1}) for row in rows
        ]
        distinct_values = [
            {row.id_match for row in rows},
            set().union(*team_sets),
            {pair for pair in team_sets if len(pair) == 2},
        ]
        assert actual.n_rows == len(rows)
        for estimate, values in zip(actual[3:], distinct_values, strict=True):
            assert estimate == pytest.approx(len(values), rel=0.05)


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for roster_row in filter_valid_season_rows(
        read_table(spark, data_dir, "rosters")
    ).collect():
        if roster_row.market_value is not None:
            position = (roster_row.position_name or "").strip() or None
            groups[roster_row.start_year, position].append(roster_row.market_value)
    result = estimates.run_approx_market_value_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for actual in result:
        values = groups[actual[:2]]
        assert actual[2:5] == (len(values), min(values), max(values))
        for name, quantile in estimates.QUANTILES.items():
            assert actual[name] in values
            assert (
                sum(value < actual[name] for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= actual[name] for value in values) / len(values)
                >= quantile - 0.01
            )


@pytest.mark.parametrize("min_share", [0.00015, 0.035])
def test_frequent_names_match_exact_counts_at_min_share(spark, data_dir, min_share):
    match_rows_df = read_table(spark, data_dir, "match_rows")
    pairs = match_rows_df.select("home_name", "away_name").collect()
    counts = Counter(name for pair in pairs for name in pair if name is not None)
    total = counts.total()
    result = estimates.approx_frequent_team_names(match_rows_df, min_share).collect()
    expected = [
        (name, n, total) for name, n in counts.items() if n >= min_share * total
    ]
    assert sorted(map(tuple, result)) == sorted(expected)


def test_quantiles_preserve_values_beyond_double_precision(spark):
    roster_row = {"line_no": 1, "season": "2004-05", "market_value": 2**53 + 1}
    [group] = estimates.approx_market_value_quantiles(
        make_input_df(spark, "rosters", [roster_row])
    ).collect()
    assert {group[name] for name in estimates.QUANTILES} == {2**53 + 1}
