"""Check job output against hand-calculated expected rows and schemas."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.small_league import (
    AUGUST,
    CUP_FINAL,
    JANUARY,
    JULY,
    OPENER,
    RETURN_MATCH,
    SECOND_DAY,
    SMALL_LEAGUE,
    make_scrape_timestamp,
)
from tests.support import JOBS, assert_rows, write_inputs

EXPECTED_RESULTS = {}


def register_expected_result(job_name, schema_spec, *rows):
    """Register a job's expected schema and rows. Columns without a type default to bigint."""
    column_specs = (column.strip() for column in schema_spec.split(";"))
    ddl_fields = (spec if " " in spec else f"{spec} bigint" for spec in column_specs)
    EXPECTED_RESULTS[job_name] = ", ".join(ddl_fields), rows


def make_passing_audit_rows(table_name, n_rows, *columns):
    return [(table_name, column, n_rows, 0, 0, 0, True) for column in columns]


register_expected_result(
    "audit_unique_keys",
    "table_name string; key_columns string; key_value string; n_rows",
    ("teams", "id_team", "1", 2),
    ("teams", "team_name", "Hill", 2),
    ("seasons", "season_id", "10", 2),
    ("stadiums", "stadium_name", "Arène", 2),
    ("cities", "city_name", "Quay", 2),
    ("match_facts", "id_match", "a", 2),
    ("honours", "source_file,season", "cup.csv|2005–06", 2),
    (
        "rosters",
        "season,team_name,player_name,birth_date",
        "2004-05|Port|Ada|1983-07-01",
        2,
    ),
)
register_expected_result(
    "audit_not_null",
    """table_name string; column_name string; n_rows; null_cells; blank_cells; unknown_ids;
    passed boolean""",
    ("teams", "id_team", 6, 1, 0, 0, False),
    ("teams", "team_name", 6, 0, 1, 0, True),
    ("stadiums", "id_stadium", 3, 0, 0, 1, True),
    ("match_facts", "id_away_team", 7, 0, 0, 1, True),
    ("match_facts", "competition", 7, 1, 0, 0, False),
    ("match_facts", "season_id", 7, 1, 0, 0, False),
    ("rosters", "position_name", 7, 0, 1, 0, True),
    *make_passing_audit_rows("seasons", 3, "season_id", "season"),
    *make_passing_audit_rows("stadiums", 3, "stadium_name"),
    *make_passing_audit_rows("cities", 3, "city_name"),
    *make_passing_audit_rows("match_facts", 7, "id_match", "id_home_team"),
    *make_passing_audit_rows("honours", 7, "competition", "season", "winner"),
    *make_passing_audit_rows("rosters", 7, "season", "team_name", "player_name"),
)
register_expected_result(
    "audit_foreign_keys",
    "table_name string; column_name string; orphan_id; n_rows",
    ("match_facts", "id_home_team", 9, 1),
    ("match_facts", "id_away_team", 9, 1),
    ("match_facts", "id_away_team", -1, 1),
    ("teams", "stadium_id", 11, 1),
    ("scorers", "id_team", 0, 1),
    ("scorers", "id_team", 8, 1),
)
register_expected_result(
    "audit_types",
    "table_name string; row_id; column_name string; cell_value string; reason string",
    ("match_rows", 3, "result_home", "2.7", "not_integer"),
    ("match_rows", 4, "result_home", "w/o", "not_integer"),
    ("match_rows", 4, "result_away", "99999999999", "out_of_range"),
    ("stadiums", 1, "capacity", "12 500", "not_integer"),
    ("stadiums", 3, "capacity", "2147483648", "out_of_range"),
    ("rosters", 4, "number", "12345678901", "too_long"),
    ("rosters", 5, "market_value", "3000000000", "out_of_range"),
)
register_expected_result(
    "audit_duplicate_matches",
    """match_day date; home_key string; away_key string; n_rows; n_ids; n_scores; first_row_no;
    kind string""",
    (date(2020, 3, 1), "port", "hill", 4, 1, 2, 1, "conflicting_scores"),
)
register_expected_result(
    "profile_match_nulls",
    """competition string; season string; column_name string; n_rows; blank_cells;
    unreadable_cells; usable_share double""",
    ("cup", "2019-20", "match_id", 6, 1, 0, 5 / 6),
    ("cup", "2019-20", "stage", 6, 6, 0, 0.0),
    ("cup", "2019-20", "status", 6, 3, 0, 0.5),
    ("cup", "2019-20", "date_raw", 6, 1, 1, 4 / 6),
    ("cup", "2019-20", "home_name", 6, 0, 0, 1.0),
    ("cup", "2019-20", "away_name", 6, 0, 0, 1.0),
    ("cup", "2019-20", "result_home", 6, 2, 1, 0.5),
    ("cup", "2019-20", "result_away", 6, 2, 1, 0.5),
    ("cup", "2019-20", "venue", 6, 4, 0, 2 / 6),
)
register_expected_result(
    "audit_match_results",
    "id_match string; rule string; n_rows",
    ("d", "shootout_winner", 1),
    ("d", "regulation_not_level", 1),
    ("e", "half_score", 1),
    ("e", "finished_unplayed", 1),
    ("f", "self_match", 1),
    ("f", "shootout_margin", 1),
    ("f", "shootout_missing", 1),
)
register_expected_result(
    "fact_champions",
    """line_no; source_file string; competition string; season string; season_id; competition_id;
    winner_id; runnerup_id; goal_winner int; goal_runnerup int; key_clash boolean""",
    (1, "cup.csv", "cup", "2005-06", 10, 1, 1, 3, 1, 1, True),
    (2, "cup.csv", "cup", "2005-06", 10, 1, 3, 1, None, None, True),
    (3, "cup.csv", "cup", "2004-05", 20, 1, 1, 2, 2, 0, False),
    (4, "league.csv", "ligue_1", "1950-51", -1, 2, 2, None, None, None, False),
    (6, "league.csv", "ligue_1", "1952-53", -1, 2, -1, 2, None, None, False),
    (7, "league.csv", "ligue_1", "2004-05", 20, 2, 2, None, None, None, False),
)
register_expected_result(
    "title_counts",
    """id_team; competition string; era string; team_name string; titles; second_places;
    first_title string; last_title string""",
    (1, "cup", "After", "Port", 2, 0, "2004-05", "2005-06"),
    (2, "cup", "After", "Hill", 0, 1, None, None),
    (3, "cup", "After", "Vale", 0, 1, None, None),
    (2, "ligue_1", "Before", "Hill", 1, 1, "1950-51", "1950-51"),
    (2, "ligue_1", "After", "Hill", 1, 0, "2004-05", "2004-05"),
)
register_expected_result(
    "title_runs",
    "source_file string; first_year int; last_year int; id_team; titles; years_waited int",
    ("cup.csv", 2004, 2005, 1, 2, None),
    ("league.csv", 1950, 1950, 2, 1, None),
    ("league.csv", 2004, 2004, 2, 1, 54),
)
register_expected_result(
    "reconcile_cup_finals",
    "line_no; season_id; winner_id; runnerup_id; n_finals; verdict string",
    (1, 10, 1, 3, 1, "confirmed"),
    (2, 10, 3, 1, 1, "contradicted"),
    (3, 20, 1, 2, 0, "no_final"),
)
register_expected_result(
    "team_performance",
    """competition string; season_id; id_team; team_name string; start_year int; played; points;
    goals_for; goals_diff; place; place_change; points_change""",
    ("ligue_1", 20, 1, "Port", 2004, 2, 6, 4, 4, 1, None, None),
    ("ligue_1", 20, 3, "Vale", 2004, 1, 1, 1, 0, 2, None, None),
    ("ligue_1", 20, 2, "Hill", 2004, 3, 1, 1, -4, 3, None, None),
    ("ligue_1", 10, 2, "Hill", 2005, 1, 3, 3, 3, 1, 2, 2),
    ("ligue_1", 10, 1, "Port", 2005, 1, 0, 0, -3, 2, -1, -6),
    ("cup", 10, 1, "Port", 2005, 1, 3, 2, 1, 1, None, None),
    ("cup", 10, 3, "Vale", 2005, 1, 0, 1, -1, 2, None, None),
)
register_expected_result(
    "side_stats",
    """season_id; id_team; side string; matches; wins; draws; losses; goals_for; goals_against;
    points""",
    (20, 1, "home", 2, 2, 0, 0, 4, 0, 6),
    (20, 2, "away", 2, 0, 0, 2, 0, 4, 0),
    (20, 2, "home", 1, 0, 1, 0, 1, 1, 1),
    (20, 3, "away", 1, 0, 1, 0, 1, 1, 1),
    (10, 1, "home", 1, 0, 0, 0, 0, 1, 0),
    (10, 1, "away", 2, 1, 0, 1, 2, 4, 3),
    (10, 2, "home", 1, 1, 0, 0, 3, 0, 3),
    (10, 3, "home", 1, 0, 0, 1, 1, 2, 0),
)
register_expected_result(
    "head_to_head",
    """id_team_a; id_team_b; played; wins_a; draws; wins_b; goals_a; goals_b; hosted_by_a;
    first_kickoff timestamp_ntz; last_kickoff timestamp_ntz""",
    (1, 2, 3, 2, 0, 1, 4, 3, 2, OPENER, RETURN_MATCH),
    (1, 3, 1, 1, 0, 0, 2, 1, 0, CUP_FINAL, CUP_FINAL),
    (2, 3, 1, 0, 1, 0, 1, 1, 1, SECOND_DAY, SECOND_DAY),
)
register_expected_result(
    "points_progression",
    """season_id; id_team; match_day date; played; points; played_to_date; points_to_date;
    goals_diff_to_date; form_points""",
    (20, 1, OPENER.date(), 2, 6, 2, 6, 4, 6),
    (20, 2, OPENER.date(), 2, 0, 2, 0, -4, 0),
    (20, 2, SECOND_DAY.date(), 1, 1, 3, 1, -4, 1),
    (20, 3, SECOND_DAY.date(), 1, 1, 1, 1, 0, 1),
    (10, 1, RETURN_MATCH.date(), 1, 0, 1, 0, -3, 0),
    (10, 2, RETURN_MATCH.date(), 1, 3, 1, 3, 3, 3),
)
register_expected_result(
    "team_streaks",
    """id_team; games; longest_winning; longest_unbeaten; longest_losing;
    unbeaten_from timestamp_ntz; unbeaten_to timestamp_ntz""",
    (1, 3, 1, 1, 1, OPENER, OPENER),
    (2, 3, 1, 2, 1, SECOND_DAY, RETURN_MATCH),
    (3, 2, 0, 1, 1, SECOND_DAY, SECOND_DAY),
)
register_expected_result(
    "cup_runs",
    """season_id; id_team; played; wins; furthest_stage string; shootouts; shootouts_won;
    won_final boolean""",
    (10, 1, 1, 1, "FINAL", 1, 1, True),
    (10, 3, 1, 0, "FINAL", 1, 0, False),
)
register_expected_result(
    "team_match_statistics",
    "season string; team_name string; metric string; readings; total; highest int; average double",
    ("2019-20", "Port", "ball_possession", 2, 105, 60, 52.5),
    ("2019-20", "Hill", "ball_possession", 1, 40, 40, 40.0),
)
register_expected_result(
    "team_season_overview",
    """season_id; id_team; matches_total; points; squad_size; total_value; titles;
    points_per_million double""",
    (20, 1, 2, 6, 2, 100, 1, 60_000.0),
    (20, 2, 3, 1, None, None, 1, None),
    (20, 3, 1, 1, None, None, 0, None),
    (10, 1, 3, 3, 1, 3_000_000_000, 1, 0.001),
    (10, 2, 1, 3, 1, 300, 0, 10_000.0),
    (10, 3, 1, 0, 1, 300, 0, 0.0),
)
register_expected_result(
    "scoring_patterns",
    """season_id; competition string; season string; played; goals; home_win_share double;
    draw_share double; away_win_share double; goals_per_match double""",
    (20, "ligue_1", "2004-05", 3, 6, 2 / 3, 1 / 3, 0.0, 2.0),
    (10, "ligue_1", "2005-06", 1, 3, 1.0, 0.0, 0.0, 3.0),
    (10, "cup", "2005-06", 1, 3, 0.0, 0.0, 1.0, 3.0),
    (None, None, None, 1, 0, 0.0, 1.0, 0.0, 0.0),
)
register_expected_result(
    "results_cube",
    """rolled_up int; season string; competition string; city string; fixtures; played; goals;
    home_wins; draws; away_wins""",
    *((rolled_up, None, None, None, 1, 1, 0, 0, 1, 0) for rolled_up in range(7)),
    (0, "2004-05", "ligue_1", "Quay", 2, 2, 4, 2, 0, 0),
    (0, "2004-05", "ligue_1", "Top", 1, 1, 2, 0, 1, 0),
    (0, "2005-06", "ligue_1", "Top", 1, 1, 3, 1, 0, 0),
    (0, "2005-06", "ligue_1", "Quay", 1, 0, 0, 0, 0, 0),
    (0, "2005-06", "cup", "Quay", 1, 1, 3, 0, 0, 1),
    (1, "2004-05", "ligue_1", None, 3, 3, 6, 2, 1, 0),
    (1, "2005-06", "ligue_1", None, 2, 1, 3, 1, 0, 0),
    (1, "2005-06", "cup", None, 1, 1, 3, 0, 0, 1),
    (2, "2004-05", None, "Quay", 2, 2, 4, 2, 0, 0),
    (2, "2004-05", None, "Top", 1, 1, 2, 0, 1, 0),
    (2, "2005-06", None, "Top", 1, 1, 3, 1, 0, 0),
    (2, "2005-06", None, "Quay", 2, 1, 3, 0, 0, 1),
    (3, "2004-05", None, None, 3, 3, 6, 2, 1, 0),
    (3, "2005-06", None, None, 3, 2, 6, 1, 0, 1),
    (4, None, "ligue_1", "Quay", 3, 2, 4, 2, 0, 0),
    (4, None, "ligue_1", "Top", 2, 2, 5, 1, 1, 0),
    (4, None, "cup", "Quay", 1, 1, 3, 0, 0, 1),
    (5, None, "ligue_1", None, 5, 4, 9, 3, 1, 0),
    (5, None, "cup", None, 1, 1, 3, 0, 0, 1),
    (6, None, None, "Quay", 4, 3, 7, 2, 0, 1),
    (6, None, None, "Top", 2, 2, 5, 1, 1, 0),
    (7, None, None, None, 7, 6, 12, 3, 2, 1),
)
register_expected_result(
    "competitive_balance",
    "season_id; n_teams; mean_rate double; stddev_rate double; median_rate double; gini double",
    (20, 3, 13 / 9, math.sqrt(104) / 9, 1.0, 16 / 39),
    (10, 2, 1.5, 1.5, 1.5, 0.5),
)
register_expected_result(
    "results_by_travel_distance",
    "competition string; band string; played; home_wins; draws; away_wins; mean_km double",
    ("ligue_1", "medium", 4, 3, 1, 0, math.radians(6371)),
    ("cup", "derby", 1, 0, 0, 1, 0.0),
    (None, "unknown", 1, 0, 1, 0, None),
)
register_expected_result(
    "market_value_trend",
    """id_team; season_id; start_year int; squad_size; valued_players; total_value;
    mean_value double; value_change; change_ratio double""",
    (1, 20, 2004, 2, 1, 100, 100.0, None, None),
    (1, 10, 2005, 1, 1, 3_000_000_000, 3e9, 2_999_999_900, 29_999_999.0),
    (2, 10, 2005, 1, 1, 300, 300.0, None, None),
    (3, 10, 2005, 1, 1, 300, 300.0, None, None),
)
register_expected_result(
    "player_careers",
    """id_player; player_name string; first_year int; last_year int; n_seasons; n_clubs;
    main_id_team; peak_value; peak_year int""",
    (1, "Ada", 2004, 2005, 2, 3, 1, 300, 2005),
    (3, "Bo", 2004, 2005, 2, 1, 1, 3_000_000_000, 2005),
)
register_expected_result(
    "player_moves",
    "start_year int; from_id_team; to_id_team; n_players; moved_value",
    (2005, 1, 2, 1, 300),
    (2005, 1, 3, 1, 300),
)
register_expected_result(
    "squad_profile",
    """start_year int; position_name string; nationality string; age_band string; n_players;
    valued_players; mean_value double; highest_value""",
    (2004, "Forward", "X", "21_to_25", 1, 1, 100.0, 100),
    (2005, "Forward", "X", "21_to_25", 1, 1, 300.0, 300),
    (2004, "Keeper", None, "unknown", 1, 0, None, None),
    (2005, "Keeper", None, "unknown", 1, 1, 3e9, 3_000_000_000),
    (2005, None, "Y", "under_21", 1, 1, 0.0, 0),
)
register_expected_result(
    "dim_city",
    """id_team; team_name string; id_city; city_name string; latitude decimal(9,6);
    longitude decimal(9,6)""",
    (1, "Port", 1, "Quay", 0, 0),
    (2, "Hill", 2, "Top", 1, 0),
    (3, "Vale", 1, "Quay", 0, 0),
    (4, None, None, None, None, None),
)
register_expected_result(
    "enrich_match_stadium",
    "row_no; id_stadium; found_by string; capacity int",
    (1, 10, "venue", 1500),
    *((row_no, 10, "home_team", None) for row_no in (2, 3, 5)),
    *((row_no, None, "none", None) for row_no in (4, 6)),
)
register_expected_result(
    "season_scorer_leaders",
    "season_id; player_name string; id_team; goals int; place; goals_behind int",
    (20, "Ada", 1, 7, 1, 0),
    (20, "Bo", 3, 7, 1, 0),
    (20, "Cy", 8, 2, 3, 5),
)
register_expected_result(
    "audit_scorer_team_ids",
    "line_no; supplied_id; resolved_id; verdict string",
    (1, 1, 1, "agrees"),
    (2, 1, 2, "differs"),
    (3, 1, -1, "name_unresolved"),
    (5, 8, -1, "unlisted_id"),
)
register_expected_result(
    "link_scorers_to_players",
    "line_no; id_player; n_candidates; outcome string",
    *((line_no, 1, 1, "linked") for line_no in (1, 2, 3, 6)),
    (4, -1, 2, "ambiguous"),
    (5, -1, 0, "unmatched"),
)
register_expected_result(
    "fact_top_scorers",
    "list_name string; season_id; id_player; goals int",
    ("all_time", None, 1, 13),
    ("by_season", 20, 1, 7),
)
register_expected_result(
    "header_drift_report",
    """layout string; n_files; n_rows; first_landed_at timestamp_ntz; last_landed_at timestamp_ntz;
    first_file string; unmapped_targets string""",
    (
        *("id,date,home,away,home_score,away_score", 2, 3, JANUARY, AUGUST),
        "ligue_1/a_2004_2005.csv",
        "capacity,penalties,regulation_time,stage,status,venue",
    ),
    (
        *("home,away", 1, 1, JULY, JULY),
        "cup/b_2003.csv",
        "capacity,date_raw,id_match,penalties,regulation_time,result_away,result_home,stage,"
        "status,venue",
    ),
)
register_expected_result(
    "union_match_columns",
    "column_name string; n_files; filled; nulls; distinct_values; max_length int",
    ("id", 2, 3, 1, 2, 2),
    ("date", 2, 3, 1, 2, 16),
    ("home", 3, 4, 0, 4, 4),
    ("away", 3, 3, 1, 2, 4),
    ("home_score", 2, 2, 2, 2, 1),
    ("away_score", 2, 2, 2, 2, 1),
)
register_expected_result(
    "match_version_history",
    """match_id string; version_no int; status string; result_home int; result_away int;
    valid_from timestamp_ntz; valid_to timestamp_ntz; scrapes""",
    ("m1", 1, None, None, None, make_scrape_timestamp(1), make_scrape_timestamp(2), 1),
    ("m1", 2, "FINISHED", 1, 0, make_scrape_timestamp(2), make_scrape_timestamp(3), 1),
    ("m1", 3, "FINISHED", 2, 0, make_scrape_timestamp(3), None, 2),
    ("m2", 1, None, None, None, make_scrape_timestamp(1), None, 1),
)
register_expected_result(
    "conform_scorer_files",
    """line_no; file_path string; list_name string; season string; season_id string;
    player_name string; goals string; team string; id_team""",
    (
        1,
        "a/data/D_TopScorers_By_Season.csv",
        "by_season",
        None,
        "7",
        None,
        "3[a]",
        "Port",
        None,
    ),
    (2, "n/data/D_TopScorers_AllTime.csv", "all_time", None, None, "Ada", "9", None, 0),
    (
        3,
        "n/data/D_TopScorers_AllTime.csv",
        "all_time",
        None,
        None,
        None,
        None,
        None,
        2**32,
    ),
)
register_expected_result(
    "conform_dimension_files",
    "file_path string; dimension string; member_id; member_name string; listed_id",
    ("a/data/D_Season.csv", "season", 7, None, 7),
    ("n/data/D_Stadium.csv", "stadium", 1, "Quay", 9),
    ("n/data/D_Stadium.csv", "stadium", 2, "Field", None),
    ("n/data/D_Competition.csv", "competition", 1, "cup", 5),
)
register_expected_result(
    "append_to_warehouse",
    """source_file string; row_index; load_no int; id_match string; id_date; id_home_team;
    id_away_team; id_competition; season_id; result_home int; result_away int""",
    ("ligue_1/a_2004_2005.csv", 0, 1, "m1", 1, 2, 3, 1, 1, 2, 0),
    ("ligue_1/a_2004_2005.csv", 1, 1, "m1", 1, 1, 2, 1, 1, None, None),
    ("cup/b_2003.csv", 0, 2, "0", -1, 4, 2, 2, 2, None, None),
    ("ligue_1/c_2004_2005.csv", 0, 2, "m2", 2, 3, -1, 1, 1, 1, 1),
)
register_expected_result(
    "audit_built_warehouse",
    "table_name string; rows_read; bad_type; missing_value; duplicate_key; orphan; loaded",
    ("D_Team", 6, 0, 0, 1, 0, 5),
    ("D_Stadium", 2, 0, 0, 1, 0, 1),
    *((name, 2, 0, 0, 0, 0, 2) for name in ("D_Season", "D_Competition", "D_Date")),
    ("F_Match", 4, 0, 0, 1, 0, 3),
    ("F_Team_Season", 3, 0, 0, 0, 0, 3),
    ("D_TopScorers_AllTime", 1, 0, 0, 0, 0, 1),
    ("D_TopScorers_By_Season", 5, 0, 0, 0, 1, 4),
)
register_expected_result(
    "build_declared_warehouse",
    "table_name string; n_rows; null_ids; id_total decimal(38,0)",
    *((name, 2, 0, 3) for name in ("D_City", "D_Competition", "D_Date", "D_Position")),
    ("D_Stadium", 2, 0, 22),
    ("D_Season", 2, 0, 30),
    ("D_Player", 3, 0, 6),
    ("D_Team", 5, 2, 21),
    ("F_Match", 3, 5, 77),
    *(
        (name, 3, 1, 63)
        for name in ("F_Champions", "D_Champions", "D_Champions_All_time")
    ),
    ("F_Team_Player_Season", 5, 0, 94),
    ("F_TopScorers_AllTime", 1, 0, 1),
    ("F_TopScorers_By_Season", 1, 0, 21),
    *((name, 2, 0, 47) for name in ("F_Team_Season", "D_Team_Seasons_clean")),
)
register_expected_result(
    "register_warehouse_catalog",
    """id_team; era string; team_name string; n_seasons; matches_total; wins; draws; losses;
    goals_for; goals_against; points""",
    (1, "After", " Port ", 2, 5, 3, 0, 1, 6, 5, 9),
    (2, "After", "Hill", 2, 4, 1, 1, 2, 4, 5, 4),
    (3, "After", "Vale", 2, 2, 0, 1, 1, 2, 3, 1),
)


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected tests' comparisons in a thread pool and return futures keyed by job name."""
    data_dir = write_inputs(tmp_path_factory.mktemp("league"), **SMALL_LEAGUE)

    def assert_job_result(job_name):
        result_df, (schema, rows) = (
            JOBS[job_name](spark, data_dir),
            EXPECTED_RESULTS[job_name],
        )
        assert (
            result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        )
        assert_rows(result_df, rows)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        job_names = (test.callspec.params["job_name"] for test in selected_tests)
        return {name: pool.submit(assert_job_result, name) for name in job_names}


@pytest.mark.parametrize("job_name", EXPECTED_RESULTS)
def test_job_returns_expected_schema_and_rows(comparisons, job_name):
    comparisons[job_name].result()
