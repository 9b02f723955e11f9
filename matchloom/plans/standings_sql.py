"""DuckDB SQL equivalents of the ``standings`` transformations."""

from matchloom.plans.common_sql import count_where, ids_are_known, unpivot_match_sides

_HOME, _AWAY = "side = 'home'", "side = 'away'"


def _sum(expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER (WHERE {condition}), 0)::BIGINT"


def team_season_stats_sql(fact: str, extra_columns: str = "") -> str:
    """Build SQL for the standings of ``fact``, selecting ``extra_columns`` after the group keys."""
    return f"""
    SELECT season_id, id_team, {extra_columns} count(*) AS matches_total,
        {count_where(_HOME)} AS matches_home, {count_where(_AWAY)} AS matches_away,
        {count_where("gf > ga")} AS wins, {count_where("gf = ga")} AS draws,
        {count_where("gf < ga")} AS losses,
        {count_where(f"gf > ga AND {_HOME}")} AS wins_home,
        {count_where(f"gf > ga AND {_AWAY}")} AS wins_away,
        {count_where(f"gf = ga AND {_HOME}")} AS draws_home,
        {count_where(f"gf = ga AND {_AWAY}")} AS draws_away,
        {count_where(f"gf < ga AND {_HOME}")} AS losses_home,
        {count_where(f"gf < ga AND {_AWAY}")} AS losses_away,
        {_sum("earned")} AS points, {_sum("earned", _HOME)} AS points_home,
        {_sum("earned", _AWAY)} AS points_away,
        {_sum("gf")} AS goals_for, {_sum("ga")} AS goals_against,
        goals_for - goals_against AS goals_diff,
        {_sum("gf", _HOME)} AS goals_for_home, {_sum("gf", _AWAY)} AS goals_for_away,
        {_sum("ga", _HOME)} AS goals_against_home, {_sum("ga", _AWAY)} AS goals_against_away,
        round_even(goals_for / matches_total * 100, 0) / 100 AS goals_per_match,
        round_even(goals_against / matches_total * 100, 0) / 100 AS goals_against_per_match
    FROM {unpivot_match_sides(fact)} WHERE {ids_are_known("season_id")} GROUP BY season_id, id_team"""


def _side_records_sql(side: str, opponent_side: str) -> str:
    return f"""(
    SELECT season_id, id_{side}_team AS id_team, count(*) AS n,
        {count_where(f"result_{side} > result_{opponent_side}")} AS w,
        {count_where(f"result_{side} = result_{opponent_side}")} AS d,
        {count_where(f"result_{side} < result_{opponent_side}")} AS l,
        {_sum(f"result_{side}")} AS gf, {_sum(f"result_{opponent_side}")} AS ga
    FROM match_facts GROUP BY ALL)"""


def _decimal_rate(goals_expr: str) -> str:
    hundredths = (
        f"sign({goals_expr}) * ((200 * abs({goals_expr}) + hn + an) // (2 * (hn + an)))"
    )
    return f"try_cast({hundredths} * 0.01 AS DECIMAL(5, 2))"


MATCH_SIDES = f"""
SELECT id_match, season_id, side, id_team, id_opponent, gf AS goals_for, ga AS goals_against,
    CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' WHEN gf < ga THEN 'L' END AS outcome,
    earned AS points
FROM {unpivot_match_sides("match_facts")} WHERE {ids_are_known("season_id")}"""

TEAM_SEASONS = f"SELECT DISTINCT season_id, id_team FROM ({MATCH_SIDES})"

SIDE_STATS = f"""
SELECT season_id, id_team, side, count(*) AS matches, {count_where("gf > ga")} AS wins,
    {count_where("gf = ga")} AS draws, {count_where("gf < ga")} AS losses, {_sum("gf")} AS goals_for,
    {_sum("ga")} AS goals_against, {_sum("earned")} AS points
FROM {unpivot_match_sides("match_facts")} WHERE {ids_are_known("season_id")} GROUP BY 1, 2, 3"""

TEAM_SEASON_STATS = team_season_stats_sql("match_facts")

TEAM_SEASON_VIEW = f"""
SELECT season_id, id_team, hn + an AS matches_total, hn AS matches_home, an AS matches_away,
    hw + aw AS wins, hd + ad AS draws, hl + al AS losses, hw AS wins_home, aw AS wins_away,
    hd AS draws_home, ad AS draws_away, hl AS losses_home, al AS losses_away,
    hgf + agf AS goals_for, hga + aga AS goals_against, hgf + agf - hga - aga AS goals_diff,
    hgf AS goals_for_home, agf AS goals_for_away, hga AS goals_against_home,
    aga AS goals_against_away, {_decimal_rate("hgf + agf")} AS goals_per_match,
    {_decimal_rate("hga + aga")} AS goals_against_per_match,
    3 * (hw + aw) + hd + ad AS points, 3 * hw + hd AS points_home, 3 * aw + ad AS points_away
FROM (
    SELECT season_id, id_team, coalesce(h.n, 0) AS hn, coalesce(a.n, 0) AS an,
        coalesce(h.w, 0) AS hw, coalesce(a.w, 0) AS aw, coalesce(h.d, 0) AS hd,
        coalesce(a.d, 0) AS ad, coalesce(h.l, 0) AS hl, coalesce(a.l, 0) AS al,
        coalesce(h.gf, 0) AS hgf, coalesce(a.gf, 0) AS agf, coalesce(h.ga, 0) AS hga,
        coalesce(a.ga, 0) AS aga
    FROM {_side_records_sql("home", "away")} h
    FULL JOIN {_side_records_sql("away", "home")} a USING (season_id, id_team))"""
