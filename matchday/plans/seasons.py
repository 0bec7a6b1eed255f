"""A lasting record of each season, readable after the ids have restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_matches(histories: DataFrame, players: DataFrame, fixtures: DataFrame, teams: DataFrame, season: str) -> DataFrame:
    """One row per player and match, with names, clubs and the result seen from the player's side.

    The club is the one played for on the day, taken from the fixture and the
    venue, not the player's current one.  What depends on a missing player,
    fixture or club, or on an unknown venue, is null; no row is dropped.
    """
    people = players.select(F.col("code").alias("player_code"), "first_name", "second_name", "element_type")
    matches = fixtures.select(F.col("code").alias("fixture_code"), "h_team", "a_team", "h_team_diff", "a_team_diff", "h_score", "a_score")
    at_home = F.col("was_home")

    def own(home: str, away: str) -> F.Column:
        return F.when(at_home, F.col(home)).when(~at_home, F.col(away))

    rows = histories.select("player_code", "fixture_code", "event", "was_home", "minutes_played", "points", "price")
    rows = rows.join(people, "player_code", "left").join(matches, "fixture_code", "left").select(
        F.lit(season).alias("season"), "player_code", "fixture_code", "event", "first_name", "second_name", "element_type",
        own("h_team", "a_team").alias("team_id"),
        own("a_team", "h_team").alias("opponent_id"),
        "was_home",
        own("h_team_diff", "a_team_diff").alias("difficulty"),
        own("h_score", "a_score").alias("goals_for"),
        own("a_score", "h_score").alias("goals_against"),
        "minutes_played", "points", "price",
    )
    for side in ("team", "opponent"):
        rows = rows.join(teams.select(F.col("id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name")), f"{side}_id", "left")
    return rows.select(
        "season", "player_code", "fixture_code", "event", "first_name", "second_name", "element_type", "team_id", "team_name",
        "opponent_id", "opponent_name", "was_home", "difficulty", "goals_for", "goals_against", "minutes_played", "points", "price",
    )


SEASON_MATCHES_SQL = """
SELECT '2025-26' AS season, h.player_code, h.fixture_code, h.event, p.first_name, p.second_name, p.element_type, s.team_id,
       t.name AS team_name, s.opponent_id, o.name AS opponent_name, h.was_home, s.difficulty, s.goals_for, s.goals_against,
       h.minutes_played, h.points, h.price
FROM player_histories h
LEFT JOIN player_current_status p ON p.code = h.player_code
LEFT JOIN (
    SELECT code, true AS home, h_team AS team_id, a_team AS opponent_id, h_team_diff AS difficulty, h_score AS goals_for,
           a_score AS goals_against FROM fixtures
    UNION ALL SELECT code, false, a_team, h_team, a_team_diff, a_score, h_score FROM fixtures
) s ON s.code = h.fixture_code AND s.home = h.was_home
LEFT JOIN teams t ON t.id = s.team_id
LEFT JOIN teams o ON o.id = s.opponent_id
"""
