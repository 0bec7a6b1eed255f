"""A small invented league used by the golden tests.

Four clubs (AAA, BBB, CCC, DDD), eleven fixtures over six weeks with a triple
week for AAA in week 2 and blanks for AAA and DDD in week 3, five players and
nine match rows.  All names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

TEAMS = [(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "DDD")]

# id, event, team_h, team_h_difficulty, team_a, team_a_difficulty, team_h_score, team_a_score
FIXTURES = [
    (1, 1, 1, 2, 2, 4, 2, 1),
    (2, 1, 3, 3, 4, 3, 0, 0),
    (3, 2, 1, 2, 3, 4, 1, 1),
    (4, 2, 4, 4, 1, 2, 0, 3),
    (5, 2, 2, 3, 1, 5, 2, 0),
    (6, 3, 2, 2, 3, 3, None, None),
    (7, 4, 1, 4, 2, 4, None, None),
    (8, 4, 3, 2, 4, 2, None, None),
    (9, 5, 4, 5, 1, 3, None, None),
    (10, 5, 3, 2, 2, 3, None, None),
    (11, 6, 1, 2, 3, 4, None, None),
]

# id, first_name, second_name (as landed), team, element_type, now_cost, points_per_game,
# total_points, transfers_in, transfers_out, transfers_in_event
PLAYERS = [
    (1, "Ana", "O'Neil", 1, 3, 48, "1.2", 30, 1500000, 265433, 1000),
    (2, "Ben", "Silva", 1, 3, 50, "4.0", 60, 900, 400, 100),
    (3, "Cam", "Silva", 1, 3, 100, "5.5", 80, 700, 200, 50),
    (4, "Dee", "Müller", 2, 3, 45, "2.0", 29, 100, 1334, 10),
    (5, "Eli", "Park", 2, 1, 40, "3.0", 45, 10, 0, 5),
]

# element, fixture, opponent_team, minutes, total_points, ict_index, was_home
HISTORIES = [
    (1, 1, 2, 90, 6, "2.5", True),
    (1, 3, 3, 90, 2, "2.4", True),
    (1, 4, 4, 45, 1, "0.5", False),
    (1, 5, 2, 10, 2, "0.0", False),
    (2, 3, 3, 90, 8, "7.6", True),
    (2, 4, 4, 0, 0, "0.0", False),
    (3, 3, 3, 60, -1, "1.5", True),
    (4, 5, 1, 90, 5, "3.5", True),
    (5, 5, 1, 0, 0, "0.0", True),
]

TEAMS_SCHEMA = (
    "id bigint, name string, short_name string, strength int, strength_overall_away int, "
    "strength_overall_home int, created_at timestamp, updated_at timestamp"
)
FIXTURES_SCHEMA = (
    "code bigint, event int, id bigint, h_team bigint, h_team_diff int, a_team bigint, a_team_diff int, "
    "h_score int, a_score int, created_at timestamp, updated_at timestamp"
)


def teams(spark: SparkSession) -> DataFrame:
    rows = [(i, f"{s} Town", s, 3, 1100, 1200, T0, T0) for i, s in TEAMS]
    return spark.createDataFrame(rows, TEAMS_SCHEMA)


def fixtures(spark: SparkSession) -> DataFrame:
    rows = [
        (900 + i, ev, i, h, hd, a, ad, hs if hs is not None else 0, as_ if as_ is not None else 0, T0, T0)
        for i, ev, h, hd, a, ad, hs, as_ in FIXTURES
    ]
    return spark.createDataFrame(rows, FIXTURES_SCHEMA)


def element_payload(pid, first, second, team, etype, cost, ppg, total, t_in, t_out, t_in_event, **override) -> dict:
    """One elements[] record of a bootstrap document; unlisted fields are 0."""
    rec = {
        "code": 100 + pid, "id": pid, "first_name": first, "second_name": second, "team": team,
        "team_code": 9000 + team, "chance_of_playing_next_round": None, "chance_of_playing_this_round": None,
        "element_type": etype, "ep_next": "1.0", "ep_this": "0.5", "form": "2.0", "now_cost": cost,
        "points_per_game": ppg, "total_points": total, "transfers_in": t_in, "transfers_in_event": t_in_event,
        "transfers_out": t_out, "transfers_out_event": 0, "value_form": "0.4", "value_season": "6.0",
        "minutes": 900, "goals_scored": 0, "assists": 0, "clean_sheets": 0, "goals_conceded": 0, "own_goals": 0,
        "penalties_saved": 0, "penalties_missed": 0, "yellow_cards": 0, "red_cards": 0, "saves": 0, "bonus": 0,
        "bps": 0, "influence": "10.2", "creativity": 5.5, "threat": "3", "ict_index": "1.9",
        "news": "", "web_name": second,
    }
    rec.update(override)
    return rec


def bootstrap_body(players=PLAYERS, teams_list=TEAMS, **element_override) -> str:
    doc = {
        "element_types": [{"id": 1}],
        "teams": [
            {"id": i, "code": 9000 + i, "name": f"{s} Town", "short_name": s, "strength": 3,
             "strength_overall_home": 1200, "strength_overall_away": 1100, "form": None}
            for i, s in teams_list
        ],
        "elements": [element_payload(*p, **element_override) for p in players],
        "total_players": 1234,
    }
    return json.dumps(doc, ensure_ascii=False)


def loads_player_schema() -> str:
    from matchday.plans.payloads import ELEMENT_COLUMNS

    cols = ", ".join(f"{c} {t}" for c, _, t in ELEMENT_COLUMNS)
    return cols + ", created_at timestamp, updated_at timestamp"


HISTORY_PULL_SCHEMA = (
    "pull_id bigint, fetched_at timestamp, url string, element bigint, fixture bigint, opponent_team bigint, "
    "total_points int, was_home boolean, kickoff_time string, team_h_score int, team_a_score int, round int, "
    "minutes int, goals_scored int, assists int, clean_sheets int, goals_conceded int, own_goals int, "
    "penalties_saved int, penalties_missed int, yellow_cards int, red_cards int, saves int, bonus int, bps int, "
    "influence string, creativity string, threat string, ict_index string, value int, transfers_balance int, "
    "selected int, transfers_in int, transfers_out int"
)


def pull_row(pull_id, fetched_at, element, fixture, opponent, minutes, points, ict, was_home, **override) -> dict:
    row = {
        "pull_id": pull_id, "fetched_at": fetched_at, "url": f"https://league.example/api/element-summary/{element}/",
        "element": element, "fixture": fixture, "opponent_team": opponent, "total_points": points,
        "was_home": was_home, "kickoff_time": "2025-08-16T12:30:00Z", "team_h_score": 0, "team_a_score": 0,
        "round": 1, "minutes": minutes, "goals_scored": 0, "assists": 0, "clean_sheets": 0, "goals_conceded": 0,
        "own_goals": 0, "penalties_saved": 0, "penalties_missed": 0, "yellow_cards": 0, "red_cards": 0,
        "saves": 0, "bonus": 0, "bps": 0, "influence": "1.0", "creativity": "1.0", "threat": "1.0",
        "ict_index": ict, "value": 50, "transfers_balance": 0, "selected": 100, "transfers_in": 0,
        "transfers_out": 0,
    }
    row.update(override)
    return row


def history_pulls(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    if rows is None:
        rows = [pull_row(500 + e, T1, e, f, o, m, p, ict, h) for e, f, o, m, p, ict, h in HISTORIES]
    names = [part.split()[0] for part in HISTORY_PULL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], HISTORY_PULL_SCHEMA)
