"""Physical plans: the jobs stay in the JVM, never build cartesian products, and prune their scans."""

import re

import numpy as np
import pytest

from matchday import jobs
from matchday.plans import results

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs whose whole plan is JVM code.
JVM_JOBS = [
    "fixture_outlook", "fixture_outlook_all_weeks", "easiest_fixtures", "team_shortlist", "blank_double_weeks",
    "player_value", "player_form", "minutes_trend", "transfer_leaders", "squad_pick", "availability_report",
    "value_rank_by_position", "value_correlation", "home_away_split", "minutes_consistency", "minutes_reliability",
    "price_changes", "weekly_transfer_leaders", "week_best_players", "points_reconciliation",
    "points_by_difficulty", "points_conceded_by_opponent", "rolling_form", "points_quantiles_approx",
    "pull_counts_per_player", "history_corrections", "distinct_pulled_players_approx",
    "heavy_pulled_players_approx", "player_pick_counts", "squad_reach_approx", "squad_points", "squad_check",
    "bootstrap_violations", "fixture_doc_violations", "history_pull_violations", "parsed_elements",
    "parsed_fixtures", "load_teams", "load_fixtures", "load_players", "load_histories", "typed_key_check",
    "changed_since", "landing_quality", "latest_bootstrap_per_league", "payload_field_inventory",
    "player_cost_history", "fixture_reschedules", "league_standings", "team_recent_results", "start_model",
    "team_ratings_colley",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", JVM_JOBS)
def test_plan_is_jvm_only_and_pair_free(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_scans_read_only_needed_columns_and_push_filters(spark, folder):
    scan = _formatted(jobs.minutes_reliability(spark, folder))
    assert "ReadSchema: struct<player_code:bigint,event:int,minutes_played:int>" in scan
    assert "GreaterThanOrEqual(event,1)" in scan


def test_recent_points_filter_reaches_the_scan(spark, folder):
    scan = _formatted(jobs.player_value(spark, folder))
    assert "GreaterThan(minutes_played,0)" in scan and "GreaterThanOrEqual(event,25)" in scan


def test_colley_rates_leagues_of_any_size(spark, monkeypatch):
    n = 510
    games = [(i, (i + 1) % n, i % 3, i % 2) for i in range(n)] + [(0, 7, 2, 0), (900, 901, 1, 0), (901, 900, 1, 1)]
    table = spark.createDataFrame(games, "team_h int, team_a int, team_h_score int, team_a_score int")
    monkeypatch.setattr(results, "counted_matches", lambda docs: docs)
    system, right = 2 * np.eye(902), np.ones(902)
    for home, away, scored, conceded in games:
        system[[home, away], [home, away]] += 1
        system[[home, away], [away, home]] -= 1
        right[[home, away]] += np.sign(scored - conceded) * np.array([0.5, -0.5])
    expected = np.linalg.solve(system, right)
    rows = results.team_ratings_colley(table).collect()
    assert sorted((r["team"], r["component"]) for r in rows) == [*((i, 0) for i in range(n)), (900, 900), (901, 900)]
    assert [r["rating"] for r in rows] == pytest.approx([expected[r["team"]] for r in rows], abs=1e-9)
    assert sum(r["matches"] for r in rows) == 2 * len(games)
