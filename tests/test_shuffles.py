"""What crosses the network: wide rows are moved as seldom as the work allows."""

import re

import league
from matchday.plans import pulls, squads


def exchanged(df) -> list[str]:
    """The columns that each shuffle of a plan carries."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\n(?:.*\n)*?Input.*: \[(.*)\]", plan)


def wide(df) -> int:
    """How many shuffles carry all values of a history pull's rows."""
    return sum("transfers_balance#" in columns for columns in exchanged(df))


def test_pull_yield_moves_no_history_values(spark):
    assert wide(pulls.pull_yield(league.history_pulls(spark))) == 0


def test_history_corrections_move_no_history_values(spark):
    assert wide(pulls.history_corrections(league.history_pulls(spark))) == 0


def test_sketches_of_squads_take_little_room(spark):
    # Made-up picks: player 1 is in 3,000 squads, players 2 to 50 in three each.
    picks = [(s, 1) for s in range(3000)] + [(s, p) for p in range(2, 51) for s in (p, p + 1, p + 1, p + 2)]
    reach = squads.squad_reach_approx(spark.createDataFrame(picks, "squad_id bigint, player_code bigint"))
    assert max(len(columns.split(", ")) for columns in exchanged(reach)) <= 3
    found = {r["player_code"]: r["est_squads"] for r in reach.collect()}
    assert abs(found.pop(1) - 3000) < 150 and found == dict.fromkeys(range(2, 51), 3)
