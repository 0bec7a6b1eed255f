"""Loads from landed documents: mapping, rejection of bad batches, strict lookups."""

import json
from decimal import Decimal

import league
import pytest

from matchday.plans import payloads

DOCS = "doc_id bigint, url string, fetched_at timestamp, body string"
URL = "https://league.example/api/bootstrap-static/"


def _docs(spark, bodies):
    return spark.createDataFrame([(i + 1, URL, league.T1, b) for i, b in enumerate(bodies)], DOCS)


def _violations(df):
    return {(r["doc_id"], r["problem"], r["item"], r["field"]) for r in df.collect()}


def test_bootstrap_violations(spark):
    good = league.bootstrap_body()
    missing = json.loads(good)
    del missing["elements"][0]["ep_next"]
    null_ep = league.bootstrap_body(ep_next=None)
    dup = json.loads(good)
    dup["elements"].append(dup["elements"][1])
    bad_number = league.bootstrap_body(form="abc")
    # Deliberately truncated JSON, made up for the test.
    truncated = good[: len(good) // 2]
    docs = _docs(spark, [good, json.dumps(missing), null_ep, json.dumps(dup), bad_number, truncated, "[]"])
    got = _violations(payloads.bootstrap_violations(docs))
    assert not any(v[0] == 1 for v in got)
    assert (2, "field_missing", "101", "ep_next") in got
    assert (3, "null_value", "101", "ep_next") in got and len([v for v in got if v[0] == 3]) == 5
    assert (4, "duplicate_key", "102", None) in got
    assert (5, "bad_number", "105", "form") in got
    assert {v for v in got if v[0] == 6} == {(6, "not_json", None, None)}
    assert {v for v in got if v[0] == 7} == {(7, "not_json", None, None)}


def test_quoted_and_bare_decimals_are_exact(spark):
    docs = _docs(spark, [league.bootstrap_body()])
    rows = {r["code"]: r for r in payloads.element_rows(docs).collect()}
    assert rows[101]["creativity"] == Decimal("5.5000") and rows[101]["influence"] == Decimal("10.2000")
    assert rows[101]["point_per_game"] == Decimal("1.2000") and rows[101]["threat"] == Decimal("3.0000")
    assert rows[101]["second_name"] == "O Neil" and rows[104]["second_name"] == "Müller"
    assert rows[101]["chance_of_playing_next_round"] is None


# Made-up damage: whole numbers that their column can't hold as they are.
@pytest.mark.parametrize("value, stored", [("48", 48), (48.0, 48), (48.5, None), (3000000000, None), ("x", None), (True, None)])
def test_whole_numbers_are_stored_exactly_or_rejected(spark, value, stored):
    body = league.bootstrap_body(now_cost=value)
    docs = _docs(spark, [body])
    costs = {r["now_cost"] for r in payloads.element_rows(docs).collect()}
    problems = {(r["problem"], r["field"]) for r in payloads.bootstrap_violations(docs).collect()}
    assert (costs, problems) == (({stored}, set()) if stored else (set(), {("bad_number", "now_cost")}))


@pytest.mark.parametrize("value, stored", [("4", 4), (2.5, None), (3000000000, None)])
def test_numbers_of_teams_and_fixtures_are_exact_too(spark, value, stored):
    team = {"id": 1, "name": "Alpha", "short_name": "ALP", "strength": value, "strength_overall_home": 1, "strength_overall_away": 1}
    teams = payloads.team_rows(_docs(spark, [json.dumps({"teams": [team], "elements": []})])).collect()
    assert [r["strength"] for r in teams] == ([stored] if stored else [])
    match = dict.fromkeys(payloads.FIXTURE_REQUIRED, 1) | {"team_h_score": value}
    docs = _docs(spark, [json.dumps([match])])
    assert [r["h_score"] for r in payloads.fixture_rows(docs).collect()] == ([stored] if stored else [])
    assert _violations(payloads.fixture_violations(docs)) == (set() if stored else {(1, "bad_number", "1", "team_h_score")})


def test_a_team_may_lack_everything_but_its_id(spark):
    team = dict.fromkeys(payloads.TEAM_FIELDS) | {"id": 7}
    docs = _docs(spark, [json.dumps({"teams": [team], "elements": []})])
    assert payloads.bootstrap_violations(docs).isEmpty()
    assert [(r["id"], r["name"], r["strength"]) for r in payloads.team_rows(docs).collect()] == [(7, None, None)]
