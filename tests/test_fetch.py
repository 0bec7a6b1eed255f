"""Fetch fan-out with an injected fetch function, url builders and replay from the landing archive."""

import datetime as dt
import json

from matchday import jobs
from matchday.sources import fetch
from matchday.sources.tables import Tables, TableStore

BASE = "https://league.example/api/"


def test_fetch_documents_runs_the_fetch_on_executors(spark):
    urls = spark.createDataFrame([(f"{BASE}fixtures/?event={w}",) for w in (1, 2, 2, 3)], "url string")

    # Made-up bodies for the test: each "fetch" echoes its week as a one-fixture document.
    def fake_get(url: str) -> str:
        return json.dumps([{"code": 900 + int(url.rsplit("=", 1)[1]), "event": int(url.rsplit("=", 1)[1])}])

    got = {r["url"]: r for r in fetch.fetch_documents(urls, fake_get, tasks=2).collect()}
    assert set(got) == {f"{BASE}fixtures/?event={w}" for w in (1, 2, 3)}
    assert json.loads(got[f"{BASE}fixtures/?event=2"]["body"])[0]["code"] == 902
    assert all(r["fetched_at"] is not None for r in got.values())


def test_week_urls_per_league(spark):
    landed = spark.createDataFrame(
        [(f"{BASE}bootstrap-static/",), ("https://other.example/api/fixtures/?event=4",)], "url string"
    )
    urls = fetch.fixture_week_urls(fetch.league_bases(landed), 1, 38)
    assert urls.count() == 76
    assert urls.where("url = 'https://other.example/api/fixtures/?event=38'").count() == 1


def test_replay_serves_latest_landed_document(spark):
    t1, t2 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    landed = spark.createDataFrame(
        [(1, f"{BASE}fixtures/?event=1", t1, "[1]"), (2, f"{BASE}fixtures/?event=1", t2, "[2]"),
         (3, f"{BASE}fixtures/?event=2", t1, "[3]")],
        "doc_id bigint, url string, fetched_at timestamp, body string",
    )
    urls = spark.createDataFrame([(f"{BASE}fixtures/?event=1",), (f"{BASE}fixtures/?event=9",)], "url string")
    got = {r["url"]: (r["body"], r["fetched_at"] is None) for r in fetch.replay_from_landing(urls, landed).collect()}
    assert got == {f"{BASE}fixtures/?event=1": ("[2]", False), f"{BASE}fixtures/?event=9": (None, True)}


def test_a_failing_request_does_not_stop_the_others(spark):
    urls = spark.createDataFrame([(f"{BASE}{n}",) for n in range(5)], "url string")

    def fake_get(url: str) -> str:
        if url.endswith("3"):
            raise TimeoutError("no answer")
        return "[]"

    got = {r["url"][-1]: (r["body"], r["error"]) for r in fetch.fetch_documents(urls, fake_get, tasks=2).collect()}
    assert got == {n: ("[]", None) for n in "0124"} | {"3": (None, "TimeoutError: no answer")}


def test_a_whole_round_is_landed_and_reported(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    t, store = Tables(spark, folder), TableStore(spark, scratch_dir)
    rows = jobs.fetch_all_endpoints(spark, folder, scratch_dir).collect()
    by_url = {r["url"]: r for r in rows}
    assert len(by_url) == len(rows) and {r["kind"] for r in rows} == {"bootstrap", "fixtures", "summary"}
    newest = {}
    for url, fetched_at, pull in t.history_pulls.select("url", "fetched_at", "pull_id").distinct().collect():
        newest[url] = max(newest.get(url, (fetched_at, pull)), (fetched_at, pull))
    for url, row in by_url.items():
        if row["kind"] == "summary":
            assert (row["batch_fetched_at"], row["batch_id"]) == newest.get(url, (None, None)), url
            assert (row["landed_rows"] > 0) == (url in newest)
    assert store.read("history_pulls").count() == sum(r["landed_rows"] for r in rows if r["kind"] == "summary")
