"""The scheduled refresh: dependency order, versions, and a second run that changes nothing."""

import os

from matchday import jobs
from matchday.functions.columns import utc_date
from matchday.plans import payloads
from matchday.sources.tables import TYPED_TABLES, Tables, TableStore


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_setup_starts_from_nothing_and_a_second_one_changes_nothing(spark, data_dir, scratch_dir):
    folder, root = f"{data_dir}/sf0.001", os.path.join(scratch_dir, "store")
    t, store = Tables(spark, folder), TableStore(spark, root)
    first = {r["table_name"]: r for r in jobs.initial_setup(spark, folder, root).collect()}
    tables = {name: store.read(name) for name in TYPED_TABLES}
    assert {name: r["row_count"] for name, r in first.items()} == {name: df.count() for name, df in tables.items()}
    for name, batch_id, landed in (("fixtures", "doc_id", t.fixture_docs), ("player_histories", "pull_id", t.history_pulls)):
        assert first[name]["accepted"] + first[name]["rejected"] == landed.select(batch_id).distinct().count()
        assert first[name]["accepted"] > 0 and store.rejected(name).count() == first[name]["rejected"]
    for name, df in tables.items():
        assert {f.name: f.dataType for f in df.schema} == {f.name: f.dataType for f in t.get(name).schema}, name
    assert {r["table_name"]: r for r in jobs.initial_setup(spark, folder, root).collect()} == first
    assert all(_same(store.read(name), df) for name, df in tables.items())


def test_a_load_publishes_its_version_with_the_rejected_documents(spark, data_dir, scratch_dir):
    folder, store = f"{data_dir}/sf0.01", TableStore(spark, scratch_dir)
    first = jobs.load_players(spark, folder, scratch_dir)
    assert store.versions("player_current_status") == [1, 2] and _same(first, store.read("player_current_status"))
    problems = payloads.rejected_bootstrap_docs(Tables(spark, folder).bootstrap_docs, "players")
    assert not problems.isEmpty() and _same(store.rejected("player_current_status"), problems)
    assert _same(jobs.load_players(spark, folder, scratch_dir), first)


def test_archiving_a_season_again_leaves_the_others(spark, data_dir, scratch_dir):
    folder, store = f"{data_dir}/sf0.001", TableStore(spark, scratch_dir)
    jobs.season_archive(spark, folder, "2024-25", scratch_dir)
    n = jobs.season_archive(spark, folder, "2025-26", scratch_dir).count()
    store.commit_parts("season_archive", store.read_parts("season_archive", ["2025-26"]).limit(3), "season")
    counts = {r["season"]: r["count"] for r in store.read_parts("season_archive").groupBy("season").count().collect()}
    assert counts == {"2024-25": n, "2025-26": 3}


def test_parsed_rows_are_kept_by_fetch_date(spark, data_dir, scratch_dir):
    rows = jobs.parsed_fixtures(spark, f"{data_dir}/sf0.001", scratch_dir)
    day = rows.select(utc_date("fetched_at").cast("string")).first()[0]
    one = TableStore(spark, scratch_dir).read_parts("parsed_fixtures", [day]).drop("fetch_date")
    assert not one.isEmpty() and _same(one, rows.where(utc_date("fetched_at") == day))
