"""Rejected landing batches: kept apart with their problems, followed up, and let back in.

A rejected document or pull is set aside whole.  Later it is either replaced by a
sound batch of the same url, or (a pull whose lookups were missing at the time)
released once the tables know its player, fixture and opponent, or its url has
to be fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.columns import utc_date
from matchday.plans import loads, payloads, refresh
from matchday.sources.tables import TableStore


def replacements(batches: DataFrame) -> DataFrame:
    """The listed ones of ``batches`` (batch_id, url, fetched_at, problems) with the next sound batch of their url.

    ``problems`` is null for a sound batch.  Later means a greater ``fetched_at``,
    then a larger id.  A popular url has very many batches, so each is first
    compared with those of its own day, then days are compared.
    """
    sound = F.col("problems").isNull()
    batches = batches.withColumn("day", utc_date("fetched_at"))
    latest_first = Window.partitionBy("url", "day").orderBy(F.desc("fetched_at"), F.desc("batch_id"))
    same_day = F.last(F.when(sound, F.col("batch_id")), True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    days = batches.groupBy("url", "day").agg(F.min_by("batch_id", F.when(sound, F.struct("fetched_at", "batch_id"))).alias("first_sound"))
    last_day_first = Window.partitionBy("url").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("url", "day", F.last("first_sound", True).over(last_day_first).alias("later_day"))
    listed = batches.withColumn("same_day", same_day).where(~sound).join(days, ["url", "day"])
    return listed.select("batch_id", "url", "fetched_at", "problems", F.coalesce("same_day", "later_day").alias("replaced_by"))


def _set_aside(store: TableStore, name: str, landed: DataFrame, batch_id: str, violations: DataFrame) -> DataFrame:
    """Store the rejected batches of a landing table and their problems; returns them followed up by url."""
    store.commit(f"quarantine/{name}_problems", violations)
    counts = store.read(f"quarantine/{name}_problems").groupBy(F.col(batch_id).alias("batch_id")).agg(F.count(F.lit(1)).alias("problems"))
    store.commit(f"quarantine/{name}", landed.join(counts, landed[batch_id] == counts["batch_id"], "left_semi").distinct())
    batches = landed.select(F.col(batch_id).alias("batch_id"), "url", "fetched_at").distinct().join(counts, "batch_id", "left")
    return replacements(batches).withColumn("table_name", F.lit(name))


def review(store: TableStore, bootstrap_docs: DataFrame, fixture_docs: DataFrame, history_pulls: DataFrame) -> DataFrame:
    """Set rejected batches aside, load what can be released, and say what became of each.

    The store holds the typed tables.  Documents are loaded first; rejected pulls
    are then checked again with the players, fixtures and teams they brought, and
    the released ones loaded.  The answer is kept as ``quarantine/review``; its
    rows with status ``refetch`` list the urls to fetch again.
    """
    lookups = ("player_current_status", "fixtures", "teams")
    pull_problems = loads.history_pull_problems(history_pulls, *map(store.read, lookups))
    problems = payloads.bootstrap_problems(bootstrap_docs).persist()
    try:
        listed = problems.select(*payloads.VIOLATION_COLUMNS).distinct()
        followed = [
            _set_aside(store, "bootstrap_docs", bootstrap_docs, "doc_id", listed),
            _set_aside(store, "fixture_docs", fixture_docs, "doc_id", payloads.fixture_violations(fixture_docs)),
            _set_aside(store, "history_pulls", history_pulls, "pull_id", pull_problems),
        ]
        refresh.apply_teams(store, bootstrap_docs, problems)
        refresh.apply_players(store, bootstrap_docs, problems)
        refresh.apply_fixtures(store, fixture_docs, store.read("quarantine/fixture_docs_problems"))
    finally:
        problems.unpersist()
    held = store.read("quarantine/history_pulls")
    sound = held.join(loads.history_pull_problems(held, *map(store.read, lookups)), "pull_id", "left_anti")
    sound = sound.select(F.lit("history_pulls").alias("table_name"), F.col("pull_id").alias("batch_id"), F.lit(True).alias("fit")).distinct()
    batches = followed[0].unionByName(followed[1]).unionByName(followed[2]).join(sound, ["table_name", "batch_id"], "left")
    status = F.when(F.col("replaced_by").isNotNull(), "replaced").when(F.col("fit"), "released").otherwise("refetch")
    store.commit("quarantine/review", batches.select("table_name", "batch_id", "url", "fetched_at", "problems", status.alias("status"), "replaced_by"))
    answer = store.read("quarantine/review")
    released = answer.where("table_name = 'history_pulls' AND status = 'released'").select(F.col("batch_id").alias("pull_id"))
    refresh.apply_histories(store, held.join(released, "pull_id", "left_semi").select(*held.columns))
    return answer
