"""Fetching API documents in parallel and landing them with url and fetch time.

The request list is a DataFrame of urls built with Spark (league endpoints
times week numbers, player ids from the snapshot), repartitioned so that each
task fetches a share; ``mapInPandas`` runs the fetch on the executors in
Arrow batches.  The fetch function is injected: ``http_get`` for the live
API, or any callable ``url -> body`` (a file-backed one in tests).  It must be
self-contained, since it is pickled to the executors.

When the documents were already landed once, ``replay_from_landing`` serves
the same request list from the landing archive with a join instead of HTTP.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.tables import written

LANDED_SCHEMA = "url string, fetched_at timestamp, body string, error string"


def http_get(url: str, timeout: float = 30.0) -> str:
    """GET ``url`` and return the body as text (raises on HTTP errors)."""
    from urllib.request import urlopen

    with urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8")


def fetch_documents(urls: DataFrame, fetch: Callable[[str], str], tasks: int = 8) -> DataFrame:
    """``(url, fetched_at, body, error)`` for each distinct url, fetched on the executors.

    At most ``tasks`` requests run at once, each task sending one after another.
    A request that fails has a null body and says why in ``error``; the others
    go on.  Every answer is passed on before the next request is sent.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for url in (url for batch in batches for url in batch["url"]):
            try:
                body, error = fetch(url), None
            except Exception as problem:  # whatever an endpoint does, the round goes on
                body, error = None, f"{type(problem).__name__}: {problem}"
            yield pd.DataFrame({"url": [url], "fetched_at": [pd.Timestamp.now(tz="UTC")], "body": [body], "error": [error]})

    return urls.select("url").distinct().repartition(tasks).mapInPandas(run, LANDED_SCHEMA)


def league_bases(landed: DataFrame) -> DataFrame:
    """Distinct league base urls (up to and including '/api/') of landed documents."""
    return landed.select(F.regexp_extract("url", r"^(.*?/api/)", 1).alias("base")).where(F.col("base") != "").distinct()


def fixture_week_urls(bases: DataFrame, first_week: int = 1, last_week: int = 38) -> DataFrame:
    """One url per league and week: ``<base>fixtures/?event=<week>``."""
    weeks = bases.select("base", F.explode(F.sequence(F.lit(first_week), F.lit(last_week))).alias("week"))
    return weeks.select(
        "base", "week", F.concat("base", F.lit("fixtures/?event="), F.col("week").cast("string")).alias("url")
    )


def player_summary_urls(players: DataFrame, elements: DataFrame) -> DataFrame:
    """One url per known player id, on the league endpoint whose bootstrap lists the player."""
    latest = elements.groupBy("id").agg(F.max_by("url", F.struct("fetched_at", "doc_id")).alias("bootstrap_url"))
    known = players.select("id").where(F.col("id").isNotNull()).distinct().join(latest, "id", "inner")
    base = F.regexp_extract("bootstrap_url", r"^(.*?/api/)", 1)
    return known.select("id", F.concat(base, F.lit("element-summary/"), F.col("id").cast("string"), F.lit("/")).alias("url"))


def replay_from_landing(urls: DataFrame, landed: DataFrame) -> DataFrame:
    """Serve each requested url with its latest landed document; urls without one have a null body and time."""
    latest = landed.groupBy("url").agg(F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "doc_id")).alias("d"))
    return urls.select("url").distinct().join(latest, "url", "left").select("url", "d.fetched_at", "d.body")


def history_documents(pulls: DataFrame) -> DataFrame:
    """Landed history pulls re-assembled into ``{"history": [...]}`` documents, one per pull."""
    fields = [c for c in pulls.columns if c not in ("pull_id", "fetched_at", "url")]
    per_pull = pulls.dropDuplicates(["pull_id", "fixture"]).groupBy("pull_id", "url", "fetched_at").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("history")
    )
    return per_pull.select(
        F.col("pull_id").alias("doc_id"), "url", "fetched_at", F.to_json(F.struct("history")).alias("body")
    )


def all_requests(bootstraps: DataFrame, players: DataFrame, elements: DataFrame) -> DataFrame:
    """``(url, kind)`` of one complete round: each league's bootstrap, its 38 weeks and a summary per known player.

    ``bootstraps`` holds landed bootstrap urls, ``elements`` the players (``url, id``)
    that each league's latest acceptable bootstrap lists.
    """
    ending = "bootstrap-static/"
    leagues = bootstraps.select("url").where(F.col("url").endswith(ending)).distinct()
    base = F.expr(f"left(url, length(url) - {len(ending)})")
    weeks = fixture_week_urls(leagues.select(base.alias("base")))
    known = elements.join(players.select("id"), "id", "left_semi").where(F.col("url").endswith(ending))
    summaries = known.select(F.concat(base, F.lit("element-summary/"), F.col("id").cast("string"), F.lit("/")).alias("url"))
    kinds = [(leagues, "bootstrap"), (weeks, "fixtures"), (summaries, "summary")]
    return reduce(DataFrame.unionByName, [urls.select("url", F.lit(kind).alias("kind")) for urls, kind in kinds]).distinct()


def newest_batches(urls: DataFrame, landed: DataFrame, batch_id: str) -> DataFrame:
    """All landed rows, each once, of the newest batch of every url (the larger id on ties)."""
    newest = landed.groupBy("url").agg(F.max(F.struct("fetched_at", batch_id)).alias("newest")).join(urls.select("url"), "url", "left_semi")
    # Stored, the short list of batches can go to the landed rows instead of moving them all.
    return landed.join(written(newest.select(f"newest.{batch_id}"), "newest-batches"), batch_id, "left_semi").distinct()
