"""Runnable jobs: each reads the tables of one folder and returns the result.

Every function takes ``(spark, folder)`` plus keyword parameters with the
defaults a team would schedule them with, reads the Parquet tables it needs
from ``folder`` and returns a lazy DataFrame.  Nothing here collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.columns import utc_date
from matchday.plans import (
    adhoc, advice,
    graphs, landing, loads, matches, models, outlook, payloads, players, pulls, quarantine, refresh, results, seasons, squads,
    weekly,
)
from matchday.sources import fetch
from matchday.sources.tables import TYPED_TABLES, Tables, TableStore, scratch_folder, written
from matchday.streaming import live
from matchday.streaming import refresh as stream_refresh


# ---------------------------------------------------------------- fixture outlook

def fixture_outlook(spark: SparkSession, folder: str, week: int = 31) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.fixture_outlook(t.fixtures, t.teams, week)


def fixture_outlook_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.fixture_outlook_all_weeks(t.fixtures, t.teams)


def easiest_fixtures(spark: SparkSession, folder: str, week: int = 31, by: str = "difficulty", k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.easiest_fixtures(outlook.fixture_outlook(t.fixtures, t.teams, week), by, k)


def team_shortlist(spark: SparkSession, folder: str, week: int = 31, n: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.team_shortlist(outlook.fixture_outlook(t.fixtures, t.teams, week), n)


def blank_double_weeks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.blank_double_weeks(t.fixtures, t.teams)


# ---------------------------------------------------------------- player reports

def player_value(spark: SparkSession, folder: str, since_event: int = 25, min_points: int = 30, clubs=None) -> DataFrame:
    t = Tables(spark, folder)
    return players.player_value(t.player_current_status, t.player_histories, t.teams, since_event, min_points, clubs)


def player_form(spark: SparkSession, folder: str, since_event: int = 25, min_points: int = 30, clubs=None) -> DataFrame:
    t = Tables(spark, folder)
    return players.player_form(t.player_current_status, t.player_histories, t.teams, since_event, min_points, clubs)


def minutes_trend(spark: SparkSession, folder: str, club=None, min_points: int = 0, surnames=None) -> DataFrame:
    t = Tables(spark, folder)
    return players.minutes_trend(t.player_current_status, t.player_histories, t.teams, club, min_points, surnames)


def transfer_leaders(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return players.transfer_leaders(t.player_current_status, t.teams, n)


def squad_pick(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return players.squad_pick(t.player_current_status, t.teams)


def availability_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return players.availability_report(t.player_current_status, t.teams)


def value_rank_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return players.value_rank_by_position(Tables(spark, folder).player_current_status)


def value_correlation(spark: SparkSession, folder: str, since_event: int = 25, min_points: int = 30) -> DataFrame:
    t = Tables(spark, folder)
    return players.value_correlation(t.player_current_status, t.player_histories, t.teams, since_event, min_points)


# ---------------------------------------------------------------- match analytics

def home_away_split(spark: SparkSession, folder: str) -> DataFrame:
    return matches.home_away_split(Tables(spark, folder).player_histories)


def minutes_consistency(spark: SparkSession, folder: str, since_event: int = 1) -> DataFrame:
    return matches.minutes_consistency(Tables(spark, folder).player_histories, since_event)


def minutes_reliability(spark: SparkSession, folder: str, since_event: int = 1) -> DataFrame:
    return matches.minutes_reliability(Tables(spark, folder).player_histories, since_event)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return matches.price_changes(Tables(spark, folder).player_histories)


def weekly_transfer_leaders(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return matches.weekly_transfer_leaders(Tables(spark, folder).player_histories, n)


def week_best_players(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return matches.week_best_players(t.player_histories, t.player_current_status, n)


def points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matches.points_reconciliation(t.player_current_status, t.player_histories)


def points_by_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matches.points_by_difficulty(t.player_histories, t.player_current_status, t.fixtures)


def points_conceded_by_opponent(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matches.points_conceded_by_opponent(t.player_histories, t.fixtures, t.player_current_status)


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    return matches.rolling_form(Tables(spark, folder).player_histories)


def points_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matches.points_quantiles_approx(t.player_histories, t.player_current_status)


# ---------------------------------------------------------------- pulls

def pull_counts_per_player(spark: SparkSession, folder: str) -> DataFrame:
    return pulls.pull_counts_per_player(Tables(spark, folder).history_pulls)


def history_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return pulls.history_corrections(Tables(spark, folder).history_pulls)


def distinct_pulled_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pulls.distinct_pulled_players_approx(Tables(spark, folder).history_pulls)


def heavy_pulled_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pulls.heavy_pulled_players_approx(Tables(spark, folder).history_pulls)


# ---------------------------------------------------------------- squads

def player_pick_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return squads.player_pick_counts(t.squad_picks, t.player_current_status)


def squad_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return squads.squad_reach_approx(Tables(spark, folder).squad_picks)


def squad_points(spark: SparkSession, folder: str, since_event: int = 1) -> DataFrame:
    t = Tables(spark, folder)
    return squads.squad_points(t.squad_picks, t.player_histories, since_event)


def squad_check(spark: SparkSession, folder: str, budget: int = 1000, max_per_club: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return squads.squad_check(t.squad_picks, t.player_current_status, budget, max_per_club)


# ---------------------------------------------------------------- landing checks and typed views

def bootstrap_violations(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.bootstrap_violations(Tables(spark, folder).bootstrap_docs)


def fixture_doc_violations(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.fixture_violations(Tables(spark, folder).fixture_docs)


def history_pull_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loads.history_pull_problems(t.history_pulls, t.player_current_status, t.fixtures, t.teams)


def _by_fetch_date(rows: DataFrame, name: str, store_root: str | None) -> DataFrame:
    """Typed rows kept by UTC fetch date; a rerun replaces the dates it has rows for."""
    store = TableStore(rows.sparkSession, store_root or scratch_folder(rows.sparkSession, name))
    store.commit_parts(name, rows.withColumn("fetch_date", utc_date("fetched_at")), "fetch_date")
    return store.read_parts(name).drop("fetch_date")


def parsed_elements(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return _by_fetch_date(payloads.element_rows(Tables(spark, folder).bootstrap_docs), "parsed_elements", store_root)


def parsed_fixtures(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return _by_fetch_date(payloads.fixture_rows(Tables(spark, folder).fixture_docs), "parsed_fixtures", store_root)


# ---------------------------------------------------------------- loads

def _loaded(spark: SparkSession, folder: str, name: str, apply, landed: str, store_root: str | None,
            lookups: tuple[str, ...] = ()) -> DataFrame:
    """The new version of a table in a store that starts from the folder's tables (new below the checkpoint folder unless given)."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, f"load-{name}"))
    refresh.seed_store(store, {table: t.get(table) for table in (name, *lookups)})
    apply(store, t.get(landed))
    return store.read(name)


def load_teams(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return _loaded(spark, folder, "teams", refresh.apply_teams, "bootstrap_docs", store_root)


def load_fixtures(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return _loaded(spark, folder, "fixtures", refresh.apply_fixtures, "fixture_docs", store_root)


def load_players(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return _loaded(spark, folder, "player_current_status", refresh.apply_players, "bootstrap_docs", store_root)


def load_histories(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    lookups = ("player_current_status", "fixtures", "teams")
    return _loaded(spark, folder, "player_histories", refresh.apply_histories, "history_pulls", store_root, lookups)


def initial_setup(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Create the typed tables in a store and fill them from all landed rows."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, "initial-setup"))
    return refresh.initial_setup(spark, store, t.bootstrap_docs, t.fixture_docs, t.history_pulls)


def players_as_of(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return loads.players_as_of(t.player_current_status, t.bootstrap_docs, as_of)


# ---------------------------------------------------------------- landing health and history

def _typed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: t.get(name) for name in TYPED_TABLES}


def typed_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return landing.typed_key_check(_typed(spark, folder))


def changed_since(spark: SparkSession, folder: str, since: str = "2026-03-01 00:00:00+00:00") -> DataFrame:
    return landing.changed_since(_typed(spark, folder), since)


def landing_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return landing.landing_quality(
        t.bootstrap_docs, t.fixture_docs, t.history_pulls, t.player_current_status, t.fixtures, t.teams
    )


def latest_bootstrap_per_league(spark: SparkSession, folder: str) -> DataFrame:
    return landing.latest_bootstrap_per_league(Tables(spark, folder).bootstrap_docs)


def payload_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return landing.payload_field_inventory(t.bootstrap_docs, t.fixture_docs)


def player_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    return landing.player_cost_history(Tables(spark, folder).bootstrap_docs)


def fixture_reschedules(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return results.fixture_reschedules(t.fixtures, t.fixture_docs)


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return results.league_standings(t.fixture_docs, t.teams)


def team_recent_results(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return results.team_recent_results(Tables(spark, folder).fixture_docs, n)


def team_ratings_colley(spark: SparkSession, folder: str) -> DataFrame:
    return results.team_ratings_colley(Tables(spark, folder).fixture_docs)


def league_components(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return graphs.league_components(t.fixtures, t.teams)


# ---------------------------------------------------------------- scheduled refresh and streams

def daily_refresh(spark: SparkSession, folder: str, run_time: str | None = None, store_root: str | None = None) -> DataFrame:
    """Run the refresh into a versioned store (new below the checkpoint folder unless given)."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, "daily_refresh"))
    refresh.seed_store(store, _typed(spark, folder))
    return refresh.daily_refresh(spark, store, t.bootstrap_docs, t.fixture_docs, t.history_pulls, run_time)


def weekly_report(spark: SparkSession, folder: str, run_time: str | None = None, week: int = 31, store_root: str | None = None) -> DataFrame:
    """Refresh the typed tables in a store, then write every report for one week beside them."""
    root = store_root or scratch_folder(spark, "weekly-report")
    daily_refresh(spark, folder, run_time, root)
    return weekly.publish_reports(TableStore(spark, root), week)


def quarantine_review(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Set rejected batches aside in a store that starts from the folder's tables, and follow each of them up."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, "quarantine"))
    refresh.seed_store(store, _typed(spark, folder))
    return quarantine.review(store, t.bootstrap_docs, t.fixture_docs, t.history_pulls)


def stream_player_refresh(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    state = state_root or scratch_folder(spark, "stream_player_refresh")
    out = stream_refresh.stream_document_refresh(
        spark, folder, state, Tables(spark, folder).player_current_status, "players", "bootstrap_docs.parquet"
    )
    return out.select(*stream_refresh.STREAM_PLAYER_COLUMNS)


def stream_fixture_refresh(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    state = state_root or scratch_folder(spark, "stream_fixture_refresh")
    return stream_refresh.stream_document_refresh(
        spark, folder, state, Tables(spark, folder).fixtures, "fixtures", "fixture_docs.parquet"
    )


def stream_history_refresh(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    state = state_root or scratch_folder(spark, "stream_history_refresh")
    out = stream_refresh.stream_history_refresh(
        spark, folder, state, t.player_histories, t.player_current_status, t.fixtures, t.teams, "history_pulls.parquet"
    )
    return out.select(*stream_refresh.STREAM_HISTORY_COLUMNS)


def live_fixture_scores_stream(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    state = state_root or scratch_folder(spark, "live_fixture_scores_stream")
    return live.live_fixture_scores_stream(spark, folder, state, "fixture_docs.parquet")


def live_player_totals_stream(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    state = state_root or scratch_folder(spark, "live_player_totals_stream")
    return live.live_player_totals_stream(spark, folder, state, "history_pulls.parquet")


def pulls_per_hour_stream(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    state = state_root or scratch_folder(spark, "pulls_per_hour_stream")
    return live.pulls_per_hour_stream(spark, folder, state, "history_pulls.parquet")


# ---------------------------------------------------------------- models

def next_points_model(spark: SparkSession, folder: str, cutoff: int = 26) -> DataFrame:
    t = Tables(spark, folder)
    return models.next_points_model(t.player_histories, t.fixtures, cutoff)


def start_model(spark: SparkSession, folder: str, cutoff: int = 26) -> DataFrame:
    t = Tables(spark, folder)
    return models.start_model(t.player_histories, t.fixtures, cutoff)


# ---------------------------------------------------------------- fetching and ad-hoc SQL

def fetch_fixture_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every league's fixtures document of weeks 1 to 38, served from the landing archive.

    Leagues are the endpoints seen in the landed bootstrap and fixture
    documents; pass ``fetch.http_get`` to ``fetch.fetch_documents`` for live pulls.
    """
    t = Tables(spark, folder)
    bases = fetch.league_bases(t.bootstrap_docs.select("url").unionByName(t.fixture_docs.select("url"))).distinct()
    return fetch.replay_from_landing(fetch.fixture_week_urls(bases), t.fixture_docs)


def fetch_player_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One match-history document per known player id, served from the landing archive."""
    t = Tables(spark, folder)
    urls = written(fetch.player_summary_urls(t.player_current_status, payloads.element_rows(t.bootstrap_docs)), "summary-urls")
    # Only each url's newest pull is put together as a document.
    return fetch.replay_from_landing(urls, fetch.history_documents(fetch.newest_batches(urls, t.history_pulls, "pull_id")))


def fetch_all_endpoints(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """One fetch round over all endpoints, answered by the landing archive and landed in a store.

    Returns one row per requested url with the batch that answered it, if any.
    """
    t = Tables(spark, folder)
    latest = landing.latest_bootstrap_per_league(t.bootstrap_docs).where("doc_id IS NOT NULL").select("doc_id")
    elements = payloads.element_rows(t.bootstrap_docs.join(latest, "doc_id", "left_semi")).select("url", "id")
    requests = written(fetch.all_requests(t.bootstrap_docs, t.player_current_status, elements), "requests")
    store = TableStore(spark, store_root or scratch_folder(spark, "fetch-all-endpoints"))
    answers = []
    for kind, table, batch_id in (("bootstrap", "bootstrap_docs", "doc_id"), ("fixtures", "fixture_docs", "doc_id"), ("summary", "history_pulls", "pull_id")):
        store.commit(table, fetch.newest_batches(requests.where(F.col("kind") == kind), t.get(table), batch_id))
        landed = store.read(table).groupBy("url", F.col(batch_id).alias("batch_id"), F.col("fetched_at").alias("batch_fetched_at"))
        answers.append(landed.agg(F.count(F.lit(1)).alias("landed_rows")).withColumn("kind", F.lit(kind)))
    answered = requests.join(answers[0].unionByName(answers[1]).unionByName(answers[2]), ["url", "kind"], "left")
    return answered.select("url", "kind", "batch_id", "batch_fetched_at", F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"))


def season_archive(spark: SparkSession, folder: str, season: str = "2025-26", store_root: str | None = None) -> DataFrame:
    """Archive a season's player matches; other seasons in the archive stay as they are."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, "season-archive"))
    matches = seasons.season_matches(t.player_histories, t.player_current_status, t.fixtures, t.teams, season)
    store.commit_parts("season_archive", matches, "season")
    return store.read_parts("season_archive", [season])


def manager_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return squads.manager_ranking(t.squad_picks, t.player_histories)


def pull_yield(spark: SparkSession, folder: str) -> DataFrame:
    return pulls.pull_yield(Tables(spark, folder).history_pulls)


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    return landing.broken_links({**_typed(spark, folder), "squad_picks": Tables(spark, folder).squad_picks})


def adhoc_league_sql(spark: SparkSession, folder: str, sql: str = adhoc.CLUB_TOP_SCORERS_SQL,
                     args: dict | None = None) -> DataFrame:
    return adhoc.run_sql(spark, _typed(spark, folder), sql, args or {"since_event": 25})


# ---------------------------------------------------------------- manager aids

def fixture_swing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.fixture_swing(t.fixtures, t.teams)


def differential_picks(spark: SparkSession, folder: str, max_share: float = 0.05, min_apps: int = 3,
                       n: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return squads.differential_picks(t.squad_picks, t.player_current_status, t.player_histories, max_share, min_apps, n)


def transfer_targets(spark: SparkSession, folder: str, week: int = 31, since_event: int = 25, min_points: int = 30,
                     min_share: float = 0.5, per_club: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return advice.transfer_targets(t.player_current_status, t.player_histories, t.fixtures, t.teams, week, since_event, min_points, min_share, per_club)


def starting_eleven(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return advice.starting_eleven(t.squad_picks, t.player_current_status)
