"""Managers' squads: reach of each player, squad scores and rule checks.

Popular players are picked by a large share of squads, so joins from picks to
players are skewed on the player key.  The player side has one row per key;
adaptive execution either broadcasts it (when its runtime size is under the
threshold) or splits the skewed pick partitions and replicates the matching
player partition.  Match histories are pre-aggregated to one row per player
and week before they meet the picks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.ranking import top_n_with_ties
from matchday.plans.matches import rolling_form


def unique_picks(picks: DataFrame) -> DataFrame:
    """One row per (squad, player): a player listed twice in a squad counts once."""
    return picks.select("squad_id", "player_code").dropDuplicates(["squad_id", "player_code"])


def player_pick_counts(picks: DataFrame, players: DataFrame) -> DataFrame:
    """How many squads hold each player, their share of all squads, and whether the player is known."""
    pairs = unique_picks(picks)
    n_squads = pairs.select(F.count_distinct("squad_id")).scalar()
    counts = pairs.groupBy("player_code").agg(F.count(F.lit(1)).alias("squads"))
    known = players.select(F.col("code").alias("player_code")).distinct().withColumn("known", F.lit(True))
    share = F.round(F.col("squads").cast("decimal(18,0)") / n_squads.cast("decimal(18,0)"), 6).cast("decimal(12,6)")
    return counts.join(known, "player_code", "left").select(
        "player_code", "squads", share.alias("share"), F.coalesce("known", F.lit(False)).alias("known")
    )


def squad_reach_approx(picks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct squads holding each player.

    These sketches start small and grow with the squads they have seen, so the many
    players with few squads take little memory.
    """
    size = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))  # log2 of the registers that give this error
    return picks.groupBy("player_code").agg(F.hll_sketch_estimate(F.hll_sketch_agg("squad_id", size)).alias("est_squads"))


def squad_points(picks: DataFrame, histories: DataFrame, since_event: int = 1) -> DataFrame:
    """Points each squad scored per week from its players' match rows."""
    weekly = (
        histories.where(F.col("event") >= since_event)
        .groupBy("player_code", "event")
        .agg(
            F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
            F.max(F.when(F.col("minutes_played") > 0, 1).otherwise(0)).alias("played"),
        )
    )
    joined = unique_picks(picks).join(weekly, "player_code", "inner")
    return joined.groupBy("squad_id", "event").agg(
        F.sum("points").cast("long").alias("points"),
        F.sum("played").cast("long").alias("players_played"),
    )


def manager_ranking(picks: DataFrame, histories: DataFrame) -> DataFrame:
    """Every squad's points, total and rank after every week, and the places gained since the week before.

    Ranks come from the number of squads per total, which stays small, so no
    task has to sort all squads.  The weeks of a season are listed first.
    """
    weeks = [r[0] for r in histories.select("event").where("event IS NOT NULL").distinct().orderBy("event").collect()]
    squads = picks.select("squad_id").distinct().select("squad_id", F.explode(F.lit(weeks).cast("array<int>")).alias("event"))
    season = Window.partitionBy("squad_id").orderBy("event")
    points = squads.join(squad_points(picks, histories, since_event=min(weeks, default=1)), ["squad_id", "event"], "left")
    points = points.select("squad_id", "event", F.coalesce("points", F.lit(0)).cast("long").alias("points"))
    points = points.withColumn("total_points", F.sum("points").over(season))
    better = Window.partitionBy("event").orderBy(F.desc("total_points")).rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy("event", "total_points").agg(F.count(F.lit(1)).alias("n"))
    ranks = totals.select("event", "total_points", (1 + F.coalesce(F.sum("n").over(better), F.lit(0))).alias("overall_rank"))
    ranked = points.join(ranks, ["event", "total_points"])
    gained = F.lag("overall_rank").over(season) - F.col("overall_rank")
    return ranked.select("squad_id", "event", "points", "total_points", "overall_rank", gained.alias("places_gained"))


MANAGER_RANKING_SQL = """
WITH weeks AS (SELECT DISTINCT event FROM player_histories WHERE event IS NOT NULL),
picks AS (SELECT DISTINCT squad_id, player_code FROM squad_picks),
scored AS (SELECT p.squad_id, h.event, sum(h.points) AS points FROM picks p JOIN player_histories h USING (player_code) GROUP BY ALL),
totals AS (
    SELECT s.squad_id, w.event, CAST(coalesce(c.points, 0) AS BIGINT) AS points,
           CAST(sum(coalesce(c.points, 0)) OVER (PARTITION BY s.squad_id ORDER BY w.event) AS BIGINT) AS total_points
    FROM (SELECT DISTINCT squad_id FROM picks) s CROSS JOIN weeks w LEFT JOIN scored c ON c.squad_id = s.squad_id AND c.event = w.event
), ranked AS (SELECT *, rank() OVER (PARTITION BY event ORDER BY total_points DESC) AS overall_rank FROM totals)
SELECT *, lag(overall_rank) OVER (PARTITION BY squad_id ORDER BY event) - overall_rank AS places_gained FROM ranked
"""


def squad_check(picks: DataFrame, players: DataFrame, budget: int = 1000, max_per_club: int = 3) -> DataFrame:
    """Each squad's cost against ``budget`` and its largest club count against ``max_per_club``."""
    info = players.select(
        F.col("code").alias("player_code"), "now_cost", "team_id", F.lit(True).alias("known")
    )
    rows = unique_picks(picks).join(info, "player_code", "left").repartition("squad_id")
    per_club = rows.groupBy("squad_id", "team_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("_unknown"),
        F.coalesce(F.sum("now_cost"), F.lit(0)).alias("_cost"),
        F.count(F.when(F.col("known") & F.col("team_id").isNotNull(), 1)).alias("_club_n"),
    )
    per_squad = per_club.groupBy("squad_id").agg(
        F.sum("_n").cast("long").alias("n_players"),
        F.sum("_unknown").cast("long").alias("unknown_players"),
        F.sum("_cost").cast("long").alias("total_cost"),
        F.max("_club_n").cast("long").alias("max_from_one_club"),
    )
    return per_squad.select(
        "squad_id",
        "n_players",
        "unknown_players",
        "total_cost",
        "max_from_one_club",
        (F.col("total_cost") <= budget).alias("within_budget"),
        (F.col("max_from_one_club") <= max_per_club).alias("within_club_cap"),
    )


# Reference SQL (DuckDB, tables as views) for the squad queries.
SQUAD_POINTS_SQL = """
WITH picks AS (SELECT DISTINCT squad_id, player_code FROM squad_picks)
SELECT s.squad_id, h.event, CAST(sum(coalesce(h.points, 0)) AS BIGINT) AS points,
       count(DISTINCT CASE WHEN h.minutes_played > 0 THEN h.player_code END) AS players_played
FROM picks s JOIN player_histories h ON h.player_code = s.player_code
WHERE h.event >= 1
GROUP BY s.squad_id, h.event
"""

SQUAD_CHECK_SQL = """
WITH picks AS (SELECT DISTINCT squad_id, player_code FROM squad_picks),
rows AS (
    SELECT s.squad_id, s.player_code, p.code IS NOT NULL AS known, p.now_cost, p.team_id
    FROM picks s LEFT JOIN player_current_status p ON p.code = s.player_code
), clubs AS (
    SELECT squad_id, team_id, count(*) AS n FROM rows WHERE known AND team_id IS NOT NULL GROUP BY squad_id, team_id
), per AS (
    SELECT squad_id, count(*) AS n_players, count(*) FILTER (WHERE NOT known) AS unknown_players,
           CAST(coalesce(sum(now_cost), 0) AS BIGINT) AS total_cost
    FROM rows GROUP BY squad_id
)
SELECT per.*, CAST(coalesce((SELECT max(n) FROM clubs c WHERE c.squad_id = per.squad_id), 0) AS BIGINT) AS max_from_one_club,
       total_cost <= 1000 AS within_budget,
       coalesce((SELECT max(n) FROM clubs c WHERE c.squad_id = per.squad_id), 0) <= 3 AS within_club_cap
FROM per
"""

PLAYER_PICK_COUNTS_SQL = """
WITH picks AS (SELECT DISTINCT squad_id, player_code FROM squad_picks)
SELECT player_code, count(*) AS squads,
       CAST(CAST(sign(count(*)) * ((2 * 1000000 * count(*) + (SELECT count(DISTINCT squad_id) FROM picks))
            // (2 * (SELECT count(DISTINCT squad_id) FROM picks))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6)) AS share,
       player_code IN (SELECT code FROM player_current_status WHERE code IS NOT NULL) AS known
FROM picks GROUP BY player_code
"""


def differential_picks(picks: DataFrame, players: DataFrame, histories: DataFrame, max_share: float = 0.05,
                       min_apps: int = 3, n: int = 5) -> DataFrame:
    """In-form players that few managers own: the top ``n`` per position by current form, ties kept.

    Form is the mean points of a player's last five appearances (as in the
    rolling form); only players with at least ``min_apps`` appearances and a
    share of squads at most ``max_share`` qualify (never picked means 0).
    """
    latest = Window.partitionBy("player_code").orderBy(F.desc("event"), F.desc("fixture_code"))
    forms = rolling_form(histories).withColumn("_k", F.row_number().over(latest)).groupBy("player_code").agg(
        F.count(F.lit(1)).alias("apps"), F.min_by("form_5", "_k").alias("form_5")
    )
    pairs = unique_picks(picks)
    n_squads = pairs.select(F.count_distinct("squad_id")).scalar()
    counts = pairs.groupBy("player_code").agg(F.count(F.lit(1)).alias("squads"))
    candidates = (
        players.select(F.col("code").alias("player_code"), "element_type")
        .join(forms, "player_code", "inner")
        .join(counts, "player_code", "left")
        .withColumn(
            "share",
            F.round(F.coalesce("squads", F.lit(0)).cast("decimal(18,0)") / n_squads.cast("decimal(18,0)"), 6)
            .cast("decimal(12,6)"),
        )
        .where((F.col("apps") >= min_apps) & (F.col("share") <= F.lit(max_share)) & F.col("element_type").isNotNull())
    )
    ranked = top_n_with_ties(candidates, ["element_type"], [F.desc("form_5")], n, rank_col="rank")
    return ranked.select(F.col("player_code").alias("code"), "element_type", "share", "form_5", "rank")


# Reference SQL: differentials with the default thresholds (share <= 0.05, 3 appearances, top 5).
DIFFERENTIAL_PICKS_SQL = """
WITH picks AS (SELECT DISTINCT squad_id, player_code FROM squad_picks),
apps AS (
    SELECT player_code, event, fixture_code, coalesce(points, 0) AS p,
           row_number() OVER (PARTITION BY player_code ORDER BY event DESC NULLS LAST, fixture_code DESC) AS k
    FROM player_histories WHERE minutes_played > 0
),
forms AS (
    SELECT player_code, count(*) AS apps,
           CAST(CAST(sign(sum(p) FILTER (WHERE k <= 5)) * ((2 * 100 * abs(sum(p) FILTER (WHERE k <= 5))
                 + count(*) FILTER (WHERE k <= 5)) // (2 * count(*) FILTER (WHERE k <= 5))) AS DECIMAL(38,0))
                * 0.01 AS DECIMAL(10,2)) AS form_5
    FROM apps GROUP BY player_code
),
shares AS (
    SELECT p.code AS player_code, p.element_type,
           CAST(CAST((2 * 1000000 * coalesce(c.squads, 0) + (SELECT count(DISTINCT squad_id) FROM picks))
                // (2 * (SELECT count(DISTINCT squad_id) FROM picks)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6))
               AS share
    FROM player_current_status p
    LEFT JOIN (SELECT player_code, count(*) AS squads FROM picks GROUP BY player_code) c ON c.player_code = p.code
),
cand AS (
    SELECT s.player_code AS code, s.element_type, s.share, f.form_5
    FROM shares s JOIN forms f USING (player_code)
    WHERE f.apps >= 3 AND s.share <= 0.05 AND s.element_type IS NOT NULL
)
SELECT code, element_type, share, form_5, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY element_type ORDER BY form_5 DESC) AS rank FROM cand)
WHERE rank <= 5
"""
