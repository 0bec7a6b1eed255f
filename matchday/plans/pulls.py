"""Monitoring the landed match-history pulls.

A pull is one fetch of a player's season to date, flattened to one row per
match.  One popular player is pulled far more often than the rest, so every
aggregation here relies on partial (map-side) aggregation: the hot player's
rows are combined inside each task, and only one partial row per task and key
crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.columns import row_digest, utc_date

# Columns describing the pull itself rather than the match.
PULL_COLUMNS = ("pull_id", "fetched_at", "url")


def unique_pull_rows(pulls: DataFrame) -> DataFrame:
    """One row per (pull_id, fixture): a pull landed twice counts once."""
    return pulls.dropDuplicates(["pull_id", "fixture"])


def history_fields(pulls: DataFrame) -> list[str]:
    return [c for c in pulls.columns if c not in PULL_COLUMNS]


def pull_counts_per_player(pulls: DataFrame) -> DataFrame:
    """How often each player's history was pulled, and that player's share of all rows."""
    rows = unique_pull_rows(pulls).where(F.col("element").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    per = rows.groupBy("element").agg(
        F.count_distinct("pull_id").alias("pulls"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    share = F.round(F.col("row_count").cast("decimal(18,0)") / total.cast("decimal(18,0)"), 6).cast("decimal(12,6)")
    return per.withColumn("share", share)


def _versions(pulls: DataFrame, *columns: str) -> DataFrame:
    """Rows that name a player and a match, their history values as one digest, all of a player's match in one task.

    This is the only exchange that carries every row, so rows are kept small.
    """
    version = row_digest(history_fields(pulls)).alias("version")
    rows = pulls.where(F.col("element").isNotNull() & F.col("fixture").isNotNull())
    return rows.select("element", "fixture", "pull_id", "fetched_at", *columns, version).repartition("element", "fixture")


def history_corrections(pulls: DataFrame) -> DataFrame:
    """Player matches whose values changed between pulls (e.g. provisional bonus corrected)."""
    # Copies of a pull's row are equal, so they fall together here.
    rows = _versions(pulls, "bonus").distinct()
    per_version = rows.groupBy("element", "fixture", "version").agg(
        F.count(F.lit(1)).alias("_pulls"),
        F.min(F.struct("fetched_at", (-F.col("pull_id")).alias("neg_id"), "bonus")).alias("_earliest"),
        F.max(F.struct("fetched_at", "pull_id", "bonus")).alias("_latest"),
    )
    per_pair = per_version.groupBy("element", "fixture").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_pulls").alias("pulls"),
        F.min("_earliest").alias("_earliest"),
        F.max("_latest").alias("_latest"),
    )
    return per_pair.where(F.col("versions") > 1).select(
        "element",
        "fixture",
        "versions",
        F.col("pulls").cast("long").alias("pulls"),
        F.col("_earliest.fetched_at").alias("first_fetched_at"),
        F.col("_latest.fetched_at").alias("last_fetched_at"),
        F.col("_earliest.bonus").alias("bonus_first"),
        F.col("_latest.bonus").alias("bonus_last"),
    )


def distinct_pulled_players_approx(pulls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC fetch day: exact row count and a HyperLogLog estimate of distinct players."""
    return pulls.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("element", rsd).alias("distinct_elements"),
    )


def heavy_pulled_players_approx(pulls: DataFrame, share: float = 0.01) -> DataFrame:
    """Players holding at least ``share`` of all landed rows, with their row counts.

    Counting per player is one aggregation whose map side folds the hot
    players' rows locally, so the shuffle carries at most one row per player and
    task; the counts are exact, which is within any approximation allowance.
    """
    rows = pulls.where(F.col("element").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("element").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def pull_yield(pulls: DataFrame) -> DataFrame:
    """Per player, how many pulls brought a match or a value that the pull before didn't have.

    A pull landed twice counts once: the copy of a row follows it and brings nothing
    new.  Rows without player or match are skipped.
    """
    before = F.lag("version").over(Window.partitionBy("element", "fixture").orderBy("fetched_at", "pull_id"))
    news_at = F.when(~before.eqNullSafe(F.col("version")), F.col("fetched_at"))
    seen = _versions(pulls).select("element", "pull_id", news_at.alias("news_at"))
    per_pull = seen.groupBy("element", "pull_id").agg(F.max("news_at").alias("news_at"))
    useful = F.count("news_at")
    idle = (F.count(F.lit(1)) - useful).cast("decimal(18,0)") / F.count(F.lit(1)).cast("decimal(18,0)")
    return per_pull.groupBy("element").agg(
        F.count(F.lit(1)).alias("pulls"),
        useful.alias("useful_pulls"),
        F.round(idle, 4).cast("decimal(10,4)").alias("idle_share"),
        F.max("news_at").alias("last_news_at"),
    )


PULL_YIELD_SQL = """
WITH r AS (SELECT DISTINCT * FROM history_pulls WHERE element IS NOT NULL AND fixture IS NOT NULL),
v AS (SELECT element, pull_id, fetched_at, row(*COLUMNS(* EXCLUDE (pull_id, fetched_at, url))) AS v,
             lag(row(*COLUMNS(* EXCLUDE (pull_id, fetched_at, url)))) OVER (PARTITION BY element, fixture ORDER BY fetched_at, pull_id) AS b,
             row_number() OVER (PARTITION BY element, fixture ORDER BY fetched_at, pull_id) AS n FROM r)
SELECT element, count(DISTINCT pull_id) AS pulls, count(DISTINCT CASE WHEN n = 1 OR v IS DISTINCT FROM b THEN pull_id END) AS useful_pulls,
       CAST(round(CAST(pulls - useful_pulls AS DECIMAL(18, 0)) / pulls, 4) AS DECIMAL(10, 4)) AS idle_share,
       max(CASE WHEN n = 1 OR v IS DISTINCT FROM b THEN fetched_at END) AS last_news_at
FROM v GROUP BY element
"""



# Reference SQL (DuckDB, tables as views) for the pull monitoring queries.
PULL_COUNTS_PER_PLAYER_SQL = """
WITH u AS (SELECT DISTINCT ON (pull_id, fixture) * FROM history_pulls),
e AS (
    SELECT element, count(DISTINCT pull_id) AS pulls, count(*) AS row_count,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM u WHERE element IS NOT NULL GROUP BY element
)
SELECT *, CAST(CAST((2 * 1000000 * row_count + (SELECT sum(row_count) FROM e)) // (2 * (SELECT sum(row_count) FROM e))
               AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6)) AS share
FROM e
"""

# Match fields of a landed history pull, in landing order.
PULL_HISTORY_FIELDS = [
    "element", "fixture", "opponent_team", "total_points", "was_home", "kickoff_time", "team_h_score",
    "team_a_score", "round", "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps", "influence",
    "creativity", "threat", "ict_index", "value", "transfers_balance", "selected", "transfers_in", "transfers_out",
]

HISTORY_CORRECTIONS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (pull_id, fixture) * FROM history_pulls WHERE element IS NOT NULL AND fixture IS NOT NULL)
SELECT element, fixture, count(DISTINCT row({", ".join(PULL_HISTORY_FIELDS)})) AS versions,
       count(DISTINCT pull_id) AS pulls, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min_null(bonus, (fetched_at, -pull_id)) AS bonus_first,
       arg_max_null(bonus, (fetched_at, pull_id)) AS bonus_last
FROM u GROUP BY element, fixture
HAVING count(DISTINCT row({", ".join(PULL_HISTORY_FIELDS)})) > 1
"""
