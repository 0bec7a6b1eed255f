"""Ad-hoc SQL over the four typed tables.

The tables are registered as temporary views under their own names, so a
caller's SQL (with common table expressions and named parameters) is planned
by Catalyst exactly like the built-in reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.sources.tables import TYPED_TABLES

# Default ad-hoc question: each club's top scorer, with points per appearance
# from a chosen week on (a CTE and a named parameter).
CLUB_TOP_SCORERS_SQL = """
WITH recent AS (
    SELECT player_code, COUNT(*) AS apps, SUM(points) AS pts
    FROM player_histories
    WHERE minutes_played > 0 AND event >= :since_event
    GROUP BY player_code
), ranked AS (
    SELECT t.short_name, p.code, p.second_name, r.apps, r.pts,
           RANK() OVER (PARTITION BY p.team_id ORDER BY r.pts DESC) AS club_rank
    FROM player_current_status p
    JOIN teams t ON p.team_id = t.id
    JOIN recent r ON r.player_code = p.code
)
SELECT short_name, code, second_name, apps, pts, ROUND(CAST(pts AS DECIMAL(18, 0)) / apps, 2) AS points_per_app
FROM ranked
WHERE club_rank = 1
"""


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with the typed tables visible as views; ``args`` binds ``:name`` parameters."""
    for name in TYPED_TABLES:
        tables[name].createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
