"""Leagues recovered from the fixture graph.

Teams are vertices and fixtures are edges; a league is a connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.graph import connected_components


def league_components(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team (from teams or from fixtures) with its league: the smallest team id linked to it."""
    vertices = teams.select("id").unionByName(fixtures.select(F.col("h_team").alias("id"))).unionByName(
        fixtures.select(F.col("a_team").alias("id"))
    )
    edges = fixtures.select(F.col("h_team").alias("src"), F.col("a_team").alias("dst"))
    comps = connected_components(vertices, edges)
    return comps.select(F.col("id").alias("team"), "component", F.col("size").cast("long").alias("size"))


# Reference SQL (DuckDB, tables as views): reachability between clubs through
# fixtures, then the smallest reachable id and the number of reachable clubs.
LEAGUE_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT id FROM teams WHERE id IS NOT NULL
    UNION SELECT h_team FROM fixtures WHERE h_team IS NOT NULL
    UNION SELECT a_team FROM fixtures WHERE a_team IS NOT NULL
),
edges AS (
    SELECT h_team AS src, a_team AS dst FROM fixtures WHERE h_team IS NOT NULL AND a_team IS NOT NULL
    UNION SELECT a_team, h_team FROM fixtures WHERE h_team IS NOT NULL AND a_team IS NOT NULL
),
reach(node, start) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT e.dst, r.start FROM reach r JOIN edges e ON e.src = r.node
)
SELECT node AS team, min(start) AS component, count(*) AS size FROM reach GROUP BY node
"""
