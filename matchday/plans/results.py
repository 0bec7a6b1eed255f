"""Match results from the landed fixture documents.

The fixture documents are pulled twice a week for every week, so each match
appears many times; the latest record of a match (greatest ``fetched_at``,
then larger ``doc_id``) is its current state.  That reduction is a
``max_by`` aggregation, which combines partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.graph import connected_components
from matchday.plans import payloads
from matchday.sources.tables import written

RECORD_FIELDS = [
    "event", "finished", "team_h", "team_a", "team_h_score", "team_a_score", "kickoff_time", "url", "fetched_at",
    "doc_id",
]


def latest_fixture_records(fixture_docs: DataFrame) -> DataFrame:
    """The latest record of every fixture code among documents whose body is a JSON array."""
    recs = payloads.fixture_records(payloads.unique_docs(fixture_docs)).where(F.col("code").isNotNull())
    latest = recs.groupBy("code").agg(
        F.max_by(F.struct(*RECORD_FIELDS), F.struct("fetched_at", "doc_id")).alias("r")
    )
    return latest.select("code", "r.*")


def counted_matches(fixture_docs: DataFrame) -> DataFrame:
    """Latest records of finished matches with both scores known."""
    return latest_fixture_records(fixture_docs).where(
        F.col("finished").eqNullSafe(F.lit(True))
        & F.col("team_h_score").isNotNull()
        & F.col("team_a_score").isNotNull()
    )


def team_sides(matches: DataFrame) -> DataFrame:
    """One row per team per counted match, from that team's side."""
    def side(team: str, gf: str, ga: str):
        return F.struct(F.col(team).alias("team"), F.col(gf).alias("gf"), F.col(ga).alias("ga"))

    return matches.select(
        "code",
        "kickoff_time",
        F.inline(F.array(side("team_h", "team_h_score", "team_a_score"), side("team_a", "team_a_score", "team_h_score"))),
    ).where(F.col("team").isNotNull())


def league_standings(fixture_docs: DataFrame, teams: DataFrame) -> DataFrame:
    """League table per team from the latest results of finished matches."""
    sides = team_sides(counted_matches(fixture_docs))
    won, drawn, lost = F.col("gf") > F.col("ga"), F.col("gf") == F.col("ga"), F.col("gf") < F.col("ga")
    table = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(won, 1)).alias("won"),
        F.count(F.when(drawn, 1)).alias("drawn"),
        F.count(F.when(lost, 1)).alias("lost"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
        F.count(F.when(F.col("ga") == 0, 1)).alias("clean_sheets"),
    )
    names = teams.select(F.col("id").alias("team"), "short_name")
    return table.join(names, "team", "left").select(
        "team",
        "short_name",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        "clean_sheets",
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
    )


def team_recent_results(fixture_docs: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` results as a form string, oldest first ('W', 'D', 'L')."""
    sides = team_sides(counted_matches(fixture_docs)).withColumn("kickoff", F.try_to_timestamp("kickoff_time"))
    letter = F.when(F.col("gf") > F.col("ga"), "W").when(F.col("gf") == F.col("ga"), "D").otherwise("L")
    newest_first = Window.partitionBy("team").orderBy(F.desc_nulls_first("kickoff"), F.desc("code"))
    last_n = sides.withColumn("_k", F.row_number().over(newest_first)).where(F.col("_k") <= n)
    per_team = last_n.groupBy("team").agg(F.sort_array(F.collect_list(F.struct((-F.col("_k")).alias("k"), letter.alias("l")))).alias("_r"))
    results = F.array_join(F.transform("_r", lambda x: x["l"]), "")
    return per_team.select(
        "team",
        results.alias("results"),
        F.size("_r").cast("int").alias("matches"),
        F.aggregate("_r", F.lit(0), lambda acc, x: acc + F.when(x["l"] == "W", 3).when(x["l"] == "D", 1).otherwise(0))
        .cast("int")
        .alias("points"),
    )


def fixture_reschedules(fixtures: DataFrame, fixture_docs: DataFrame) -> DataFrame:
    """Stored fixtures whose week is stale: listed later under another week, or delisted.

    A code is delisted when a later document of the same endpoint url (same
    league and week) no longer lists it.  Since its latest listing is the
    newest document that lists it, that holds exactly when the url has any
    document fetched after that listing.
    """
    latest = latest_fixture_records(fixture_docs).select(
        "code", F.col("event").alias("latest_event"), F.col("fetched_at").alias("latest_fetched_at"), "url"
    )
    arrays = payloads.unique_docs(fixture_docs).where(
        F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>").isNotNull()
    )
    url_last = arrays.groupBy("url").agg(F.max("fetched_at").alias("_url_last"))
    stored = fixtures.select("code", F.col("event").alias("stored_event"))
    joined = stored.join(latest, "code", "left").join(url_last, "url", "left")
    delisted = F.coalesce(F.col("_url_last") > F.col("latest_fetched_at"), F.lit(False))
    return joined.select(
        "code", "stored_event", "latest_event", delisted.alias("delisted"), "latest_fetched_at"
    ).where(~F.col("stored_event").eqNullSafe(F.col("latest_event")) | F.col("delisted"))


def live_fixture_scores(records: DataFrame) -> DataFrame:
    """Latest known result of every fixture code from (already parsed) fixture records."""
    latest = records.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.max_by(
            F.struct("event", "finished", "team_h", "team_a", "team_h_score", "team_a_score", "fetched_at"),
            F.struct("fetched_at", "doc_id"),
        ).alias("r")
    )
    return latest.select(
        "code",
        "r.event",
        F.coalesce("r.finished", F.lit(False)).alias("finished"),
        "r.team_h",
        "r.team_a",
        "r.team_h_score",
        "r.team_a_score",
        "r.fetched_at",
    )


# ------------------------------------------------------------------ Colley ratings

# Squared length of the residual at which the ratings count as solved.  No
# rating is then further than half its root from the exact one.
COLLEY_RESIDUAL = 1e-20


def team_ratings_colley(fixture_docs: DataFrame) -> DataFrame:
    """Colley ratings of every team with a counted match: (2 + g_i) r_i - sum_j n_ij r_j = 1 + (w_i - l_i) / 2.

    All connected leagues are solved together by conjugate gradients over the
    matches summed per pair of teams, so a league may have any number of
    teams.  Each step joins the pairs once; well-mixed leagues need few steps.
    """
    games = counted_matches(fixture_docs).where(F.col("team_h").isNotNull() & F.col("team_a").isNotNull()).select(
        F.col("team_h").cast("long").alias("home"),
        F.col("team_a").cast("long").alias("away"),
        (F.signum(F.col("team_h_score") - F.col("team_a_score")) / 2).alias("won"),
    )
    sides = F.explode(F.array(
        F.struct(F.col("home").alias("team"), F.col("away").alias("other"), F.col("won")),
        F.struct(F.col("away").alias("team"), F.col("home").alias("other"), (-F.col("won")).alias("won")),
    ))
    pairs = games.select(sides.alias("s")).select("s.*").groupBy("team", "other")
    pairs = written(pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("won")), "rating-pairs")
    weight = F.col("matches") + 2
    lengths = (F.sum(F.col("rest") * F.col("rest")), F.sum(F.col("rest") * F.col("rest") / weight))
    # Ratings of one half leave just the won and lost matches as residual.
    state = written(
        pairs.groupBy("team").agg(F.sum("n").alias("matches"), F.sum("won").alias("rest"))
        .select("team", "matches", F.lit(0.5).alias("rating"), "rest", (F.col("rest") / weight).alias("step")),
        "rating-steps",
    )
    left, scaled = state.agg(*lengths).first()
    while left and left > COLLEY_RESIDUAL:
        others = pairs.join(state.select(F.col("team").alias("other"), "step"), "other").groupBy("team").agg(
            F.sum(F.col("n") * F.col("step")).alias("others")
        )
        state = written(state.join(others, "team").withColumn("change", weight * F.col("step") - F.col("others")), "rating-steps")
        far = scaled / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.select("team", "matches", (F.col("rating") + far * F.col("step")).alias("rating"),
                             (F.col("rest") - far * F.col("change")).alias("rest"), "step")
        before = scaled
        left, scaled = state.agg(*lengths).first()
        state = state.withColumn("step", F.col("rest") / weight + scaled / before * F.col("step"))
    leagues = connected_components(
        pairs.select(F.col("team").alias("id")), pairs.select(F.col("team").alias("src"), F.col("other").alias("dst"))
    )
    return state.join(leagues.select(F.col("id").alias("team"), "component"), "team").select(
        "team", "component", "matches", "rating"
    )


# Reference SQL (DuckDB, tables as views): the latest record of every fixture
# code among fixture documents whose body is a JSON array.
_LATEST_RECORDS_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM fixture_docs),
arrays AS (SELECT * FROM docs WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'),
recs AS (SELECT doc_id, url, fetched_at, unnest(from_json(body, '["JSON"]')) AS r FROM arrays),
typed AS (
    SELECT doc_id, url, fetched_at, CAST(r->>'code' AS BIGINT) AS code, CAST(r->>'event' AS INTEGER) AS event,
           CAST(r->>'finished' AS BOOLEAN) AS finished, CAST(r->>'team_h' AS BIGINT) AS team_h,
           CAST(r->>'team_a' AS BIGINT) AS team_a, CAST(r->>'team_h_score' AS INTEGER) AS team_h_score,
           CAST(r->>'team_a_score' AS INTEGER) AS team_a_score, r->>'kickoff_time' AS kickoff_time
    FROM recs
),
latest AS (
    SELECT code, arg_max_null(struct_pack(event, finished, team_h, team_a, team_h_score, team_a_score, kickoff_time,
                                          url, fetched_at), (fetched_at, doc_id)) AS l
    FROM typed WHERE code IS NOT NULL GROUP BY code
),
flat AS (SELECT code, l.* FROM latest),
counted AS (SELECT * FROM flat WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL),
sides AS (
    SELECT code, kickoff_time, team_h AS team, team_h_score AS gf, team_a_score AS ga FROM counted
    UNION ALL
    SELECT code, kickoff_time, team_a AS team, team_a_score AS gf, team_h_score AS ga FROM counted
)
"""

LEAGUE_STANDINGS_SQL = _LATEST_RECORDS_SQL + """
SELECT s.team, t.short_name, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
       count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_diff, count(*) FILTER (WHERE ga = 0) AS clean_sheets,
       3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
FROM sides s LEFT JOIN teams t ON s.team = t.id
WHERE s.team IS NOT NULL
GROUP BY s.team, t.short_name
"""

TEAM_RECENT_RESULTS_SQL = _LATEST_RECORDS_SQL + """
, ranked AS (
    SELECT team, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS letter,
           row_number() OVER (PARTITION BY team
                              ORDER BY TRY_CAST(kickoff_time AS TIMESTAMPTZ) DESC NULLS FIRST, code DESC) AS k
    FROM sides WHERE team IS NOT NULL
)
SELECT team, string_agg(letter, '' ORDER BY k DESC) AS results, CAST(count(*) AS INTEGER) AS matches,
       CAST(sum(CASE letter WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS INTEGER) AS points
FROM ranked WHERE k <= 5 GROUP BY team
"""

FIXTURE_RESCHEDULES_SQL = _LATEST_RECORDS_SQL + """
, url_last AS (SELECT url, max(fetched_at) AS last_fetch FROM arrays GROUP BY url)
SELECT f.code, f.event AS stored_event, l.event AS latest_event,
       coalesce(u.last_fetch > l.fetched_at, false) AS delisted, l.fetched_at AS latest_fetched_at
FROM fixtures f LEFT JOIN flat l ON f.code = l.code LEFT JOIN url_last u ON u.url = l.url
WHERE f.event IS DISTINCT FROM l.event OR coalesce(u.last_fetch > l.fetched_at, false)
"""
