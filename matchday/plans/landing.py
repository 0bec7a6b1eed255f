"""Health of the landed data and of the typed tables.

Checks that run before loads (key checks), change feeds after them, and
per-day health of the landing tables.  All are aggregations over the landed
rows; per-document results are joined on ``doc_id`` and per-day results on
the date, both small relative to the landed data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.columns import row_digest, utc_date
from matchday.plans import loads, payloads
from matchday.sources.tables import TABLE_KEYS


def _key_text(keys: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])


def typed_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys of the typed tables, one row per table and key value."""
    out = None
    for name, keys in TABLE_KEYS.items():
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        part = (
            tables[name]
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(any_null | (F.col("n_rows") > 1))
            .select(F.lit(name).alias("table_name"), _key_text(keys).alias("key_text"), "n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


LINKS = [
    ("player_current_status", "team_id", "teams", "id"),
    ("fixtures", "h_team", "teams", "id"),
    ("fixtures", "a_team", "teams", "id"),
    ("player_histories", "player_code", "player_current_status", "code"),
    ("player_histories", "fixture_code", "fixtures", "code"),
    ("squad_picks", "player_code", "player_current_status", "code"),
]


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids and codes that point to no row, with the number of rows that hold them; null points nowhere."""
    parts = []
    for table, column, target, key in LINKS:
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        missing = values.join(tables[target].select(F.col(key).alias("value")), "value", "left_anti")
        parts.append(missing.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


BROKEN_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count FROM {table} t "
    f"WHERE NOT EXISTS (SELECT 1 FROM {target} o WHERE o.{key} = t.{column}) GROUP BY {column}"
    for table, column, target, key in LINKS
)


def changed_since(tables: dict[str, DataFrame], since) -> DataFrame:
    """Every typed-table row inserted or changed after ``since`` (a change feed)."""
    ts = F.lit(since).cast("timestamp")
    out = None
    for name, keys in TABLE_KEYS.items():
        part = tables[name].where(F.col("updated_at") > ts).select(
            F.lit(name).alias("table_name"),
            _key_text(keys).alias("key_text"),
            F.when(F.col("created_at") > ts, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
            F.col("created_at").cast("timestamp").alias("created_at"),
            F.col("updated_at").cast("timestamp").alias("updated_at"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _daily(rows: DataFrame, name: str, batch_col: str, rejected_batches: DataFrame) -> DataFrame:
    dated = rows.withColumn("fetch_date", utc_date("fetched_at"))
    counts = dated.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(batch_col).alias("batches")
    )
    distinct_rows = dated.select("fetch_date", row_digest(rows.columns).alias("row")).distinct().groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    batch_days = dated.select(batch_col, "fetch_date").distinct()
    rejected = batch_days.join(rejected_batches.select(batch_col).distinct(), batch_col, "left_semi").groupBy(
        "fetch_date"
    ).agg(F.count(F.lit(1)).alias("rejected"))
    return (
        counts.join(distinct_rows, "fetch_date", "left")
        .join(rejected, "fetch_date", "left")
        .select(
            F.lit(name).alias("table_name"),
            "fetch_date",
            "rows",
            "batches",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        )
    )


def landing_quality(bootstrap_docs, fixture_docs, history_pulls, players, fixtures, teams) -> DataFrame:
    """Per landing table and UTC fetch day: rows, batches, repeated rows and rejected batches."""
    boot = _daily(bootstrap_docs, "bootstrap_docs", "doc_id", payloads.bootstrap_violations(bootstrap_docs))
    fx = _daily(fixture_docs, "fixture_docs", "doc_id", payloads.fixture_violations(fixture_docs))
    hp = _daily(
        history_pulls, "history_pulls", "pull_id",
        loads.history_pull_problems(history_pulls, players, fixtures, teams),
    )
    return boot.unionByName(fx).unionByName(hp)


def latest_bootstrap_per_league(docs: DataFrame) -> DataFrame:
    """Per endpoint url: documents seen and rejected, and the latest acceptable document's size."""
    unique = payloads.unique_docs(docs)
    rejected_ids = payloads.bootstrap_violations(docs).select("doc_id").distinct().withColumn("_rejected", F.lit(True))
    flagged = unique.join(rejected_ids, "doc_id", "left").withColumn("_rejected", F.coalesce("_rejected", F.lit(False)))
    per_url = flagged.groupBy("url").agg(
        F.count(F.lit(1)).alias("docs_seen"),
        F.count(F.when(F.col("_rejected"), 1)).alias("rejected"),
        F.max_by(
            F.when(~F.col("_rejected"), F.struct("doc_id", "fetched_at")),
            F.when(~F.col("_rejected"), F.struct("fetched_at", "doc_id")),
        ).alias("_latest"),
    )
    latest_ids = per_url.select(F.col("_latest.doc_id").alias("doc_id")).where(F.col("doc_id").isNotNull())
    v = F.try_parse_json("body")
    sizes = unique.join(latest_ids, "doc_id", "left_semi").select(
        "doc_id",
        F.size(F.try_variant_get(v, "$.teams", "array<variant>")).cast("int").alias("n_teams"),
        F.size(F.try_variant_get(v, "$.elements", "array<variant>")).cast("int").alias("n_elements"),
        F.when(
            F.schema_of_variant(F.try_variant_get(v, "$.total_players", "variant")) == "BIGINT",
            F.try_variant_get(v, "$.total_players", "bigint"),
        ).alias("total_players"),
    )
    return per_url.select("url", F.col("_latest.doc_id").alias("doc_id"), F.col("_latest.fetched_at").alias("fetched_at"), "docs_seen", "rejected").join(
        sizes, "doc_id", "left"
    ).select("url", "doc_id", "fetched_at", "n_teams", "n_elements", "total_players", "docs_seen", "rejected")


def payload_field_inventory(bootstrap_docs: DataFrame, fixture_docs: DataFrame) -> DataFrame:
    """Per record kind and field name: records carrying it, JSON nulls, and documents."""

    def records(docs: DataFrame, path: str, kind: str) -> DataFrame:
        v = F.try_parse_json("body")
        arr = F.try_variant_get(v, path, "array<variant>")
        return payloads.unique_docs(docs).select("doc_id", F.explode(arr).alias("rec")).select(
            "doc_id", F.lit(kind).alias("record_kind"), F.try_variant_get("rec", "$", "map<string,variant>").alias("m")
        )

    recs = (
        records(bootstrap_docs, "$.teams", "team")
        .unionByName(records(bootstrap_docs, "$.elements", "element"))
        .unionByName(records(fixture_docs, "$", "fixture"))
    )
    fields = recs.select("doc_id", "record_kind", F.explode("m").alias("field", "value"))
    return fields.groupBy("record_kind", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.is_variant_null("value"), 1)).alias("nulls"),
        F.count_distinct("doc_id").alias("documents"),
    )


def player_cost_history(docs: DataFrame) -> DataFrame:
    """Versions of each player's (price, club) from accepted bootstrap documents.

    Consecutive observations with equal values form one version; a value that
    comes back later opens a new version.  Found with ``lag`` over each
    player's observations, then the version starts are chained with ``lead``.
    """
    obs = payloads.element_rows(docs).select("code", "doc_id", "fetched_at", "now_cost", "team_id")
    order = Window.partitionBy("code").orderBy("fetched_at", "doc_id")
    values = F.struct("now_cost", "team_id")
    starts = obs.withColumn("_prev", F.lag(values).over(order)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(values)
    )
    return starts.select(
        "code",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        "now_cost",
        "team_id",
    ).withColumn("is_current", F.col("valid_to").isNull())


# Reference SQL (DuckDB, tables as views) for the landing and table health queries.
def _daily_sql(table: str, batch: str, violations_sql: str) -> str:
    return f"""
    SELECT * FROM (
        WITH d AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date FROM {table}),
        bad AS (SELECT DISTINCT {batch} FROM ({violations_sql})),
        g AS (
            SELECT fetch_date, count(*) AS rows, count(DISTINCT {batch}) AS batches,
                   count(DISTINCT {batch}) FILTER (WHERE {batch} IN (SELECT {batch} FROM bad)) AS rejected
            FROM d GROUP BY fetch_date
        ),
        u AS (SELECT fetch_date, count(*) AS n FROM (SELECT DISTINCT * FROM d) GROUP BY fetch_date)
        SELECT '{table}' AS table_name, g.fetch_date, g.rows, g.batches, g.rows - u.n AS repeated_rows, g.rejected
        FROM g JOIN u USING (fetch_date)
    )
    """


def landing_quality_sql() -> str:
    from matchday.plans.loads import HISTORY_PULL_VIOLATIONS_SQL

    return " UNION ALL ".join([
        _daily_sql("bootstrap_docs", "doc_id", payloads.BOOTSTRAP_VIOLATIONS_SQL),
        _daily_sql("fixture_docs", "doc_id", payloads.FIXTURE_DOC_VIOLATIONS_SQL),
        _daily_sql("history_pulls", "pull_id", HISTORY_PULL_VIOLATIONS_SQL),
    ])


TYPED_KEY_CHECK_SQL = """
SELECT 'teams' AS table_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_text, count(*) AS n_rows
FROM teams GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fixtures', coalesce(CAST(code AS VARCHAR), 'null'), count(*) FROM fixtures
GROUP BY code HAVING code IS NULL OR count(*) > 1
UNION ALL
SELECT 'player_current_status', coalesce(CAST(code AS VARCHAR), 'null'), count(*) FROM player_current_status
GROUP BY code HAVING code IS NULL OR count(*) > 1
UNION ALL
SELECT 'player_histories',
       coalesce(CAST(player_code AS VARCHAR), 'null') || '|' || coalesce(CAST(fixture_code AS VARCHAR), 'null'), count(*)
FROM player_histories GROUP BY player_code, fixture_code
HAVING player_code IS NULL OR fixture_code IS NULL OR count(*) > 1
"""

CHANGED_SINCE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key} AS key_text,
           CASE WHEN created_at > TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'insert' ELSE 'update' END AS change,
           created_at, updated_at
    FROM {name} WHERE updated_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'"""
    for name, key in [
        ("teams", "CAST(id AS VARCHAR)"), ("fixtures", "CAST(code AS VARCHAR)"),
        ("player_current_status", "CAST(code AS VARCHAR)"),
        ("player_histories", "CAST(player_code AS VARCHAR) || '|' || CAST(fixture_code AS VARCHAR)"),
    ]
)

LATEST_BOOTSTRAP_PER_LEAGUE_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM bootstrap_docs),
bad AS (SELECT DISTINCT doc_id FROM ({payloads.BOOTSTRAP_VIOLATIONS_SQL})),
flagged AS (SELECT d.*, d.doc_id IN (SELECT doc_id FROM bad) AS rejected FROM docs d),
per_url AS (
    SELECT url, count(*) AS docs_seen, count(*) FILTER (WHERE rejected) AS rejected,
           arg_max(doc_id, (fetched_at, doc_id)) FILTER (WHERE NOT rejected) AS doc_id
    FROM flagged GROUP BY url
)
SELECT p.url, p.doc_id, f.fetched_at,
       CAST(json_array_length(json_extract(f.body, '$.teams')) AS INTEGER) AS n_teams,
       CAST(json_array_length(json_extract(f.body, '$.elements')) AS INTEGER) AS n_elements,
       CASE WHEN json_type(json_extract(f.body, '$.total_players')) IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(f.body, '$.total_players') AS BIGINT) END AS total_players,
       p.docs_seen, p.rejected
FROM per_url p LEFT JOIN flagged f ON f.doc_id = p.doc_id
"""

PAYLOAD_FIELD_INVENTORY_SQL = """
WITH boot AS (SELECT DISTINCT ON (doc_id) doc_id, body FROM bootstrap_docs WHERE json_valid(body)),
fx AS (SELECT DISTINCT ON (doc_id) doc_id, body FROM fixture_docs WHERE json_valid(body)),
recs AS (
    SELECT doc_id, 'team' AS record_kind, unnest(from_json(json_extract(body, '$.teams'), '["JSON"]')) AS r
    FROM boot WHERE json_type(json_extract(body, '$.teams')) = 'ARRAY'
    UNION ALL
    SELECT doc_id, 'element', unnest(from_json(json_extract(body, '$.elements'), '["JSON"]'))
    FROM boot WHERE json_type(json_extract(body, '$.elements')) = 'ARRAY'
    UNION ALL
    SELECT doc_id, 'fixture', unnest(from_json(body, '["JSON"]')) FROM fx WHERE json_type(body) = 'ARRAY'
),
fields AS (
    SELECT doc_id, record_kind, r, unnest(json_keys(r)) AS field FROM recs WHERE json_type(r) = 'OBJECT'
)
SELECT record_kind, field, count(*) AS records,
       count(*) FILTER (WHERE json_type(json_extract(r, '$."' || field || '"')) = 'NULL') AS nulls,
       count(DISTINCT doc_id) AS documents
FROM fields GROUP BY record_kind, field
"""

PLAYER_COST_HISTORY_SQL = """
WITH obs AS (SELECT code, doc_id, fetched_at, now_cost, team_id FROM ({parsed}) p),
marked AS (
    SELECT *, lag(row(now_cost, team_id)) OVER (PARTITION BY code ORDER BY fetched_at, doc_id) AS prev
    FROM obs
),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM row(now_cost, team_id))
SELECT code, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY code ORDER BY fetched_at, doc_id) AS valid_to, now_cost, team_id,
       lead(fetched_at) OVER (PARTITION BY code ORDER BY fetched_at, doc_id) IS NULL AS is_current
FROM starts
"""
