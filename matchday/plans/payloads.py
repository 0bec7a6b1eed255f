"""Validating and typing landed API documents.

Documents are landed as text (``doc_id, url, fetched_at, body``) and handled in
one pass.  Each document is dealt to a task once, and everything else happens
inside its row, in native Spark expressions:

* **Validation** parses the body with ``try_parse_json`` into a VARIANT.  It
  fails only for malformed text, and unlike ``from_json`` it distinguishes a
  missing field (SQL NULL from ``variant_get``) from a JSON null (a variant
  null).  Each record is checked against the fields a load needs; repeated keys
  are found by sorting the document's keys.
* **Typing** reads only accepted documents, with ``from_json`` and an explicit
  schema: payload fields are declared once here and unknown fields are
  ignored.  Numbers are read as text and converted exactly, so a quoted ``"5.3"``
  and a bare ``5.3`` give the same value.  A number that its column can't hold
  (text, a fraction in a whole number, too large) is a problem, never a NULL.

A document landed twice (same ``doc_id``) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.functions.columns import replace_apostrophes, strict_decimal, strict_whole

DEC = "decimal(12,4)"

# teams[] of a bootstrap document: stored column <- payload field (same names).
TEAM_FIELDS = ["id", "name", "short_name", "strength", "strength_overall_home", "strength_overall_away"]
TEAM_COLUMNS = [
    ("id", "id", "bigint"),
    ("name", "name", "string"),
    ("short_name", "short_name", "string"),
    ("strength", "strength", "int"),
    ("strength_overall_away", "strength_overall_away", "int"),
    ("strength_overall_home", "strength_overall_home", "int"),
]

# elements[] of a bootstrap document: stored column, payload field, type, in
# the stored column order of player_current_status.
ELEMENT_COLUMNS = [
    ("code", "code", "bigint"),
    ("id", "id", "bigint"),
    ("first_name", "first_name", "string"),
    ("second_name", "second_name", "string"),
    ("team_id", "team", "bigint"),
    ("team_code", "team_code", "bigint"),
    ("chance_of_playing_next_round", "chance_of_playing_next_round", "int"),
    ("chance_of_playing_this_round", "chance_of_playing_this_round", "int"),
    ("element_type", "element_type", "int"),
    ("ep_next", "ep_next", DEC),
    ("ep_this", "ep_this", DEC),
    ("form", "form", DEC),
    ("now_cost", "now_cost", "int"),
    ("point_per_game", "points_per_game", DEC),
    ("total_points", "total_points", "int"),
    ("transfers_in", "transfers_in", "int"),
    ("transfers_in_event", "transfers_in_event", "int"),
    ("transfers_out", "transfers_out", "int"),
    ("transfers_out_event", "transfers_out_event", "int"),
    ("value_form", "value_form", DEC),
    ("value_season", "value_season", DEC),
    ("minute_play", "minutes", "int"),
    ("gs", "goals_scored", "int"),
    ("a", "assists", "int"),
    ("cs", "clean_sheets", "int"),
    ("gc", "goals_conceded", "int"),
    ("og", "own_goals", "int"),
    ("ps", "penalties_saved", "int"),
    ("pm", "penalties_missed", "int"),
    ("yc", "yellow_cards", "int"),
    ("rc", "red_cards", "int"),
    ("s", "saves", "int"),
    ("bonus", "bonus", "int"),
    ("bps", "bps", "int"),
    ("influence", "influence", DEC),
    ("creativity", "creativity", DEC),
    ("threat", "threat", DEC),
    ("ict_index", "ict_index", DEC),
]
TEAM_NULLABLE = {f for f in TEAM_FIELDS if f != "id"}
ELEMENT_NULLABLE = {"chance_of_playing_next_round", "chance_of_playing_this_round"}
ELEMENT_DECIMALS = [f for _, f, t in ELEMENT_COLUMNS if t == DEC]

# Root array of a weekly fixtures document.
FIXTURE_REQUIRED = [
    "code", "event", "id", "team_h", "team_h_difficulty", "team_a", "team_a_difficulty", "team_h_score", "team_a_score",
]
FIXTURE_COLUMNS = [
    ("code", "bigint"), ("event", "int"), ("id", "bigint"), ("team_h", "bigint"), ("team_h_difficulty", "int"), ("team_a", "bigint"),
    ("team_a_difficulty", "int"), ("team_h_score", "int"), ("team_a_score", "int"), ("finished", "boolean"), ("kickoff_time", "string"),
]


def _records(columns: list[tuple[str, str]]) -> T.ArrayType:
    """Payload records with every number read as text."""
    return T.ArrayType(T.StructType([T.StructField(f, T.BooleanType() if t == "boolean" else T.StringType()) for f, t in columns]))


FIXTURE_PAYLOAD = _records(FIXTURE_COLUMNS)
BOOTSTRAP_PAYLOAD = T.StructType(
    [
        T.StructField("teams", _records([(f, t) for _, f, t in TEAM_COLUMNS])),
        T.StructField("elements", _records([(f, t) for _, f, t in ELEMENT_COLUMNS])),
    ]
)

VIOLATION_COLUMNS = ["doc_id", "problem", "item", "field"]


def unique_docs(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``; repeated landings of a document are identical copies."""
    return docs.dropDuplicates(["doc_id"])


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$['{name}']", "variant")


def _text(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$['{name}']", "string")


def _parsed(docs: DataFrame) -> DataFrame:
    """Each document once, with its parsed body; the only exchange that carries bodies.

    Bodies are small in bytes but costly to parse, so they are dealt to all
    ``spark.sql.shuffle.partitions``, which adaptive execution would merge.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unique = unique_docs(docs.repartition(tasks, "doc_id"))
    return unique.select("doc_id", "url", "fetched_at", "body", F.try_parse_json("body").alias("_v"))


def _typed(text: Column, t: str) -> Column:
    if t == DEC:
        return strict_decimal(text)
    return strict_whole(text, t) if t in ("int", "bigint") else text


def _problem(problem: str, field: str | None = None) -> Column:
    return F.struct(F.lit(problem).alias("problem"), F.lit(field).cast("string").alias("field"))


def _record_problems(rec: Column, fields: list[tuple[str, str]], nullable: set[str]) -> Column:
    """Array of (problem, field) structs for one record; empty when the record is clean."""
    checks = []
    for f, t in fields:
        value = _field(rec, f)
        check = F.when(value.isNull(), _problem("field_missing", f))
        if f not in nullable:
            check = check.when(F.is_variant_null(value), _problem("null_value", f))
        if t != "string":
            check = check.when(~F.is_variant_null(value) & _typed(_text(rec, f), t).isNull(), _problem("bad_number", f))
        checks.append(check)
    return F.array_compact(F.array(*checks))


def _checked_records(records: Column, key: str, fields: list[tuple[str, str]], nullable: set[str]) -> Column:
    """For each record its key as text (``item``) and its ``problems``."""
    return F.transform(
        F.coalesce(records, F.array()),
        lambda r: F.struct(
            F.when(~F.is_variant_null(_field(r, key)), _text(r, key)).alias("item"), _record_problems(r, fields, nullable).alias("problems")
        ),
    )


def _sorted_keys(records: str) -> Column:
    return F.array_sort(F.filter(F.transform(records, lambda r: r["item"]), lambda item: item.isNotNull()))


def _listed(scope: str, item: Column, problem: Column) -> Column:
    return F.struct(F.lit(scope).alias("scope"), problem["problem"].alias("problem"), item.cast("string").alias("item"), problem["field"].alias("field"))


def _document_problem(condition: Column, scope: str, problem: str) -> Column:
    return F.when(condition, _listed(scope, F.lit(None), _problem(problem)))


def _listed_records(scope: str, records: str, keys: str) -> Column:
    """All problems of checked records, and every key that occurs twice among the sorted ``keys``."""
    own = F.flatten(F.transform(records, lambda r: F.transform(r["problems"], lambda p: _listed(scope, r["item"], p))))
    repeated = F.filter(keys, lambda item, i: (i > 0) & item.eqNullSafe(F.get(keys, i - 1)))
    return F.concat(own, F.transform(F.array_distinct(repeated), lambda item: _listed(scope, item, _problem("duplicate_key"))))


def _checked_bootstrap(docs: DataFrame) -> tuple[DataFrame, Column]:
    """The documents, each once, and an expression over them that lists their problems.

    The list is an expression, not a column, so that it goes straight into the
    generator that consumes it and Spark doesn't evaluate it a second time.
    """
    is_object = F.col("_v").isNotNull() & F.col("body").rlike(r"^\s*\{")
    parsed = _parsed(docs).select(
        "*",
        is_object.alias("_object"),
        F.when(is_object, F.try_variant_get("_v", "$.teams", "array<variant>")).alias("_team_array"),
        F.when(is_object, F.try_variant_get("_v", "$.elements", "array<variant>")).alias("_element_array"),
    )
    checked = parsed.select(
        "doc_id", "url", "fetched_at", "body", "_object",
        F.col("_team_array").isNull().alias("_no_teams"),
        F.col("_element_array").isNull().alias("_no_elements"),
        _checked_records(F.col("_team_array"), "id", [(f, t) for _, f, t in TEAM_COLUMNS], TEAM_NULLABLE).alias("_teams"),
        _checked_records(F.col("_element_array"), "code", [(f, t) for _, f, t in ELEMENT_COLUMNS], ELEMENT_NULLABLE).alias("_elements"),
    )
    checked = checked.select("*", _sorted_keys("_teams").alias("_team_keys"), _sorted_keys("_elements").alias("_element_keys"))
    of_document = F.array_compact(
        F.array(
            _document_problem(~F.col("_object"), "document", "not_json"),
            _document_problem(F.col("_object") & F.col("_no_teams"), "team", "no_teams"),
            _document_problem(F.col("_object") & F.col("_no_elements"), "element", "no_elements"),
        )
    )
    return checked, F.concat(
        of_document, _listed_records("team", "_teams", "_team_keys"), _listed_records("element", "_elements", "_element_keys")
    )


def bootstrap_problems(docs: DataFrame) -> DataFrame:
    """Every problem of every bootstrap document, with the part it concerns.

    ``scope`` is ``document``, ``team`` or ``element``: the teams load is blocked
    by document and team problems, the players load by document and element ones.
    """
    checked, problems = _checked_bootstrap(docs)
    return checked.select("doc_id", F.inline(problems)).select("doc_id", "scope", "problem", "item", "field")


def bootstrap_violations(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, problem, item, field) rows that make a bootstrap document unfit to load."""
    return bootstrap_problems(docs).select(*VIOLATION_COLUMNS).distinct()


BLOCKING = {"teams": ("document", "team"), "players": ("document", "element")}


def rejected_bootstrap_docs(docs: DataFrame, target: str, problems: DataFrame | None = None) -> DataFrame:
    """doc_ids the ``teams`` or ``players`` load rejects, with their problems listed.

    ``problems`` may pass in ``bootstrap_problems(docs)`` computed once for several loads.
    """
    return (
        (bootstrap_problems(docs) if problems is None else problems)
        .where(F.col("scope").isin(*BLOCKING[target]))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.concat_ws(":", "problem", "field"))).alias("problems"))
    )


def _accepted_records(docs: DataFrame, target: str, part: str, problems: DataFrame | None) -> DataFrame:
    """Records of one ``part`` of all accepted documents, as texts in ``r``."""
    if problems is None:
        docs, listed = _checked_bootstrap(docs)
        accepted = ~F.exists(listed, lambda p: p["scope"].isin(*BLOCKING[target]))
    else:
        docs = unique_docs(docs).join(rejected_bootstrap_docs(docs, target, problems).select("doc_id"), "doc_id", "left_anti")
        accepted = F.lit(True)
    records = F.from_json("body", BOOTSTRAP_PAYLOAD)[part]
    return docs.select("doc_id", "url", "fetched_at", F.explode(F.when(accepted, records)).alias("r"))


def team_rows(docs: DataFrame, problems: DataFrame | None = None) -> DataFrame:
    """One typed row per team per document the teams load accepts: doc_id, url, fetched_at, then the teams columns."""
    typed = _accepted_records(docs, "teams", "teams", problems)
    return typed.select("doc_id", "url", "fetched_at", *[_typed(F.col(f"r.{f}"), t).alias(c) for c, f, t in TEAM_COLUMNS])


def element_rows(docs: DataFrame, problems: DataFrame | None = None) -> DataFrame:
    """One typed row per player per document the players load accepts, mapped to player_current_status columns."""
    typed = _accepted_records(docs, "players", "elements", problems)
    cols = []
    for c, f, t in ELEMENT_COLUMNS:
        value = _typed(F.col(f"r.{f}"), t)
        if c in ("first_name", "second_name"):
            value = replace_apostrophes(value)
        cols.append(value.alias(c))
    return typed.select("doc_id", "url", "fetched_at", *cols)


# ------------------------------------------------------------------ fixtures


def _checked_fixtures(docs: DataFrame) -> tuple[DataFrame, Column]:
    """As ``_checked_bootstrap`` for weekly fixtures documents."""
    parsed = _parsed(docs).select("*", F.try_variant_get("_v", "$", "array<variant>").alias("_array"))
    required = [(f, t) for f, t in FIXTURE_COLUMNS if f in FIXTURE_REQUIRED]
    checked = parsed.select(
        "doc_id", "url", "fetched_at", "body",
        F.col("_v").isNull().alias("_no_json"),
        F.col("_array").isNull().alias("_no_array"),
        _checked_records(F.col("_array"), "code", required, set(FIXTURE_REQUIRED) - {"code"}).alias("_fixtures"),
    )
    checked = checked.select("*", _sorted_keys("_fixtures").alias("_keys"))
    of_document = F.array_compact(
        F.array(
            _document_problem(F.col("_no_json"), "document", "not_json"),
            _document_problem(~F.col("_no_json") & F.col("_no_array"), "document", "not_array"),
        )
    )
    return checked, F.concat(of_document, _listed_records("fixture", "_fixtures", "_keys"))


def fixture_violations(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, problem, item, field) rows that make a fixtures document unfit to load."""
    checked, problems = _checked_fixtures(docs)
    is_null_key = F.col("problem") == "null_value"  # only the code is checked for null
    return checked.select("doc_id", F.inline(problems)).select(
        "doc_id",
        F.when(is_null_key, "null_key").otherwise(F.col("problem")).alias("problem"),
        "item",
        F.when(~is_null_key, F.col("field")).alias("field"),
    ).distinct()


def _fixture_fields(records: DataFrame) -> DataFrame:
    return records.select("doc_id", "url", "fetched_at", *[_typed(F.col(f"r.{f}"), t).alias(f) for f, t in FIXTURE_COLUMNS])


def fixture_records(docs: DataFrame) -> DataFrame:
    """Every record of every document whose body is a JSON array (no other validation)."""
    is_array = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>").isNotNull()
    records = F.explode(F.when(is_array, F.from_json("body", FIXTURE_PAYLOAD)))
    return _fixture_fields(docs.select("doc_id", "url", "fetched_at", records.alias("r")))


def fixture_rows(docs: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Typed fixture rows of accepted documents, scores kept as landed (NULL stays NULL).

    ``violations`` may pass in ``fixture_violations(docs)`` already computed.
    """
    if violations is None:
        docs, listed = _checked_fixtures(docs)
        accepted = F.size(listed) == 0
    else:
        docs, accepted = unique_docs(docs).join(violations.select("doc_id"), "doc_id", "left_anti"), F.lit(True)
    records = F.explode(F.when(accepted, F.from_json("body", FIXTURE_PAYLOAD)))
    recs = _fixture_fields(docs.select("doc_id", "url", "fetched_at", records.alias("r")))
    return recs.select(
        "doc_id",
        "url",
        "fetched_at",
        "code",
        "event",
        "id",
        F.col("team_h").alias("h_team"),
        F.col("team_h_difficulty").alias("h_team_diff"),
        F.col("team_a").alias("a_team"),
        F.col("team_a_difficulty").alias("a_team_diff"),
        F.col("team_h_score").alias("h_score"),
        F.col("team_a_score").alias("a_score"),
        "finished",
        F.try_to_timestamp("kickoff_time").alias("kickoff_time"),
    )


# Reference SQL (DuckDB, tables as views) for the document checks.
def _sql_list(names) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


BOOTSTRAP_VIOLATIONS_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, body FROM bootstrap_docs),
ok AS (SELECT doc_id, body FROM docs WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
recs AS (
    SELECT doc_id, 'team' AS kind, unnest(from_json(json_extract(body, '$.teams'), '["JSON"]')) AS r
    FROM ok WHERE json_type(json_extract(body, '$.teams')) = 'ARRAY'
    UNION ALL
    SELECT doc_id, 'element' AS kind, unnest(from_json(json_extract(body, '$.elements'), '["JSON"]')) AS r
    FROM ok WHERE json_type(json_extract(body, '$.elements')) = 'ARRAY'
),
keyed AS (
    SELECT doc_id, kind, r,
           CASE WHEN kind = 'team' THEN json_extract(r, '$.id') ELSE json_extract(r, '$.code') END AS key_json
    FROM recs
),
items AS (
    SELECT *, CASE WHEN key_json IS NULL OR json_type(key_json) = 'NULL' THEN NULL
                   WHEN json_type(key_json) = 'VARCHAR' THEN key_json->>'$' ELSE CAST(key_json AS VARCHAR) END AS item
    FROM keyed
),
fields AS (
    SELECT doc_id, kind, item, r, unnest(CASE WHEN kind = 'team' THEN {_sql_list(TEAM_FIELDS)}
                                             ELSE {_sql_list([f for _, f, _ in ELEMENT_COLUMNS])} END) AS field
    FROM items
),
checked AS (
    SELECT doc_id, item, field, json_extract(r, '$."' || field || '"') AS v,
           CASE kind WHEN 'team' THEN field <> 'id' ELSE field IN {tuple(ELEMENT_NULLABLE)} END AS nullable,
           field IN {tuple(ELEMENT_DECIMALS)} AND kind = 'element' AS is_decimal
    FROM fields
)
SELECT doc_id, 'not_json' AS problem, NULL AS item, NULL AS field FROM docs
WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'OBJECT'
UNION
SELECT doc_id, 'no_teams', NULL, NULL FROM ok WHERE json_type(json_extract(body, '$.teams')) IS DISTINCT FROM 'ARRAY'
UNION
SELECT doc_id, 'no_elements', NULL, NULL FROM ok
WHERE json_type(json_extract(body, '$.elements')) IS DISTINCT FROM 'ARRAY'
UNION
SELECT doc_id, 'field_missing', item, field FROM checked WHERE v IS NULL
UNION
SELECT doc_id, 'null_value', item, field FROM checked WHERE json_type(v) = 'NULL' AND NOT nullable
UNION
SELECT doc_id, 'bad_number', item, field FROM checked
WHERE is_decimal AND json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND NOT regexp_full_match(coalesce(v->>'$', ''), '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
UNION
SELECT doc_id, 'duplicate_key', item, NULL FROM items WHERE item IS NOT NULL
GROUP BY doc_id, kind, item HAVING count(*) > 1
"""

FIXTURE_DOC_VIOLATIONS_SQL = f"""
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, body FROM fixture_docs),
arrays AS (SELECT doc_id, body FROM docs WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'),
recs AS (SELECT doc_id, unnest(from_json(body, '["JSON"]')) AS r FROM arrays),
items AS (
    SELECT doc_id, r, json_extract(r, '$.code') AS code_json,
           CASE WHEN json_extract(r, '$.code') IS NULL OR json_type(json_extract(r, '$.code')) = 'NULL' THEN NULL
                ELSE CAST(json_extract(r, '$.code') AS VARCHAR) END AS item
    FROM recs
),
fields AS (SELECT doc_id, item, r, unnest({_sql_list(FIXTURE_REQUIRED)}) AS field FROM items)
SELECT doc_id, 'not_json' AS problem, NULL AS item, NULL AS field FROM docs WHERE NOT json_valid(body)
UNION
SELECT doc_id, 'not_array', NULL, NULL FROM docs WHERE CASE WHEN json_valid(body) THEN json_type(body) END <> 'ARRAY'
UNION
SELECT doc_id, 'field_missing', item, field FROM fields WHERE json_extract(r, '$."' || field || '"') IS NULL
UNION
SELECT doc_id, 'null_key', NULL, NULL FROM items WHERE json_type(code_json) = 'NULL'
UNION
SELECT doc_id, 'duplicate_key', item, NULL FROM items WHERE item IS NOT NULL GROUP BY doc_id, item HAVING count(*) > 1
"""
