"""Keeping the typed tables current from landing streams, restart-safe.

Each micro-batch is handled by ``foreachBatch``:

1. Its landed rows are appended to an observation log under the state folder,
   in a directory named by the micro-batch id.  A replayed micro-batch
   overwrites its own directory, so it is never counted twice.
2. The keys it touches are recomputed exactly: the batch load runs over the
   starting table and *all* logged observations of those keys, so a late
   document still takes its place by ``fetched_at`` and micro-batch boundaries
   do not matter.
3. The recomputed keys replace the stored ones.  Table and log lie in buckets of
   neighbouring keys, and only the buckets of touched keys are read and written.
   Rejected batches are written next to the log.

Audit times come from ``fetched_at``, so replays write identical rows.  The
stream's own progress is in its checkpoint, so a restart resumes after the
last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.plans import loads, payloads
from matchday.sources.buckets import KEYS_PER_BUCKET, PULLS_PER_BUCKET, BucketedTable, key_bucket, touched_buckets
from matchday.sources.tables import TableStore, written
from matchday.streaming.common import landing_stream, run_available

LISTED_PULLS = 1_000_000  # pull ids that every task can hold


class _Log:
    """Append-only observation log: one directory per micro-batch, split into ranges of a key.

    A micro-batch only recomputes keys it touched, so it reads only the
    buckets of those keys; partition pruning skips the rest of the log.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, bucket_key: str, width: int = KEYS_PER_BUCKET):
        self.spark = spark
        self.path = f"{root}/{name}"
        self.bucket_key = bucket_key
        self.width = width
        self.schema: T.StructType | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        # An empty micro-batch writes no data files, so reads use this schema
        # instead of inferring one from the files.
        self.schema = df.schema
        dealt = df.withColumn("bucket", key_bucket(self.bucket_key, self.width)).hint("rebalance", "bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={batch_id}")

    def _schema(self, *partitions: T.StructField) -> T.StructType:
        return T.StructType([*self.schema.fields, *partitions])

    def read_batch(self, batch_id: int) -> DataFrame:
        bucket = T.StructField("bucket", T.LongType())
        return self.spark.read.schema(self._schema(bucket)).parquet(f"{self.path}/batch_id={batch_id}").drop("bucket")

    def read(self, touched: DataFrame) -> DataFrame:
        """The buckets that hold the keys of ``touched``."""
        parts = (T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.LongType()))
        df = self.spark.read.schema(self._schema(*parts)).parquet(self.path)
        wanted = touched_buckets(touched, self.bucket_key, self.width)
        return df.where(F.col("bucket").isin(wanted)).drop("batch_id", "bucket")


def _start(spark: SparkSession, state_root: str, table: str, keys: list[str], rows: DataFrame) -> tuple[BucketedTable, BucketedTable]:
    """The table as it was before the stream began, and as it is now."""
    store = TableStore(spark, state_root)
    base, current = BucketedTable(store, "base", keys), BucketedTable(store, table, keys)
    base.create(rows)
    current.create(base.read())
    return base, current


def stream_document_refresh(spark: SparkSession, landing_dir: str, state_root: str, base: DataFrame, kind: str,
                            file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh ``players`` (from bootstrap documents) or ``fixtures`` (from fixture documents).

    Documents are self-contained, so each is validated within its micro-batch
    and only its accepted typed rows are logged.
    """
    if kind == "players":
        table, keys, values = "player_current_status", ["code"], loads.PLAYER_VALUES
    elif kind == "fixtures":
        table, keys, values = "fixtures", ["code"], loads.FIXTURE_VALUES
    else:
        raise ValueError("kind must be 'players' or 'fixtures'")
    before, current = _start(spark, state_root, table, keys, base)
    log = _Log(spark, state_root, "_observations", keys[0])
    rejected_log = _Log(spark, state_root, "_rejected", "doc_id", PULLS_PER_BUCKET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if kind == "players":
            rows = loads.player_batches(batch)
            rejected = payloads.rejected_bootstrap_docs(batch, "players")
        else:
            rows = loads.fixture_batches(batch)
            rejected = loads.rejected_fixture_docs(batch)
        rows = rows.select(*keys, *values, "fetched_at", "doc_id")
        log.write(rows, batch_id)
        rejected_log.write(rejected, batch_id)
        affected = log.read_batch(batch_id).select(*keys).distinct()
        observations = log.read(affected).join(affected, keys, "left_semi").dropDuplicates([*keys, "doc_id"])
        current.replace(affected, loads.apply_batches(before.matching(affected), observations, keys, values))

    run_available(landing_stream(spark, landing_dir, file_glob, max_files_per_trigger), handle,
                  f"{state_root}/_checkpoint")
    return current.read()


def stream_history_refresh(spark: SparkSession, landing_dir: str, state_root: str, base: DataFrame,
                           players: DataFrame, fixtures: DataFrame, teams: DataFrame, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh player_histories from history pulls, a pull's rows applied together.

    A pull's rows may arrive in several micro-batches, and one bad row rejects
    the whole pull, so the log keeps raw rows plus two indexes: pull -> history
    keys, laid out by player, and pull -> players, laid out by pull.  Each
    micro-batch re-validates every pull it touched and recomputes every key
    those pulls map to, from all logged pulls of those keys.
    """
    table, keys = "player_histories", loads.HISTORY_KEYS
    before, current = _start(spark, state_root, table, keys, base)
    raw_log = _Log(spark, state_root, "_pull_rows", "element")
    key_log = _Log(spark, state_root, "_pull_keys", "element")
    pull_log = _Log(spark, state_root, "_pull_players", "pull_id", PULLS_PER_BUCKET)
    rejected_log = _Log(spark, state_root, "_rejected", "pull_id", PULLS_PER_BUCKET)
    player_codes = players.select(F.col("id").alias("element"), F.col("code").alias("player_code"))
    fixture_codes = fixtures.select(F.col("id").alias("fixture"), F.col("code").alias("fixture_code"))

    def players_of(pulls: DataFrame) -> DataFrame:
        return pull_log.read(pulls).join(pulls, "pull_id", "left_semi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw_log.write(batch, batch_id)
        mine = raw_log.read_batch(batch_id)
        key_log.write(
            mine.select("pull_id", "element", "fixture").join(player_codes, "element").join(fixture_codes, "fixture")
            .select("pull_id", "element", *keys).distinct(),
            batch_id,
        )
        pull_log.write(mine.select("pull_id", "element").distinct(), batch_id)
        # A damaged row may name no player or another one, so a pull's rows
        # can lie in several buckets.  That holds for the touched pulls and for
        # every other pull of the keys they map to.
        touched_pulls = mine.select("pull_id").distinct()
        index = key_log.read(players_of(touched_pulls))
        affected = written(index.join(touched_pulls, "pull_id", "left_semi").select(*keys).distinct(), "touched-keys")
        pulls_of_keys = written(
            index.join(affected, keys, "left_semi").select("pull_id").union(touched_pulls).distinct(), "touched-pulls"
        )
        # Further pulls of the same buckets concern other keys, so leaving them out
        # only saves work: it is done where the list can go to the rows.
        rows = raw_log.read(players_of(pulls_of_keys))
        if pulls_of_keys.count() <= LISTED_PULLS:
            rows = rows.join(F.broadcast(pulls_of_keys), "pull_id", "left_semi")
        problems = written(loads.history_pull_problems(rows, players, fixtures, teams), "pull-problems")
        rejected_log.write(loads.rejected_pulls(rows, players, fixtures, teams, problems.join(touched_pulls, "pull_id", "left_semi")), batch_id)
        recomputed = loads.load_histories(before.matching(affected), rows, players, fixtures, teams, problems=problems)
        current.replace(affected, recomputed.join(affected, keys, "left_semi"))

    run_available(landing_stream(spark, landing_dir, file_glob, max_files_per_trigger), handle,
                  f"{state_root}/_checkpoint")
    return current.read()


def _projected(sql: str, columns: list[str]) -> str:
    return f"SELECT {', '.join(columns)} FROM ({sql}) t"


# Reference SQL (DuckDB, tables as views): once every landed row is processed
# the refreshed tables equal the batch loads; these are the published columns.
STREAM_PLAYER_COLUMNS = ["code", "id", "team_id", "now_cost", "total_points", "form", "transfers_in", "transfers_out",
                         "created_at", "updated_at"]
STREAM_HISTORY_COLUMNS = ["player_code", "fixture_code", "event", "points", "bonus", "minutes_played", "ict", "team",
                          "opponent_team", "created_at", "updated_at"]
STREAM_FIXTURE_REFRESH_SQL = loads.LOAD_FIXTURES_SQL
STREAM_PLAYER_REFRESH_SQL = _projected(loads.LOAD_PLAYERS_SQL, STREAM_PLAYER_COLUMNS)
STREAM_HISTORY_REFRESH_SQL = _projected(loads.LOAD_HISTORIES_SQL, STREAM_HISTORY_COLUMNS)
