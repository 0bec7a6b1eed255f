"""Typed and landed tables: reading them by name, and a versioned table store.

Tables are Parquet.  A folder holds one ``<name>.parquet`` per table; the
functions here take that folder as an argument and never assume where it is.

Plain Parquet has no ``MERGE``, and overwriting a path that the same plan reads
destroys it.  ``TableStore`` therefore writes every new state of a table to a
fresh numbered version directory and treats the highest version that has a
``_SUCCESS`` marker as current.  A failed write leaves no marker, so the table
stays as it was.  Nothing is ever deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TYPED_TABLES = ("teams", "fixtures", "player_current_status", "player_histories")
LANDING_TABLES = ("bootstrap_docs", "fixture_docs", "history_pulls")

# Primary keys of the four typed tables.
TABLE_KEYS = {
    "teams": ["id"],
    "fixtures": ["code"],
    "player_current_status": ["code"],
    "player_histories": ["player_code", "fixture_code"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).teams``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it.  On a cluster it must
    be set to a shared file system.  Only a local-mode session without the
    setting (a test or a laptop run) gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        root = tempfile.mkdtemp(prefix="matchday-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new shared scratch folder and read back.

    Cuts lineage like a checkpoint but computes the rows only once, and the
    files survive the loss of any executor.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


@dataclass
class TableStore:
    """Versioned Parquet tables below ``root``: ``root/<name>/v=<n>/``.

    Works on any Hadoop file system (local, HDFS, object stores) through the
    session's Hadoop configuration.  Assumes one writer per table at a time.
    """

    spark: SparkSession
    root: str

    def _dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def versions(self, name: str) -> list[int]:
        fs, base = _fs(self.spark, self._dir(name))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self._dir(name)}/v={v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def _next(self, name: str) -> int:
        fs, base = _fs(self.spark, self._dir(name))
        names = [status.getPath().getName() for status in fs.listStatus(base)] if fs.exists(base) else []
        return 1 + max((int(m.group(1)) for m in map(_VERSION.match, names) if m), default=0)

    def commit(self, name: str, df: DataFrame, rejected: DataFrame | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its path.

        ``rejected`` lists the batches this version leaves out.  It is written
        first, into a hidden folder of the version, so both appear at once.
        """
        path = f"{self._dir(name)}/v={self._next(name)}"
        if rejected is not None:
            rejected.write.mode("errorifexists").parquet(f"{path}/_rejected")
        df.write.mode("append").parquet(path)
        return path

    def rejected(self, name: str) -> DataFrame:
        """The batches that the current version of ``name`` leaves out."""
        return self.spark.read.parquet(f"{self.current_path(name)}/_rejected")

    def commit_parts(self, name: str, df: DataFrame, column: str) -> None:
        """Replace those parts of ``name`` for whose values of ``column`` ``df`` has rows; other parts stay."""
        parted = df.withColumn("part", F.coalesce(F.col(column).cast("string"), F.lit("null")))
        parted.write.mode("errorifexists").partitionBy("part").parquet(f"{self._dir(name)}/v={self._next(name)}")

    def read_parts(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The newest state of all parts, or of the given ones, of a table written by ``commit_parts``."""
        newest = {}
        for version in self.versions(name):
            fs, path = _fs(self.spark, f"{self._dir(name)}/v={version}")
            for status in fs.listStatus(path):
                folder = status.getPath()
                if folder.getName().startswith("part="):
                    newest[folder.getName().removeprefix("part=")] = folder.toString()
        wanted = [path for part, path in newest.items() if parts is None or part in parts]
        if not wanted:
            raise FileNotFoundError(f"table {name} has no such part under {self.root}")
        return self.spark.read.parquet(*wanted)

    def seed(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the first version if the table has none yet (idempotent create)."""
        current = self.current_path(name)
        return current if current else self.commit(name, df)

    def create(self, name: str, schema: str) -> str:
        """Create an empty table with the given columns if it doesn't exist yet."""
        return self.seed(name, self.spark.createDataFrame([], schema))
