"""Bulk copy of the typed tables to and from a relational database over JDBC.

Reads are split into parallel range queries on a numeric key column, so each
task pulls one slice; writes insert in batches from every partition.  The
merge logic stays in Spark: the database is only a source or a destination.
The JDBC driver jar of the database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.sources.tables import TYPED_TABLES

# Numeric column each table is split on when read in parallel.
PARTITION_COLUMNS = {"teams": "id", "fixtures": "code", "player_current_status": "code", "player_histories": "player_code"}


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], mode: str = "overwrite",
                  batch_size: int = 10000, schema: str | None = None) -> None:
    """Write each typed table to ``<schema>.<name>`` (or ``<name>``) of the database at ``url``."""
    for name in TYPED_TABLES:
        target = f"{schema}.{name}" if schema else name
        tables[name].write.option("batchsize", batch_size).jdbc(url, target, mode=mode, properties=properties)


def import_table(spark: SparkSession, url: str, name: str, properties: dict[str, str], partitions: int = 8,
                 schema: str | None = None) -> DataFrame:
    """Read one typed table, split into ``partitions`` range queries on its key column."""
    source = f"{schema}.{name}" if schema else name
    column = PARTITION_COLUMNS[name]
    bounds = spark.read.jdbc(
        url, f"(select min({column}) as lo, max({column}) as hi from {source}) b", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=properties)
    return spark.read.jdbc(url, source, column=column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=properties)


def import_tables(spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 8,
                  schema: str | None = None) -> dict[str, DataFrame]:
    return {name: import_table(spark, url, name, properties, partitions, schema) for name in TYPED_TABLES}



