"""Partitioned tables in the session's catalog, read and written by name.

A table's files lie in the folder of its database, under its own name. A catalog
that forgets its tables between sessions finds them there again: creating the table
anew takes over the files and their partitions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.sources.sinks import path_exists

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: str = "event_date", location: str | None = None) -> None:
    """Creates the table unless the catalog has it; ``name`` is ``table`` or ``database.table``."""
    if spark.catalog.tableExists(name):
        return
    database, _, table = name.rpartition(".")
    if location is None:
        location = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip('/')}/{table}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(name)} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{path}'")
    if path_exists(spark, location):
        spark.catalog.recoverPartitions(name)


def _insert(rows: DataFrame, name: str, partition_by: str, overwrite: bool) -> None:
    """Inserts by column name; with ``overwrite`` the partitions that ``rows`` has are replaced, the others stay."""
    spark = rows.sparkSession
    before = spark.conf.get(_OVERWRITE_MODE, None)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        # One file for a small partition; adaptive execution splits a large one.
        rows.select(*spark.table(name).columns).hint("rebalance", partition_by).write.insertInto(name, overwrite=overwrite)
    finally:
        if before is None:
            spark.conf.unset(_OVERWRITE_MODE)
        else:
            spark.conf.set(_OVERWRITE_MODE, before)


def append(rows: DataFrame, name: str, partition_by: str = "event_date") -> None:
    """Adds rows to the table's partitions."""
    _insert(rows, name, partition_by, overwrite=False)


def table_dates(spark: SparkSession, name: str, partition_by: str = "event_date") -> set[_dt.date]:
    """Dates of the table's partitions, from the catalog; no data is read."""
    prefix = f"{partition_by}="
    return {_dt.date.fromisoformat(r[0][len(prefix):]) for r in spark.sql(f"SHOW PARTITIONS {_quoted(name)}").collect() if r[0][len(prefix):][:1].isdigit()}


def replace_dates(rows: DataFrame, name: str, dates: Iterable[_dt.date], partition_by: str = "event_date") -> None:
    """Makes ``rows`` the table's only rows of ``dates``; all other dates keep theirs.

    ``rows`` must lie within ``dates``. A date without rows ends up empty. Repeating a call changes nothing, so a
    load that stopped half-way is simply run again.
    """
    spark = rows.sparkSession
    held = table_dates(spark, name, partition_by) & set(dates)
    _insert(rows, name, partition_by, overwrite=True)
    if not held:
        return
    filled = {r[0] for r in spark.table(name).where(F.col(partition_by).isin(sorted(held))).select(partition_by).distinct().collect()}
    found = {r[0] for r in rows.select(partition_by).distinct().collect()} if filled else set()
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(name).schema if f.name != partition_by)
    for day in sorted(filled - found):
        spark.sql(f"INSERT OVERWRITE TABLE {_quoted(name)} PARTITION (`{partition_by}` = DATE'{day}') SELECT {nothing} WHERE false")


def store_bucketed(rows: DataFrame, name: str, key: str, buckets: int, location: str) -> DataFrame:
    """Writes ``rows`` as the table ``name``, dealt over ``buckets`` sets of files by ``key``, and returns it.

    Joins and aggregates on ``key`` read the table without shuffling it. An existing table is replaced.
    """
    placed = rows.repartition(buckets, key)
    placed.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(name)
    return rows.sparkSession.table(name)
