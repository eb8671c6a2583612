"""Date-partitioned Parquet tables addressed by path.

A table is a folder of Parquet files partitioned by a date column. Writes
replace whole partitions with dynamic partition overwrite, so a rerun for the
same dates leaves the table as it was and other dates are never touched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str = "event_date") -> None:
    """Creates an empty table with ``schema`` partitioned by ``partition_by`` unless it exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table under its declared schema, so an empty table still has columns."""
    return spark.read.schema(schema).parquet(path)


def _by_partition(df: DataFrame, cols: list[str]) -> DataFrame:
    # Rebalance on the partition columns: each small partition is written by one
    # task (one file), while adaptive execution splits a large one over several.
    return df.hint("rebalance", *cols)


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str] = "event_date") -> None:
    """Replaces exactly the partitions present in ``df``; other partitions stay as they are."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        _by_partition(df, cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols).parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    if partition_by:
        _by_partition(df, [partition_by]).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def partition_dates(spark: SparkSession, path: str, column: str = "event_date") -> set[_dt.date]:
    """Dates that have a committed partition folder; listing only, no data is read."""
    if not path_exists(spark, path):
        return set()
    fs, p = _fs_path(spark, path)
    out = set()
    prefix = f"{column}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.add(_dt.date.fromisoformat(name[len(prefix):]))
    return out


def date_range(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def chunks(items: Iterable, size: int) -> list[list]:
    items = list(items)
    return [items[i : i + size] for i in range(0, len(items), size)]
