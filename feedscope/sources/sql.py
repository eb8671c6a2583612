"""SQL over the log tables, staying distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Registers ``tables`` as temporary views and runs ``query`` with named parameters.

    The result is a lazy DataFrame planned by Catalyst like any other; nothing
    is collected.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args or {})
