"""Declared schemas of the event logs and readers that enforce them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("replicates", T.IntegerType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_received", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("users_received", T.LongType()),
        T.StructField("users_sent", T.LongType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("os", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it with another type."""


def require_columns(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Checks that ``df`` carries every column of ``schema`` with the same type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads ``<base>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    return require_columns(read_table(spark, base, "feed_actions"), FEED_SCHEMA, "feed_actions")


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    return require_columns(read_table(spark, base, "message_actions"), MESSAGE_SCHEMA, "message_actions")


def read_experiments(spark: SparkSession, base: str) -> DataFrame:
    return require_columns(read_table(spark, base, "experiments"), EXPERIMENT_SCHEMA, "experiments")
