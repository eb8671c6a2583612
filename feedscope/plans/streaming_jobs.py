"""Stream jobs run over the log tables until caught up.

Each call uses a fresh work folder (checkpoint, state and output) under the
session's shared folder, reads the logs as streams in file order and returns
the output table once all input available now is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.session import fresh_dir
from feedscope.sources.tables import read_experiments, table_path
from feedscope.streaming import jobs


def streaming_daily_kpis(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return jobs.stream_daily_kpis(spark, table_path(base, "feed_actions"), work_dir or fresh_dir(spark, "stream-kpis"))


def streaming_user_day(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return jobs.stream_user_day(
        spark, table_path(base, "feed_actions"), table_path(base, "message_actions"),
        work_dir or fresh_dir(spark, "stream-user-day"),
    )


def streaming_experiment_ctr(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return jobs.stream_experiment_ctr(
        spark, table_path(base, "feed_actions"), read_experiments(spark, base),
        work_dir or fresh_dir(spark, "stream-experiments"),
    )


def streaming_slice_upsert(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    return jobs.stream_slices(
        spark, table_path(base, "feed_actions"), table_path(base, "message_actions"),
        work_dir or fresh_dir(spark, "stream-slices"),
    )
