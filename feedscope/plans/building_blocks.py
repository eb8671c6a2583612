"""Single-step jobs over the log tables: one scan, filter, join, aggregate or
column function each, as the larger jobs use them.

They exist so each primitive can be run and checked on its own against the
real tables; every one reads the given tables in full (or the date range it
names) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import (
    NOTEBOOK_ADULT_FROM,
    NOTEBOOK_OLD_FROM,
    age_band,
    between_dates,
    count_action,
    gender_label,
    on_date,
    poisson_weight,
    unit_uniform,
)
from feedscope.functions.joins import broadcast_if_small
from feedscope.operators import activity, metrics
from feedscope.operators.kpis import kpis_by_date
from feedscope.session import fresh_dir, shuffle_partitions
from feedscope.sources import named_tables
from feedscope.sources.sql import run_sql
from feedscope.sources.tables import read_experiments, read_feed, read_messages

DEFAULT_DAY = _dt.date(2023, 1, 31)
WEEK = (_dt.date(2023, 1, 1), _dt.date(2023, 1, 7))


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """The feed log under its declared schema."""
    return read_feed(spark, base)


_BUSY_HOURS_SQL = """
SELECT os, hour(event_time) AS hour, count(*) AS events, count(DISTINCT post_id) AS posts
FROM feed_actions
WHERE event_time >= :since AND event_time < :until
GROUP BY os, hour(event_time)
"""


def query_source(
    spark: SparkSession, base: str, since: _dt.datetime = _dt.datetime(1970, 1, 1), until: _dt.datetime = _dt.datetime(9999, 1, 1)
) -> DataFrame:
    """A parameterized SQL query over the feed log: events and distinct posts per OS and hour of the day."""
    return run_sql(spark, {"feed_actions": read_feed(spark, base)}, _BUSY_HOURS_SQL, {"since": since, "until": until})


def _activity(spark: SparkSession, base: str) -> DataFrame:
    """Likes and views per date and user over the whole feed log."""
    return read_feed(spark, base).groupBy(F.to_date("event_time").alias("event_date"), "user_id").agg(
        count_action("action", "like").cast("long").alias("likes"), count_action("action", "view").cast("long").alias("views")
    )


def append_table(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Appends all per-user daily feed activity to a table of the catalog and returns the table.

    The table is created if absent; without a name a new one is made in the shared folder.
    """
    rows = _activity(spark, base)
    location = None
    if table is None:
        location = fresh_dir(spark, "appended")
        table = location.rpartition("/")[2].replace("-", "_")
    named_tables.create_table(spark, table, rows.schema, location=location)
    named_tables.append(rows, table)
    return spark.table(table).select(*rows.columns)


def project(spark: SparkSession, base: str) -> DataFrame:
    """Three columns of the feed log; only they are read from the files."""
    return read_feed(spark, base).select("user_id", "action", "event_time")


def rename(spark: SparkSession, base: str) -> DataFrame:
    """Message rows with the sender's id named as such."""
    return read_messages(spark, base).withColumnRenamed("user_id", "sender_id").select("sender_id", "receiver_id", "event_time")


def add_literal(spark: SparkSession, base: str) -> DataFrame:
    """Per-user daily feed activity stamped with a dimension name."""
    return _activity(spark, base).select("event_date", F.lit("all").alias("dimension"), "user_id", "likes", "views")


def filter_day(spark: SparkSession, base: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Feed rows of one day; the date test reaches the scan as a time range."""
    return read_feed(spark, base).where(on_date("event_time", day))


def filter_date_range(spark: SparkSession, base: str, start: _dt.date = WEEK[0], end: _dt.date = WEEK[1]) -> DataFrame:
    """Feed rows of a date range, both ends included."""
    return read_feed(spark, base).where(between_dates("event_time", start, end))


def filter_in(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows of experiment groups 1 and 2."""
    return read_feed(spark, base).where(F.col("exp_group").isin(1, 2))


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    """Unit-table rows of each experiment's control group."""
    feed, exps = read_feed(spark, base), read_experiments(spark, base)
    units = metrics.add_role(metrics.user_ctr(feed, exps), exps)
    return units.where(F.col("role") == "control").drop("role")


def drop_null(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows without any NULL value."""
    return read_feed(spark, base).na.drop("any")


def cast(spark: SparkSession, base: str) -> DataFrame:
    """Daily feed counts with the date cast from the timestamp and counts as BIGINT."""
    feed = read_feed(spark, base)
    return feed.groupBy(F.to_date("event_time").alias("date")).agg(
        count_action("action", "like").cast("long").alias("likes"),
        count_action("action", "view").cast("long").alias("views"),
    )


def join_full_activity(spark: SparkSession, base: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Feed and messenger metrics of one day joined per user, absent sides as 0."""
    return activity.user_activity(read_feed(spark, base), read_messages(spark, base), day)


def join_inner_activity(spark: SparkSession, base: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Users of one day with both feed rows and sent messages, labelled from that day's rows; those without an OS give none."""
    groups = activity.feed_activity_labelled(read_feed(spark, base), day, NOTEBOOK_ADULT_FROM, NOTEBOOK_OLD_FROM)
    groups = groups.where("os is not null")
    senders = activity.message_activity(read_messages(spark, base), day, how="left")
    return groups.join(senders, "user_id", "inner")


def agg_count(spark: SparkSession, base: str) -> DataFrame:
    """Messages per sender and date."""
    m = read_messages(spark, base)
    return m.groupBy(F.to_date("event_time").alias("event_date"), "user_id").agg(F.count("*").alias("messages"))


def agg_count_nonnull(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL values of each unit-table column per experiment group."""
    feed, exps = read_feed(spark, base), read_experiments(spark, base)
    units = metrics.user_ctr(feed, exps)
    cols = ["user_id", "likes", "views", "ctr"]
    return units.groupBy("experiment_id", "exp_group").agg(*[F.count(c).alias(c) for c in cols])


def sort(spark: SparkSession, base: str) -> DataFrame:
    """Daily feed KPIs ordered by date."""
    return kpis_by_date(read_feed(spark, base)).orderBy("date")


def limit(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` users with the most views over the whole log (ties broken by user id)."""
    views = _activity(spark, base).groupBy("user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    return views.orderBy(F.col("views").desc(), F.col("user_id")).limit(n)


def fn_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Message rows with their event date."""
    m = read_messages(spark, base)
    return m.select("user_id", "receiver_id", "event_time", F.to_date("event_time").alias("event_date"))


def fn_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw age in the feed with its band under both cut-point sets."""
    ages = read_feed(spark, base).select("age").distinct()
    return ages.select(
        "age",
        age_band("age").alias("band"),
        age_band("age", NOTEBOOK_ADULT_FROM, NOTEBOOK_OLD_FROM).alias("band_over_65"),
    )


def fn_gender_label(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw gender code in both logs with its label."""
    g = read_feed(spark, base).select("gender").unionByName(read_messages(spark, base).select("gender")).distinct()
    return g.select("gender", gender_label("gender").alias("label"))


def fn_poisson_weight(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Frequency of each Poisson(1) weight drawn for the unit-table users over their experiment's replicates,
    with the share expected under Poisson(1)."""
    feed, exps = read_feed(spark, base), read_experiments(spark, base)
    exps = exps.where("kind = 'ab'")
    counts = broadcast_if_small(exps.select("experiment_id", "replicates"))
    units = metrics.user_ctr(feed, exps).select("experiment_id", "exp_group", "user_id").join(counts, "experiment_id")
    draws = units.repartition(shuffle_partitions(spark)).select("*", F.explode(F.sequence(F.lit(1), F.col("replicates"))).alias("replicate"))
    w = draws.select(poisson_weight(unit_uniform(F.lit(seed), "experiment_id", "exp_group", "user_id", "replicate")).alias("weight"))
    counts = w.groupBy("weight").agg(F.count("*").alias("n"))
    # The weight table has one row per drawn value (about twenty), so one window over it is cheap.
    total = F.sum("n").over(Window.partitionBy())
    # P(K = k) = e^-1 / k! for Poisson(1).
    expected = F.exp(F.lit(-1.0)) / F.factorial(F.col("weight"))
    return counts.select("weight", "n", (F.col("n") / total).alias("share"), expected.alias("expected_share"))
