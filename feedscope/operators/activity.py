"""Per-user activity and profiles: the inputs of every slice.

All aggregations run before joins, so each join pairs tables with at most a few
rows per user and no hot key survives into a shuffle join. Distinct counts are
written as two-level aggregations (first per pair, then per user), which keeps a
heavily messaged account spread over many tasks in the first shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import age_band, count_action, gender_label, on_date, safe_ratio

METRICS = ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")


def _labelled(df: DataFrame, adult_from: int = 20, old_from: int = 60) -> DataFrame:
    return df.select(
        "user_id",
        age_band("age", adult_from, old_from).alias("age"),
        gender_label("gender").alias("gender"),
        F.col("os"),
    )


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (user, age band, gender label, OS) over all history.

    Feed attributes win; senders that never appear in the feed add the
    combinations from their message rows. Receivers contribute nothing. Both
    logs are reduced to distinct combinations before the anti-join, so a
    heavy sender is a few rows by the time it meets the join.
    """
    from_feed = _labelled(feed).distinct()
    # Derived from the profile rows, so the feed history is scanned once.
    feed_users = from_feed.select("user_id").distinct()
    from_messages = _labelled(messages).distinct().join(feed_users, "user_id", "left_anti")
    return from_feed.unionByName(from_messages)


def _latest_row(df: DataFrame) -> DataFrame:
    order = F.struct("event_time", "ingested_at")
    return df.groupBy("user_id").agg(F.max_by(F.struct("age", "gender", "os", "event_time"), order).alias("r"))


def user_profiles_latest(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One profile per user from the user's latest event (ties on the later ingestion).

    Each log is first reduced to its latest row per user (a partial aggregate),
    then senders already seen in the feed are dropped.
    """
    from_feed = _latest_row(feed)
    from_messages = _latest_row(messages).join(from_feed.select("user_id"), "user_id", "left_anti")
    latest = from_feed.unionByName(from_messages)
    return latest.select(
        "user_id",
        age_band("r.age").alias("age"),
        gender_label("r.gender").alias("gender"),
        F.col("r.os").alias("os"),
        F.col("r.event_time").alias("last_seen"),
    )


def messenger_only_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Senders who never appear as a feed user."""
    senders = messages.select("user_id").distinct()
    return senders.join(feed.select("user_id").distinct(), "user_id", "left_anti")


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Users with several profile rows, with the number of distinct values per attribute."""
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count("*").alias("profile_rows"),
            F.count_distinct("age").alias("age_values"),
            F.count_distinct("gender").alias("gender_values"),
            # A NULL os is a value of its own.
            (F.count_distinct("os") + F.max(F.col("os").isNull().cast("long"))).alias("os_values"),
        )
        .where(F.col("profile_rows") >= 2)
    )


def unprofiled_receivers(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date: all messages, those sent to ids never seen as a feed user or sender, and such ids."""
    known = feed.select("user_id").unionByName(messages.select("user_id")).distinct()
    per_receiver = messages.groupBy(F.to_date("event_time").alias("event_date"), "receiver_id").agg(
        F.count("*").alias("n")
    )
    unknown = per_receiver.join(known.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_anti")
    totals = per_receiver.groupBy("event_date").agg(F.sum("n").alias("total_messages"))
    lost = unknown.groupBy("event_date").agg(
        F.sum("n").alias("unprofiled_messages"), F.count("*").alias("unprofiled_receivers")
    )
    return (
        totals.join(lost, "event_date", "left")
        .select(
            "event_date",
            F.col("total_messages").cast("long"),
            F.coalesce(F.col("unprofiled_messages"), F.lit(0)).cast("long").alias("unprofiled_messages"),
            F.coalesce(F.col("unprofiled_receivers"), F.lit(0)).cast("long").alias("unprofiled_receivers"),
        )
    )


def _dated(df: DataFrame, start, end: _dt.date | None) -> DataFrame:
    """Rows dated ``start`` (a date or a list of dates), or from ``start`` to ``end`` inclusive."""
    if isinstance(start, (list, tuple, set, frozenset)):
        days = sorted(start)
        d = F.to_date("event_time")
        # The enclosing range reaches the scan; the list keeps only the named dates.
        return df.where((d >= F.lit(days[0])) & (d <= F.lit(days[-1])) & d.isin(days))
    if end is None or end == start:
        return df.where(on_date("event_time", start))
    d = F.to_date("event_time")
    return df.where((d >= F.lit(start)) & (d <= F.lit(end)))


def feed_activity(feed: DataFrame, day: _dt.date, end: _dt.date | None = None, keep_date: bool = False) -> DataFrame:
    """Likes and views per user (and date) for a day or an inclusive date range."""
    keys = [F.to_date("event_time").alias("event_date")] if keep_date else []
    return _dated(feed, day, end).groupBy(*keys, "user_id").agg(
        count_action("action", "like").alias("likes"), count_action("action", "view").alias("views")
    )


def feed_activity_labelled(feed: DataFrame, day: _dt.date, adult_from: int = 20, old_from: int = 66) -> DataFrame:
    """Likes and views per user and that day's (gender label, age band, OS)."""
    rows = _dated(feed, day, None).select(
        "user_id",
        gender_label("gender").alias("gender"),
        age_band("age", adult_from, old_from).alias("age"),
        "os",
        "action",
    )
    return rows.groupBy("user_id", "gender", "age", "os").agg(
        count_action("action", "like").alias("likes"), count_action("action", "view").alias("views")
    )


def message_activity(
    messages: DataFrame, day: _dt.date, end: _dt.date | None = None, how: str = "full", keep_date: bool = False
) -> DataFrame:
    """Messages sent and received per user, with distinct receivers and senders.

    ``how="full"`` keeps everyone who sent or received; ``how="left"`` keeps senders only.
    """
    m = _dated(messages, day, end).select(
        F.to_date("event_time").alias("event_date"), F.col("user_id").alias("sender"), F.col("receiver_id").alias("receiver")
    )
    pairs = m.groupBy("event_date", "sender", "receiver").agg(F.count("*").alias("n"))
    sent = pairs.groupBy("event_date", F.col("sender").alias("user_id")).agg(
        F.sum("n").alias("messages_sent"), F.count("*").alias("users_sent")
    )
    received = pairs.groupBy("event_date", F.col("receiver").alias("user_id")).agg(
        F.sum("n").alias("messages_received"), F.count("*").alias("users_received")
    )
    joined = sent.join(received, ["event_date", "user_id"], how)
    cols = ["messages_sent", "users_sent", "messages_received", "users_received"]
    out = joined.select(
        "event_date", "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )
    return out if keep_date else out.drop("event_date")


def user_activity(feed: DataFrame, messages: DataFrame, day: _dt.date, end: _dt.date | None = None) -> DataFrame:
    """Six metrics per active (date, user): a feed row or a message sent or received."""
    f = feed_activity(feed, day, end, keep_date=True)
    m = message_activity(messages, day, end, "full", keep_date=True)
    both = f.join(m, ["event_date", "user_id"], "full")
    return both.select(
        "event_date", "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in METRICS]
    )


def user_day(
    feed: DataFrame,
    messages: DataFrame,
    day: _dt.date,
    end: _dt.date | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Active users of a day (or date range) with their metrics and every profile row they hold.

    A user without a profile row keeps one row with NULL attributes.
    """
    prof = profiles if profiles is not None else user_profiles(feed, messages)
    act = user_activity(feed, messages, day, end)
    return act.join(prof, "user_id", "left").select(
        "event_date", "user_id", "age", "gender", "os", *METRICS
    )


def run_start(event_date: Column, run_hour: int = 11) -> Column:
    """Start of the daily run that covers ``event_date``: ``run_hour`` o'clock the next day."""
    return F.date_add(event_date, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(run_hour))


def _late_counts(df: DataFrame, log: str, run_hour: int) -> DataFrame:
    d = F.to_date("event_time")
    return df.groupBy(d.alias("event_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("ingested_at") > run_start(d, run_hour)).alias("late_count"),
    ).withColumn("log", F.lit(log))


def late_arrivals(feed: DataFrame, messages: DataFrame, run_hour: int = 11) -> DataFrame:
    """Per (event date, log): all rows and those ingested after the date's run started."""
    both = _late_counts(feed, "feed", run_hour).unionByName(_late_counts(messages, "message", run_hour))
    return both.select(
        "event_date", "log", "row_count", "late_count", safe_ratio("late_count", "row_count").alias("late_share")
    )


def late_dates(feed: DataFrame, messages: DataFrame, run_hour: int = 11) -> DataFrame:
    """Event dates with at least one feed or message row ingested after their run started."""
    return late_arrivals(feed, messages, run_hour).where(F.col("late_count") > 0).select("event_date").distinct()
