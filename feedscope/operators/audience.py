"""The audience: where each week's active users came from, how many users any dates reached, and whether newcomers stay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import safe_ratio
from feedscope.session import materialize


def weekly_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week (its Monday): active, new, retained, returned and gone users.

    A user is active in a week with a feed row or a sent message. The logs are
    reduced to one row per user and week first, so heavy accounts are small
    from the first shuffle on. Weeks without activity between the first and the last are included.
    """
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week")
    pairs = feed.select("user_id", week).union(messages.select("user_id", week)).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(by_user), F.lead("week").over(by_user)
    seen = pairs.select(
        "week",
        F.when(before.isNull(), "new").when(before == F.date_sub("week", 7), "retained").otherwise("returned").alias("came"),
        F.coalesce(after != F.date_add("week", 7), F.lit(True)).alias("leaves"),
    )
    came = seen.groupBy("week").agg(F.count("*").alias("active"), *(F.count_if(F.col("came") == c).alias(c) for c in ("new", "retained", "returned")))
    gone = seen.where("leaves").groupBy(F.date_add("week", 7).alias("week")).agg(F.count("*").alias("gone"))
    # One row per calendar week from here on.
    span = came.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null")
    weeks = span.select(F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week"))
    counts = ("active", "new", "retained", "returned", "gone")
    return weeks.join(came, "week", "left").join(gone, "week", "left").select("week", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


def active_dates(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct ``user_id, date, app``: the feed with any row, the messenger with a sent message.

    Stored, this table answers distinct counts over any dates without the logs, however the users are numbered.
    """
    day = F.to_date("event_time").alias("date")
    in_app = lambda log, app: log.select("user_id", day, F.lit(app).alias("app"))
    return in_app(feed, "feed").union(in_app(messages, "messenger")).distinct()


def daily_user_bitmaps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each date's active users per app as bitmaps of 32,768 user ids: ``date, app, bucket, users``.

    A smaller form of ``active_dates`` for ``reach_between``, as bitmaps merge exactly. It is
    made for densely numbered users; an id far from all others takes a bitmap (4 KB) of its own.
    """
    place = active_dates(feed, messages).select("date", "app", F.bitmap_bucket_number("user_id").alias("bucket"), F.bitmap_bit_position("user_id").alias("place"))
    return place.groupBy("date", "app", "bucket").agg(F.bitmap_construct_agg("place").alias("users"))


def _with_any_app(stored: DataFrame) -> DataFrame:
    return stored.withColumn("app", F.explode(F.array("app", F.lit("any"))))


def reach_between(stored: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Distinct users active at least once from ``start`` to ``end``, per app and in any; apps without activity give no row.

    ``stored`` is a table of ``active_dates`` or of ``daily_user_bitmaps``.
    """
    inside = _with_any_app(stored.where(F.col("date").between(F.lit(start), F.lit(end))))
    if "user_id" in stored.columns:
        return inside.select("app", "user_id").distinct().groupBy("app").agg(F.count("*").alias("users"))
    merged = inside.groupBy("app", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
    return merged.groupBy("app").agg(F.sum("n").alias("users"))


def reach_by_date(active: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Per date and app (``feed``, ``messenger``, ``any``): distinct users of the last day, week and month, and ``stickiness`` = dau / mau.

    ``active`` is a table of ``active_dates``. Covers every date from its first to its last, also those without activity.
    """
    span = active.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    # A user counts from each active date on until the window ends or the next active date takes over. So only
    # the days in between matter, and few rows are left to carry to later dates.
    days = _with_any_app(active).select("app", "user_id", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("app", "user_id").orderBy("date"))
    gap = F.least(F.coalesce(F.date_diff(following, "date"), F.lit(month)), F.lit(month)).alias("gap")
    alike = days.select("app", "date", gap).groupBy("app", "date", "gap").agg(F.count("*").alias("n"))
    carried = alike.select("app", "date", "n", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("age"))
    within = lambda days: F.sum(F.when(F.col("age") < days, F.col("n")))
    counts = carried.groupBy(F.date_add("date", F.col("age")).alias("date"), "app").agg(
        within(1).alias("dau"), within(week).alias("wau"), within(month).alias("mau")
    )
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"), F.array(*map(F.lit, ("feed", "messenger", "any"))).alias("apps"))
    full = dates.select("date", F.explode("apps").alias("app")).join(counts, ["date", "app"], "left")
    full = full.select("date", "app", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dau", "wau", "mau")))
    return full.withColumn("stickiness", safe_ratio("dau", "mau"))


def retention_cohorts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per first active date and number of days later: the cohort's users, those active again that day, and their share.

    Every day up to the last one with any activity has a row, also where nobody came back.
    """
    pairs = active_dates(feed, messages).select("user_id", "date").distinct()
    first = F.min("date").over(Window.partitionBy("user_id")).alias("cohort_date")
    # At most one row for each pair of dates from here on.
    active = materialize(pairs.select("date", first).groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day")).agg(F.count("*").alias("active")), "cohorts")
    last = F.lit(active.agg(F.max(F.date_add("cohort_date", F.col("day")))).first()[0])
    grid = active.where("day = 0").select("cohort_date", F.col("active").alias("users"), F.explode(F.sequence(F.lit(0), F.date_diff(last, "cohort_date"))).alias("day"))
    full = grid.join(active, ["cohort_date", "day"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return full.select("cohort_date", "day", "users", "active", safe_ratio("active", "users").alias("retention"))
