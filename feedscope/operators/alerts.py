"""Anomaly flags on daily feed and messenger metrics.

Each (date, source, metric) value is compared with the same metric over the
``window`` calendar days before it: a value outside mean +- ``threshold``
standard deviations is an anomaly. The per-date tables are one row per day, so
the trailing windows run on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import count_action, safe_ratio

ALERT_COLUMNS = (
    "date", "source", "metric", "value", "baseline_mean", "baseline_std", "baseline_days",
    "z_score", "lower_bound", "upper_bound", "is_anomaly", "alert",
)


def daily_activity_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(date, source, metric, value) for feed and messenger activity per day."""
    f = feed.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_distinct("user_id").cast("double").alias("dau"),
        count_action("action", "view").cast("double").alias("views"),
        count_action("action", "like").cast("double").alias("likes"),
    ).withColumn("ctr", safe_ratio("likes", "views") * 100.0)
    m = messages.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_distinct("user_id").cast("double").alias("senders"),
        F.count("*").cast("double").alias("messages"),
    )
    fl = f.unpivot(["date"], ["dau", "views", "likes", "ctr"], "metric", "value").withColumn("source", F.lit("feed"))
    ml = m.unpivot(["date"], ["senders", "messages"], "metric", "value").withColumn("source", F.lit("messenger"))
    return fl.unionByName(ml)


def anomaly_flags(
    metrics: DataFrame, window: int = 7, threshold: float = 3.0, min_days: int = 5
) -> DataFrame:
    """Flags values outside the trailing mean +- threshold x standard deviation."""
    w = Window.partitionBy("source", "metric").orderBy(F.unix_date("date")).rangeBetween(-window, -1)
    b = metrics.select(
        "date", "source", "metric", "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_std"),
        F.count("value").over(w).alias("baseline_days"),
    )
    enough = (F.col("baseline_days") >= min_days) & F.col("value").isNotNull()
    lower = F.col("baseline_mean") - threshold * F.col("baseline_std")
    upper = F.col("baseline_mean") + threshold * F.col("baseline_std")
    z = F.when(enough & (F.col("baseline_std") > 0), (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std"))
    flagged = b.select(
        "date", "source", "metric", "value", "baseline_mean", "baseline_std", "baseline_days",
        z.alias("z_score"),
        F.when(enough, lower).alias("lower_bound"),
        F.when(enough, upper).alias("upper_bound"),
        F.coalesce(enough & ((F.col("value") < lower) | (F.col("value") > upper)), F.lit(False)).alias("is_anomaly"),
    )
    text = F.format_string(
        "%s %s on %s is %.2f, outside %.2f to %.2f (z = %.1f)",
        F.col("source"), F.col("metric"), F.date_format("date", "yyyy-MM-dd"), F.col("value"),
        F.col("lower_bound"), F.col("upper_bound"), F.coalesce(F.col("z_score"), F.lit(float("nan"))),
    )
    return flagged.withColumn("alert", F.when(F.col("is_anomaly"), text)).select(*ALERT_COLUMNS)
