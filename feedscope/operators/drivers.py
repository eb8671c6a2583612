"""What drove a metric's change: each value's share in it, by gender label, age band and OS."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import age_band, count_action, gender_label, safe_ratio
from feedscope.functions.joins import broadcast_if_small
from feedscope.session import materialize

LAGS = {"value": 0, "day_ago": 1, "week_ago": 7}


def daily_values(log: DataFrame, users: str, counts: Mapping[str, Column]) -> DataFrame:
    """Per date, dimension and value the log shows: distinct users and ``counts``; dimension ``all`` has the undivided totals."""
    date = F.to_date("event_time").alias("date")
    attributes = {"gender": gender_label("gender"), "age": age_band("age"), "os": F.col("os")}
    labels = [c.alias(n) for n, c in attributes.items()]
    # A user's sets of attributes on a date stay together in one row, and users who show the same sets are counted as one.
    # So few rows are left to multiply by dimension.
    sets = log.select(date, "user_id", *labels).distinct().groupBy("date", "user_id").agg(F.array_sort(F.collect_set(F.struct(*attributes))).alias("sets"))
    alike = sets.groupBy("date", "sets").agg(F.count("*").alias(users))
    summed = log.groupBy(date, *labels).agg(*(c.alias(n) for n, c in counts.items()))

    def place(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("dimension_value"))

    def shown(dimension: str) -> Column:
        return F.transform(F.array_distinct(F.col(f"sets.{dimension}")), lambda value: place(dimension, value))

    everyone = place("all", F.lit(None))
    by_users = alike.select("date", users, *(F.lit(0).alias(c) for c in counts), F.inline(F.concat(F.array(everyone), *map(shown, attributes))))
    by_rows = summed.select("date", F.lit(0).alias(users), *counts, F.inline(F.array(everyone, *(place(n, F.col(n)) for n in attributes))))
    return by_users.union(by_rows).groupBy("date", "dimension", "dimension_value").agg(*(F.sum(c).alias(c) for c in (users, *counts)))


def change_drivers(daily: DataFrame, metrics: list[str]) -> DataFrame:
    """Per date, metric, dimension and value: the metric now, a day and a week ago, and the value's effect on its change.

    Each date's values are also carried to the dates one and seven days later, so a value that vanished still has a
    row. An effect is the value's change over the metric's undivided total of the earlier date. For metrics
    that add up, a dimension's effects sum to the metric's relative change.
    """
    daily = materialize(daily, "daily-values")
    later = F.explode(F.array(*(F.struct(F.lit(name).alias("seen"), F.lit(lag).alias("lag")) for name, lag in LAGS.items()))).alias("l")
    carried = daily.select("*", later).withColumn("date", F.date_add("date", F.col("l.lag")))
    at = lambda name, metric: F.sum(F.when(F.col("l.seen") == name, F.col(metric))).alias(f"{metric}_{name}")
    met = carried.groupBy("date", "dimension", "dimension_value").agg(*(at(name, m) for name in LAGS for m in metrics))
    # The totals say which dates the log covers; there is one row per date.
    totals = met.where("dimension = 'all'").select("date", *(F.col(f"{m}_{name}").alias(f"{m}_{name}_all") for name in LAGS for m in metrics))
    totals = broadcast_if_small(materialize(totals, "daily-totals"))
    joined = met.where("dimension <> 'all'").join(totals, "date")

    def row(metric: str) -> Column:
        total = {name: F.col(f"{metric}_{name}_all") for name in LAGS}
        value = {name: F.when(total[name].isNotNull(), F.coalesce(F.col(f"{metric}_{name}"), F.lit(0))) for name in LAGS}
        effects = {e: safe_ratio(value["value"] - value[name], total[name]) for e, name in (("effect_day", "day_ago"), ("effect_week", "week_ago"))}
        return F.struct(F.lit(metric).alias("metric"), *(c.cast("long").alias(n) for n, c in value.items()), *(c.alias(n) for n, c in effects.items()))

    covered = joined.where(F.col(f"{metrics[0]}_value_all").isNotNull())
    out = covered.select("date", "dimension", "dimension_value", F.explode(F.array(*map(row, metrics))).alias("m"))
    return out.select("date", "m.metric", "dimension", "dimension_value", "m.value", "m.day_ago", "m.week_ago", "m.effect_day", "m.effect_week")


def kpi_change_drivers(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Drivers of users, likes and views in the feed, and of senders and messages in the messenger."""
    seen = daily_values(feed, "dau", {"likes": count_action("action", "like"), "views": count_action("action", "view")})
    sent = daily_values(messages, "senders", {"messages": F.count("*")})
    return change_drivers(seen, ["dau", "likes", "views"]).unionByName(change_drivers(sent, ["senders", "messages"]))
