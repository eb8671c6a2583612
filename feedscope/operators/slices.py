"""Daily activity slices by gender label, age band and OS.

The three slices of a day are one grouping-sets aggregate over the per-user
table, so the user table is scanned once and the partial aggregation runs
map-side before the single shuffle on (date, dimension value).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import NOTEBOOK_ADULT_FROM, NOTEBOOK_OLD_FROM
from feedscope.operators.activity import (
    METRICS,
    feed_activity_labelled,
    message_activity,
    user_activity,
    user_profiles,
    user_profiles_latest,
)

DIMENSIONS = ("gender", "age", "os")
SLICE_COLUMNS = ("event_date", "dimension", "dimension_value", *METRICS)


def slice_metrics(
    df: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = ("event_date",),
) -> DataFrame:
    """Long-format sums of ``metrics`` per ``by`` keys and each dimension's values.

    Output: ``by`` columns, dimension, dimension_value, then the metric sums.
    NULL dimension values give no row.
    """
    by, dims = list(by), list(dimensions)
    sets = [[*by, d] for d in dims]
    agg = df.groupingSets(sets, *by, *dims).agg(
        *[F.sum(m).cast("long").alias(m) for m in metrics],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    dim_name = F.lit(None).cast("string")
    dim_value = F.lit(None).cast("string")
    for d in reversed(dims):
        chosen = F.col(f"_g_{d}") == 0
        dim_name = F.when(chosen, F.lit(d)).otherwise(dim_name)
        dim_value = F.when(chosen, F.col(d).cast("string")).otherwise(dim_value)
    out = agg.select(*by, dim_name.alias("dimension"), dim_value.alias("dimension_value"), *metrics)
    return out.where(F.col("dimension_value").isNotNull())


def daily_slices(
    feed: DataFrame,
    messages: DataFrame,
    day: _dt.date,
    end: _dt.date | None = None,
    profiles: DataFrame | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    profile: str = "all",
) -> DataFrame:
    """Slice rows for a day, or for every date of an inclusive range.

    Active users (a feed row, or a message sent or received on the date) are
    attached to every profile row they hold over all history; users without
    one are dropped, as the slice table cannot place them. With
    ``profile="latest"`` each user counts once, under the attributes of their
    latest event.
    """
    if profiles is not None:
        prof = profiles
    elif profile == "latest":
        prof = user_profiles_latest(feed, messages).drop("last_seen")
    else:
        prof = user_profiles(feed, messages)
    act = user_activity(feed, messages, day, end)
    placed = act.join(prof, "user_id", "inner")
    return slice_metrics(placed, dimensions).select(*SLICE_COLUMNS)


def daily_slices_both_active(feed: DataFrame, messages: DataFrame, day: _dt.date) -> DataFrame:
    """Notebook variant: users who used the feed and sent a message that day.

    Labels come from that day's feed rows (old above 65); each (user, labels)
    group carries the user's message totals of the day.
    """
    groups = feed_activity_labelled(feed, day, NOTEBOOK_ADULT_FROM, NOTEBOOK_OLD_FROM).where(F.col("os").isNotNull())
    senders = message_activity(messages, day, how="left")
    joined = groups.join(senders, "user_id", "inner").withColumn("event_date", F.lit(day))
    return slice_metrics(joined).select(*SLICE_COLUMNS)


def slice_of(slices: DataFrame, dimension: str) -> DataFrame:
    """The rows of one dimension."""
    return slices.where(F.col("dimension") == dimension)


def daily_slice(
    feed: DataFrame, messages: DataFrame, day: _dt.date, dimension: str, profiles: DataFrame | None = None
) -> DataFrame:
    """One dimension's slice of a day, aggregated for that dimension alone."""
    return daily_slices(feed, messages, day, profiles=profiles, dimensions=(dimension,))
