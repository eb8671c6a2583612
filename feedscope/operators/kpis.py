"""Daily feed KPIs, their day-on-day and week-on-week changes, and the report text.

The per-date table has one row per calendar date, so everything after the first
aggregate works on a few hundred rows at most; the heavy part is the scan and
the exact distinct counts, which Spark plans as partial aggregates per
(date, user) and (date, post) before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import count_action, pct_change, safe_ratio

CHANGE_METRICS = ("dau", "likes", "views", "ctr", "lpu", "posts")
SERIES_METRICS = ("dau", "posts", "likes", "views", "ctr", "lpu")


def kpis_by_date(feed: DataFrame, by: Sequence[str] = (), approx_rsd: float | None = None) -> DataFrame:
    """KPIs per date of event_time (and ``by`` keys) over every row of ``feed``.

    ``approx_rsd`` switches DAU and posts to HyperLogLog++ estimates with that
    relative standard deviation.
    """
    if approx_rsd is None:
        dau = F.count_distinct("user_id")
        posts = F.count_distinct("post_id")
    else:
        dau = F.approx_count_distinct("user_id", approx_rsd)
        posts = F.approx_count_distinct("post_id", approx_rsd)
    agg = feed.groupBy(F.to_date("event_time").alias("date"), *by).agg(
        dau.cast("long").alias("dau"),
        count_action("action", "like").alias("likes"),
        count_action("action", "view").alias("views"),
        posts.cast("long").alias("posts"),
    )
    return agg.select(
        "date",
        *by,
        "dau",
        "likes",
        "views",
        (safe_ratio("likes", "views") * 100.0).alias("ctr"),
        safe_ratio("likes", "dau").alias("lpu"),
        "posts",
        (F.col("likes") + F.col("views")).alias("events"),
    )


def report_window(as_of: _dt.date, days: int = 8) -> tuple[_dt.date, _dt.date]:
    """The ``days`` dates before ``as_of``: as_of - days to as_of - 1."""
    return as_of - _dt.timedelta(days=days), as_of - _dt.timedelta(days=1)


def daily_kpis(feed: DataFrame, as_of: _dt.date, days: int = 8, by: Sequence[str] = ()) -> DataFrame:
    """KPIs for the ``days`` dates before ``as_of``; the date filter reaches the scan."""
    start, end = report_window(as_of, days)
    d = F.to_date("event_time")
    return kpis_by_date(feed.where((d >= F.lit(start)) & (d <= F.lit(end))), by)


def kpi_long(kpis: DataFrame, metrics: Sequence[str] = CHANGE_METRICS, by: Sequence[str] = ()) -> DataFrame:
    """(date, metric, value) with every value cast to double."""
    return kpis.select("date", *by, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["date", *by], list(metrics), "metric", "value"
    )


def kpi_changes(
    kpis: DataFrame, lags: Sequence[int] = (1, 7), by: Sequence[str] = (), metrics: Sequence[str] = CHANGE_METRICS
) -> DataFrame:
    """Relative change of each metric against the same metric ``lag`` calendar days earlier.

    The baseline is looked up by calendar distance (a range frame on the day
    number), so a missing date gives NULL instead of the previous present row.
    """
    long = kpi_long(kpis, metrics, by=by)
    w = Window.partitionBy("metric", *by).orderBy(F.unix_date("date"))
    names = {1: "day_ago", 7: "week_ago"}
    out = long
    for lag in lags:
        name = names.get(lag, f"lag_{lag}")
        out = out.withColumn(name, F.max("value").over(w.rangeBetween(-lag, -lag)))
    for lag in lags:
        name = names.get(lag, f"lag_{lag}")
        change = {"day_ago": "change_day", "week_ago": "change_week"}.get(name, f"change_{lag}")
        out = out.withColumn(change, pct_change("value", name))
    return out


def kpi_series(kpis: DataFrame) -> DataFrame:
    """The six charted series as a long (date, metric, value) table."""
    return kpi_long(kpis, SERIES_METRICS)


def _signed_pct(c: Column) -> Column:
    # Round to hundredths of a percent first, then print with a sign.
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_string("%+.2f%%", F.round(c * 100.0, 2)))


def _num2(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2f", F.round(c, 2)))


def _count(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("n/a")).otherwise(c.cast("long").cast("string"))


def kpi_report_text(kpis: DataFrame, changes: DataFrame) -> DataFrame:
    """One eight-line summary per date: the values with changes to a day and a week ago."""
    wide = changes.groupBy("date").pivot("metric", list(CHANGE_METRICS)).agg(
        F.first("change_day").alias("d"), F.first("change_week").alias("w")
    )
    j = kpis.join(wide, "date", "inner")

    def line(label: str, value: Column, metric: str) -> Column:
        return F.concat(
            F.rpad(F.lit(label), 16, " "),
            value,
            F.lit(" ("),
            _signed_pct(F.col(f"{metric}_d")),
            F.lit(" to day ago, "),
            _signed_pct(F.col(f"{metric}_w")),
            F.lit(" to week ago)"),
        )

    ctr_text = F.when(F.col("ctr").isNull(), F.lit("n/a")).otherwise(F.concat(_num2(F.col("ctr")), F.lit("%")))
    text = F.concat_ws(
        "\n",
        F.concat(F.rpad(F.lit("Report for"), 16, " "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.rpad(F.lit("Events:"), 16, " "), _count(F.col("events"))),
        line("DAU:", _count(F.col("dau")), "dau"),
        line("Likes:", _count(F.col("likes")), "likes"),
        line("Views:", _count(F.col("views")), "views"),
        line("CTR:", ctr_text, "ctr"),
        line("Posts:", _count(F.col("posts")), "posts"),
        line("Likes per user:", _num2(F.col("lpu")), "lpu"),
    )
    return j.select("date", text.alias("text"))


MESSAGE_METRICS = ("senders", "receivers", "messages", "messages_per_sender")


def message_kpis_by_date(messages: DataFrame) -> DataFrame:
    """Messenger KPIs per date: senders, receivers, messages and messages per sender."""
    agg = messages.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count("*").alias("messages"),
    )
    return agg.select(
        "date",
        F.col("senders").cast("long"),
        F.col("receivers").cast("long"),
        F.col("messages").cast("long"),
        safe_ratio("messages", "senders").alias("messages_per_sender"),
    )


def app_activity_by_date(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users active per date in the feed only, the messenger only (as senders), both, and in total.

    Each (date, user) pair is tagged with the products it used, then counted;
    no distinct count has to merge across the two logs.
    """
    d = F.to_date("event_time").alias("date")
    f = feed.select(d, "user_id").distinct().withColumn("_f", F.lit(1))
    m = messages.select(d, "user_id").distinct().withColumn("_m", F.lit(1))
    both = f.join(m, ["date", "user_id"], "full")
    agg = both.groupBy("date").agg(
        F.count_if(F.col("_f").isNotNull() & F.col("_m").isNull()).alias("feed_only"),
        F.count_if(F.col("_f").isNull() & F.col("_m").isNotNull()).alias("messenger_only"),
        F.count_if(F.col("_f").isNotNull() & F.col("_m").isNotNull()).alias("both"),
        F.count("*").alias("total"),
    )
    return agg.select("date", *[F.col(c).cast("long") for c in ("feed_only", "messenger_only", "both", "total")])


def _hundredths(over: Column, under: Column) -> Column:
    """``over / under`` as text with two decimals, halves away from zero; both are whole and not negative."""
    scaled = F.floor((over * 200 + under) / (under * 2)).cast("decimal(38,0)")
    return F.concat(F.floor(scaled / 100).cast("long").cast("string"), F.lit("."), F.lpad((scaled % 100).cast("int").cast("string"), 2, "0"))


def message_report_text(kpis: DataFrame) -> DataFrame:
    """One five-line text per date from ``message_kpis_by_date``: messenger KPIs with changes to a day and a week ago.

    Changes are worked out on whole numbers, so exact halves round away from zero.
    """
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    facts = kpis.select("date", *(F.struct(whole(a).alias("n"), (whole(b) if b else F.lit(1).cast("decimal(18,0)")).alias("d")).alias(name)
                                  for name, a, b in (("messages", "messages", None), ("senders", "senders", None), ("receivers", "receivers", None), ("rate", "messages", "senders"))))
    names = ("messages", "senders", "receivers", "rate")
    earlier = lambda days: facts.select(F.date_add("date", days).alias("date"), *(F.col(c).alias(f"{c}_{days}") for c in names))
    joined = facts.join(earlier(1), "date", "left").join(earlier(7), "date", "left")

    def change(name: str, days: int) -> Column:
        now, then = F.col(name), F.col(f"{name}_{days}")
        up, base = now["n"] * then["d"] - then["n"] * now["d"], then["n"] * now["d"]
        text = F.concat(F.when(up < 0, "-").otherwise("+"), _hundredths(F.abs(up) * 100, base), F.lit("%"))
        return F.when(then.isNull(), "n/a").otherwise(text)

    def line(label: str, name: str, value: Column) -> Column:
        return F.concat(F.rpad(F.lit(label), 16, " "), value, F.lit(" ("), change(name, 1), F.lit(" to day ago, "), change(name, 7), F.lit(" to week ago)"))

    count = lambda name: F.col(name)["n"].cast("long").cast("string")
    text = F.concat_ws(
        "\n",
        F.concat(F.rpad(F.lit("Report for"), 16, " "), F.date_format("date", "yyyy-MM-dd")),
        line("Messages:", "messages", count("messages")), line("Senders:", "senders", count("senders")),
        line("Receivers:", "receivers", count("receivers")), line("Per sender:", "rate", _hundredths(F.col("rate")["n"], F.col("rate")["d"])),
    )
    return joined.select(F.col("date").alias("report_date"), text.alias("text"))
