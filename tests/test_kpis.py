"""KPI changes across missing days and zero baselines, and the report text."""

import datetime as dt

from feedscope.operators import kpis
from feedscope.sources.tables import FEED_SCHEMA


def feed(spark, days):
    rows = []
    for day, views, likes in days:
        t = dt.datetime(day.year, day.month, day.day, 12)
        rows += [(1, 10, "view", t, 0, 30, "iOS", 0, t)] * views
        rows += [(2, 11, "like", t, 1, 30, "iOS", 0, t)] * likes
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_changes_use_calendar_days(spark):
    d = dt.date(2023, 1, 10)
    f = feed(spark, [(d - dt.timedelta(days=7), 4, 0), (d - dt.timedelta(days=2), 5, 1), (d, 8, 2)])
    ch = {r.metric: r for r in kpis.kpi_changes(kpis.kpis_by_date(f)).collect() if r.date == d}
    assert ch["views"].day_ago is None and ch["views"].change_day is None
    assert ch["views"].week_ago == 4.0 and ch["views"].change_week == 1.0
    assert ch["likes"].week_ago == 0.0 and ch["likes"].change_week is None
    assert ch["ctr"].change_week is None


def test_report_text_layout(spark):
    d = dt.date(2023, 1, 10)
    f = feed(spark, [(d - dt.timedelta(days=1), 4, 2), (d, 8, 2)])
    daily = kpis.kpis_by_date(f)
    text = {r.date: r.text for r in kpis.kpi_report_text(daily, kpis.kpi_changes(daily)).collect()}[d]
    lines = text.split("\n")
    assert len(lines) == 8
    assert lines[0] == "Report for      2023-01-10"
    assert lines[1] == "Events:         10"
    assert lines[2] == "DAU:            2 (+0.00% to day ago, n/a to week ago)"
    assert lines[3] == "Likes:          2 (+0.00% to day ago, n/a to week ago)"
    assert lines[4] == "Views:          8 (+100.00% to day ago, n/a to week ago)"
    assert lines[5] == "CTR:            25.00% (-50.00% to day ago, n/a to week ago)"
    assert lines[7] == "Likes per user: 1.00 (+0.00% to day ago, n/a to week ago)"


def test_daily_kpis_window_and_dirty_actions(spark):
    d = dt.date(2023, 2, 1)
    f = feed(spark, [(d - dt.timedelta(days=9), 1, 1), (d - dt.timedelta(days=8), 2, 0), (d - dt.timedelta(days=1), 3, 1)])
    t = dt.datetime(2023, 1, 31, 9)
    dirty = spark.createDataFrame([(3, 12, "Like", t, 0, 30, "iOS", 0, t), (3, 12, None, t, 0, 30, "iOS", 0, t)], FEED_SCHEMA)
    rows = {r.date: r for r in kpis.daily_kpis(f.unionByName(dirty), d).collect()}
    assert sorted(rows) == [dt.date(2023, 1, 24), dt.date(2023, 1, 31)]
    last = rows[dt.date(2023, 1, 31)]
    assert (last.dau, last.likes, last.views, last.events) == (3, 1, 3, 4)
    assert rows[dt.date(2023, 1, 24)].ctr == 0.0


def test_alerts_are_written_per_date_and_replaced_on_rerun(spark, tmp_path):
    import os

    from feedscope.operators.alerts import anomaly_flags, daily_activity_metrics
    from feedscope.plans.kpis import kpi_anomaly_alerts
    from feedscope.sources.tables import MESSAGE_SCHEMA

    start = dt.date(2023, 1, 1)
    days = [(start + dt.timedelta(days=i), 10 + (i % 2), 2) for i in range(12)]
    days.append((start + dt.timedelta(days=12), 60, 2))  # a made-up spike in views on the last day
    f = feed(spark, days)
    m = spark.createDataFrame([], MESSAGE_SCHEMA)
    flags = anomaly_flags(daily_activity_metrics(f, m)).collect()
    spike = [r for r in flags if r.metric == "views" and r.date == start + dt.timedelta(days=12)]
    assert len(spike) == 1 and spike[0].is_anomaly and spike[0].alert.startswith("feed views on 2023-01-13")
    assert not any(r.is_anomaly for r in flags if r.date < start + dt.timedelta(days=12) and r.metric == "views")
    base = tmp_path / "tables"
    f.write.parquet(str(base / "feed_actions.parquet"))
    m.write.parquet(str(base / "message_actions.parquet"))
    out = str(tmp_path / "alerts")
    kpi_anomaly_alerts(spark, str(base), alert_dir=out).collect()
    first = sorted(tuple(r) for r in spark.read.parquet(out).select("date", "source", "metric").collect())
    kpi_anomaly_alerts(spark, str(base), alert_dir=out).collect()
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("date", "source", "metric").collect()) == first
    assert ("2023-01-13" in " ".join(os.listdir(out)))
