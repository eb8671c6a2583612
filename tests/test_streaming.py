"""Stream jobs give the batch answer however the input is cut into files, and survive restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedscope.operators import activity, kpis, slices
from feedscope.streaming import jobs


def split_files(df, parts, order_col="ingested_at"):
    """Writes ``df`` as ``parts`` files in arrival order, oldest first."""
    d = tempfile.mkdtemp(prefix="stream-in-")
    ranked = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(os.path.join(d, f"part{b:03d}"))
        os.utime(os.path.join(d, f"part{b:03d}"))
    return d


def rows(df, cols):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect())


def test_stream_kpis_and_user_day_match_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(f"{base}/feed_actions.parquet")
    messages = spark.read.parquet(f"{base}/message_actions.parquet")
    fdir = split_files(feed, 3)
    mdir = split_files(messages, 2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = jobs.stream_daily_kpis(spark, fdir + "/*", work, files_per_batch=1)
    expected = kpis.kpis_by_date(feed)
    cols = ["date", "dau", "likes", "views", "ctr", "lpu", "posts", "events"]
    assert rows(got, cols) == rows(expected, cols)
    # A second run on the same checkpoint finds nothing new and leaves the output as it was.
    again = jobs.stream_daily_kpis(spark, fdir + "/*", work, files_per_batch=1)
    assert rows(again, cols) == rows(expected, cols)

    ud = jobs.stream_user_day(spark, fdir + "/*", mdir + "/*", tempfile.mkdtemp(prefix="stream-ud-"), files_per_batch=1)
    first, last = feed.agg(F.min(F.to_date("event_time")), F.max(F.to_date("event_time"))).first()
    m_first, m_last = messages.agg(F.min(F.to_date("event_time")), F.max(F.to_date("event_time"))).first()
    exp = activity.user_activity(feed, messages, min(first, m_first), max(last, m_last))
    ucols = ["event_date", "user_id", "views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    assert rows(ud, ucols) == rows(exp, ucols)


def test_stream_slices_match_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(f"{base}/feed_actions.parquet")
    messages = spark.read.parquet(f"{base}/message_actions.parquet")
    fdir = split_files(feed, 3)
    mdir = split_files(messages, 3)
    got = jobs.stream_slices(spark, fdir + "/*", mdir + "/*", tempfile.mkdtemp(prefix="stream-sl-"), files_per_batch=1)
    first = min(feed.agg(F.min(F.to_date("event_time"))).first()[0], messages.agg(F.min(F.to_date("event_time"))).first()[0])
    last = max(feed.agg(F.max(F.to_date("event_time"))).first()[0], messages.agg(F.max(F.to_date("event_time"))).first()[0])
    exp = slices.daily_slices(feed, messages, first, last)
    cols = list(slices.SLICE_COLUMNS)
    assert rows(got, cols) == rows(exp, cols)


def test_stream_experiment_ctr_matches_batch(spark, data_dir):
    from feedscope.operators import metrics

    base = os.path.join(data_dir, "sf0.01")
    feed = spark.read.parquet(f"{base}/feed_actions.parquet")
    exps = spark.read.parquet(f"{base}/experiments.parquet")
    fdir = split_files(feed, 4)
    got = jobs.stream_experiment_ctr(spark, fdir + "/*", exps, tempfile.mkdtemp(prefix="stream-exp-"), files_per_batch=1)
    expected = metrics.global_ctr(metrics.user_ctr(feed, exps))
    cols = ["experiment_id", "exp_group", "users", "likes", "views", "ctr"]
    assert rows(got, cols) == rows(expected, cols)


def small_logs(spark, files):
    """A folder of ``files`` feed files with made-up rows on shared dates."""
    folder = tempfile.mkdtemp(prefix="stream-small-")
    made_up = spark.range(40).selectExpr(
        "id % 7 as user_id", "id % 5 as post_id", "if(id % 3 = 0, 'like', 'view') as action",
        "timestamp_ntz'2023-01-01' + make_dt_interval(int(id % 4)) as event_time", "0 as gender", "30 as age", "'iOS' as os",
        "1 as exp_group", "timestamp_ntz'2023-01-09' as ingested_at",
    )
    for _ in range(files):
        made_up.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_small_files_share_a_batch(spark):
    folder, work = small_logs(spark, 6), tempfile.mkdtemp(prefix="stream-work-")
    got = jobs.stream_daily_kpis(spark, folder, work)
    cols = ["date", "dau", "likes", "views", "posts", "events"]
    assert rows(got, cols) == rows(kpis.kpis_by_date(spark.read.parquet(folder)), cols)
    assert [f for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit()] == ["0"]


def test_a_stopped_refresh_is_made_up_for(spark, monkeypatch):
    folder, work = small_logs(spark, 2), tempfile.mkdtemp(prefix="stream-work-")
    whole, calls = jobs.kpis_from_state, []

    def stops_at_the_second(state, dates):
        calls.append(dates)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return whole(state, dates)

    monkeypatch.setattr(jobs, "kpis_from_state", stops_at_the_second)
    with pytest.raises(RuntimeError):
        jobs.stream_daily_kpis(spark, folder, work, files_per_batch=1)
    cols = ["date", "dau", "likes", "views", "posts", "events"]
    assert rows(jobs.stream_daily_kpis(spark, folder, work, files_per_batch=1), cols) == rows(kpis.kpis_by_date(spark.read.parquet(folder)), cols)


def small_messages(spark):
    """A folder with one file of made-up messages among the users of ``small_logs``, one of them without a sender."""
    folder = tempfile.mkdtemp(prefix="stream-small-")
    spark.range(30).selectExpr(
        "if(id = 0, null, id % 7) as user_id", "id % 9 as receiver_id", "timestamp_ntz'2023-01-02' + make_dt_interval(int(id % 4)) as event_time",
        "1 as gender", "15 as age", "'Android' as os", "timestamp_ntz'2023-01-09' as ingested_at",
    ).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_user_day_joins_no_table_of_users(spark):
    feed, messages, work = small_logs(spark, 2), small_messages(spark), tempfile.mkdtemp(prefix="stream-work-")
    got = jobs.stream_user_day(spark, feed, messages, work, files_per_batch=1)
    logs = spark.read.parquet(feed), spark.read.parquet(messages)
    expected = activity.user_activity(*logs, dt.date(2023, 1, 1), dt.date(2023, 1, 9))
    assert got.exceptAll(expected.select(*got.columns)).isEmpty() and got.count() == expected.count()
    plan = jobs.LogState(spark, f"{work}/state").user_day()._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan


def test_slices_store_no_copy_of_the_logs(spark, monkeypatch):
    def stored(*_):
        raise AssertionError("the rows of a batch are stored")

    feed, messages = small_logs(spark, 2), small_messages(spark)
    monkeypatch.setattr(type(spark.range(1)), "persist", stored)
    got = jobs.stream_slices(spark, feed, messages, tempfile.mkdtemp(prefix="stream-work-"), files_per_batch=1)
    logs = spark.read.parquet(feed), spark.read.parquet(messages)
    expected = slices.daily_slices(*logs, dt.date(2023, 1, 1), dt.date(2023, 1, 9))
    assert rows(got, slices.SLICE_COLUMNS) == rows(expected, slices.SLICE_COLUMNS)
