"""Edge cases: a real user 0, NULL attributes, and a planted effect the tests must find."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from feedscope.operators import activity, resampling, slices
from feedscope.operators.inference import mann_whitney, welch_ttest
from feedscope.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.date(2024, 1, 30)
T = dt.datetime(2024, 1, 30, 12)


def test_user_zero_is_a_user(spark):
    feed = spark.createDataFrame([(0, 1, "view", T, 0, 30, "iOS", 0, T)], FEED_SCHEMA)
    msgs = spark.createDataFrame([(0, 5, T, 0, 30, "iOS", T), (5, 0, T, 1, 40, "Android", T)], MESSAGE_SCHEMA)
    got = {r.user_id: r for r in activity.user_activity(feed, msgs, DAY).collect()}
    assert (got[0].views, got[0].messages_sent, got[0].messages_received) == (1, 1, 1)
    assert (got[5].messages_sent, got[5].messages_received) == (1, 1)


def test_null_attributes_take_young_and_male_and_null_os_gives_no_row(spark):
    feed = spark.createDataFrame([(1, 1, "view", T, None, None, None, 0, T), (2, 1, "like", T, 0, 150, "iOS ", 0, T)], FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    got = {(r.dimension, r.dimension_value): (r.views, r.likes) for r in slices.daily_slices(feed, msgs, DAY).collect()}
    assert got[("gender", "male")] == (1, 0) and got[("age", "young")] == (1, 0)
    assert got[("age", "old")] == (0, 1) and got[("os", "iOS ")] == (0, 1)
    assert not any(k[0] == "os" and k[1] is None for k in got)
    ud = {r.user_id: r for r in activity.user_day(feed, msgs, DAY).collect()}
    assert (ud[1].age, ud[1].gender, ud[1].os) == ("young", "male", None)


def test_planted_effect_is_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        views = int(rng.integers(5, 30))
        rows.append((9, 1, "control", i, int(rng.binomial(views, 0.10)), views))
        views = int(rng.integers(5, 30))
        rows.append((9, 2, "treatment", 10_000 + i, int(rng.binomial(views, 0.16)), views))
    u = spark.createDataFrame(rows, "experiment_id long, exp_group int, role string, user_id long, likes long, views long")
    u = u.withColumn("ctr", F.col("likes") / F.col("views"))
    assert welch_ttest(u, "ctr", ["experiment_id"]).first().p_value < 1e-6
    assert mann_whitney(u, "ctr", ["experiment_id"]).first().p_value < 1e-6
    exps = spark.createDataFrame([(9, 1, 2)], "experiment_id long, control_group int, treatment_group int")
    iv = resampling.bootstrap_interval(resampling.bootstrap_difference(resampling.poisson_bootstrap(u, 300, 3), exps)).first()
    assert iv.lower > 0 and not iv.crosses_zero


def test_latest_profile_breaks_ties_on_ingestion_and_null_os_counts_as_a_value(spark):
    later = dt.datetime(2024, 1, 30, 13)
    feed = spark.createDataFrame(
        [
            (1, 1, "view", T, 0, 30, "iOS", 0, T),
            (1, 1, "view", later, 0, 30, "Android", 0, later),
            (1, 1, "view", later, 0, 61, None, 0, later + dt.timedelta(minutes=5)),
        ],
        FEED_SCHEMA,
    )
    msgs = spark.createDataFrame([(2, 1, T, 1, 15, "iOS", T), (2, 1, later, 1, 15, "IOS", later)], MESSAGE_SCHEMA)
    latest = {r.user_id: r for r in activity.user_profiles_latest(feed, msgs).collect()}
    assert (latest[1].age, latest[1].os, latest[1].last_seen) == ("old", None, later)
    assert (latest[2].age, latest[2].gender, latest[2].os) == ("young", "male", "IOS")
    conflicts = {r.user_id: r for r in activity.profile_conflicts(activity.user_profiles(feed, msgs)).collect()}
    assert (conflicts[1].profile_rows, conflicts[1].age_values, conflicts[1].os_values) == (3, 2, 3)
    assert (conflicts[2].profile_rows, conflicts[2].os_values) == (2, 2)


def test_late_rows_are_those_after_the_next_day_run_start(spark):
    run = dt.datetime(2024, 1, 31, 11, 0, 0)
    feed = spark.createDataFrame(
        [
            (1, 1, "view", T, 0, 30, "iOS", 0, run),
            (1, 1, "view", T, 0, 30, "iOS", 0, run + dt.timedelta(microseconds=1)),
            (1, 1, "like", T, 0, 30, "iOS", 0, T),
        ],
        FEED_SCHEMA,
    )
    msgs = spark.createDataFrame([(2, 1, T, 1, 15, "iOS", run + dt.timedelta(days=3))], MESSAGE_SCHEMA)
    got = {(r.event_date, r.log): (r.row_count, r.late_count, r.late_share) for r in activity.late_arrivals(feed, msgs).collect()}
    assert got[(DAY, "feed")] == (3, 1, 1 / 3)
    assert got[(DAY, "message")] == (1, 1, 1.0)
    assert [r.event_date for r in activity.late_dates(feed, msgs).collect()] == [DAY]
