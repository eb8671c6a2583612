"""Slices on hand-made logs, against values worked out by hand."""

import datetime as dt

from feedscope.operators import activity, slices
from tests.fixtures import DAY, slice_logs

METRICS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]


def _as_dict(df):
    return {(r.dimension, r.dimension_value): tuple(r[m] for m in METRICS) for r in df.collect()}


def test_daily_slices_by_hand(spark):
    feed, messages = slice_logs(spark)
    got = _as_dict(slices.daily_slices(feed, messages, DAY))
    assert got == {
        ("age", "adult"): (1, 0, 3, 1, 2, 1),
        ("age", "old"): (1, 1, 1, 2, 1, 2),
        ("age", "young"): (2, 1, 1, 3, 1, 2),
        ("gender", "female"): (2, 2, 1, 5, 1, 4),
        ("gender", "male"): (2, 0, 4, 1, 3, 1),
        ("os", "Android"): (1, 1, 3, 3, 2, 3),
        ("os", "iOS"): (3, 1, 2, 3, 2, 2),
    }


def test_both_active_variant_by_hand(spark):
    feed, messages = slice_logs(spark)
    got = _as_dict(slices.daily_slices_both_active(feed, messages, DAY))
    assert got == {
        ("age", "adult"): (1, 1, 3, 2, 2, 2),
        ("age", "young"): (2, 1, 1, 3, 1, 2),
        ("gender", "female"): (2, 2, 1, 4, 1, 3),
        ("gender", "male"): (1, 0, 3, 1, 2, 1),
        ("os", "Android"): (1, 1, 3, 2, 2, 2),
        ("os", "iOS"): (2, 1, 1, 3, 1, 2),
    }


def test_each_dimension_sums_to_the_same_totals(spark):
    feed, messages = slice_logs(spark)
    rows = slices.daily_slices(feed, messages, DAY).collect()
    totals = {}
    for r in rows:
        t = totals.setdefault(r.dimension, [0] * len(METRICS))
        for i, m in enumerate(METRICS):
            t[i] += r[m]
    assert totals["gender"] == totals["age"] == totals["os"]


def test_user_with_two_profiles_counts_twice_and_unprofiled_vanish(spark):
    feed, messages = slice_logs(spark)
    # User 1 later reports another OS, so it holds two profile rows.
    from feedscope.sources.tables import FEED_SCHEMA
    extra = spark.createDataFrame([(1, 7, "view", dt.datetime(2024, 1, 2, 9), 0, 19, "android", 0, dt.datetime(2024, 1, 2, 9))], FEED_SCHEMA)
    got = _as_dict(slices.daily_slices(feed.unionByName(extra), messages, DAY))
    assert got[("os", "android")] == (2, 1, 1, 3, 1, 2)
    assert got[("gender", "female")][0] == 4
    prof = activity.user_profiles(feed, messages)
    assert prof.where("user_id = 9").count() == 0
    assert prof.where("user_id = 4").count() == 1


def test_day_without_activity_gives_no_rows(spark):
    feed, messages = slice_logs(spark)
    assert slices.daily_slices(feed, messages, dt.date(2024, 2, 10)).count() == 0


def test_message_activity_counts_repeats_and_self_messages(spark):
    from feedscope.sources.tables import MESSAGE_SCHEMA
    t = dt.datetime(2024, 1, 30, 12)
    rows = [(1, 2, t, 0, 30, "iOS", t), (1, 2, t, 0, 30, "iOS", t), (3, 3, t, 1, 30, "iOS", t)]
    m = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.user_id: (r.messages_sent, r.users_sent, r.messages_received, r.users_received)
           for r in activity.message_activity(m, DAY).collect()}
    assert got == {1: (2, 1, 0, 0), 2: (0, 0, 2, 1), 3: (1, 1, 1, 1)}
    senders = {r.user_id for r in activity.message_activity(m, DAY, how="left").collect()}
    assert senders == {1, 3}
