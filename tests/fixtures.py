"""Small hand-made event logs for edge cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedscope.sources.tables import EXPERIMENT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.date(2024, 1, 30)


def ts(h: int = 12, m: int = 0, s: int = 0, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, h, m, s)


PEOPLE = {1: (0, 19, "iOS"), 2: (1, 20, "Android"), 3: (1, 60, "iOS"), 4: (0, 66, "Android"), 5: (0, 65, "Android")}


def feed_row(user, action, when, post=1, group=0):
    g, a, o = PEOPLE[user]
    return (user, post, action, when, g, a, o, group, when)


def message_row(sender, receiver, when):
    g, a, o = PEOPLE[sender]
    return (sender, receiver, when, g, a, o, when)


def slice_logs(spark):
    """Five users on one day: repeated contacts, a next-day event, a receiver-only user,
    a messenger-only user writing to an id without any profile, and a zero-view user."""
    feed = [
        feed_row(1, "view", ts(0, 0, 0)),
        feed_row(1, "view", ts(9)),
        feed_row(1, "like", ts(10)),
        feed_row(2, "view", ts(11)),
        feed_row(2, "view", ts(0, 0, 0, DAY + dt.timedelta(days=1))),
        feed_row(3, "view", ts(23, 59, 59)),
        feed_row(5, "like", ts(8)),
    ]
    messages = [
        message_row(1, 2, ts(7)),
        message_row(1, 2, ts(8)),
        message_row(1, 3, ts(9)),
        message_row(2, 1, ts(10)),
        message_row(4, 9, ts(11)),
        message_row(5, 2, ts(12)),
    ]
    return spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(messages, MESSAGE_SCHEMA)


def experiment_table(spark, rows):
    return spark.createDataFrame(rows, EXPERIMENT_SCHEMA)
