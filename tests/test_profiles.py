"""Profiles, slices and the messenger report against rows worked out in pandas."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from feedscope.operators.activity import user_profiles
from feedscope.plans import building_blocks, experiments, kpis

METRICS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} tables")


def as_set(df):
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False)]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_users_active_in_both_apps(spark, base):
    day = dt.date(2023, 1, 31)
    feed, sent = (pd.read_parquet(f"{base}/{t}_actions.parquet") for t in ("feed", "message"))
    feed, sent = (x[x.event_time.dt.date == day] for x in (feed, sent))
    feed = feed[feed.os.notna()].assign(
        gender=["female" if g == 0 else "male" for g in feed[feed.os.notna()].gender.fillna(1)],
        age=[("old" if a > 65 else "adult") if a >= 20 else "young" for a in feed[feed.os.notna()].age.fillna(0)])
    expected = set()
    for (user, gender, age, os_), rows in feed.groupby(["user_id", "gender", "age", "os"], observed=True):
        out, back = sent[sent.user_id == user], sent[sent.receiver_id == user]
        if len(out):
            expected.add((user, gender, age, os_, (rows.action == "like").sum(), (rows.action == "view").sum(), len(out), out.receiver_id.nunique(), len(back), back.user_id.nunique()))
    got = building_blocks.join_inner_activity(spark, base).toPandas()
    assert as_set(got[["user_id", "gender", "age", "os", "likes", "views", "messages_sent", "users_sent", "messages_received", "users_received"]]) == expected


def test_messenger_report(spark, base):
    sent = pd.read_parquet(f"{base}/message_actions.parquet")
    groups = {d: (len(g), g.user_id.nunique(), g.receiver_id.nunique()) for d, g in sent.groupby(sent.event_time.dt.date)}

    def rounded(over, under):
        return "{}.{:02d}".format(*divmod((200 * over + under) // (2 * under), 100))

    def line(label, day, over, under, value):
        def change(days):
            then = groups.get(day - dt.timedelta(days=days))
            if then is None:
                return "n/a"
            up, per = over(groups[day]) * under(then) - over(then) * under(groups[day]), over(then) * under(groups[day])
            return ("-" if up < 0 else "+") + rounded(abs(up) * 100, per) + "%"

        return f"{label:<16}{value} ({change(1)} to day ago, {change(7)} to week ago)"

    one = lambda g: 1
    expected = {d: "\n".join([
        f"{'Report for':<16}{d}", *(line(n, d, lambda g, k=k: g[k], one, g[k]) for n, k in (("Messages:", 0), ("Senders:", 1), ("Receivers:", 2))),
        line("Per sender:", d, lambda g: g[0], lambda g: g[1], rounded(g[0], g[1])),
    ]) for d, g in groups.items()}
    assert dict(kpis.messenger_kpi_report(spark, base).collect()) == expected


def test_every_treatment_experiment_has_an_interval(spark, base):
    plans = pd.read_parquet(f"{base}/experiments.parquet")
    got = experiments.bootstrap_interval(spark, base).toPandas()
    assert sorted(got.experiment_id) == sorted(plans.experiment_id[plans.kind == "ab"]) and got.replicates.notna().all()
