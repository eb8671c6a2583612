"""Segments, change drivers, reach, retention, pre-period test and data-driven histograms against rows worked out in pandas."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from feedscope.plans import experiments, kpis
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} tables")


def table(base, name):
    df = pd.read_parquet(f"{base}/{name}.parquet")
    if "event_time" in df:
        df["date"] = df.event_time.dt.date
        df["gender"] = np.where(df.gender.fillna(1) == 0, "female", "male")
        df["age"] = np.select([df.age.fillna(0) >= 60, df.age.fillna(0) >= 20], ["old", "adult"], "young")
        df["os"] = df.os.astype(object).where(df.os.notna(), None)
    return df


def plain_units(base, kind=None, before=False):
    """(experiment, role, user) with likes, views and the feed rows behind them."""
    feed, out = table(base, "feed_actions"), []
    exps = table(base, "experiments")
    for e in exps[exps.kind == kind].itertuples() if kind else exps.itertuples():
        days = (e.end_date - e.start_date).days + 1
        start, end = (e.start_date - dt.timedelta(days=days), e.start_date - dt.timedelta(days=1)) if before else (e.start_date, e.end_date)
        for role, group in (("control", e.control_group), ("treatment", e.treatment_group)):
            rows = feed[(feed.exp_group == group) & (feed.date >= start) & (feed.date <= end)]
            out.append(rows.assign(experiment_id=e.experiment_id, role=role, likes=rows.action == "like", views=rows.action == "view"))
    rows = pd.concat(out)
    keys = ["experiment_id", "role", "exp_group", "user_id"]
    return rows, rows.groupby(keys)[["likes", "views"]].sum().astype(int).reset_index()


def welch(a, b):
    """Statistic of Welch's test, None where it has none."""
    if len(a) < 2 or len(b) < 2:
        return None
    error = a.var() / len(a) + b.var() / len(b)
    return (a.mean() - b.mean()) / math.sqrt(error) if error > 1e-25 else None


def ratio(a, b):
    return a / b if b else None


def test_segment_effects(spark, base):
    rows, units = plain_units(base, "ab")
    expected = []
    for exp, users in units.groupby("experiment_id"):
        shown = rows[rows.experiment_id == exp]
        ids_of = lambda x: set(zip(x.role, x.user_id))
        places = {("activity", level): ids_of(users[(users.views <= users.views.median()) == low]) for level, low in (("low", True), ("high", False))}
        for d in ("gender", "age", "os"):
            places |= {(d, None if v == "?null" else v): ids_of(g) for v, g in shown.groupby(shown[d].fillna("?null"))}
        for (dimension, value), ids in places.items():
            inside = users[[key in ids for key in zip(users.role, users.user_id)]]
            c, t = (inside[inside.role == r] for r in ("control", "treatment"))
            if len(c) + len(t) == 0:
                continue
            kc, kt = (ratio(x.likes.sum(), x.views.sum()) for x in (c, t))
            statistic = None if kc is None else welch(*(x.likes - kc * x.views for x in (c, t)))
            expected.append((exp, dimension, value, len(c), len(t), kc, kt, None if kc is None or kt is None else kt - kc, statistic))
    got = experiments.ab_segment_effects(spark, base).toPandas()
    assert got.p_value.isna().eq(got.statistic.isna()).all() and got.p_value.dropna().between(0, 1).all()
    columns = ["experiment_id", "dimension", "dimension_value", "n_control", "n_treatment", "control_ctr", "treatment_ctr", "difference", "statistic"]
    assert_same_rows(got[columns], pd.DataFrame(expected, columns=columns))


def test_change_drivers(spark, base):
    expected = []
    for log, metrics in (("feed_actions", ("dau", "likes", "views")), ("message_actions", ("senders", "messages"))):
        rows = table(base, log)
        count = {
            "dau": lambda x: x.user_id.nunique(), "senders": lambda x: x.user_id.nunique(), "messages": len,
            "likes": lambda x: int((x.action == "like").sum()), "views": lambda x: int((x.action == "view").sum()),
        }
        days = dict(tuple(rows.groupby("date")))
        for d in ("gender", "age", "os"):
            cells = {k: g for k, g in rows.groupby(["date", rows[d].fillna("?null")])}
            for date in days:
                around = [date - dt.timedelta(days=k) for k in (0, 1, 7)]
                for value in {v for day, v in cells if day in around}:
                    for m in metrics:
                        now, day, week = ((count[m](cells[a, value]) if (a, value) in cells else 0) if a in days else None for a in around)
                        effects = [None if x is None else ratio(now - x, count[m](days[a])) for x, a in ((day, around[1]), (week, around[2]))]
                        expected.append((date, m, d, None if value == "?null" else value, now, day, week, *effects))
    got = kpis.kpi_change_drivers(spark, base).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=list(got.columns)))
    sums = got[got.metric.isin(["likes", "views", "messages"])].groupby(["date", "metric", "dimension"]).effect_day.sum(min_count=1).unstack()
    assert np.allclose(sums.gender, sums.os, equal_nan=True) and np.allclose(sums.gender, sums.age, equal_nan=True)


def plain_active(base):
    feed, sent = table(base, "feed_actions"), table(base, "message_actions")
    pairs = lambda x: set(zip(x.date, x.user_id))
    return {"feed": pairs(feed), "messenger": pairs(sent), "any": pairs(feed) | pairs(sent)}


def test_preperiod(spark, base):
    _, units = plain_units(base)
    _, before = plain_units(base, before=True)
    expected = []
    for exp in table(base, "experiments").experiment_id:
        users = units[units.experiment_id == exp].merge(before, how="left", on=["experiment_id", "role", "exp_group", "user_id"], suffixes=("", "_x"))
        control = users[users.role == "control"]
        k = ratio(control.likes.sum(), control.views.sum())
        sizes = [int((users.role == r).sum()) for r in ("control", "treatment")]
        if k is None or min(sizes) < 2:
            expected.append((exp, *sizes, None, None, None, None))
            continue
        y, x = users.likes - k * users.views, (users.likes_x - k * users.views_x).fillna(0)
        theta = y.cov(x) / x.var() if x.var() else 0
        adjusted = y - theta * (x - x.mean())
        a, b, ya, yb = (z[users.role == r] for z in (adjusted, y) for r in ("control", "treatment"))
        left = ratio(a.var() / len(a) + b.var() / len(b), ya.var() / len(ya) + yb.var() / len(yb))
        expected.append((exp, *sizes, theta, b.mean() - a.mean(), left, welch(a, b)))
    got = experiments.preperiod_ttest(spark, base).toPandas()
    columns = ["experiment_id", "n_control", "n_treatment", "theta", "difference", "variance_left", "statistic"]
    assert_same_rows(got[columns], pd.DataFrame(expected, columns=columns))


def plain_bins(values):
    """Edges of the data-driven histogram of ``values``."""
    n, width = len(values), values.max() - values.min()
    if width == 0:
        return 1
    q1, q3 = np.quantile(values, [0.25, 0.75])
    wanted = [1 + math.log2(n)] + ([width * n ** (1 / 3) / (2 * (q3 - q1))] if q3 > q1 else [])
    return math.ceil(max(wanted) - 1e-9)


def test_smoothed_histogram(spark, base):
    smoothed = experiments.smoothed_ctr(spark, base).toPandas().dropna(subset=["smoothed_group"])
    expected = []
    for exp, users in smoothed.groupby("experiment_id"):
        lo, hi, k = users.smoothed_group.min(), users.smoothed_group.max(), plain_bins(users.smoothed_group.to_numpy())
        width = (hi - lo) / k
        place = np.minimum(np.floor((users.smoothed_group - lo) / width) + 1, k).astype(int) if width else 1
        for (group, at), n in users.groupby(["exp_group", pd.Series(place, users.index)]).size().items():
            expected.append((exp, group, at, lo + (at - 1) * width, lo + at * width, n))
    got = experiments.smoothed_ctr_histogram(spark, base).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=list(got.columns)))


def test_bootstrap_histogram(spark, base):
    drawn = experiments.bootstrap_difference(spark, base).toPandas()
    got = experiments.bootstrap_histogram(spark, base).toPandas()
    for exp, rows in drawn.groupby("experiment_id"):
        for series, column in (("control", "control_ctr"), ("treatment", "treatment_ctr"), ("difference", "difference")):
            values, bins = rows[column].dropna(), got[(got.experiment_id == exp) & (got.series == series)]
            if not len(values):
                assert not len(bins)
                continue
            assert bins.n.sum() == len(values) and (bins.n > 0).all() and bins.bin.max() == plain_bins(values.to_numpy())
            assert bins.lower.min() == values.min() and bins.upper.max() == values.max()


def test_quartiles_in_small_groups(spark):
    from feedscope.operators.ranking import exact_quantiles

    groups = {1: [3.0], 2: [1.0, 2.0], 3: [5.0, 1.0, 1.0, 9.0], 4: [2.0] * 7 + [8.0]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k int, v double")
    got = {r["k"]: (r["n"], r["a"], r["b"]) for r in exact_quantiles(df, ["k"], "v", {"a": 0.25, "b": 0.5}, pieces=3).collect()}
    assert got == {k: (len(v), np.quantile(v, 0.25), np.median(v)) for k, v in groups.items()}


def test_rank_test_of_buckets(spark, base):
    buckets = experiments.bucket_transform(spark, base).toPandas()
    got = {r["experiment_id"]: r for r in experiments.bucket_mann_whitney(spark, base).collect()}
    for e in table(base, "experiments").itertuples():
        a, b = (buckets[(buckets.experiment_id == e.experiment_id) & (buckets.exp_group == g)].bucket_ctr.dropna() for g in (e.control_group, e.treatment_group))
        r = got[e.experiment_id]
        assert (r["n_control"], r["n_treatment"]) == (len(a), len(b))
        pooled, n = pd.concat([a, b]), len(a) + len(b)
        ties = pooled.value_counts()
        if min(len(a), len(b)) == 0 or len(ties) == 1:
            assert r["u"] is None
            continue
        u = pooled.rank().iloc[: len(a)].sum() - len(a) * (len(a) + 1) / 2
        spread = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
        z = (abs(u - len(a) * len(b) / 2) - 0.5) / spread
        assert math.isclose(r["u"], u) and math.isclose(r["p_value"], min(1, math.erfc(z / math.sqrt(2))), rel_tol=1e-6)
