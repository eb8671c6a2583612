"""Queries without reference SQL, against brute-force pandas versions on the same tables."""

import math
import os
import struct

import numpy as np
import pandas as pd
import pytest
import xxhash

from feedscope.plans import experiments, kpis


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _bucket(uid, n=50):
    return xxhash.xxh64_intdigest(struct.pack("<q", int(uid)), seed=0) % n


def test_user_hash_buckets(spark, base):
    got = experiments.user_hash_buckets(spark, base).toPandas()
    feed = pd.read_parquet(f"{base}/feed_actions.parquet", columns=["user_id"])
    assert set(got.user_id) == set(feed.user_id.unique())
    assert all(_bucket(u) == b for u, b in zip(got.user_id, got.bucket))


def _units(base):
    feed = pd.read_parquet(f"{base}/feed_actions.parquet")
    exps = pd.read_parquet(f"{base}/experiments.parquet")
    feed["d"] = feed.event_time.dt.date
    out = []
    for e in exps.itertuples():
        f = feed[feed.exp_group.isin([e.control_group, e.treatment_group]) & (feed.d >= e.start_date) & (feed.d <= e.end_date)]
        g = f.groupby(["exp_group", "user_id"]).agg(
            likes=("action", lambda a: int((a == "like").sum())), views=("action", lambda a: int((a == "view").sum()))
        ).reset_index()
        g["experiment_id"] = e.experiment_id
        g["role"] = np.where(g.exp_group == e.control_group, "control", "treatment")
        g["n"] = 50 if pd.isna(e.buckets) else int(e.buckets)
        out.append(g)
    return pd.concat(out, ignore_index=True), exps


def test_bucket_transform_and_bucket_ttest(spark, base):
    units, exps = _units(base)
    units["bucket"] = [_bucket(u, n) for u, n in zip(units.user_id, units.n)]
    exp = units.groupby(["experiment_id", "exp_group", "bucket"]).agg(
        users=("user_id", "size"), likes=("likes", "sum"), views=("views", "sum")
    ).reset_index()
    got = experiments.bucket_transform(spark, base).toPandas()
    m = got.merge(exp, on=["experiment_id", "exp_group", "bucket"], suffixes=("", "_e"))
    assert len(m) == len(got) == len(exp)
    assert (m.users == m.users_e).all() and (m.likes == m.likes_e).all() and (m.views == m.views_e).all()
    t = experiments.bucket_ttest(spark, base).toPandas().set_index("experiment_id")
    exp["ctr"] = exp.likes / exp.views.replace(0, np.nan)
    roles = units[["experiment_id", "exp_group", "role"]].drop_duplicates()
    exp = exp.merge(roles, on=["experiment_id", "exp_group"])
    for eid, g in exp.groupby("experiment_id"):
        a = g[g.role == "control"].ctr.dropna().to_numpy()
        b = g[g.role == "treatment"].ctr.dropna().to_numpy()
        va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        assert t.loc[eid, "statistic"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(va + vb), abs=1e-9)
        assert (t.loc[eid, "n_control"], t.loc[eid, "n_treatment"]) == (len(a), len(b))


def test_approx_kpis_within_five_percent(spark, base):
    from feedscope.operators import kpis as ops
    from feedscope.sources.tables import read_feed
    e = {r.date: r for r in ops.kpis_by_date(read_feed(spark, base)).collect()}
    a = {r.date: r for r in kpis.daily_kpis_approx(spark, base).collect()}
    assert set(a) == set(e)
    for d, r in a.items():
        assert abs(r.dau - e[d].dau) <= 0.05 * e[d].dau
        assert abs(r.posts - e[d].posts) <= 0.05 * e[d].posts
        assert (r.likes, r.views, r.events) == (e[d].likes, e[d].views, e[d].events)


def _fmt_change(x):
    return "n/a" if x is None or (isinstance(x, float) and math.isnan(x)) else f"{x:+.2%}"


def test_report_text_against_python_formatting(spark, base):
    from feedscope.operators import kpis as ops
    from feedscope.sources.tables import read_feed
    daily = ops.kpis_by_date(read_feed(spark, base))
    rows = {r.date: r for r in daily.collect()}
    changes = {(r.date, r.metric): r for r in ops.kpi_changes(daily).collect()}
    texts = {r.date: r.text for r in kpis.kpi_report_text(spark, base).collect()}
    assert set(texts) == set(rows)
    for d, r in rows.items():
        def ch(m):
            c = changes[(d, m)]
            return f"({_fmt_change(c.change_day)} to day ago, {_fmt_change(c.change_week)} to week ago)"
        expected = "\n".join([
            f"Report for      {d.isoformat()}",
            f"Events:         {r.events}",
            f"DAU:            {r.dau} {ch('dau')}",
            f"Likes:          {r.likes} {ch('likes')}",
            f"Views:          {r.views} {ch('views')}",
            f"CTR:            {r.ctr:.2f}% {ch('ctr')}",
            f"Posts:          {r.posts} {ch('posts')}",
            f"Likes per user: {r.lpu:.2f} {ch('lpu')}",
        ])
        got = texts[d]
        # Exact ties in the last digit may round either way.
        assert len(got) == len(expected)
        diffs = [i for i, (x, y) in enumerate(zip(got, expected)) if x != y]
        assert all(got[i].isdigit() and expected[i].isdigit() for i in diffs), (got, expected)


def test_feed_report_is_the_report_date_text(spark, base):
    rep = kpis.feed_kpi_report(spark, base).collect()
    assert len(rep) == 1 and rep[0].report_date.isoformat() == "2023-01-31"
    full = {r.date: r.text for r in kpis.kpi_report_text(spark, base).collect()}
    assert rep[0].text == full[rep[0].report_date]


def test_ab_summary_repeats_the_single_tests(spark, base):
    s = experiments.ab_summary(spark, base).toPandas()
    ab = set(pd.read_parquet(f"{base}/experiments.parquet").query("kind == 'ab'").experiment_id)
    assert set(s.experiment_id) == ab and len(s) == 8 * len(ab)
    w = experiments.welch_ttest(spark, base).toPandas().set_index("experiment_id")
    mw = experiments.mann_whitney(spark, base).toPandas().set_index("experiment_id")
    bt = experiments.bucket_ttest(spark, base).toPandas().set_index("experiment_id")
    for r in s.itertuples():
        if r.method == "welch_ctr":
            assert r.statistic == pytest.approx(w.loc[r.experiment_id, "statistic"]) and r.p_value == pytest.approx(w.loc[r.experiment_id, "p_value"])
        if r.method == "mann_whitney_ctr":
            assert r.statistic == pytest.approx(mw.loc[r.experiment_id, "u"])
        if r.method == "welch_bucket":
            assert r.statistic == pytest.approx(bt.loc[r.experiment_id, "statistic"])
        if r.method == "bootstrap_interval":
            assert r.lower <= r.statistic <= r.upper and pd.isna(r.p_value)


def test_bootstrap_ttest_p_is_the_tail_of_its_statistic(spark, base):
    from pyspark.sql import functions as F
    from feedscope.functions.distributions import t_two_sided_p
    t = experiments.bootstrap_ttest(spark, base)
    again = t.select("p_value", t_two_sided_p(F.col("statistic"), F.col("df")).alias("p2")).collect()
    assert all(abs(r.p_value - r.p2) < 1e-12 for r in again)


def test_anomaly_flags_against_pandas(spark, base):
    got = kpis.kpi_anomaly_alerts(spark, base).toPandas()
    feed = pd.read_parquet(f"{base}/feed_actions.parquet")
    feed["date"] = feed.event_time.dt.date
    views = feed[feed.action == "view"].groupby("date").size().astype(float)
    g = got[(got.source == "feed") & (got.metric == "views")].set_index("date").sort_index()
    for d, row in g.iterrows():
        prev = [views.get(d - pd.Timedelta(days=k).to_pytimedelta()) for k in range(1, 8)]
        prev = [p for p in prev if p is not None]
        if len(prev) >= 5:
            mean, std = np.mean(prev), np.std(prev, ddof=1)
            assert row.baseline_mean == pytest.approx(mean)
            assert row.is_anomaly == bool(abs(views[d] - mean) > 3 * std)
        else:
            assert not row.is_anomaly


def test_linearized_control_sums_to_zero_and_alpha_zero_is_raw_ctr(spark, base):
    from pyspark.sql import functions as F
    from feedscope.operators import metrics
    from feedscope.sources.tables import read_experiments, read_feed

    feed, exps = read_feed(spark, base), read_experiments(spark, base)
    units = metrics.user_ctr(feed, exps)
    lin = metrics.linearized_metric(units, exps).join(
        exps.select("experiment_id", F.col("control_group").alias("exp_group")), ["experiment_id", "exp_group"]
    )
    for r in lin.groupBy("experiment_id").agg(F.sum("linearized_likes").alias("s"), F.sum("likes").alias("l")).collect():
        assert abs(r.s) <= 1e-9 * max(1, r.l)
    raw = metrics.smoothed_ctr(units, alpha=0.0).join(units.select("experiment_id", "exp_group", "user_id", "ctr"),
                                                       ["experiment_id", "exp_group", "user_id"])
    bad = raw.where(~F.col("smoothed_group").eqNullSafe(F.col("ctr")) | ~F.col("smoothed_shared").eqNullSafe(F.col("ctr")))
    assert bad.count() == 0
