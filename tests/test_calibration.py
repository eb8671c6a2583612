"""Calibration on made-up populations: A/A rate near 5%, bootstrap close to an independent run."""

import numpy as np
from pyspark.sql import functions as F

from feedscope.operators import resampling


def null_units(spark, n=3000, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for role, group, offset in (("control", 1, 0), ("treatment", 2, 100_000)):
        views = rng.integers(3, 40, n)
        likes = rng.binomial(views, 0.2)
        rows += [(5, group, role, offset + i, int(l), int(v)) for i, (l, v) in enumerate(zip(likes, views))]
    df = spark.createDataFrame(rows, "experiment_id long, exp_group int, role string, user_id long, likes long, views long")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def ks_distance(a, b):
    a, b = np.sort(a), np.sort(b)
    grid = np.concatenate([a, b])
    return float(np.max(np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b))))


def test_aa_rate_near_five_percent_and_uniform_pvalues(spark):
    u = null_units(spark)
    plan = spark.createDataFrame([(5, 100, 2000)], "experiment_id long, n int, replicates int")
    pv = resampling.aa_pvalues(u, plan, seed=4)
    rate = resampling.aa_false_positive_rate(pv).first()
    assert rate.replicates == 2000
    assert abs(rate.rate - 0.05) < 4 * np.sqrt(0.05 * 0.95 / 2000) + 0.005
    p = np.array([r.p_value for r in pv.collect()])
    assert ks_distance(p, np.linspace(0, 1, 2001)) < 0.05


def test_bootstrap_matches_an_independent_numpy_run(spark):
    u = null_units(spark, n=500)
    reps = resampling.poisson_bootstrap(u, 1000, seed=8)
    local = u.select("exp_group", "likes", "views").toPandas()
    rng = np.random.default_rng(0)
    for g in (1, 2):
        d = local[local.exp_group == g]
        w = rng.poisson(1.0, size=(1000, len(d)))
        ref = (w * d.likes.to_numpy()).sum(axis=1) / (w * d.views.to_numpy()).sum(axis=1)
        got = np.array([r.ctr for r in reps.where(F.col("exp_group") == g).collect()])
        assert len(got) == 1000
        assert ks_distance(got, ref) <= 0.07
