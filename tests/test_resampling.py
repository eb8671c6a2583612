"""Bootstrap and exact sampling: sizes, repeatability and basic distribution checks."""

import pytest
from pyspark.sql import functions as F

from feedscope.operators import resampling


def units(spark, n1=40, n2=30, extra=0):
    rows = []
    for i in range(n1):
        rows.append((7, 1, "control", i, i % 4, 3 + i % 5))
    for i in range(n2):
        rows.append((7, 2, "treatment", 1000 + i, i % 3, 2 + i % 6))
    for i in range(extra):
        rows.append((7, 2, "treatment", 5000 + i, 0, 0))
    df = spark.createDataFrame(rows, "experiment_id long, exp_group int, role string, user_id long, likes long, views long")
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def test_bootstrap_repeats_whatever_the_partitioning(spark):
    u = units(spark)
    a = {(r.exp_group, r.replicate): r.ctr for r in resampling.poisson_bootstrap(u, 50, seed=3).collect()}
    b = {(r.exp_group, r.replicate): r.ctr for r in resampling.poisson_bootstrap(u.repartition(7), 50, seed=3).collect()}
    assert a == b and len(a) == 100
    c = {(r.exp_group, r.replicate): r.ctr for r in resampling.poisson_bootstrap(u, 50, seed=4).collect()}
    assert c != a


def test_bootstrap_centres_on_pooled_ctr(spark):
    u = units(spark, 200, 200)
    reps = resampling.poisson_bootstrap(u, 400, seed=1)
    pooled = {r.exp_group: r.l / r.v for r in u.groupBy("exp_group").agg(F.sum("likes").alias("l"), F.sum("views").alias("v")).collect()}
    means = {r.exp_group: r.m for r in reps.groupBy("exp_group").agg(F.avg("ctr").alias("m")).collect()}
    for g in (1, 2):
        assert means[g] == pytest.approx(pooled[g], rel=0.02)


def test_interval_and_difference(spark):
    u = units(spark)
    exps = spark.createDataFrame([(7, 1, 2)], "experiment_id long, control_group int, treatment_group int")
    d = resampling.bootstrap_difference(resampling.poisson_bootstrap(u, 200, seed=2), exps)
    assert d.count() == 200
    iv = resampling.bootstrap_interval(d).first()
    assert iv.replicates == 200 and iv.lower <= iv.mean_difference <= iv.upper
    assert iv.crosses_zero == (iv.lower <= 0 <= iv.upper)


def test_exact_samples_have_exact_size_and_distinct_users(spark):
    u = units(spark, 40, 30)
    plan = spark.createDataFrame([(7, 25, 30)], "experiment_id long, n int, replicates int")
    s = resampling.exact_samples(u, plan, seed=5)
    sizes = s.groupBy("role", "replicate").agg(F.count("*").alias("c"), F.count_distinct("user_id").alias("d")).collect()
    assert len(sizes) == 60 and all(r.c == 25 and r.d == 25 for r in sizes)
    again = resampling.exact_samples(u.repartition(5), plan, seed=5)
    key = lambda df: sorted((r.role, r.replicate, r.user_id) for r in df.collect())
    assert key(s) == key(again)


def test_too_small_group_gives_no_rows(spark):
    u = units(spark, 40, 10)
    plan = spark.createDataFrame([(7, 20, 5)], "experiment_id long, n int, replicates int")
    assert resampling.exact_samples(u, plan).count() == 0
    assert resampling.aa_pvalues(u, plan).count() == 0


def test_aa_pvalues_rate_and_histogram(spark):
    u = units(spark, 60, 60)
    plan = spark.createDataFrame([(7, 20, 200)], "experiment_id long, n int, replicates int")
    pv = resampling.aa_pvalues(u, plan, seed=9)
    rows = pv.collect()
    assert len(rows) == 200 and all(0 <= r.p_value <= 1 for r in rows if r.p_value is not None)
    rate = resampling.aa_false_positive_rate(pv).first()
    assert rate.replicates == 200 and rate.rate == rate.significant / 200
    h = resampling.aa_pvalue_histogram(pv).collect()
    assert len(h) == 20 and sum(r.n for r in h) == 200
    assert sorted(r.bin for r in h) == list(range(1, 21))
    assert {(r.bin, r.lower, r.upper) for r in h if r.bin == 4} == {(4, 0.15, 0.2)}
