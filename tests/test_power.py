"""Simulated tests of planted differences: against the library's own tests of whole groups, and along both ways of drawing."""

import pytest
from pyspark.sql import functions as F

from feedscope.operators import inference, metrics, power, resampling
from feedscope.plans.experiments import AB_METHODS, compared_values
from tests.fixtures import DAY, experiment_table

USERS = 60


def made_up_units(spark, extra=()):
    """Likes are multiples of five, so that a fifth more is a whole number; one user has no views."""
    rows = [(7, group, role, 1000 * group + i, 5 * ((i * group) % 4), 9 + (i * 7) % (5 + group)) for group, role in ((1, "control"), (2, "treatment")) for i in range(USERS)]
    rows += [(7, 1, "control", 9999, 0, 0), *extra]
    df = spark.createDataFrame(rows, "experiment_id long, exp_group int, role string, user_id long, likes long, views long")
    return df.withColumn("ctr", F.try_divide("likes", "views"))


def experiments(spark):
    values = {"experiment_id": 7, "name": "split", "kind": "aa", "control_group": 1, "treatment_group": 2, "start_date": DAY, "end_date": DAY, "replicates": 3, "buckets": 12}
    table = experiment_table(spark, [])
    return experiment_table(spark, [tuple(values.get(c) for c in table.columns)])


def plan_of(spark, n, replicates):
    return spark.createDataFrame([(7, n, replicates)], "experiment_id long, n int, replicates int")


@pytest.mark.parametrize("lift", [0, 20])
def test_a_draw_of_everyone_gives_the_tests_of_the_whole_groups(spark, lift):
    exps = experiments(spark)
    units = made_up_units(spark).where("views > 0")
    got = power.simulated_tests(metrics.add_bucket(units, exps), plan_of(spark, USERS, 2), [lift], seed=3).collect()
    more = F.when(F.col("role") == "treatment", F.col("likes") * (100 + lift) / 100).otherwise(F.col("likes")).cast("long")
    values = compared_values(units.withColumn("likes", more), exps)
    expected = {r.method: r.p_value for r in inference.welch_ttest(values, "value", ["method"]).collect()}
    ranked = inference.mann_whitney(values.where(F.col("method").isin("welch_ctr", "welch_bucket")), "value", ["method"])
    expected |= {r.method.replace("welch", "mann_whitney"): r.p_value for r in ranked.collect()}
    assert set(expected) == set(AB_METHODS) - {"bootstrap_interval"}
    assert len(got) == 2 * len(expected)
    for r in got:
        assert r.p_value == pytest.approx(expected[r.method], rel=1e-9), r


def test_joined_draws_equal_broadcast_ones(spark):
    units = metrics.add_bucket(made_up_units(spark), experiments(spark))
    rows = [sorted(map(tuple, power.simulated_tests(units, plan_of(spark, 25, 20), seed=5, max_kinds=k).collect())) for k in (0, 10_000)]
    assert len(rows[0]) == 20 * 7 * 2
    assert [r[:4] for r in rows[0]] == [r[:4] for r in rows[1]]
    assert [r[4] for r in rows[0]] == pytest.approx([r[4] for r in rows[1]], rel=1e-9)


def test_shares_follow_the_split_check_and_the_lift(spark):
    units, plan = metrics.add_bucket(made_up_units(spark), experiments(spark)), plan_of(spark, 30, 200)
    shares = {(r.method, r.lift_percent): r for r in power.method_power(units, plan, (0, 300), seed=9).collect()}
    assert len(shares) == 14 and all(r.replicates == 200 and r.rate == r.significant / 200 for r in shares.values())
    split = resampling.aa_false_positive_rate(resampling.aa_pvalues(units, plan, seed=9)).first()
    assert shares["welch_ctr", 0].significant == split.significant
    assert all(shares[m, 300].rate > shares[m, 0].rate for m, _ in shares)


def test_equal_users_are_never_significant_and_small_groups_give_no_rows(spark):
    equal = [(8, g, role, g * 100 + i, 1, 3) for g, role in ((1, "control"), (2, "treatment")) for i in range(10)]
    units = made_up_units(spark, equal).withColumn("bucket", F.lit(1))
    plan = spark.createDataFrame([(7, USERS + 1, 5), (8, 10, 5)], "experiment_id long, n int, replicates int")
    rows = power.method_power(units, plan, [0]).collect()
    assert {r.experiment_id for r in rows} == {8} and len(rows) == 7
    assert all(r.significant == 0 and r.replicates == 5 for r in rows)
