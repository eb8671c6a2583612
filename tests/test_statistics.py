"""Tests and their tails on small samples with known answers."""

import math

import pytest
import xxhash
import struct
from pyspark.sql import functions as F

from feedscope.functions.columns import hash_bucket, poisson_weight, unit_uniform
from feedscope.functions.distributions import normal_two_sided_p, t_two_sided_p
from feedscope.operators.histograms import histogram
from feedscope.operators.inference import mann_whitney, welch_ttest
from feedscope.operators.ranking import dense_index, midranks

CONTROL = [1.0, 2.0, 2.0, 4.0]
TREATMENT = [2.0, 3.0, 5.0, 6.0]


def samples(spark, a=CONTROL, b=TREATMENT, key=1):
    rows = [(key, "control", v) for v in a] + [(key, "treatment", v) for v in b]
    return spark.createDataFrame(rows, "k long, role string, v double")


def test_welch_known_values(spark):
    r = welch_ttest(samples(spark), "v", ["k"]).first()
    assert r.statistic == pytest.approx(-1.578457, abs=1e-6)
    assert r.df == pytest.approx(5.325344, abs=1e-6)
    assert r.p_value == pytest.approx(0.171736, abs=1e-6)
    assert (r.n_control, r.n_treatment) == (4, 4)


def test_welch_swap_negates_statistic_and_keeps_p(spark):
    a = welch_ttest(samples(spark), "v", ["k"]).first()
    b = welch_ttest(samples(spark, TREATMENT, CONTROL), "v", ["k"]).first()
    assert b.statistic == pytest.approx(-a.statistic)
    assert b.p_value == pytest.approx(a.p_value)


def test_welch_degenerate_samples_give_null(spark):
    one = welch_ttest(samples(spark, [1.0], [2.0, 3.0]), "v", ["k"]).first()
    assert one.statistic is None and one.p_value is None and one.n_control == 1
    flat = welch_ttest(samples(spark, [2.0, 2.0], [2.0, 2.0]), "v", ["k"]).first()
    assert flat.statistic is None


def test_mann_whitney_with_ties(spark):
    r = mann_whitney(samples(spark), "v", ["k"], pieces=3).first()
    assert r.u == pytest.approx(3.0)
    assert r.z == pytest.approx(1.331118, abs=1e-6)
    assert r.p_value == pytest.approx(0.183150, abs=1e-6)
    swapped = mann_whitney(samples(spark, TREATMENT, CONTROL), "v", ["k"]).first()
    assert swapped.u == pytest.approx(16 - 3.0)


def test_mann_whitney_empty_or_constant_is_null(spark):
    r = mann_whitney(samples(spark, [1.0, 1.0], [1.0, 1.0]), "v", ["k"]).first()
    assert r.u is None and r.p_value is None


def test_t_tail_closed_forms(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (1e-4, 1e8)], "t double, d double")
    got = [r.p for r in df.select(t_two_sided_p(F.col("t"), F.col("d")).alias("p")).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-9)
    assert got[1] == pytest.approx(1 - 2 / math.sqrt(6), abs=1e-9)
    assert got[2] == pytest.approx(math.erfc(1e-4 / math.sqrt(2)), abs=1e-8)


def test_normal_tail(spark):
    df = spark.createDataFrame([(0.0,), (1.959963984540054,), (-1.0,)], "z double")
    got = [r.p for r in df.select(normal_two_sided_p(F.col("z")).alias("p")).collect()]
    assert got == pytest.approx([1.0, 0.05, 1.0], abs=1e-9)


def test_hash_buckets_match_xxh64_seed_zero(spark):
    ids = [0, 1, 2, 3, 4, -7, 2**40 + 3, 10000123456]
    df = spark.createDataFrame([(i,) for i in ids], "u long")
    b64 = [r.b for r in df.select(hash_bucket("u", 50).alias("b")).collect()]
    assert b64 == [xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50 for i in ids]
    small = spark.createDataFrame([(i,) for i in range(5)], "u long")
    b32 = [r.b for r in small.select(hash_bucket("u", 50, width=32).alias("b")).collect()]
    assert b32 == [22, 47, 12, 7, 19]


def test_midranks_and_dense_index_across_pieces(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 5.0, 5.0, 5.0, 0.5]
    df = spark.createDataFrame([(1, v) for v in vals], "k long, v double")
    got = {r.v: (r.c, r.midrank) for r in midranks(df, ["k"], "v", pieces=3).collect()}
    assert got == {0.5: (1, 1.0), 1.0: (1, 2.0), 2.0: (2, 3.5), 3.0: (1, 5.0), 5.0: (3, 7.0)}
    ids = spark.createDataFrame([(1, u) for u in range(100, 0, -3)], "k long, u long")
    idx = sorted((r.u, r.idx) for r in dense_index(ids, ["k"], "u", pieces=4).collect())
    assert [i for _, i in idx] == list(range(1, len(idx) + 1))


def test_histogram_edges_counts_and_constant(spark):
    rows = [(1, 1, float(v)) for v in range(21)] + [(1, 2, 20.0), (2, 1, 3.0), (2, 1, 3.0)]
    df = spark.createDataFrame(rows, "e long, g long, v double")
    h = histogram(df, "v", 20, ["e"], ["g"]).collect()
    one = sorted((r.bin, r.n) for r in h if r.e == 1 and r.g == 1)
    assert len(one) == 20 and sum(n for _, n in one) == 21 and one[-1] == (20, 2)
    two = [r for r in h if r.e == 1 and r.g == 2]
    assert len(two) == 20 and sum(r.n for r in two) == 1
    flat = [r for r in h if r.e == 2]
    assert [(r.bin, r.lower, r.upper, r.n) for r in flat] == [(1, 3.0, 3.0, 2)]


def test_poisson_weights_have_unit_mean_and_variance(spark):
    w = spark.range(200_000).select(poisson_weight(unit_uniform(F.lit(7), "id")).alias("w"))
    m = w.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).first()
    assert m.m == pytest.approx(1.0, abs=0.01)
    assert m.v == pytest.approx(1.0, abs=0.02)
