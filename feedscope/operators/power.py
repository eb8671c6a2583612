"""How often each test of an experiment raises a false alarm, and how often it finds a planted rise in likes.

Users are drawn from the two groups of a split check, where nothing differs, as often as the plan says. Each draw is
tested as it is and again with more likes in the treatment sample. Pooled CTRs, priors and buckets come from the
drawn users alone, so every draw is an experiment of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.distributions import normal_two_sided_p
from feedscope.operators.inference import welch_from_moments
from feedscope.operators.ranking import dense_index, value_counts
from feedscope.operators.resampling import MAX_BROADCAST_VALUES, ROLE_CODE, draw_positions, feasible_plan, positions, significant_share
from feedscope.session import materialize

# The tests run in Python workers; ship them by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMOOTHING = 5
TEST_COLUMNS = ["method", "n1", "m1", "v1", "n2", "m2", "v2", "z"]
TEST_SCHEMA = "experiment_id long, replicate int, lift_percent int, method string, n1 long, m1 double, v1 double, n2 long, m2 double, v2 double, z double"


def _moments(x: np.ndarray) -> tuple[int, float, float]:
    """Number, mean and sample variance; the variance of equal values is exactly 0."""
    if len(x) == 0:
        return 0, np.nan, np.nan
    apart = x - x[0]
    return len(x), x[0] + apart.mean(), apart.var(ddof=1) if len(x) > 1 else np.nan


def _rank_sum_z(a: np.ndarray, b: np.ndarray) -> float:
    """The rank-sum test's z with tie and continuity corrections, NaN where all values are equal or a sample is empty."""
    _, place, ties = np.unique(np.concatenate([a, b]), return_inverse=True, return_counts=True)
    n1, n2, n, c = float(len(a)), float(len(b)), float(len(a) + len(b)), ties.astype(float)
    if n1 == 0 or n2 == 0:
        return np.nan
    u = (np.cumsum(c) - (c - 1) / 2)[place[: len(a)]].sum() - n1 * (n1 + 1) / 2
    variance = n1 * n2 / 12 * (n + 1 - (c**3 - c).sum() / (n * (n - 1)))
    return (abs(u - n1 * n2 / 2) - 0.5) / np.sqrt(variance) if variance > 0 else np.nan


def _bucket_ctr(likes: np.ndarray, views: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    _, place = np.unique(bucket, return_inverse=True)
    return np.bincount(place, likes) / np.bincount(place, views)


def compare_samples(control: np.ndarray, treatment: np.ndarray, lift_percent: int = 0) -> list[tuple]:
    """What each method needs for its p-value, as rows of ``TEST_COLUMNS``.

    The samples hold likes, views (at least 1) and bucket of each drawn user, one row each. Likes and views are
    counted in hundredths, so that equal ratios stay equal numbers after the lift.
    """
    groups = [(likes * (100 + lift), views * 100, bucket) for (likes, views, bucket), lift in ((control, 0), (treatment, lift_percent))]
    ctr = [likes / views for likes, views, _ in groups]
    buckets = [_bucket_ctr(*g) for g in groups]
    totals = np.array([(likes.sum(), views.sum()) for likes, views, _ in groups], float)
    own, shared = totals[:, 0] / totals[:, 1], totals[:, 0].sum() / totals[:, 1].sum()
    smooth = lambda g, prior: (g[0] + 100 * SMOOTHING * prior) / (g[1] + 100 * SMOOTHING)
    samples = {
        "welch_ctr": ctr,
        "welch_smoothed_shared": [smooth(g, shared) for g in groups],
        "welch_smoothed_group": [smooth(g, prior) for g, prior in zip(groups, own)],
        "welch_linearized": [(g[0] - own[0] * g[1]) / 100 for g in groups],
        "welch_bucket": buckets,
    }
    rows = [(method, *_moments(a), *_moments(b), np.nan) for method, (a, b) in samples.items()]
    ranked = {"mann_whitney_ctr": ctr, "mann_whitney_bucket": buckets}
    return rows + [(method, len(a), np.nan, np.nan, len(b), np.nan, np.nan, _rank_sum_z(a, b)) for method, (a, b) in ranked.items()]


def _tested(experiment: int, replicate: int, control: np.ndarray, treatment: np.ndarray, lifts: Sequence[int]) -> list[tuple]:
    return [(experiment, replicate, lift, *row) for lift in lifts for row in compare_samples(control, treatment, lift)]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["experiment_id", "replicate", "lift_percent", *TEST_COLUMNS])


def _draw_and_test(shared, seed: int, lifts: Sequence[int]):
    """Tests each planned pair of samples, whose positions are looked up among the sorted kinds of users."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = shared.value
        for plan in batches:
            rows = []
            for exp, replicate, n, *sizes in plan[["experiment_id", "replicate", "n", "control", "treatment"]].itertuples(index=False, name=None):
                samples = []
                for role, size in zip(ROLE_CODE.values(), sizes):
                    ends, users = kinds[exp, role]
                    samples.append(users[:, np.searchsorted(ends, draw_positions(seed, exp, role, replicate, size, n), side="right")])
                rows += _tested(exp, replicate, *samples, lifts)
            yield _frame(rows)

    return run


def _test_group(lifts: Sequence[int]):
    def run(key: tuple, drawn: pd.DataFrame) -> pd.DataFrame:
        samples = [drawn.loc[drawn.role_code == role, ["likes", "views", "bucket"]].to_numpy().T for role in ROLE_CODE.values()]
        return _frame(_tested(*key, *samples, lifts))

    return run


def simulated_tests(units: DataFrame, plan: DataFrame, lifts: Sequence[int] = (0, 20), seed: int = 0, max_kinds: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """P-value of every method on every draw: experiment_id, replicate, lift_percent, method, p_value.

    ``units`` has experiment_id, role, user_id, likes, views, ctr and bucket; ``plan`` has experiment_id, n and
    replicates. Each draw takes n distinct users with a CTR from either group; experiments with a smaller group give
    no rows. For the same seed the draws have the CTRs of those of ``resampling.aa_pvalues``. Users with equal likes,
    views and bucket are one kind; up to ``max_kinds`` kinds are broadcast, beyond it the drawn positions meet the
    users in a join.
    """
    spark, lifts = units.sparkSession, [int(x) for x in lifts]
    role_code = F.when(F.col("role") == "control", ROLE_CODE["control"]).otherwise(ROLE_CODE["treatment"]).alias("role_code")
    pop = units.where(F.col("ctr").isNotNull() & F.col("role").isNotNull())
    pop = pop.select("experiment_id", "role", role_code, "user_id", "likes", "views", "bucket", F.struct("ctr", "likes", "views", "bucket").alias("kind"))
    sides = feasible_plan(pop, plan)
    keys = ["experiment_id", "role_code"]
    counted = materialize(value_counts(pop, keys, "kind"), "user-kinds")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    replicates = F.explode(F.sequence(F.lit(1), F.col("replicates"))).alias("replicate")
    if counted.count() <= max_kinds:
        rows = counted.select(*keys, "kind.*", (F.col("before") + F.col("c")).alias("end")).orderBy(*keys, "end").toPandas()
        kinds = {k: (g["end"].to_numpy(np.int64), g[["likes", "views", "bucket"]].to_numpy(np.int64).T) for k, g in rows.groupby(keys)}
        size = lambda role: F.max(F.when(F.col("role") == role, F.col("pop_n"))).alias(role)
        goal = sides.groupBy("experiment_id", "n", "replicates").agg(*map(size, ROLE_CODE)).select("experiment_id", "n", "control", "treatment", replicates)
        goal = goal.repartition(partitions, "experiment_id", "replicate")
        tested = goal.mapInPandas(_draw_and_test(spark.sparkContext.broadcast(kinds), seed, lifts), TEST_SCHEMA)
    else:
        place = F.struct("kind", "user_id").alias("place")
        numbered = dense_index(pop.select(*keys, "likes", "views", "bucket", place), keys, "place", "idx").drop("place")
        goal = sides.select("experiment_id", role_code, "pop_n", "n", F.lit(seed).cast("long").alias("seed"), replicates).repartition(partitions, *keys, "replicate")
        drawn = goal.mapInPandas(positions, "experiment_id long, role_code int, replicate int, idx long").join(numbered, [*keys, "idx"])
        tested = drawn.groupBy("experiment_id", "replicate").applyInPandas(_test_group(lifts), TEST_SCHEMA)
    by = ["experiment_id", "replicate", "lift_percent", "method"]
    # A row has either moments or a z, so only one of the two p-values exists.
    return welch_from_moments(tested, [*by, "z"]).select(*by, F.coalesce("p_value", normal_two_sided_p(F.col("z"))).alias("p_value"))


def method_power(units: DataFrame, plan: DataFrame, lifts: Sequence[int] = (0, 20), seed: int = 0, alpha: float = 0.05) -> DataFrame:
    """Share of draws that each method calls significant: false alarms where the lift is 0, power elsewhere."""
    return significant_share(simulated_tests(units, plan, lifts, seed), ["experiment_id", "method", "lift_percent"], alpha)
