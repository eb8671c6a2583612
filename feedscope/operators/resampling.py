"""Poisson bootstrap and simulated A/A split checks on the experiment unit table.

Both work on counts of equal users, which have the same distribution as draws of
single users: what a replicate needs is how often each value was drawn. Random
numbers come from generators seeded by the seed and the keys of what they draw, or
from hashes of these, so results repeat for the same seed whatever the
partitioning. Nothing user-level is collected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.columns import safe_ratio, unit_uniform
from feedscope.functions.joins import broadcast_if_small
from feedscope.operators.histograms import histogram
from feedscope.operators.inference import welch_from_moments, welch_ttest
from feedscope.operators.ranking import dense_index, value_counts
from feedscope.session import materialize

ROLE_CODE = {"control": 1, "treatment": 2}

# The sampling function runs in Python workers; ship it by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Distinct CTR values up to this many (16 bytes each) are broadcast to the tasks that draw samples.
MAX_BROADCAST_VALUES = 1_000_000


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spreads a small table over the session's shuffle partitions before rows multiply."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *keys)


def _weighted_sums(seed: int):
    """Adds up drawn likes and views of each replicate over the task's kinds of users."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for kinds in batches:
            for exp, group, likes, views, users, r in kinds[["experiment_id", "exp_group", "likes", "views", "users", "r"]].itertuples(index=False, name=None):
                # The sum of independent Poisson(1) weights of n users is one Poisson(n) draw.
                drawn = np.random.default_rng([abs(x) for x in (seed, exp, group, likes, views)]).poisson(users, r)
                total = totals.setdefault((exp, group), np.zeros((2, r), np.int64))
                total[0] += drawn * likes
                total[1] += drawn * views
        for (exp, group), (likes, views) in totals.items():
            yield pd.DataFrame({"experiment_id": exp, "exp_group": np.int32(group), "replicate": np.arange(1, len(likes) + 1, dtype=np.int32), "l": likes, "v": views})

    return run


def poisson_bootstrap(units: DataFrame, replicates: int | str = 2000, seed: int = 0) -> DataFrame:
    """Pooled CTR of each (experiment, group) under ``replicates`` Poisson(1) reweightings.

    ``units`` holds experiment_id, exp_group, likes and views of each user;
    ``replicates`` is a count or the name of a per-row column. The same weight
    multiplies a user's likes and views. Users of a group with equal likes and
    views are drawn together. Output: experiment_id, exp_group, replicate, ctr
    (NULL when the weighted views are 0).
    """
    r = F.col(replicates) if isinstance(replicates, str) else F.lit(int(replicates))
    kinds = units.groupBy("experiment_id", "exp_group", "likes", "views", r.cast("int").alias("r")).agg(F.count("*").alias("users"))
    sums = _spread(kinds, "likes", "views").mapInPandas(_weighted_sums(seed), "experiment_id long, exp_group int, replicate int, l long, v long")
    agg = sums.groupBy("experiment_id", "exp_group", "replicate").agg(F.sum("l").alias("l"), F.sum("v").alias("v"))
    return agg.select("experiment_id", "exp_group", "replicate", safe_ratio("l", "v").alias("ctr"))


def bootstrap_difference(replicates: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per (experiment, replicate): control and treatment CTR and treatment minus control."""
    e = experiments.select("experiment_id", "control_group", "treatment_group")
    j = replicates.join(broadcast_if_small(e), "experiment_id", "inner")
    agg = j.groupBy("experiment_id", "replicate").agg(
        F.max(F.when(F.col("exp_group") == F.col("control_group"), F.col("ctr"))).alias("control_ctr"),
        F.max(F.when(F.col("exp_group") == F.col("treatment_group"), F.col("ctr"))).alias("treatment_ctr"),
    )
    return agg.withColumn("difference", F.col("treatment_ctr") - F.col("control_ctr"))


def bootstrap_interval(differences: DataFrame, level: float = 0.95) -> DataFrame:
    """Mean and central interval of the replicate differences, and whether it contains 0.

    The percentile is exact; each experiment holds only its replicate count of values.
    """
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    d = differences.where(F.col("difference").isNotNull())
    agg = d.groupBy("experiment_id").agg(
        F.count("*").alias("replicates"),
        F.avg("difference").alias("mean_difference"),
        F.percentile("difference", lo_q).alias("lower"),
        F.percentile("difference", hi_q).alias("upper"),
    )
    return agg.withColumn("crosses_zero", (F.col("lower") <= 0) & (F.col("upper") >= 0))


def bootstrap_ttest(replicates: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch test between control and treatment replicate CTRs.

    Not a valid test of the experiment: its p-value shrinks as replicates grow.
    Decide on ``bootstrap_interval`` instead.
    """
    e = experiments.select("experiment_id", "control_group", "treatment_group")
    j = replicates.join(broadcast_if_small(e), "experiment_id", "inner").withColumn(
        "role",
        F.when(F.col("exp_group") == F.col("control_group"), "control").when(
            F.col("exp_group") == F.col("treatment_group"), "treatment"
        ),
    )
    return welch_ttest(j, "ctr", ["experiment_id"])


def _population(units: DataFrame) -> DataFrame:
    return units.where(F.col("ctr").isNotNull() & F.col("role").isNotNull()).select("experiment_id", "role", "exp_group", "user_id", "ctr")


def feasible_plan(population: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan rows per role with the group's size ``pop_n``, for experiments with at least n users in both groups."""
    sizes = population.groupBy("experiment_id", "role").agg(F.count("*").alias("pop_n"))
    both = Window.partitionBy("experiment_id")
    rows = plan.join(sizes, "experiment_id").withColumns({"_roles": F.count("*").over(both), "_least": F.min("pop_n").over(both)})
    return rows.where((F.col("_roles") == 2) & (F.col("_least") >= F.col("n"))).drop("_roles", "_least")


def exact_samples(units: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Exactly n distinct users per (experiment, role, replicate), each n-subset equally likely.

    ``units`` carries a role column; ``plan`` has experiment_id, n and replicates.
    Experiments where a group has fewer than n users with a CTR give no rows.
    Every user has a random key in each replicate, and the n smallest keys win.
    Keys surely among them are taken as they are, only the few around the n-th
    are compared; should that guess be wrong for a replicate, it is widened.
    Output: experiment_id, role, exp_group, replicate, user_id, ctr.
    """
    spark = units.sparkSession
    pop, draw = _population(units), ["experiment_id", "role", "replicate"]
    goal = feasible_plan(pop, plan).select("experiment_id", "role", "n", "pop_n", F.explode(F.sequence(F.lit(1), F.col("replicates"))).alias("replicate"))
    goal = materialize(goal.withColumn("slack", 6 * F.sqrt("n") + 10), "sample-goals")
    done = None
    while not goal.isEmpty():
        keyed = pop.join(broadcast_if_small(goal), ["experiment_id", "role"]).withColumn("key", unit_uniform(F.lit(seed), *draw, "user_id"))
        near = keyed.where(F.col("key") * F.col("pop_n") < F.col("n") + F.col("slack"))
        near = materialize(near.withColumn("sure", F.col("key") * F.col("pop_n") < F.col("n") - F.col("slack")), "samples")
        counts = near.groupBy(*draw, "n").agg(F.count_if("sure").alias("taken"), F.count("*").alias("all")).where((F.col("taken") <= F.col("n")) & (F.col("all") >= F.col("n")))
        counts = materialize(counts.select(*draw, "taken"), "sample-counts")
        place = F.row_number().over(Window.partitionBy(*draw).orderBy("key", "user_id"))
        rows = near.join(broadcast_if_small(counts), draw)
        drawn = rows.where("sure").drop("taken").union(rows.where("not sure").withColumn("place", place).where("place <= n - taken").drop("place", "taken"))
        done = drawn if done is None else done.union(drawn)
        goal = materialize(goal.join(counts, draw, "left_anti").withColumn("slack", F.col("slack") * 4), "sample-goals")
    if done is None:
        done = spark.createDataFrame([], "experiment_id long, role string, exp_group int, replicate int, user_id long, ctr double")
    return done.select("experiment_id", "role", "exp_group", "replicate", "user_id", "ctr")


def draw_positions(seed: int, experiment: int, role_code: int, replicate: int, population: int, n: int) -> np.ndarray:
    """``n`` distinct positions of 0 to ``population`` - 1, every set equally likely."""
    return np.random.default_rng([abs(seed), abs(experiment), role_code, replicate]).choice(population, size=n, replace=False)


def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The drawn positions of each planned sample, counted from 1, one row each."""
    for plan in batches:
        for seed, exp, role, rep, pop_n, n in plan[["seed", "experiment_id", "role_code", "replicate", "pop_n", "n"]].itertuples(index=False, name=None):
            yield pd.DataFrame({"experiment_id": exp, "role_code": np.int32(role), "replicate": np.int32(rep), "idx": draw_positions(seed, exp, role, rep, pop_n, n) + 1})


def _sample_moments(shared):
    """Mean and variance of each planned sample, whose positions are looked up in the sorted values."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = shared.value
        for plan in batches:
            rows = []
            for seed, exp, role, rep, pop_n, n in plan[["seed", "experiment_id", "role_code", "replicate", "pop_n", "n"]].itertuples(index=False, name=None):
                ends, ctr = values[exp, role]
                drawn = ctr[np.searchsorted(ends, draw_positions(seed, exp, role, rep, pop_n, n), side="right")]
                rows.append((exp, role, rep, n, drawn.mean(), drawn.var(ddof=1) if n > 1 else None))
            yield pd.DataFrame(rows, columns=["experiment_id", "role_code", "replicate", "n", "m", "v"])

    return run


def aa_pvalues(units: DataFrame, plan: DataFrame, seed: int = 0, max_values: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """One Welch test per replicate on fresh exact-size samples of both groups.

    A sample is a set of positions in the group's sorted CTR values; which users hold them does not matter to the
    test. The distinct values and their counts are broadcast where they are at most ``max_values``; beyond it the
    same positions meet the users in a join.
    """
    spark = units.sparkSession
    role_code = F.when(F.col("role") == "control", ROLE_CODE["control"]).otherwise(ROLE_CODE["treatment"]).alias("role_code")
    pop = _population(units)
    goal = feasible_plan(pop, plan).select(
        "experiment_id", role_code, "pop_n", F.col("n").cast("long").alias("n"), F.lit(seed).cast("long").alias("seed"), F.explode(F.sequence(F.lit(1), F.col("replicates"))).alias("replicate")
    )
    goal = _spread(goal, "experiment_id", "role_code", "replicate")
    counted = materialize(value_counts(pop.select("experiment_id", role_code, "ctr"), ["experiment_id", "role_code"], "ctr"), "ctr-values")
    keys = ["experiment_id", "replicate"]
    if counted.count() <= max_values:
        rows = counted.orderBy("experiment_id", "role_code", "ctr").toPandas()
        values = {k: ((g["before"] + g["c"]).to_numpy(np.int64), g["ctr"].to_numpy()) for k, g in rows.groupby(["experiment_id", "role_code"])}
        moments = goal.mapInPandas(_sample_moments(spark.sparkContext.broadcast(values)), "experiment_id long, role_code int, replicate int, n long, m double, v double")
        side = lambda code, name: F.max(F.when(F.col("role_code") == code, F.col(name)))
        pairs = moments.groupBy(*keys).agg(*(side(code, name).alias(f"{name}{code}") for code in (1, 2) for name in ("n", "m", "v")))
        return welch_from_moments(pairs, keys).select(*keys, "statistic", "p_value")
    numbered = dense_index(pop.select("experiment_id", "role", role_code, "ctr", F.struct("ctr", "user_id").alias("place")), ["experiment_id", "role_code"], "place", "idx")
    drawn = goal.mapInPandas(positions, "experiment_id long, role_code int, replicate int, idx long").join(numbered, ["experiment_id", "role_code", "idx"])
    return welch_ttest(drawn, "ctr", keys).select(*keys, "statistic", "p_value")


def significant_share(pvalues: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Share of replicates with p <= alpha (NULL is not), with its binomial standard error, for each ``by`` group."""
    agg = pvalues.groupBy(*by).agg(F.count("*").alias("replicates"), F.count_if(F.col("p_value") <= alpha).alias("significant"))
    rate = F.col("significant") / F.col("replicates")
    return agg.select(*by, "replicates", "significant", rate.alias("rate"), F.sqrt(rate * (1 - rate) / F.col("replicates")).alias("std_error"))


def aa_false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of replicates with p <= alpha per experiment; no verdict."""
    return significant_share(pvalues, ["experiment_id"], alpha)


def aa_pvalue_histogram(pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """Bins of width 1 / bins on [0, 1], all present, per experiment."""
    return histogram(pvalues, "p_value", bins, edges_by=["experiment_id"], bounds=(0.0, 1.0))
