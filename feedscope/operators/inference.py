"""Two-sample tests reduced to aggregates.

Each test is one grouped aggregate per comparison (``by`` keys) followed by a
projection that evaluates the closed-form statistic and its tail probability.
Samples are told apart by a role column holding ``first`` or ``second``
(control first), so one job covers many experiments, metrics or replicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.distributions import normal_two_sided_p, t_two_sided_p
from feedscope.functions.joins import broadcast_if_small
from feedscope.operators.ranking import midranks
from feedscope.session import materialize

MW_COLUMNS = ("n_control", "n_treatment", "u", "z", "p_value")


def welch_moments(
    df: DataFrame, value: str, by: Sequence[str], role: str = "role", first: str = "control", second: str = "treatment"
) -> DataFrame:
    """Per ``by`` group: n, mean and sample variance of the two samples (NULL values left out)."""
    v = F.col(value)
    r = F.col(role)
    data = df.where(v.isNotNull())

    def side(label: str, tag: str):
        x = F.when(r == label, v.cast("double"))
        return [
            F.count(x).alias(f"n{tag}"),
            F.avg(x).alias(f"m{tag}"),
            F.var_samp(x).alias(f"v{tag}"),
        ]

    return data.groupBy(*by).agg(*side(first, "1"), *side(second, "2"))


def welch_from_moments(m: DataFrame, by: Sequence[str], keep_means: bool = False) -> DataFrame:
    """Welch statistic, Welch-Satterthwaite df and two-sided p from the moments table."""
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    a = F.col("v1") / n1
    b = F.col("v2") / n2
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    staged = m.select(
        *by,
        F.coalesce(F.col("n1"), F.lit(0)).cast("long").alias("n_control"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("long").alias("n_treatment"),
        F.col("m1").alias("control_mean"),
        F.col("m2").alias("treatment_mean"),
        t.alias("statistic"),
        dof.alias("df"),
    )
    means = ["control_mean", "treatment_mean"] if keep_means else []
    return staged.select(
        *by, "n_control", "n_treatment", *means, "statistic", "df",
        t_two_sided_p(F.col("statistic"), F.col("df")).alias("p_value"),
    )


def welch_ttest(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    role: str = "role",
    first: str = "control",
    second: str = "treatment",
    keep_means: bool = False,
) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value``, first sample against second, per ``by``."""
    return welch_from_moments(welch_moments(df, value, by, role, first, second), by, keep_means)


def mann_whitney(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    role: str = "role",
    first: str = "control",
    second: str = "treatment",
    pieces: int | None = None,
) -> DataFrame:
    """Two-sided rank-sum test with tie and continuity corrections, normal approximation.

    Works on counts per distinct value, so ties cost nothing and no task holds a
    whole sample; the tie term is summed in double.
    """
    data = df.where(F.col(role).isin(first, second))
    ranks = midranks(
        data, by, value, pieces, count_cols=[("c1", F.col(role) == first)]
    )
    c = F.col("c").cast("double")
    agg = ranks.groupBy(*by).agg(
        F.sum(F.col("c1") * F.col("midrank")).alias("r1"),
        F.sum("c1").alias("n1"),
        F.sum("c").alias("n"),
        F.sum(c * c * c - c).alias("tie"),
    )
    n1 = F.col("n1").cast("double")
    n2 = (F.col("n") - F.col("n1")).cast("double")
    big_n = F.col("n").cast("double")
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    sigma2 = n1 * n2 / 12.0 * (big_n + 1 - F.col("tie") / (big_n * (big_n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (sigma2 > 0)
    z = (F.abs(u - n1 * n2 / 2.0) - 0.5) / F.sqrt(sigma2)
    staged = agg.select(
        *by,
        F.col("n1").cast("long").alias("n_control"),
        (F.col("n") - F.col("n1")).cast("long").alias("n_treatment"),
        F.when((n1 > 0) & (n2 > 0), u).alias("u"),
        F.when(ok, z).alias("z"),
    )
    staged = staged.withColumn("u", F.when(F.col("z").isNotNull(), F.col("u")))
    return staged.select(*by, *MW_COLUMNS[:4], normal_two_sided_p(F.col("z")).alias("p_value"))


def complete(results: DataFrame, keys: DataFrame, on: Sequence[str], zero_cols: Sequence[str] = ("n_control", "n_treatment")) -> DataFrame:
    """Left-joins results onto every key row, so comparisons without data still report."""
    j = keys.join(results, list(on), "left")
    for cname in zero_cols:
        j = j.withColumn(cname, F.coalesce(F.col(cname), F.lit(0)).cast("long"))
    return j


def preperiod_ttest(users: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Welch test of ``y`` after removing what ``x``, the user's behaviour before the experiment, explains of it.

    ``users`` has ``by``, role, x and y, and should be stored, as it is read twice. ``theta`` is the slope of y on
    x over both groups (0 if x does not vary); ``variance_left`` compares the squared standard error of the
    difference with that of y itself. Groups with under two rows, or NULL values, give NULL but for their counts.
    """
    by = list(by)
    slope = users.groupBy(*by).agg(F.try_divide(F.covar_samp("x", "y"), F.var_samp("x")).alias("slope"), F.avg("x").alias("mean_x"), F.count("y").alias("known"))
    slope = slope.select(*by, F.when(F.col("known") > 0, F.coalesce("slope", F.lit(0.0))).alias("theta"), "mean_x")
    # One row per comparison, as many as the caller's table of comparisons has.
    adjusted = users.join(broadcast_if_small(materialize(slope, "slopes")), by).withColumn("adjusted", F.col("y") - F.col("theta") * (F.col("x") - F.col("mean_x")))

    def side(role: str, tag: str):
        at = lambda c: F.when(F.col("role") == role, F.col(c))
        return [F.count(at("role")).alias(f"n{tag}"), F.avg(at("adjusted")).alias(f"m{tag}"), F.var_samp(at("adjusted")).alias(f"v{tag}"), F.var_samp(at("y")).alias(f"y{tag}")]

    moments = materialize(adjusted.groupBy(*by, "theta").agg(*side("control", "1"), *side("treatment", "2")), "moments")
    enough = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    error = lambda a, b: F.col(a) / F.col("n1") + F.col(b) / F.col("n2")
    extra = moments.select(
        *by, F.when(enough, F.col("theta")).alias("theta"), F.when(enough, F.col("m2") - F.col("m1")).alias("difference"),
        F.when(enough, F.try_divide(error("v1", "v2"), error("y1", "y2"))).alias("variance_left"),
    )
    tested = welch_from_moments(moments, by).join(extra, by)
    return tested.select(*by, "n_control", "n_treatment", "theta", "difference", "variance_left", "statistic", "df", "p_value")
