"""Experiment analysis jobs over the feed log and the experiments table.

Each job takes ``(spark, base)`` where ``base`` is the folder holding
``feed_actions.parquet`` and ``experiments.parquet``, and returns a DataFrame.
The unit table is the only user-level intermediate; the tests reduce it to a
few aggregates per experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.columns import safe_ratio
from feedscope.operators import inference, metrics, power, resampling, segments
from feedscope.operators.histograms import adaptive_histogram, histogram
from feedscope.operators.ranking import midranks
from feedscope.session import fresh_dir, materialize
from feedscope.sources.tables import read_experiments, read_feed

DEFAULT_SEED = 20230101


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, base), read_experiments(spark, base)


def _units(spark: SparkSession, base: str, kind: str | None = None, reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    """The unit table with roles, and the experiments it covers.

    With ``reuse`` the unit table is materialized once, for jobs whose plans
    read it from several branches.
    """
    feed, exps = _inputs(spark, base)
    if kind is not None:
        exps = exps.where(F.col("kind") == kind)
    units = metrics.user_ctr(feed, exps, with_role=True)
    return (materialize(units) if reuse else units), exps


def user_ctr(spark: SparkSession, base: str) -> DataFrame:
    """Likes, views and CTR per experiment, group and user."""
    feed, exps = _inputs(spark, base)
    return metrics.user_ctr(feed, exps)


def group_balance(spark: SparkSession, base: str) -> DataFrame:
    units, _ = _units(spark, base)
    return metrics.group_balance(units)


def global_ctr(spark: SparkSession, base: str) -> DataFrame:
    units, _ = _units(spark, base)
    return metrics.global_ctr(units)


def smoothed_ctr(spark: SparkSession, base: str, alpha: float = 5.0) -> DataFrame:
    units, exps = _units(spark, base, reuse=True)
    return metrics.smoothed_ctr(units, alpha, exps).drop("role")


def linearized_metric(spark: SparkSession, base: str) -> DataFrame:
    units, exps = _units(spark, base, reuse=True)
    return metrics.linearized_metric(units, exps).drop("role")


def user_hash_buckets(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return metrics.user_hash_buckets(read_feed(spark, base), n)


def bucket_transform(spark: SparkSession, base: str) -> DataFrame:
    units, exps = _units(spark, base)
    return metrics.bucket_transform(units, exps)


def ctr_midranks(spark: SparkSession, base: str) -> DataFrame:
    """Midrank of each user's CTR in the pooled sample of the experiment's two groups."""
    units, _ = _units(spark, base, reuse=True)
    pooled = units.where(F.col("ctr").isNotNull() & F.col("role").isNotNull())
    ranks = midranks(pooled, ["experiment_id"], "ctr").select("experiment_id", "ctr", "midrank")
    return pooled.join(ranks, ["experiment_id", "ctr"], "inner").select(
        "experiment_id", "exp_group", "user_id", "ctr", "midrank"
    )


def ctr_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    units, _ = _units(spark, base, reuse=True)
    return histogram(units.where(F.col("role").isNotNull()), "ctr", bins, ["experiment_id"], ["exp_group"])


def smoothed_ctr_histogram(spark: SparkSession, base: str, alpha: float = 5.0) -> DataFrame:
    """Bins of users' CTR smoothed toward their own group, with edges shared by both groups and a width that follows the data."""
    units, exps = _units(spark, base, reuse=True)
    smoothed = metrics.smoothed_ctr(units, alpha, exps).select("experiment_id", "exp_group", "smoothed_group")
    return adaptive_histogram(materialize(smoothed), "smoothed_group", ["experiment_id"], ["exp_group"])


def _ids(exps: DataFrame) -> DataFrame:
    return exps.select("experiment_id")


def welch_ttest(spark: SparkSession, base: str) -> DataFrame:
    units, exps = _units(spark, base)
    res = inference.welch_ttest(units, "ctr", ["experiment_id"])
    return inference.complete(res, _ids(exps), ["experiment_id"])


def mann_whitney(spark: SparkSession, base: str) -> DataFrame:
    units, exps = _units(spark, base, reuse=True)
    res = inference.mann_whitney(units, "ctr", ["experiment_id"])
    return inference.complete(res, _ids(exps), ["experiment_id"])


def _smoothed_test(units: DataFrame, exps: DataFrame, column: str) -> DataFrame:
    res = inference.welch_ttest(metrics.smoothed_ctr(units, experiments=exps), column, ["experiment_id"])
    return inference.complete(res, _ids(exps), ["experiment_id"])


def smoothed_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Welch test on CTR smoothed toward the pooled CTR of both groups together."""
    units, exps = _units(spark, base, reuse=True)
    return _smoothed_test(units, exps, "smoothed_shared")


def smoothed_ttest_group_prior(spark: SparkSession, base: str) -> DataFrame:
    """Welch test on CTR smoothed toward each group's own pooled CTR; overstates significance."""
    units, exps = _units(spark, base, reuse=True)
    return _smoothed_test(units, exps, "smoothed_group")


def _linearized_rows(units: DataFrame, exps: DataFrame) -> DataFrame:
    lin = metrics.linearized_metric(units, exps)
    raw = inference.welch_ttest(units, "ctr", ["experiment_id"], keep_means=True).withColumn("metric", F.lit("ctr"))
    linear = inference.welch_ttest(lin, "linearized_likes", ["experiment_id"], keep_means=True).withColumn(
        "metric", F.lit("linearized_likes")
    )
    keys = _ids(exps).select("experiment_id", F.explode(F.array(F.lit("ctr"), F.lit("linearized_likes"))).alias("metric"))
    return inference.complete(raw.unionByName(linear), keys, ["experiment_id", "metric"]).select(
        "experiment_id", "metric", "n_control", "n_treatment", "control_mean", "treatment_mean", "statistic", "df", "p_value"
    )


def linearized_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Welch tests on raw CTR and on linearized likes side by side."""
    units, exps = _units(spark, base, reuse=True)
    return _linearized_rows(units, exps)


def preperiod_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of linearized likes, adjusted for the same users' linearized likes in the equally many dates before the experiment."""
    units, exps = _units(spark, base, reuse=True)
    days = F.date_diff("end_date", "start_date") + 1
    earlier = exps.withColumns({"start_date": F.date_sub("start_date", days), "end_date": F.date_sub("start_date", 1)})
    before = metrics.experiment_activity(read_feed(spark, base), earlier).select("experiment_id", "exp_group", "user_id", F.col("likes").alias("likes_before"), F.col("views").alias("views_before"))
    users = units.join(before, ["experiment_id", "exp_group", "user_id"], "left").join(metrics.control_ctr(units, exps), "experiment_id", "left")
    x = F.coalesce(F.col("likes_before") - F.col("k") * F.col("views_before"), F.lit(0.0))
    users = users.select("experiment_id", "role", x.alias("x"), (F.col("likes") - F.col("k") * F.col("views")).alias("y"))
    tested = inference.preperiod_ttest(materialize(users, "preperiod"))
    return inference.complete(tested, _ids(exps), ["experiment_id"])


def ab_segment_effects(spark: SparkSession, base: str) -> DataFrame:
    """Each treatment experiment's effect on CTR by gender, age band, OS and activity level."""
    feed, exps = _inputs(spark, base)
    return segments.segment_effects(segments.user_segments(feed, exps.where("kind = 'ab'")))


def _buckets_with_role(units: DataFrame, exps: DataFrame) -> DataFrame:
    b = metrics.bucket_transform(units, exps)
    return metrics.add_role(b, exps)


def bucket_ttest(spark: SparkSession, base: str) -> DataFrame:
    units, exps = _units(spark, base)
    res = inference.welch_ttest(_buckets_with_role(units, exps), "bucket_ctr", ["experiment_id"])
    return inference.complete(res, _ids(exps), ["experiment_id"])


def bucket_mann_whitney(spark: SparkSession, base: str) -> DataFrame:
    units, exps = _units(spark, base, reuse=True)
    res = inference.mann_whitney(_buckets_with_role(units, exps), "bucket_ctr", ["experiment_id"])
    return inference.complete(res, _ids(exps), ["experiment_id"])


def _replicates(units: DataFrame, exps: DataFrame, seed: int) -> DataFrame:
    r = units.join(exps.select("experiment_id", "replicates"), "experiment_id", "inner")
    return resampling.poisson_bootstrap(r, "replicates", seed)


def poisson_bootstrap(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Poisson(1) bootstrap replicates of each group's pooled CTR, for every treatment experiment."""
    units, exps = _units(spark, base, "ab", reuse=True)
    return _replicates(units, exps, seed)


def bootstrap_difference(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    units, exps = _units(spark, base, "ab", reuse=True)
    return resampling.bootstrap_difference(_replicates(units, exps, seed), exps)


def bootstrap_ctr_histogram(spark: SparkSession, base: str, seed: int = DEFAULT_SEED, bins: int = 20) -> DataFrame:
    """Bins of each group's replicate CTRs."""
    replicates = materialize(poisson_bootstrap(spark, base, seed))
    return histogram(replicates, "ctr", bins, ["experiment_id"], ["exp_group"])


def bootstrap_difference_histogram(spark: SparkSession, base: str, seed: int = DEFAULT_SEED, bins: int = 20) -> DataFrame:
    """Bins of the replicates' differences, treatment minus control."""
    return histogram(materialize(bootstrap_difference(spark, base, seed)), "difference", bins, ["experiment_id"])


def bootstrap_histogram(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Bins of both groups' replicate CTRs and of their difference, each series with edges and a width of its own."""
    drawn = bootstrap_difference(spark, base, seed).withColumnsRenamed({"control_ctr": "control", "treatment_ctr": "treatment"})
    series = drawn.unpivot(["experiment_id"], ["control", "treatment", "difference"], "series", "value")
    return adaptive_histogram(materialize(series), "value", ["experiment_id", "series"])


def bootstrap_interval(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    units, exps = _units(spark, base, "ab", reuse=True)
    res = resampling.bootstrap_interval(resampling.bootstrap_difference(_replicates(units, exps, seed), exps))
    return inference.complete(res, _ids(exps), ["experiment_id"], ["replicates"])


def bootstrap_ttest(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Welch test between replicate sets; kept for comparison, not for decisions."""
    units, exps = _units(spark, base, "ab", reuse=True)
    res = resampling.bootstrap_ttest(_replicates(units, exps, seed), exps)
    return inference.complete(res, _ids(exps), ["experiment_id"])


def _aa_plan(exps: DataFrame, sample_size: int | None, replicates: int | None) -> DataFrame:
    n = F.lit(sample_size) if sample_size is not None else F.coalesce(F.col("sample_size"), F.lit(500))
    r = F.lit(replicates) if replicates is not None else F.coalesce(F.col("replicates"), F.lit(10_000))
    return exps.select("experiment_id", n.cast("int").alias("n"), r.cast("int").alias("replicates"))


def exact_user_sample(
    spark: SparkSession, base: str, sample_size: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly n distinct users per group of each split-check experiment."""
    units, exps = _units(spark, base, "aa", reuse=True)
    plan = _aa_plan(exps, sample_size, 1)
    s = resampling.exact_samples(units, plan, seed)
    return s.select("experiment_id", "exp_group", "user_id", "ctr")


def aa_pvalues(
    spark: SparkSession, base: str, sample_size: int | None = None, replicates: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Welch p-values of simulated A/A comparisons on exact-size user samples."""
    units, exps = _units(spark, base, "aa", reuse=True)
    return resampling.aa_pvalues(units, _aa_plan(exps, sample_size, replicates), seed)


def aa_false_positive_rate(
    spark: SparkSession, base: str, sample_size: int | None = None, replicates: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    return resampling.aa_false_positive_rate(aa_pvalues(spark, base, sample_size, replicates, seed))


def aa_pvalue_histogram(
    spark: SparkSession, base: str, sample_size: int | None = None, replicates: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    return resampling.aa_pvalue_histogram(aa_pvalues(spark, base, sample_size, replicates, seed))


def method_power(
    spark: SparkSession, base: str, sample_size: int | None = None, replicates: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """How often each test finds a difference between samples of a split check's groups: as they are, and with 20% more likes in treatment."""
    units, exps = _units(spark, base, "aa", reuse=True)
    return power.method_power(metrics.add_bucket(units, exps), _aa_plan(exps, sample_size, replicates), seed=seed)


AB_METHODS = (
    "welch_ctr",
    "mann_whitney_ctr",
    "welch_smoothed_shared",
    "welch_smoothed_group",
    "welch_linearized",
    "welch_bucket",
    "mann_whitney_bucket",
    "bootstrap_interval",
)


def compared_values(units: DataFrame, exps: DataFrame) -> DataFrame:
    """(experiment_id, method, role, value): what each Welch comparison of users or buckets tests, in one pass over the users."""
    per_user = metrics.smoothed_ctr(units, experiments=exps)
    users = per_user.join(metrics.control_ctr(units, exps), "experiment_id", "left").select(
        "experiment_id",
        "role",
        safe_ratio("likes", "views").alias("welch_ctr"),
        F.col("smoothed_shared").alias("welch_smoothed_shared"),
        F.col("smoothed_group").alias("welch_smoothed_group"),
        (F.col("likes") - F.col("k") * F.col("views")).alias("welch_linearized"),
    )
    methods = [c for c in users.columns if c.startswith("welch")]
    buckets = _buckets_with_role(units, exps).select("experiment_id", "role", F.lit("welch_bucket").alias("method"), F.col("bucket_ctr").alias("value"))
    return users.unpivot(["experiment_id", "role"], methods, "method", "value").unionByName(buckets)


def ab_summary(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every comparison method on each treatment experiment, one row per method.

    The unit table is written once to the shared folder. All Welch tests are one aggregate over it, both rank tests another.
    """
    units, exps = _units(spark, base, "ab", reuse=True)
    keys = ["experiment_id", "method"]
    values = compared_values(units, exps)
    ranked = values.where(F.col("method").isin("welch_ctr", "welch_bucket")).withColumn("method", F.replace("method", F.lit("welch"), F.lit("mann_whitney")))
    none = F.lit(None).cast("double")
    tests = inference.welch_ttest(values, "value", keys).select(*keys, "n_control", "n_treatment", "statistic", "p_value", none.alias("lower"), none.alias("upper"))
    ranks = inference.mann_whitney(ranked, "value", keys).select(*keys, "n_control", "n_treatment", F.col("u").alias("statistic"), "p_value", none.alias("lower"), none.alias("upper"))
    interval = resampling.bootstrap_interval(resampling.bootstrap_difference(_replicates(units, exps, seed), exps))
    boot = interval.select(
        "experiment_id", F.lit("bootstrap_interval").alias("method"), F.col("replicates").alias("n_control"), F.col("replicates").alias("n_treatment"),
        F.col("mean_difference").alias("statistic"), none.alias("p_value"), "lower", "upper",
    )
    expected = _ids(exps).select("experiment_id", F.explode(F.array(*[F.lit(m) for m in AB_METHODS])).alias("method"))
    return inference.complete(tests.unionByName(ranks).unionByName(boot), expected, keys).select(
        *keys, "n_control", "n_treatment", "statistic", "p_value", "lower", "upper"
    )


def aa_split_check(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    sample_size: int | None = None,
    replicates: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A/A job: group sizes, simulated Welch p-values and the share significant at 5%.

    Writes the per-replicate p-values and their twenty-bin histogram under
    ``out_dir`` (a fresh folder in the shared folder by default); experiments
    whose groups are smaller than the sample size get NULL rate and error.
    """
    out = out_dir or fresh_dir(spark, "aa-split-check")
    units, exps = _units(spark, base, "aa", reuse=True)
    plan = _aa_plan(exps, sample_size, replicates)
    pv_path = f"{out}/pvalues"
    resampling.aa_pvalues(units, plan, seed).write.mode("overwrite").parquet(pv_path)
    pv = spark.read.parquet(pv_path)
    resampling.aa_pvalue_histogram(pv).write.mode("overwrite").parquet(f"{out}/pvalue_histogram")
    rate = resampling.aa_false_positive_rate(pv)
    sizes = units.groupBy("experiment_id").agg(
        F.count_if(F.col("role") == "control").alias("control_users"),
        F.count_if(F.col("role") == "treatment").alias("treatment_users"),
    )
    summary = (
        plan.join(sizes, "experiment_id", "left")
        .join(rate.select("experiment_id", F.col("rate").alias("false_positive_rate"), "std_error"), "experiment_id", "left")
        .select(
            "experiment_id",
            F.coalesce(F.col("control_users"), F.lit(0)).cast("long").alias("control_users"),
            F.coalesce(F.col("treatment_users"), F.lit(0)).cast("long").alias("treatment_users"),
            F.col("n").cast("int").alias("sample_size"),
            F.col("replicates").cast("int").alias("replicates"),
            "false_positive_rate",
            "std_error",
        )
    )
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
