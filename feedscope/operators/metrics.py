"""The experiment unit table and the per-user metrics built on it.

``user_ctr`` reduces the feed log to one row per (experiment, group, user).
Feed rows join the experiments' (group, date) days, an equi-join whose small
side is broadcast behind a row-count check; past that bound the feed is first
aggregated per (group, date, user), which collapses heavy users map-side
before the shuffle join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import count_action, hash_bucket, safe_ratio
from feedscope.functions.joins import MAX_LOOKUP_ROWS, broadcast_if_small

# Largest experiment-days table (in rows, about 30 bytes each) broadcast into the
# pre-aggregated feed; beyond it the join shuffles on (group, date).
MAX_BROADCAST_EXPERIMENT_DAYS = 1_000_000


def experiment_days(experiments: DataFrame) -> DataFrame:
    """(experiment_id, exp_group, role, date) for both groups of every experiment day."""
    groups = experiments.select(
        "experiment_id",
        "start_date",
        "end_date",
        F.explode(
            F.array(
                F.struct(F.col("control_group").alias("exp_group"), F.lit("control").alias("role")),
                F.struct(F.col("treatment_group").alias("exp_group"), F.lit("treatment").alias("role")),
            )
        ).alias("g"),
    )
    return groups.select(
        "experiment_id",
        F.col("g.exp_group").alias("exp_group"),
        F.col("g.role").alias("role"),
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    ).dropDuplicates(["experiment_id", "exp_group", "date"])


def experiment_activity(feed: DataFrame, experiments: DataFrame, labels: Mapping[str, Column] | None = None) -> DataFrame:
    """Likes and views per (experiment, group, role, user) and ``labels`` of the feed rows, over each experiment's inclusive dates.

    When the experiment-days table is small enough to broadcast, feed rows meet it
    map-side and are aggregated once; otherwise the feed is first reduced per
    (group, date, user), so the shuffle join on (group, date) sees a few rows
    per user instead of raw rows.
    """
    labels = labels or {}
    bounds = experiments.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    rows = feed.select("exp_group", F.to_date("event_time").alias("date"), "user_id", "action", "event_time", *(c.alias(n) for n, c in labels.items()))
    if bounds is not None and bounds["lo"] is not None:
        d = F.to_date("event_time")
        rows = rows.where((d >= F.lit(bounds["lo"])) & (d <= F.lit(bounds["hi"])))
    days = experiment_days(experiments)
    small = days.limit(MAX_BROADCAST_EXPERIMENT_DAYS + 1).count() <= MAX_BROADCAST_EXPERIMENT_DAYS
    likes, views = count_action("action", "like"), count_action("action", "view")
    if small:
        joined = rows.join(F.broadcast(days), ["exp_group", "date"], "inner")
    else:
        per_day = rows.groupBy("exp_group", "date", "user_id", *labels).agg(likes.alias("likes"), views.alias("views"))
        joined = per_day.join(days, ["exp_group", "date"], "inner")
        likes, views = F.sum("likes"), F.sum("views")
    keys = ["experiment_id", "exp_group", "user_id", *labels]
    return joined.groupBy(*keys).agg(likes.cast("long").alias("likes"), views.cast("long").alias("views"), F.first("role").alias("role"))


def user_ctr(feed: DataFrame, experiments: DataFrame, with_role: bool = False) -> DataFrame:
    """Likes, views and CTR per (experiment, group, user) over each experiment's inclusive dates.

    Users with rows but no views keep a row with NULL ctr.
    """
    cols = ["experiment_id", "exp_group", "user_id", "likes", "views", safe_ratio("likes", "views").alias("ctr")]
    return experiment_activity(feed, experiments).select(*cols, *(["role"] if with_role else []))


def add_role(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Adds role 'control' or 'treatment' from each experiment's group ids."""
    e = broadcast_if_small(experiments.select("experiment_id", "control_group", "treatment_group"))
    j = units.join(e, "experiment_id", "inner")
    role = F.when(F.col("exp_group") == F.col("control_group"), "control").when(
        F.col("exp_group") == F.col("treatment_group"), "treatment"
    )
    return j.withColumn("role", role).drop("control_group", "treatment_group")


def group_balance(units: DataFrame) -> DataFrame:
    """Users per (experiment, group) and their share of the experiment's users."""
    per = units.groupBy("experiment_id", "exp_group").agg(F.count("*").alias("users"))
    tot = per.groupBy("experiment_id").agg(F.sum("users").alias("_all"))
    return per.join(tot, "experiment_id").select(
        "experiment_id", "exp_group", "users", (F.col("users") / F.col("_all")).alias("share")
    )


def global_ctr(units: DataFrame, by: Sequence[str] = ("experiment_id", "exp_group")) -> DataFrame:
    """Pooled CTR: total likes over total views, not the mean of user CTRs."""
    agg = units.groupBy(*by).agg(
        F.count("*").alias("users"), F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    return agg.select(*by, "users", "likes", "views", safe_ratio("likes", "views").alias("ctr"))


def _lookup(table: DataFrame, experiments: DataFrame | None) -> DataFrame:
    """``table`` for a map-side join: it has a few rows for each experiment, so their number bounds it."""
    if experiments is None:
        return broadcast_if_small(table)
    few = experiments.limit(MAX_LOOKUP_ROWS // 2 + 1).count() <= MAX_LOOKUP_ROWS // 2
    return F.broadcast(table) if few else table


def _user_columns(units: DataFrame) -> list[str]:
    return ["experiment_id", "exp_group", "user_id", "likes", "views", *(["role"] if "role" in units.columns else [])]


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, experiments: DataFrame | None = None) -> DataFrame:
    """(likes + alpha g) / (views + alpha) under the own-group prior and the shared prior; a role column stays."""
    own = global_ctr(units).select("experiment_id", "exp_group", F.col("ctr").alias("_g_own"))
    shared = global_ctr(units, ("experiment_id",)).select("experiment_id", F.col("ctr").alias("_g_all"))
    # One row per experiment and group: joined map-side, so user rows are not shuffled on a few hot keys.
    j = units.join(_lookup(own, experiments), ["experiment_id", "exp_group"], "left").join(_lookup(shared, experiments), "experiment_id", "left")

    def smooth(prior: str):
        return safe_ratio(F.col("likes") + F.lit(alpha) * F.col(prior), F.col("views") + F.lit(alpha))

    return j.select(*_user_columns(units), smooth("_g_own").alias("smoothed_group"), smooth("_g_all").alias("smoothed_shared"))


def control_ctr(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """The control group's pooled CTR ``k`` of each experiment, ready for a map-side join."""
    e = experiments.select("experiment_id", F.col("control_group").alias("exp_group"))
    k = global_ctr(units).join(e, ["experiment_id", "exp_group"], "inner").select("experiment_id", F.col("ctr").alias("k"))
    return _lookup(k, experiments)


def linearized_metric(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """likes - k views, with k the control group's pooled CTR, for both groups; a role column stays."""
    j = units.join(control_ctr(units, experiments), "experiment_id", "left")
    return j.select(*_user_columns(units), (F.col("likes") - F.col("k") * F.col("views")).alias("linearized_likes"))


def user_hash_buckets(feed: DataFrame, n: int = 50) -> DataFrame:
    """Each distinct feed user's bucket: unsigned seed-0 XXH64 of the id, modulo ``n``."""
    users = feed.select("user_id").distinct()
    return users.select("user_id", hash_bucket("user_id", n).alias("bucket"))


def add_bucket(units: DataFrame, experiments: DataFrame, default_buckets: int = 50) -> DataFrame:
    """Adds each user's hash bucket, of as many as the experiment has."""
    n = broadcast_if_small(
        experiments.select("experiment_id", F.coalesce(F.col("buckets"), F.lit(default_buckets)).alias("_n"))
    )
    return units.join(n, "experiment_id", "inner").withColumn("bucket", hash_bucket("user_id", F.col("_n"))).drop("_n")


def bucket_transform(units: DataFrame, experiments: DataFrame, default_buckets: int = 50) -> DataFrame:
    """Pooled CTR of hash buckets of users per (experiment, group); empty buckets give no row."""
    j = add_bucket(units, experiments, default_buckets)
    agg = j.groupBy("experiment_id", "exp_group", "bucket").agg(
        F.count("*").alias("users"), F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    return agg.select(
        "experiment_id", "exp_group", "bucket", "users", "likes", "views", safe_ratio("likes", "views").alias("bucket_ctr")
    )
