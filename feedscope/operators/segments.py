"""Whom an experiment helped or harmed: its effect on CTR inside segments of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import age_band, gender_label, safe_ratio
from feedscope.functions.joins import broadcast_if_small
from feedscope.operators.inference import welch_ttest
from feedscope.operators.metrics import experiment_activity
from feedscope.operators.ranking import exact_quantiles
from feedscope.session import materialize

SEGMENT = ["experiment_id", "dimension", "dimension_value"]


def user_segments(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment user and segment: ``SEGMENT, role, likes, views``.

    A user belongs, with all likes and views, to every gender label, age band and OS (NULL included) that their
    feed rows in the experiment show, and to the activity level ``low`` (views up to the median of both groups
    together) or ``high``.
    """
    labels = {"gender": gender_label("gender"), "age": age_band("age"), "os": F.col("os")}
    # First reduced to the few label combinations of each user, so the sets below are small.
    shown = experiment_activity(feed, experiments, labels)
    sets = [F.collect_set(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("dimension_value"))) for name in labels]
    users = materialize(
        shown.groupBy("experiment_id", "exp_group", "user_id").agg(
            F.first("role").alias("role"), F.sum("likes").alias("likes"), F.sum("views").alias("views"), F.concat(*sets).alias("segments")
        ),
        "segment-users",
    )
    median = broadcast_if_small(materialize(exact_quantiles(users, ["experiment_id"], "views", {"median": 0.5}).select("experiment_id", "median"), "medians"))
    level = F.struct(F.lit("activity").alias("dimension"), F.when(F.col("views") <= F.col("median"), "low").otherwise("high").alias("dimension_value"))
    placed = users.join(median, "experiment_id").select("experiment_id", "role", "likes", "views", F.explode(F.concat("segments", F.array(level))).alias("s"))
    return placed.select("experiment_id", "s.dimension", "s.dimension_value", "role", "likes", "views")


def segment_effects(segments: DataFrame) -> DataFrame:
    """Pooled CTR of both groups in each segment, their difference, and Welch's test of likes linearized by the segment's control CTR."""

    def side(role: str, column: str):
        return F.sum(F.when(F.col("role") == role, F.col(column)))

    pooled = segments.groupBy(*SEGMENT).agg(
        F.count_if(F.col("role") == "control").alias("n_control"),
        F.count_if(F.col("role") == "treatment").alias("n_treatment"),
        safe_ratio(side("control", "likes"), side("control", "views")).alias("control_ctr"),
        safe_ratio(side("treatment", "likes"), side("treatment", "views")).alias("treatment_ctr"),
    )
    pooled = materialize(pooled, "segment-ctr")
    # NULL is a segment too: keys are compared as structs of the value and whether it is there.
    key = F.struct("experiment_id", "dimension", F.coalesce("dimension_value", F.lit("")), F.col("dimension_value").isNull()).alias("segment")
    known = broadcast_if_small(pooled.select(key, "control_ctr"))
    linear = segments.select(key, "role", "likes", "views").join(known, "segment").withColumn("value", F.col("likes") - F.col("control_ctr") * F.col("views"))
    tests = welch_ttest(linear, "value", ["segment"]).select("segment", "statistic", "p_value")
    return pooled.withColumn("segment", key).join(tests, "segment", "left").select(
        *SEGMENT, "n_control", "n_treatment", "control_ctr", "treatment_ctr", (F.col("treatment_ctr") - F.col("control_ctr")).alias("difference"), "statistic", "p_value"
    )
