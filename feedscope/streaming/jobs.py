"""Stream jobs: daily KPIs, per-user days, experiment CTR and the slice table.

Each job reads the logs with Structured Streaming in file order, folds every
micro-batch into replay-safe partial tables (``LogState``) and replaces the
output partitions of the dates (or experiments) that new batches touched. The
final tables therefore do not depend on how the input was cut into batches,
and a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.columns import safe_ratio
from feedscope.functions.joins import broadcast_if_small
from feedscope.operators.activity import METRICS
from feedscope.operators.metrics import experiment_days
from feedscope.operators.slices import DIMENSIONS, SLICE_COLUMNS, slice_metrics
from feedscope.sources import sinks
from feedscope.sources.tables import FEED_SCHEMA, SLICE_SCHEMA
from feedscope.streaming.log_state import BY_DATE, FEED_USER_DAY, LogState, run_with_output, stream_source, unified_stream

KPI_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("lpu", T.DoubleType()),
        T.StructField("posts", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)
USER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        *[
            T.StructField(c, T.LongType())
            for c in ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")
        ],
    ]
)
EXPERIMENT_CTR_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("users", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)


# ------------------------------------------------------------------ daily KPIs


def kpis_from_state(state: LogState, dates: list) -> DataFrame:
    users = state.feed_user_day(dates)
    per_date = users.groupBy(F.col("event_date").alias("date")).agg(
        F.count("*").alias("dau"), F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    posts = state.feed_posts(dates).groupBy(F.col("event_date").alias("date")).agg(F.count("*").alias("posts"))
    j = per_date.join(posts, "date", "left")
    return j.select(
        "date",
        F.col("dau").cast("long"),
        "likes",
        "views",
        (safe_ratio("likes", "views") * 100.0).alias("ctr"),
        safe_ratio("likes", "dau").alias("lpu"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        (F.col("likes") + F.col("views")).alias("events"),
    )


def stream_daily_kpis(spark: SparkSession, feed_path: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keeps the daily KPI table under ``work_dir/output`` current; returns it when caught up."""
    state = LogState(spark, f"{work_dir}/state")
    out = f"{work_dir}/output"

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.add_feed(batch, batch_id, posts=True)

    def refresh(shown: int) -> int:
        dates, batches = state.news({"feed_user_day": FEED_USER_DAY}, "event_date", shown)
        if dates:
            sinks.replace_partitions(kpis_from_state(state, dates), out, "date")
        return batches

    run_with_output(state, stream_source(spark, feed_path, FEED_SCHEMA, files_per_batch), fold, refresh, f"{work_dir}/checkpoint")
    return _read_output(spark, out, KPI_SCHEMA)


def _read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# ------------------------------------------------------------------- user day


def stream_user_day(
    spark: SparkSession, feed_path: str, message_path: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keeps per-(date, user) feed and messenger metrics current from both logs."""
    state = LogState(spark, f"{work_dir}/state")
    out = f"{work_dir}/output"

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.add_feed(batch.where(F.col("log") == "feed"), batch_id)
        state.add_messages(batch.where(F.col("log") == "message"), batch_id)

    def refresh(shown: int) -> int:
        dates, batches = state.news(BY_DATE, "event_date", shown)
        if dates:
            sinks.replace_partitions(state.user_day(dates), out, "event_date")
        return batches

    # A batch reads every column of its stream, so the stream has only those that are used.
    logs = unified_stream(spark, feed_path, message_path, files_per_batch).select("log", "user_id", "receiver_id", "action", "event_time")
    run_with_output(state, logs, fold, refresh, f"{work_dir}/checkpoint")
    return _read_output(spark, out, USER_DAY_SCHEMA)


# ------------------------------------------------------------ experiment CTR


def stream_experiment_ctr(
    spark: SparkSession, feed_path: str, experiments: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running pooled CTR and distinct users of each experiment group over its window."""
    state = LogState(spark, f"{work_dir}/state")
    out = f"{work_dir}/output"
    days = broadcast_if_small(experiment_days(experiments).select("experiment_id", "exp_group", "date"))
    pairs_schema = T.StructType(
        [
            T.StructField("experiment_id", T.LongType()),
            T.StructField("exp_group", T.IntegerType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("likes", T.LongType()),
            T.StructField("views", T.LongType()),
            T.StructField("batch", T.LongType()),
        ]
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("date", F.to_date("event_time")).join(days, ["exp_group", "date"], "inner")
        per_user = rows.groupBy("experiment_id", "exp_group", "user_id").agg(
            F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views")
        ).withColumn("batch", F.lit(batch_id).cast("long"))
        sinks.replace_partitions(per_user, state.path("experiment_users"), ["experiment_id", "batch"])

    def refresh(shown: int) -> int:
        touched, batches = state.news({"experiment_users": pairs_schema}, "experiment_id", shown)
        if not touched:
            return batches
        allp = state.read("experiment_users", pairs_schema)
        users = allp.where(F.col("experiment_id").isin(touched)).groupBy("experiment_id", "exp_group", "user_id").agg(
            F.sum("likes").alias("likes"), F.sum("views").alias("views")
        )
        agg = users.groupBy("experiment_id", "exp_group").agg(
            F.count("*").alias("users"), F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
        )
        result = agg.select(
            "experiment_id", "exp_group", F.col("users").cast("long"), "likes", "views",
            safe_ratio("likes", "views").alias("ctr"),
        )
        # Only the experiments that new batches touched are recomputed and replaced.
        sinks.replace_partitions(result, out, "experiment_id")
        return batches

    run_with_output(state, stream_source(spark, feed_path, FEED_SCHEMA, files_per_batch), fold, refresh, f"{work_dir}/checkpoint")
    return _read_output(spark, out, EXPERIMENT_CTR_SCHEMA)


# ---------------------------------------------------------------- slice table


def stream_slices(
    spark: SparkSession, feed_path: str, message_path: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keeps the slice table current from both logs.

    New batches touch the dates of their rows, plus every date on which a user
    whose profile rows changed with them was active, since that user's
    slice contributions move.
    """
    state = LogState(spark, f"{work_dir}/state")
    out = f"{work_dir}/output"

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Reading the files once for each table costs less than a stored copy of every row.
        state.add_feed(batch.where(F.col("log") == "feed"), batch_id)
        state.add_messages(batch.where(F.col("log") == "message"), batch_id)
        state.add_profiles(batch, batch_id)

    def refresh(shown: int) -> int:
        dates, batches = state.news(BY_DATE, "event_date", shown)
        if dates:
            touched = sorted({*dates, *state.other_dates_of(state.reprofiled_users(shown), dates)})
            placed = state.user_day(touched).join(state.profiles(), "user_id", "inner")
            # Users with the same attributes are summed first, so only few rows are multiplied by the dimensions.
            alike = placed.groupBy("event_date", *DIMENSIONS).agg(*[F.sum(m).alias(m) for m in METRICS])
            sinks.replace_partitions(slice_metrics(alike).select(*SLICE_COLUMNS), out, "event_date")
        return batches

    logs = unified_stream(spark, feed_path, message_path, files_per_batch).drop("post_id")
    run_with_output(state, logs, fold, refresh, f"{work_dir}/checkpoint")
    return _read_output(spark, out, SLICE_SCHEMA)
