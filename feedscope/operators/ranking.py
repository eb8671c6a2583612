"""Running totals, ranks and exact quantiles over an ordering without a single-task window.

A window ordered over a whole group runs in one task. Here the rows are dealt over
range partitions by group and order, as many as the session and the size of the data
call for; running sums are taken inside each range and shifted by the totals of the
group's ranges before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import materialize


def exclusive_prefix_sum(
    df: DataFrame, by: Sequence[str], order_col: str, weight_col: str, out_col: str = "before", pieces: int | None = None
) -> DataFrame:
    """Adds ``out_col``: the sum of ``weight_col`` over rows of the same ``by`` group
    with a smaller ``order_col``. ``order_col`` must be unique within each group.

    ``pieces`` fixes the number of ranges; the result does not depend on it.
    """
    by = list(by)
    ranged = df.repartitionByRange(pieces, *by, order_col) if pieces else df.repartitionByRange(*by, order_col)
    # Written once: both branches below must see the same ranges.
    d = materialize(ranged.withColumn("_piece", F.spark_partition_id()), "ranges")
    totals = d.groupBy(*by, "_piece").agg(F.sum(weight_col).alias("_tot"))
    earlier = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).drop("_tot")
    inside = Window.partitionBy(*by, "_piece").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = d.join(offsets, [*by, "_piece"], "inner").withColumn(
        out_col, F.col("_off") + F.coalesce(F.sum(weight_col).over(inside), F.lit(0))
    )
    return out.drop("_piece", "_off")


def dense_index(df: DataFrame, by: Sequence[str], order_col: str, out_col: str = "idx", pieces: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_col`` order within its ``by`` group (unique keys)."""
    w = df.withColumn("_one", F.lit(1))
    return exclusive_prefix_sum(w, by, order_col, "_one", "_before", pieces).select(
        *df.columns, (F.col("_before") + 1).cast("long").alias(out_col)
    )


def value_counts(
    df: DataFrame, by: Sequence[str], value: str, pieces: int | None = None, count_cols: Sequence[tuple[str, object]] = ()
) -> DataFrame:
    """One row per (``by``, distinct non-NULL value): count ``c``, extra conditional counts, and how many values are smaller (``before``)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(
        F.count("*").alias("c"), *[F.count_if(cond).alias(name) for name, cond in count_cols]
    )
    return exclusive_prefix_sum(counts, by, value, "c", "before", pieces)


def midranks(
    df: DataFrame, by: Sequence[str], value: str, pieces: int | None = None, count_cols: Sequence[tuple[str, object]] = ()
) -> DataFrame:
    """One row per (``by``, distinct value): count ``c``, extra conditional counts and midrank.

    The midrank of a value is the mean of the 1-based positions its ties occupy:
    rows before it plus (c + 1) / 2.
    """
    counted = value_counts(df, by, value, pieces, count_cols)
    return counted.withColumn("midrank", F.col("before") + (F.col("c") + 1) / 2.0).drop("before")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float], pieces: int | None = None) -> DataFrame:
    """Exact quantiles of the non-NULL values of each group, with their number ``n``, minimum ``lo`` and maximum ``hi``.

    ``quantiles`` names each output column. The quantile q of n sorted values lies at the 0-based position
    (n - 1) q, interpolated linearly between its neighbours. Works on counts per distinct value, so no task
    sorts a whole group.
    """
    by = list(by)
    counted = value_counts(df, by, value, pieces)
    sizes = counted.groupBy(*by).agg(F.sum("c").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    at = {name: (F.col("n") - 1) * F.lit(float(q)) for name, q in quantiles.items()}

    def value_at(position):
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("c")), F.col(value)))

    ends = [x for name, p in at.items() for x in (value_at(F.floor(p)).alias(f"_{name}_a"), value_at(F.ceil(p)).alias(f"_{name}_b"))]
    found = counted.join(sizes, by).groupBy(*by, "n", "lo", "hi").agg(*ends)
    between = lambda name, p: F.col(f"_{name}_a") + (F.col(f"_{name}_b") - F.col(f"_{name}_a")) * (p - F.floor(p))
    return found.select(*by, "n", "lo", "hi", *[between(name, p).alias(name) for name, p in at.items()])
