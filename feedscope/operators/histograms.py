"""Equal-width histograms as bin tables, the distributed stand-in for distribution charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.joins import broadcast_if_small
from feedscope.operators.ranking import exact_quantiles
from feedscope.session import materialize


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 20,
    edges_by: Sequence[str] = (),
    count_by: Sequence[str] = (),
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Bin counts of ``value`` with edges shared within ``edges_by`` groups.

    Edges span the observed minimum to maximum (or ``bounds``); bin i holds
    lo + (i-1) w <= v < lo + i w and the last bin also holds its right edge.
    Every (``edges_by``, ``count_by``) group with values gets all its bins, 0
    where empty. When minimum equals maximum there is one bin with
    lower = upper. Output: keys, bin, lower, upper, n.
    """
    edges_by, count_by = list(edges_by), list(count_by)
    v = F.col(value).cast("double")
    vals = df.where(F.col(value).isNotNull())
    if not edges_by:
        # One set of edges for everything: key it by a constant so joins stay equi-joins.
        vals = vals.withColumn("_all", F.lit(0))
        edges_by = ["_all"]
    if bounds is None:
        edges = vals.groupBy(*edges_by).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    else:
        edges = vals.groupBy(*edges_by).agg(F.count("*").alias("_c")).select(
            *edges_by, F.lit(float(bounds[0])).alias("_lo"), F.lit(float(bounds[1])).alias("_hi")
        )
    nb = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(bins))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    if bounds is None:
        pos = F.floor((v - F.col("_lo")) / width).cast("int") + 1
    else:
        pos = F.floor((v - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))).cast("int") + 1
    bin_of = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.greatest(pos, F.lit(1)), F.lit(bins)))
    joined = vals.join(broadcast_if_small(edges), edges_by, "inner")
    counted = joined.groupBy(*edges_by, *count_by, bin_of.alias("bin")).agg(F.count("*").alias("n"))
    groups = counted.select(*edges_by, *count_by).distinct()
    groups = groups.join(edges, edges_by, "inner")
    grid = groups.select(*edges_by, *count_by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    out = grid.join(counted, [*edges_by, *count_by, "bin"], "left")
    if bounds is None:
        lo_edge = F.col("_lo") + (F.col("bin") - 1) * width
        hi_edge = F.col("_lo") + F.col("bin") * width
    else:
        span = F.col("_hi") - F.col("_lo")
        lo_edge = F.col("_lo") + span * (F.col("bin") - 1) / F.lit(float(bins))
        hi_edge = F.col("_lo") + span * F.col("bin") / F.lit(float(bins))
    lower = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(lo_edge)
    upper = F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(hi_edge)
    return out.select(
        *[c for c in edges_by if c != "_all"],
        *count_by,
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def bins_that_follow_the_data(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group with non-NULL values: minimum ``lo``, maximum ``hi`` and the number ``bins`` of equally wide bins.

    There are at least 1 + log2(n) bins (Sturges), and enough of them that none is wider than twice the
    interquartile range over the cube root of n (Freedman-Diaconis), where that range is not 0.
    """
    q = exact_quantiles(df, by, value, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    # The number of binary digits of n - 1 is log2(n), rounded up, without rounding errors.
    sturges = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1)) + 1).otherwise(1)
    narrow = F.when(iqr > 0, F.ceil((F.col("hi") - F.col("lo")) * F.cbrt("n") / (2 * iqr)))
    bins = F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.greatest(sturges, narrow))
    return q.select(*by, F.col("lo").cast("double").alias("lo"), F.col("hi").cast("double").alias("hi"), bins.cast("long").alias("bins"))


def adaptive_histogram(df: DataFrame, value: str, edges_by: Sequence[str], count_by: Sequence[str] = ()) -> DataFrame:
    """Bin counts with a bin width that follows the data; edges are shared within ``edges_by`` groups.

    Bins are numbered and delimited as in ``histogram``, their number comes from ``bins_that_follow_the_data``.
    Only bins that hold values give a row. ``df`` is read three times, so pass a stored table.
    """
    edges = broadcast_if_small(materialize(bins_that_follow_the_data(df, value, edges_by), "edges"))
    v, lo, hi, bins = F.col(value).cast("double"), F.col("lo"), F.col("hi"), F.col("bins")
    width = (hi - lo) / bins
    place = F.when(hi == lo, 1).otherwise(F.least(F.floor((v - lo) / width) + 1, bins))
    counted = df.where(F.col(value).isNotNull()).join(edges, list(edges_by)).groupBy(*edges_by, *count_by, "lo", "hi", "bins", place.alias("bin")).agg(F.count("*").alias("n"))
    at = F.col("bin")
    return counted.select(
        *edges_by, *count_by, at.cast("int").alias("bin"), (lo + (at - 1) * width).alias("lower"), F.when(at == bins, hi).otherwise(lo + at * width).alias("upper"), "n"
    )
