"""Tail probabilities of the Student t and standard normal distributions.

Spark has no incomplete beta or erfc, but it ships Apache Commons Math, which
``try_reflect`` can call per row on the executors. The calls are projected in a
plain ``select`` (Spark treats reflection as non-deterministic, so it must not
sit inside an aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reg_beta(x: Column, a: Column, b: Column) -> Column:
    return F.try_reflect(
        F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's T with real-valued ``df`` degrees of freedom.

    For |t| >= 1 the tail is I(df / (df + t^2); df/2, 1/2). For small |t| the
    complement 1 - I(t^2 / (df + t^2); 1/2, df/2) keeps precision when df is huge.
    """
    t2 = t * t
    big = _reg_beta(df / (df + t2), df / 2.0, F.lit(0.5))
    small = F.lit(1.0) - _reg_beta(t2 / (df + t2), F.lit(0.5), df / 2.0)
    p = F.when(F.abs(t) >= 1.0, big).otherwise(small)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_two_sided_p(z: Column) -> Column:
    """min(1, 2 (1 - Phi(z))) = min(1, erfc(z / sqrt 2)) for the standard normal."""
    e = F.try_reflect(F.lit(_ERF), F.lit("erfc"), (z / F.sqrt(F.lit(2.0))).cast("double")).cast("double")
    return F.when(z.isNotNull(), F.least(e, F.lit(1.0)))
