"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age cut points of the daily slice job: young below 20, adult from 20, old from 60.
ETL_ADULT_FROM = 20
ETL_OLD_FROM = 60
# Age cut points of the notebook slice variant: adult from 20 to 65, old above 65.
NOTEBOOK_ADULT_FROM = 20
NOTEBOOK_OLD_FROM = 66

# Seed that makes Spark's xxhash64 start from seed 0: this long hashes to 0, and
# Spark chains each argument's hash into the seed of the next one.
_XXH64_ZERO_SEED_PREFIX = -365884300664092260


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unused_name(name: str, *tables) -> str:
    """``name``, with underscores added until no column of the tables has it (whatever the case)."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name.lower() in taken:
        name += "_"
    return name


def age_band(age: str | Column, adult_from: int = ETL_ADULT_FROM, old_from: int = ETL_OLD_FROM) -> Column:
    """'old' from ``old_from``, 'adult' from ``adult_from``, otherwise 'young' (NULL included)."""
    a = col_of(age)
    return F.when(a >= old_from, "old").when(a >= adult_from, "adult").otherwise("young")


def gender_label(gender: str | Column) -> Column:
    """'female' for code 0 and 'male' for anything else, NULL included."""
    g = col_of(gender)
    return F.when(g == 0, "female").otherwise("male")


def on_date(ts: str | Column, day: _dt.date | str) -> Column:
    """True for timestamps that fall on ``day``; Parquet receives it as a range filter."""
    return F.to_date(col_of(ts)) == F.lit(_as_date(day))


def between_dates(ts: str | Column, start: _dt.date | str | Column, end: _dt.date | str | Column) -> Column:
    """Both ends inclusive, on the date of ``ts``."""
    s = start if isinstance(start, Column) else F.lit(_as_date(start))
    e = end if isinstance(end, Column) else F.lit(_as_date(end))
    d = F.to_date(col_of(ts))
    return (d >= s) & (d <= e)


def _as_date(day: _dt.date | str) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def count_action(action: str | Column, value: str) -> Column:
    """Counts rows whose action is exactly ``value``; other spellings and NULL count as neither."""
    return F.count_if(col_of(action) == F.lit(value))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def pct_change(current: str | Column, baseline: str | Column) -> Column:
    """(current - baseline) / baseline, NULL for a NULL or zero baseline."""
    c, b = col_of(current).cast("double"), col_of(baseline).cast("double")
    return F.when(b != 0, (c - b) / b)


def xxh64_unsigned(c: str | Column, width: int = 64) -> Column:
    """XXH64 with seed 0 of an id's little-endian bytes (8 for ``width`` 64, 4 for 32), unsigned."""
    ident = col_of(c).cast("long" if width == 64 else "int")
    signed = F.xxhash64(F.lit(_XXH64_ZERO_SEED_PREFIX), ident).cast("decimal(21,0)")
    return F.when(signed < 0, signed + F.lit(str(2**64)).cast("decimal(21,0)")).otherwise(signed)


def hash_bucket(c: str | Column, n: int | Column = 50, width: int = 64) -> Column:
    """Stable bucket 0..n-1 from the unsigned seed-0 XXH64 of an id of ``width`` bits."""
    nn = n if isinstance(n, Column) else F.lit(n)
    return (xxh64_unsigned(c, width) % nn.cast("decimal(21,0)")).cast("int")


def unit_uniform(*parts: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a hash of the given columns.

    The top 53 bits of xxhash64 over the parts give the mantissa, so the value
    depends only on the parts and never on partitioning or row order.
    """
    h = F.xxhash64(*[col_of(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / float(2**53)


def _poisson_cdf(lam: float, kmax: int) -> list[float]:
    cdf, term, acc = [], math.exp(-lam), 0.0
    for k in range(kmax + 1):
        acc += term
        cdf.append(acc)
        term *= lam / (k + 1)
    return cdf


def poisson_weight(u: Column, lam: float = 1.0, kmax: int = 20) -> Column:
    """Inverse-CDF Poisson(lam) draw from a uniform ``u``.

    Cumulative probabilities come from the Poisson recurrence; beyond ``kmax``
    the tail mass is below double precision for lam = 1.
    """
    cdf = _poisson_cdf(lam, kmax)
    expr = F.lit(kmax)
    for k in range(kmax - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr
