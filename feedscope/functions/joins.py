"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are left to the planner.
MAX_LOOKUP_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only when a count shows at most ``max_rows`` rows.

    Beyond the bound the plan falls back to a shuffle join chosen by the
    planner, with adaptive execution free to switch at run time.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
