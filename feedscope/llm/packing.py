"""Best-fit packing of pieces into sequences, in bulk-synchronous rounds.

Each round sorts the waiting pieces and the open gaps by size over range
partitions and sweeps them upward: a gap takes the largest waiting piece that is
no larger, so each piece goes to its nearest gap and equal sizes are settled by
rank. Every task sweeps its own range until nothing more fits. Pieces and gaps
left over there meet across ranges by their rank in one global sweep: a gap takes
the piece on top of what lower ranges left. Gaps are then updated. When a round
places little, the largest waiting pieces open new sequences. Once all that is left is
one task's share, that task runs the remaining rounds by the same rules, so nothing but
the number of jobs hangs on where they run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import materialize

# Pieces and gaps that one task sweeps.
TASK_ROWS = 200_000
# A round that places under this share of the waiting pieces is followed by new sequences.
FEW = 1 / 20
# Pieces of one length are drawn by their ids, modulo this prime.
DRAWS = 1_048_573
STATE = "piece long, gap long, length long, free long, part int, rank long"


def sweep(sizes: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one upward sweep over pieces and gaps sorted by size, pieces first among equals.

    A gap closes the last piece still open, as brackets do.
    """
    pieces, gaps, waiting = [], [], []
    for i, gap in enumerate(is_gap.tolist()):
        if not gap:
            waiting.append(i)
        elif waiting:
            pieces.append(waiting.pop())
            gaps.append(i)
    return np.array(pieces, np.int64), np.array(gaps, np.int64)


def fill(ids: np.ndarray, sizes: np.ndarray, is_gap: np.ndarray) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
    """Sweeps until nothing fits. Returns placed (piece, gap, length, free before), and the ids, sizes and kinds left."""
    placed = []
    while True:
        order = np.lexsort((ids, is_gap, sizes))
        ids, sizes, is_gap = ids[order], sizes[order], is_gap[order]
        pieces, gaps = sweep(sizes, is_gap)
        if not len(pieces):
            return placed, (ids, sizes, is_gap)
        placed.append(np.stack([ids[pieces], ids[gaps], sizes[pieces], sizes[gaps]]))
        sizes = sizes.copy()
        sizes[gaps] -= sizes[pieces]
        stays = np.ones(len(ids), bool)
        stays[pieces] = False
        stays &= ~is_gap | (sizes > 0)
        ids, sizes, is_gap = ids[stays], sizes[stays], is_gap[stays]


def _fill_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"id": [], "size": [], "is_gap": []}, dtype="int64"), *batches])
    placed, (ids, sizes, is_gap) = fill(rows["id"].to_numpy(np.int64), rows["size"].to_numpy(np.int64), rows["is_gap"].to_numpy(bool))
    part = TaskContext.get().partitionId()
    for piece, gap, length, free in placed:
        yield pd.DataFrame({"piece": piece, "gap": gap, "length": length, "free": free, "part": part, "rank": 0})
    # What is left stands in order: gaps that found no piece below them, then pieces that found no gap above.
    # A gap filled here has shrunk out of its range; it gets no rank and waits for the next round.
    shrunk = is_gap & np.isin(ids, np.concatenate([p[1] for p in placed]) if placed else [])
    for left, gap, ranked in ((is_gap & ~shrunk, True, True), (shrunk, True, False), (~is_gap, False, True)):
        n = int(left.sum())
        none = pd.array([None] * n, "Int64")
        yield pd.DataFrame({
            "piece": none if gap else ids[left], "gap": ids[left] if gap else none, "length": none if gap else sizes[left],
            "free": sizes[left] if gap else none, "part": part, "rank": np.arange(1, n + 1) if ranked else 0,
        })


def openers(by_length: dict[int, int], capacity: int) -> dict[int, int]:
    """As many new sequences as the waiting pieces fill, opened by the largest: for each length the draws that open one."""
    wanted, limits = -(-sum(length * n for length, n in by_length.items()) // capacity), {}
    for length in sorted(by_length, reverse=True):
        limits[length] = int(np.ceil(min(wanted / by_length[length], 1.0) * DRAWS))
        wanted -= by_length[length]
        if wanted <= 0:
            break
    return limits


def _draw(piece):
    """A number below ``DRAWS`` for each piece id, of a column or an array; those of consecutive ids spread evenly."""
    return piece % DRAWS * 648_055 % DRAWS


def _fill_rest(capacity: int):
    """Rounds over all that is left, in one task, until every piece is placed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "size": [], "is_gap": []}, dtype="int64"), *batches])
        ids, sizes, is_gap = (rows[c].to_numpy(np.int64) for c in ("id", "size", "is_gap"))
        is_gap = is_gap == 1
        while (~is_gap).any():
            placed, (ids, sizes, is_gap) = fill(ids, sizes, is_gap)
            waiting = np.flatnonzero(~is_gap)
            if len(waiting) and sum(p.shape[1] for p in placed) < FEW * len(waiting):
                lengths, n = np.unique(sizes[waiting], return_counts=True)
                limits = openers(dict(zip(lengths.tolist(), n.tolist())), capacity)
                limit = np.array([limits.get(length, 0) for length in lengths.tolist()])[np.searchsorted(lengths, sizes[waiting])]
                opens = _draw(ids[waiting]) < limit
                opens[np.lexsort((ids[waiting], sizes[waiting]))[-1]] = True
                opens = waiting[opens]
                placed.append(np.stack([ids[opens], ids[opens], sizes[opens], np.full(len(opens), capacity)]))
                is_gap[opens], sizes[opens] = True, capacity - sizes[opens]
            for piece, gap, length, free in placed:
                yield pd.DataFrame({"piece": piece, "gap": gap, "length": length, "free": free, "part": 0, "rank": 0})

    return run


def _across(left: DataFrame, capacity: int) -> DataFrame:
    """Pairs leftover pieces with leftover gaps of higher ranges; every leftover row comes back, alone or in a pair."""
    spark = left.sparkSession
    shrunk, left = left.where("rank = 0"), left.where("rank > 0")
    counts = left.groupBy("part").agg(F.count("gap").alias("gaps"), F.count("piece").alias("pieces")).orderBy("part").collect()
    depth, levels = 0, []
    for c in counts:  # one row for each range
        base = max(depth - c["gaps"], 0)
        levels.append((c["part"], depth, base))
        depth = base + c["pieces"]
    level = F.when(F.col("gap").isNull(), F.col("base") + F.col("rank")).otherwise(F.col("depth") - F.col("rank") + 1)
    ranked = left.join(F.broadcast(spark.createDataFrame(levels, "part int, depth long, base long")), "part").withColumn("level", level)
    # On each level of the stack, pieces and the gaps that take them alternate.
    around = Window.partitionBy("level").orderBy("part", F.col("gap").isNull())
    below, above = F.lag(F.struct("piece", "length")).over(around), F.lead("gap").over(around)
    met = (
        ranked.where("level > 0").withColumns({"below": below, "above": above})
        .where("gap is not null or above is null")
        .select(F.coalesce("piece", "below.piece").alias("piece"), "gap", F.coalesce("length", "below.length").alias("length"), "free", "part", "rank")
    )
    return met.union(ranked.where("level <= 0").select(met.columns)).union(shrunk.select(met.columns))


def pack(pieces: DataFrame, capacity: int, task_rows: int = TASK_ROWS, last_rows: int | None = None) -> DataFrame:
    """Places every piece in a sequence: ``piece, sequence_id, offset``.

    ``pieces`` has ``piece`` (distinct longs) and ``length`` (1 to ``capacity``). A sequence is named by the
    piece that opened it and is filled from offset 0 without holes. An empty input gives no rows.
    One task runs the remaining rounds at ``last_rows`` (``task_rows`` by default) pieces and gaps; below
    ``task_rows`` the result does not depend on it.
    """
    opened = lambda df: df.select("piece", F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    gap_of = lambda df: df.where(F.col("length") < capacity).select(F.col("piece").alias("id"), (capacity - F.col("length")).alias("size"), F.lit(1).alias("is_gap"))
    placement = lambda df: df.select("piece", F.col("gap").alias("sequence_id"), (capacity - F.col("free")).alias("offset"))
    # Pieces over half a sequence never share one with each other.
    large, waiting = pieces.where(F.col("length") * 2 > capacity), pieces.where(F.col("length") * 2 <= capacity)
    done = [opened(large)]
    least = waiting.agg(F.min("length")).first()[0]
    state = waiting.select(F.col("piece").alias("id"), F.col("length").alias("size"), F.lit(0).alias("is_gap")).union(gap_of(large).where(F.col("size") >= F.lit(least)))
    while least is not None:
        state = materialize(state, "packing")
        rows = state.count()
        if rows <= (task_rows if last_rows is None else last_rows):
            rest = materialize(state.coalesce(1).mapInPandas(_fill_rest(capacity), STATE), "packing")
            done.append(placement(rest))
            break
        parts = max(-(-rows // task_rows), 1)
        swept = materialize(state.repartitionByRange(parts, "size", "is_gap", "id").mapInPandas(_fill_range, STATE), "packing")
        left = swept.where("piece is null or gap is null")
        if parts > 1:
            left = materialize(_across(left, capacity), "packing")
            placed = swept.where("piece is not null and gap is not null").union(left.where("piece is not null and gap is not null"))
        else:
            placed = swept.where("piece is not null and gap is not null")
        done.append(placement(placed))

        waiting = left.where("gap is null").select("piece", "length")
        by_length = {r["length"]: r["count"] for r in waiting.groupBy("length").count().collect()}  # at most capacity / 2 rows
        if not by_length:
            break
        least = min(by_length)
        gaps = left.where("gap is not null").select(F.col("gap").alias("id"), (F.col("free") - F.coalesce("length", F.lit(0))).alias("size"), F.lit(1).alias("is_gap"))
        opens = F.lit(False)
        if placed.count() < FEW * sum(by_length.values()):
            top = waiting.agg(F.max(F.struct("length", "piece"))).first()[0]["piece"]
            opens = F.col("piece") == top
            for length, limit in openers(by_length, capacity).items():
                opens = opens | ((F.col("length") == length) & (_draw(F.col("piece")) < limit))
            done.append(opened(waiting.where(opens)))
        state = (
            waiting.where(~opens).select(F.col("piece").alias("id"), F.col("length").alias("size"), F.lit(0).alias("is_gap"))
            .union(gaps.union(gap_of(waiting.where(opens))).where(F.col("size") >= least))
        )
    out = done[0]
    for df in done[1:]:
        out = out.union(df)
    return out
