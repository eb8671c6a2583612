"""Vector codes: each part of a vector is written as the number of its nearest codebook entry.

The codebooks come from k-means on whole numbers, sped up by metric trees. Each block of
vectors has one tree of balls for each part, built middle-out by the anchors hierarchy:
anchors are placed one after another at the farthest point and take over the points nearer
to them, the anchors' balls are merged in pairs up to the root, and each is divided further
by anchors of its own. A ball keeps the sum and the number of its points. In every round the
balls inherit the candidate entries of the ball above and drop those that no point inside
can be nearest to; a ball with one candidate left is wholly owned and adds its stored sum.
Single points are looked at only in the smallest balls that still have several candidates.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.session import materialize

BLOCK_VECTORS = 4096
SCALE = 256
# Scaled components beyond this count as this, so that squared distances are exact in double precision.
LARGEST = 1 << 22
# Relative slack of distances between balls, far above the rounding error; entries at equal distance are never dropped.
SLACK = 1e-9


@dataclass
class BallTrees:
    """The trees of one block, one for each part; balls of all trees are rows of the same arrays.

    ``points`` (part, place, component) stand in the order of the tree, so a ball is the places ``low`` to
    ``high``; ``order`` names the vector at each place. A root's ``parent`` is -1.
    """

    points: np.ndarray
    order: np.ndarray
    part: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    radius: np.ndarray
    parent: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.__dict__)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTrees:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def _norm(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=-1))


def place_anchors(points: np.ndarray, starts: np.ndarray, anchors: int) -> np.ndarray:
    """Number of each point's anchor within its group, in all groups at once; groups begin at ``starts``."""
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(points))))
    owner = np.zeros(len(points), np.int64)
    away = _norm(points - points[starts][group])
    pivot = np.zeros(len(starts), np.int64)
    for k in range(1, anchors):
        # The farthest point of the widest anchor starts the next one and draws the points nearer to it.
        farthest = np.flatnonzero(away == np.maximum.reduceat(away, starts)[group])
        pivot[group[farthest]] = farthest
        to_pivot = _norm(points - points[pivot][group])
        nearer = to_pivot < away
        owner[nearer] = k
        away = np.where(nearer, to_pivot, away)
    return owner


def _merge(count: np.ndarray, sums: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merges the ``k`` anchors of each part in pairs, always the two whose common ball is smallest.

    Returns the balls' counts, sums, radii, parents and first places, the anchors being the first ``k`` balls.
    """
    parts, k, _ = sums.shape
    every = np.arange(parts)
    more = lambda x: np.concatenate([x, np.zeros((parts, k - 1, *x.shape[2:]), x.dtype)], axis=1)
    count, sums, radius = more(count), more(sums), more(radius)
    center = sums / np.maximum(count, 1)[..., None]
    children, parent = np.zeros((parts, 2 * k - 1, 2), np.int64), np.full((parts, 2 * k - 1), -1)
    merged = np.zeros((parts, 2 * k - 1), bool)
    common = np.full((parts, 2 * k - 1, 2 * k - 1), np.inf)
    common[:, :k, :k] = _norm(center[:, :k, None] - center[:, None, :k]) + radius[:, :k, None] + radius[:, None, :k]
    common[:, np.arange(k), np.arange(k)] = np.inf
    for new in range(k, 2 * k - 1):
        pair = np.divmod(common[:, :new, :new].reshape(parts, -1).argmin(axis=1), new)
        children[:, new] = np.stack(pair, axis=1)
        count[:, new], sums[:, new] = (sum(x[every, ball] for ball in pair) for x in (count, sums))
        center[:, new] = sums[:, new] / np.maximum(count[:, new], 1)[:, None]
        for ball in pair:
            reach = _norm(center[:, new] - center[every, ball]) + radius[every, ball]
            radius[:, new] = np.maximum(radius[:, new], np.where(count[every, ball] > 0, reach, 0))
            parent[every, ball], merged[every, ball] = new, True
            common[every, ball] = common[every, :, ball] = np.inf
        around = _norm(center[:, :new] - center[:, new, None]) + radius[:, :new] + radius[:, new, None]
        common[:, new, :new] = common[:, :new, new] = np.where(merged[:, :new], np.inf, around)
    low = np.zeros((parts, 2 * k - 1), np.int64)
    for ball in range(2 * k - 2, k - 1, -1):
        a, b = children[:, ball].T
        low[every, a], low[every, b] = low[:, ball], low[:, ball] + count[every, a]
    return count, sums, radius, parent, low


def build_trees(points: np.ndarray) -> BallTrees:
    """Trees over ``points`` (part, vector, component), whole numbers in double precision.

    A part has as many anchors as the root of its number of points; below each anchor, anchors placed in the same
    way give the smallest balls.
    """
    parts, n, width = points.shape
    k = int(np.ceil(np.sqrt(n)))
    flat, part = points.reshape(-1, width), np.repeat(np.arange(parts), n)
    anchor = part * k + place_anchors(flat, np.arange(parts) * n, k)
    order = np.argsort(anchor, kind="stable")
    starts = np.flatnonzero(np.diff(anchor[order], prepend=-1))
    small = np.zeros(len(flat), np.int64)
    small[order] = place_anchors(flat[order], starts, int(np.ceil(np.sqrt(k))))

    count = np.bincount(anchor, minlength=parts * k)
    sums = np.stack([np.bincount(anchor, x, parts * k) for x in flat.T], axis=1)
    radius = np.zeros(parts * k)
    np.maximum.at(radius, anchor, _norm(flat - (sums / np.maximum(count, 1)[:, None])[anchor]))
    count, sums, radius, parent, low = _merge(count.reshape(parts, k), sums.reshape(parts, k, width), radius.reshape(parts, k))
    balls = 2 * k - 1

    # Points stand in the order of the merged balls, those of a smallest ball side by side.
    order = np.lexsort((small, anchor, low[:, :k].ravel()[anchor], part))
    flat, anchor, small = flat[order], anchor[order], small[order]
    starts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(small, prepend=-1) != 0))
    size = np.diff(np.append(starts, len(flat)))
    small_sums = np.add.reduceat(flat, starts)
    small_radius = np.maximum.reduceat(_norm(flat - np.repeat(small_sums / size[:, None], size, axis=0)), starts)
    home = part[starts]
    return BallTrees(
        points=flat.reshape(points.shape).astype(np.int32),
        order=(order - part * n).reshape(parts, n).astype(np.int32),
        part=np.concatenate([np.repeat(np.arange(parts), balls), home]),
        low=np.concatenate([low.ravel(), starts - home * n]),
        high=np.concatenate([(low + count).ravel(), starts - home * n + size]),
        sums=np.concatenate([sums.reshape(-1, width), small_sums]).astype(np.int64),
        radius=np.concatenate([radius.ravel(), small_radius]),
        parent=np.concatenate([np.where(parent >= 0, parent + np.arange(parts)[:, None] * balls, -1).ravel(), home * balls + anchor[starts] - home * k]),
    )


def assign(trees: BallTrees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Gives every ball or point to its nearest entry; ``codebooks`` is (part, entry, component).

    Returns the wholly owned balls and their entries, and for each part the places of the points looked at
    singly and their entries. Of entries at equal distance the first is taken.
    """
    parts, entries, _ = codebooks.shape
    between = _norm(codebooks[:, :, None] - codebooks[:, None])
    by_parent = np.argsort(trees.parent, kind="stable")
    edges = np.searchsorted(trees.parent[by_parent], np.arange(-1, len(trees.parent) + 1))
    first_child, n_children = edges[1:-1], np.diff(edges)[1:]
    balls = by_parent[: edges[1]]
    candidates = np.ones((len(balls), entries), bool)
    owned, owners, mixed, mixed_candidates = [], [], [], []
    while len(balls):
        part, radius = trees.part[balls], trees.radius[balls, None]
        center = trees.sums[balls] / np.maximum(trees.high - trees.low, 1)[balls, None]
        squared = ((center[:, None] - codebooks[part]) ** 2).sum(axis=2)
        best = np.where(candidates, squared, np.inf).argmin(axis=1)
        nearest = squared[np.arange(len(balls)), best][:, None]
        # The least lead of the best entry over another one, among all points that the ball can hold.
        lead = squared - nearest - 2 * radius * between[part, best]
        candidates = candidates & (lead <= SLACK * (squared + nearest + radius * radius + 1))
        single = candidates.sum(axis=1) == 1
        owned.append(balls[single])
        owners.append(best[single])
        leaf = ~single & (n_children[balls] == 0)
        mixed.append(balls[leaf])
        mixed_candidates.append(candidates[leaf])
        inner = ~single & ~leaf
        balls, candidates = balls[inner], candidates[inner]
        size = n_children[balls]
        balls = by_parent[_ranges(first_child[balls], size)]
        candidates = np.repeat(candidates, size, axis=0)
    mixed, mixed_candidates = np.concatenate(mixed), np.concatenate(mixed_candidates)
    points = []
    for part in range(parts):
        here = trees.part[mixed] == part
        size = (trees.high - trees.low)[mixed[here]]
        places = _ranges(trees.low[mixed[here]], size)
        x = trees.points[part, places].astype(float)
        squared = (codebooks[part] ** 2).sum(axis=1) - 2 * x @ codebooks[part].T
        squared[~np.repeat(mixed_candidates[here], size, axis=0)] = np.inf
        points.append((part, places, squared.argmin(axis=1)))
    return np.concatenate(owned), np.concatenate(owners), points


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def entry_sums(trees: BallTrees, codebooks: np.ndarray) -> np.ndarray:
    """Number and sum of the points of each entry: (part, entry, 1 + component)."""
    parts, entries, width = codebooks.shape
    out = np.zeros((parts, entries, 1 + width), np.int64)
    balls, owners, points = assign(trees, codebooks)
    np.add.at(out, (trees.part[balls], owners), np.column_stack([(trees.high - trees.low)[balls], trees.sums[balls]]))
    for part, places, entry in points:
        np.add.at(out[part], entry, np.column_stack([np.ones(len(places), np.int64), trees.points[part, places]]))
    return out


def codes(trees: BallTrees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of each vector's parts, and the squared distances summed over the parts."""
    parts, n, _ = trees.points.shape
    at_place = np.zeros((parts, n), np.uint8)
    balls, owners, points = assign(trees, codebooks)
    for part, low, high, entry in zip(trees.part[balls].tolist(), trees.low[balls].tolist(), trees.high[balls].tolist(), owners.tolist()):
        at_place[part, low:high] = entry
    for part, places, entry in points:
        at_place[part, places] = entry
    code, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
    for part in range(parts):
        code[trees.order[part], part] = at_place[part]
        apart = trees.points[part].astype(np.int64) - codebooks[part][at_place[part]].astype(np.int64)
        error[trees.order[part]] += (apart * apart).sum(axis=1)
    return code, error


def _whole_numbers(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    scaled = np.clip(np.floor(vectors.astype(float) * scale), -LARGEST, LARGEST)
    return scaled.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def vector_codes(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = SCALE, vector: str = "embedding", order_by: str = "vec_id"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    Each component ``x`` counts as floor(``scale`` * x), limited to +-``LARGEST``. The codebooks start from the
    ``entries`` (at most 256) rows smallest in ``order_by``, ties by vector. The result has the rows' columns but
    ``vector``, then ``code`` (two hexadecimal digits for each part) and ``error`` (the squared distances to the
    entries); columns of those names are replaced. Left out are rows whose vector is null, holds a null, NaN or
    infinite component, or has another length than the first row's. Fewer rows than entries give smaller
    codebooks; an empty table gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    first = [r[0] for r in kept.orderBy(order_by, vector).select(vector).limit(entries).collect()]
    others = [f for f in vectors.schema.fields if f.name not in (vector, "code", "error")]
    schema = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not first:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    codebooks = _whole_numbers(np.array([v for v in first if len(v) == width]), parts, scale)
    kept = kept.where(F.size(vector) == width).select(F.struct(*(F.col(f"`{f.name}`") for f in others)).alias("row"), F.col(vector).alias("vector"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                rows, values = block.columns
                trees = build_trees(_whole_numbers(np.asarray(values.flatten()).reshape(len(block), width), parts, scale))
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([rows]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees.to_bytes()], pa.binary())], ["rows", "trees"])

    blocks = materialize(kept.mapInArrow(build, T.StructType([T.StructField("rows", T.ArrayType(kept.schema["row"].dataType)), T.StructField("trees", T.BinaryType())])), "ball-trees")
    sums = [f"s{c}" for c in range(1 + width // parts)]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(codebooks)

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*shared.value.shape[:2], len(sums)), np.int64)
            for batch in batches:
                for trees in batch.column(0):
                    total += entry_sums(BallTrees.from_bytes(trees.as_py()), shared.value)
            part, entry = np.nonzero(total[..., 0])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, *total[part, entry].T)], ["part", "entry", *sums])

        added = blocks.select("trees").mapInArrow(add_up, ", ".join(f"{c} long" for c in ("part", "entry", *sums)))
        moved = np.array(added.groupBy("part", "entry").agg(*(F.sum(s) for s in sums)).collect(), np.int64)  # at most parts x entries rows
        codebooks = codebooks.copy()
        codebooks[moved[:, 0], moved[:, 1]] = moved[:, 3:] // moved[:, 2:3]
    final = spark.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                code, error = codes(BallTrees.from_bytes(batch.column(1)[at].as_py()), final.value)
                rows = batch.column(0).slice(at, 1).flatten()
                written = pa.array([r.tobytes().hex() for r in code], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.flatten(), written, pa.array(error)], schema.fieldNames())

    return blocks.mapInArrow(encode, schema), codebooks.astype(np.int64)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, written in decimal digits with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
