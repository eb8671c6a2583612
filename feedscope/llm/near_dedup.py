"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

1. BagMinHash signs every text: each (shingle, stretch of the count axis) is a
   Poisson process whose points fall on random signature slots; a text sees the
   points below its own shingle counts and keeps the earliest of each slot. Two
   texts agree in a slot with probability equal to their weighted Jaccard
   similarity.
2. Bands of slots bring similar texts into common buckets. Texts with equal
   shingle counts are one content from here on.
3. Each bucket's members are compared with its center, exactly, on the shingle
   counts. The center is the member that shares most buckets with other texts.
   Texts that this leaves in different classes around a center are matched by
   how they differ from it. A text too unlike the center can only be linked to
   one with a large part of the same differences, so both meet on a rare one of
   these: no link is lost, and a large group's unlike members are not all paired.
4. Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.text_batches import CHUNK_BYTES, Texts, chunks, mix, shingles
from feedscope.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 32 bands of 8 slots: two texts of similarity 0.8 share a bucket with probability 0.997, of 0.5 with 0.12.
BANDS, ROWS = 32, 8
SLOTS = BANDS * ROWS
# Two bits of each slot, packed into 64-bit words: enough to tell most unlike texts apart without reading them.
SKETCH = [f"s{k}" for k in range(SLOTS // 32)]
SIGNATURE = T.StructType().add("content", T.BinaryType()).add("bands", T.ArrayType(T.LongType())).add("sketch", T.StructType([T.StructField(s, T.LongType()) for s in SKETCH]))
# A bit for each difference from a center: a bit that only one text has is a difference that the other lacks.
MARKS = [f"m{k}" for k in range(8)]
PROFILE = T.StructType([T.StructField(c, T.LongType()) for c in ("size", "away", *MARKS)]).add("first", T.ArrayType(T.LongType()))
_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
# Texts about one center that share a copy of its text; a center of more has several copies.
CENTER_TEXTS = 500
# Points drawn in one go; more only saves passes over short texts.
_DRAW = 1 << 16


def counted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their text and their count there."""
    found, owner = shingles(texts, SHINGLE_WORDS)
    key = mix(found + owner.astype(_U) * _ODD)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    return found[order[first]], owner[order[first]], np.diff(np.append(first, len(key)))


def bag_min_hash(found: np.ndarray, owner: np.ndarray, counts: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """The id of the earliest Poisson point in each slot of each text, as an array texts x slots.

    The count axis is cut at 1, 2, 4, 8 and so on. The process of a shingle on one
    stretch draws its points in time order; a point counts for texts whose count
    of the shingle reaches beyond the point's place in the stretch. A process ends
    for a text once its next point is later than the text's latest slot.
    """
    best, ids = np.full(texts * slots, np.inf), np.zeros(texts * slots, _U)
    # One process for each shingle and stretch [0, 1), [1, 2), [2, 4), ... that its count reaches.
    stretches = 1 + np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    item = np.repeat(np.arange(len(found)), stretches)
    level = np.arange(len(item)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed, doc, count = mix(found[item] + level.astype(_U)), owner[item], counts[item]
    time, drawn = np.zeros(len(item)), 0
    while len(seed):
        ahead = int(min(max(_DRAW // len(seed), 1), slots))
        step = (np.arange(ahead, dtype=_U) + _U(drawn + 1)) * _ODD
        point = mix(seed[:, None] + step[None, :])
        gap = -np.log1p(-(point >> _U(11)).astype(np.float64) * 2.0**-53) / (width * slots)[:, None]
        gap[:, 0] += time
        when = np.cumsum(gap, axis=1)
        time, drawn = when[:, -1], drawn + ahead
        more = mix(point ^ _ODD)
        at = doc[:, None] * slots + (more % _U(slots)).astype(np.int64)
        place = low[:, None] + width[:, None] * ((more >> _U(32)).astype(np.float64) * 2.0**-32)
        seen = (place < count[:, None]) & (when < best[at])
        at, when, point = at[seen], when[seen], point[seen]
        np.minimum.at(best, at, when)
        won = when == best[at]
        ids[at[won]] = point[won]
        live = time < best.reshape(texts, slots).max(axis=1)[doc]
        seed, doc, count, low, width, time = (x[live] for x in (seed, doc, count, low, width, time))
    return ids.reshape(texts, slots)


def sign(texts: pa.Array) -> pa.Array:
    """Content key, band buckets and sketch of each text; all null for a text without words."""
    content, bands, sketch, worded = [], [], [], []
    for chunk in chunks(texts, CHUNK_BYTES // 2):
        n = len(chunk)
        found, owner, counts = counted_shingles(chunk)
        keys = np.zeros((n, 2), _U)
        for k, salt in enumerate((1, 2)):
            np.add.at(keys[:, k], owner, mix(found ^ mix(counts.astype(_U) * _ODD + _U(salt))))
        ids = bag_min_hash(found, owner, counts, n)
        bucket = np.zeros((n, BANDS), _U)
        for k in range(ROWS):
            bucket = mix(bucket + ids.reshape(n, BANDS, ROWS)[:, :, k] + _U(k))
        content.append(keys)
        bands.append(bucket)
        sketch.append(np.packbits(np.stack([ids & _U(1), ids >> _U(1) & _U(1)], axis=2).reshape(n, -1).astype(np.uint8), axis=1).view(np.int64))
        worded.append(np.bincount(owner, minlength=n) > 0)
    n = len(texts)
    worded = np.concatenate(worded) if n else np.zeros(0, bool)
    nulls = pa.array(~worded)

    data = pa.py_buffer(np.concatenate(content).tobytes() if n else b"")
    keys = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * 16), data])
    packed = np.concatenate(sketch) if n else np.zeros((0, len(SKETCH)), np.int64)
    words = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(packed[:, k])) for k in range(len(SKETCH))], SKETCH)
    buckets = pa.array(np.concatenate(bands).view(np.int64).ravel() if n else [], pa.int64())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), buckets)
    null = lambda a: pc.if_else(nulls, pa.scalar(None, a.type), a)
    return pa.StructArray.from_arrays([null(keys), null(lists), words], ["content", "bands", "sketch"])


def differences(left: pa.Array, right: pa.Array) -> Iterator[tuple]:
    """For runs of pairs of texts: the run, the shingles whose counts differ, the pair of each, its count on the
    right less that on the left, and all shingles of each left and each right text."""
    sizes = np.cumsum(pc.add(pc.fill_null(pc.binary_length(left), 0), pc.fill_null(pc.binary_length(right), 0)).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(left):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES, side="right")))
        n = to - at
        (both,) = chunks(pa.concat_arrays([left.slice(at, n), right.slice(at, n)]), 1 << 62)
        found, owner, counts = counted_shingles(both)
        pair, signed = owner % n, np.where(owner >= n, counts, -counts)
        key = mix(found + pair.astype(_U) * _ODD)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
        more = np.add.reduceat(signed[order], first) if len(first) else signed
        kept = order[first[more != 0]]
        total = np.bincount(owner, counts, minlength=2 * n)
        yield slice(at, to), found[kept], pair[kept], more[more != 0], total[:n], total[n:]
        at = to


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingle counts of each pair of texts."""
    out = np.zeros(len(left))
    for run, _, pair, more, lefts, rights in differences(left, right):
        apart, total = np.bincount(pair, np.abs(more), minlength=len(lefts)), lefts + rights
        out[run] = (total - apart) / np.maximum(total + apart, 1)
    return out


def profile(center: pa.Array, text: pa.Array, outside: pa.Array, similarity: float) -> pa.Array:
    """How each text differs from its center, as ``PROFILE``.

    With D the differences of a text x from center c, and t the similarity, x and y are linked if and only if
    they share at least (|Dx| + |Dy| - r (|x| + |y|)) / 2 differences, r = (1 - t) / (1 + t). That is never less than
    |Dx| - |x| (1 - t) / t, and more than (|Dx| + r (|c| - |x|)) / 2 if y itself is not linked to c. Of k shared
    differences, one is among the first |Dx| - k + 1 in any fixed order: ``first``. What a text adds comes before what
    it lacks, which more texts have in common. ``outside`` marks texts that may meet one linked to the center.
    """
    r = (1 - similarity) / (1 + similarity)
    outside = outside.to_numpy(zero_copy_only=False)
    size, away, bits, first, lengths = [], [], [], [], []
    for run, found, pair, more, centers, texts in differences(center, text):
        n, times = len(texts), np.abs(more)
        copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item = mix(np.repeat(found, times) + copy.astype(_U) * _ODD) >> _U(1) | np.repeat(more < 0, times).astype(_U) << _U(63)
        pair = np.repeat(pair, times)
        order = np.lexsort((item, pair))
        item, pair = item[order], pair[order]
        apart = np.bincount(pair, minlength=n)
        shared = np.ceil(apart - texts * (1 - similarity) / similarity - 1e-6)
        beyond = np.floor((apart + r * (centers - texts)) / 2 - 1e-6) + 1
        shared = np.maximum(np.where(outside[run], shared, np.maximum(shared, beyond)), 1)
        place = np.arange(len(item)) - (np.cumsum(apart) - apart)[pair]
        taken = place < (apart - shared + 1)[pair]
        marks = np.zeros((n, 64 * len(MARKS)), np.uint8)
        marks[pair, (item % _U(64 * len(MARKS))).astype(np.int64)] = 1
        size.append(texts.astype(np.int64))
        away.append(apart.astype(np.int64))
        bits.append(np.packbits(marks, axis=1).view(np.int64))
        first.append(item[taken].view(np.int64))
        lengths.append(np.bincount(pair[taken], minlength=n))
    join = lambda parts, empty=np.zeros(0, np.int64): np.concatenate(parts) if parts else empty
    packed = join(bits, np.zeros((0, len(MARKS)), np.int64))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, join(lengths))).astype(np.int32)), pa.array(join(first)))
    columns = [pa.array(join(size)), pa.array(join(away)), *(pa.array(np.ascontiguousarray(packed[:, k])) for k in range(len(MARKS))), lists]
    return pa.StructArray.from_arrays(columns, PROFILE.names)


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, root)`` for each node but the roots.

    The root is the component's least node. Large-star and small-star steps move
    every link toward the least neighbour until nothing changes; the links are
    written after each round, so a lost executor costs one round.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    state = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e")).select("e.*")
        edges = materialize(small.where("u <> m").distinct().toDF("node", "root"), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


@F.arrow_udf(SIGNATURE)
def _sign(texts: pa.Array) -> pa.Array:
    return sign(texts)


@F.arrow_udf(T.DoubleType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(overlap(left, right))


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches may belong to texts of at least ``similarity``.

    A slot differs with probability 1 - similarity, and then half of its bits do.
    Four standard deviations above the mean, one true pair in 30,000 is lost.
    """
    p = 1 - similarity
    most = SLOTS * p + 4 * (SLOTS * (1.5 * p - p * p)) ** 0.5
    return sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH) <= most


def _may_share(a: str, b: str, similarity: float) -> Column:
    """Whether two profiles about one center leave room for as many shared differences as linked texts have."""
    r = (1 - similarity) / (1 + similarity)
    col = lambda side, name: F.col(f"{side}.{name}")
    lacking = lambda x, y: sum(F.bit_count(col(x, m).bitwiseAND(F.bitwise_not(col(y, m)))) for m in MARKS)
    most = F.least(col(a, "away") - lacking(a, b), col(b, "away") - lacking(b, a))
    return 2 * most >= col(a, "away") + col(b, "away") - r * (col(a, "size") + col(b, "size")) - 1e-6


def _meet_center(pairs: DataFrame, centers: DataFrame, center: str, other: str) -> DataFrame:
    """Joins what is known of centers to their pairs, with so many copies of a center (``copies``) that no task gets all its pairs."""
    numbered = pairs.select(center, "copies").distinct().join(centers, center).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    return pairs.withColumn("copy", F.pmod(F.xxhash64(other), F.col("copies"))).join(numbered, [center, "copy"]).drop("copy")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate rows: ``doc_id, text_key, class_id, class_size, kept``, one row for each input row.

    Rows are linked if the weighted Jaccard similarity of their five-word shingles is at least
    ``similarity``; classes are the connected components, numbered by their least ``doc_id``, whose row is
    kept. ``text_key`` (xxhash64 of the text) tells rows apart that share a ``doc_id``; rows equal in both get
    equal results. A null ``doc_id`` counts as the largest. A row without words (null or empty text
    too) is a class of its own. Columns other than ``doc_id`` and ``text`` are not read.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    signed = materialize(documents.select(*key, _sign("text").alias("s")).select("doc_id", "text_key", "s.*"), "signatures")
    worded = signed.where("content is not null")
    # Any row of a content serves: their signatures and shingle counts are equal.
    contents = worded.groupBy("content").agg(F.min(F.struct("doc_id", "text_key", "bands", "sketch")).alias("r")).select("content", "r.*")
    members = materialize(contents.select("content", "doc_id", "text_key", F.posexplode("bands").alias("band", "bucket")), "buckets")
    shared = members.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, ["band", "bucket"]), "shared-buckets")
    # The text that meets most others is the likeliest origin of a group of copies, so it is its buckets' center.
    met = members.groupBy("content").agg(F.sum("n").alias("met"))
    centers = members.join(met, "content").groupBy("band", "bucket").agg(F.max(F.struct("met", "content")).alias("top"))
    # A text meets each other one in up to all bands.
    centers = centers.select("band", "bucket", F.col("top.content").alias("center"), (F.floor(F.col("top.met") / (CENTER_TEXTS * BANDS)) + 1).alias("copies"))
    members = materialize(members.drop("n").join(centers, ["band", "bucket"]), "shared-buckets")

    involved = members.select("content", "doc_id", "text_key").distinct()
    rows = documents.select(*key, "text")
    same_row = (rows["doc_id"].eqNullSafe(involved["doc_id"])) & (rows["text_key"] == involved["text_key"])
    texts = materialize(rows.join(involved, same_row).select("content", "text").dropDuplicates(["content"]), "shared-texts")
    sketches = materialize(contents.join(involved.select("content"), "content", "left_semi").select("content", "sketch"), "sketches")

    def linked(pairs: DataFrame) -> DataFrame:
        alike = _meet_center(pairs.distinct(), sketches.toDF("a", "sketch_a"), "a", "b").join(sketches.toDF("b", "sketch_b"), "b")
        alike = alike.where(_alike("sketch_a", "sketch_b", similarity)).select("a", "b", "copies")
        return (
            _meet_center(alike, texts.toDF("a", "text_a"), "a", "b").join(texts.toDF("b", "text_b"), "b")
            .where(_overlap("text_a", "text_b") >= similarity).select("a", "b")
        )

    around = members.where("content <> center").select("center", "content", "copies").distinct()
    links = materialize(linked(around.toDF("a", "b", "copies")), "links")
    roots = connected(links)

    @F.arrow_udf(PROFILE)
    def profiles(center: pa.Array, text: pa.Array, outside: pa.Array) -> pa.Array:
        return profile(center, text, outside, similarity)

    label = lambda df, on, name: df.join(roots.toDF(on, name), on, "left").withColumn(name, F.coalesce(name, on))
    main = label(around.select("center").distinct(), "center", "main")
    around = label(_meet_center(around, main, "center", "content"), "content", "class").withColumn("outside", F.col("class") != F.col("main"))
    # Only centers with an unlinked text and another one have something left to compare.
    unsettled = around.groupBy("center").agg(F.max("outside").alias("open"), F.count("*").alias("n")).where("open and n > 1").select("center")
    around = _meet_center(around, unsettled.join(texts.toDF("center", "center_text"), "center"), "center", "content").join(texts, "content")
    around = around.select("center", "content", "class", "outside", profiles("center_text", "text", "outside").alias("p"))
    around = materialize(around, "profiles").select("center", F.explode("p.first").alias("item"), "content", "class", "outside", F.struct(*(F.col(f"p.{c}").alias(c) for c in PROFILE.names[:-1])).alias("p"))
    one = around.where("outside").select("center", "item", F.col("content").alias("a"), F.col("class").alias("class_a"), F.col("p").alias("p_a"))
    other = around.select(F.col("center").alias("center_b"), F.col("item").alias("item_b"), F.col("content").alias("b"), F.col("class").alias("class_b"), "outside", F.col("p").alias("p_b"))
    # Two outside texts meet once; each meets the texts of the center's class.
    meet = (F.col("center") == F.col("center_b")) & (F.col("item") == F.col("item_b")) & (F.col("class_a") != F.col("class_b")) & (~F.col("outside") | (F.col("a") < F.col("b")))
    across = one.join(other, meet & _may_share("p_a", "p_b", similarity))
    missed = materialize(linked(across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(1).alias("copies"))), "links")
    if not missed.isEmpty():
        roots = connected(links.union(missed))

    classes = worded.select("doc_id", "text_key", "content").join(roots.toDF("content", "root"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
    sizes = classes.groupBy("root").agg(first.alias("first"), F.count("*").alias("class_size"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    found = classes.join(sizes, "root").select("doc_id", "text_key", F.col("first.doc_id").alias("class_id"), "class_size", is_first.alias("kept"))
    alone = signed.where("content is null").select("doc_id", "text_key", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return found.union(alone)
