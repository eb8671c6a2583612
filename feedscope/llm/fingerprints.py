"""Quartile bucket digests: short fingerprints that stay alike when texts stay alike.

Every run of three bytes of a text is hashed into one of 256 buckets. Each
bucket's count is written as the quartile it falls in among the text's buckets
(two bits), after one byte for the length on a logarithmic scale. Two digests
differ by the mean distance of their quartiles and by their lengths; the score is
bounded, from 0 (nothing alike) to 1 (equal digests).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.text_batches import chunks
from feedscope.session import materialize

BUCKETS = 256
# Steps of the length byte for each factor e of the length.
LENGTH_STEPS = 8
# Share of the score that a length e times as large (or more) takes.
LENGTH_SHARE = 0.3
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def digests(texts: pa.Array) -> np.ndarray:
    """One row of bytes for each text: its length on a logarithmic scale, then four buckets' quartiles a byte."""
    rows = [np.zeros((0, 1 + BUCKETS // 4), np.uint8)]
    for some in chunks(texts):
        size = np.diff(some.offsets)
        # The two bytes before a text count as zeros, so even one byte makes a triplet.
        last, before, first = (np.concatenate([np.zeros(k, np.uint32), some.data[: len(some.data) - k]]) for k in (0, 1, 2))
        starts = some.offsets[:-1][size > 0]
        before[starts] = first[starts] = 0
        first[starts[size[size > 0] > 1] + 1] = 0
        triplet = last | before << np.uint32(8) | first << np.uint32(16)
        triplet = (triplet ^ triplet >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        bucket = ((triplet ^ triplet >> np.uint32(12)) * np.uint32(0x297A2D39)) >> np.uint32(24)
        counts = np.bincount(np.repeat(np.arange(len(some)) * BUCKETS, size) + bucket, minlength=len(some) * BUCKETS).reshape(-1, BUCKETS)
        edges = np.partition(counts, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1], axis=1)
        quartile = sum((counts > edges[:, k * BUCKETS // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
        packed = (quartile.reshape(len(some), -1, 4) << _SHIFTS).sum(axis=2, dtype=np.uint8)
        length = np.rint(np.log1p(size) * LENGTH_STEPS).astype(np.uint8)
        rows.append(np.column_stack([length, packed]))
    return np.concatenate(rows)


def digest_likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scores of pairs of digests, row by row."""
    quartiles = lambda d: (d[:, 1:, None] >> _SHIFTS & 3).reshape(len(d), BUCKETS).astype(np.int8)
    apart = np.abs(quartiles(a) - quartiles(b)).mean(axis=1) / 3
    longer = np.abs(a[:, 0].astype(float) - b[:, 0]) / LENGTH_STEPS
    return (1 - apart) * (1 - LENGTH_SHARE * np.minimum(longer, 1))


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows]


def fingerprints(documents: DataFrame, into: str = "fingerprint") -> DataFrame:
    """Adds each text's fingerprint in hexadecimal digits; a column of that name is replaced.

    Equal texts have equal fingerprints. A null text counts as empty, and all empty texts share one
    fingerprint. An empty table stays empty.
    """

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_hex(digests(texts)), pa.string())

    return documents.withColumn(into, fingerprint("text"))


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns, 0 to 1; null where either is null."""
    known = pc.and_(pc.is_valid(a), pc.is_valid(b)).to_numpy(zero_copy_only=False)
    rows = [np.frombuffer(bytes.fromhex("".join(s for s, k in zip(x.to_pylist(), known) if k)), np.uint8).reshape(-1, 1 + BUCKETS // 4) for x in (a, b)]
    out = np.zeros(len(known))
    out[known] = digest_likeness(*rows)
    return pa.array(out, mask=~known)


def _against_next(texts: list[str]) -> dict[str, list]:
    """Results of each text but the last, whose successor is unknown."""
    edited = []
    for text, following in zip(texts, texts[1:]):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + following[:half])
    own, changed = digests(pa.array(texts, pa.large_string())), digests(pa.array(edited, pa.large_string()))
    return {
        "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": _hex(own[:-1]),
        "edited_fingerprint": _hex(changed),
        "near_edited": digest_likeness(own[:-1], changed).tolist(),
        "near_next": digest_likeness(own[:-1], own[1:]).tolist(),
    }


_COMPARED = (
    T.StructType().add("n_chars", T.LongType()).add("edited_sha256", T.StringType()).add("fingerprint", T.StringType())
    .add("edited_fingerprint", T.StringType()).add("near_edited", T.DoubleType()).add("near_next", T.DoubleType())
)


def edit_sensitivity(documents: DataFrame) -> DataFrame:
    """How fingerprints tell edited copies from other documents: one row for each document.

    The edited copy has the last half of the characters (rounded down) replaced by as many from the start of
    the next document by ``doc_id``, or all of it if that is shorter; the last document is followed by the
    first. ``near_edited`` and ``near_next`` compare the document with its edited copy and with the next one.
    Null texts count as empty, null ids come first, rows with equal ids follow each other by a hash of their
    texts. A single document is its own successor; an empty table gives no rows.

    The documents are sorted over range partitions, and each task compares neighbours as they stream past. Its
    first and last documents are handed over, and meet those of the tasks beside it in a join.
    """
    id_type = documents.schema["doc_id"].dataType
    names = _COMPARED.fieldNames()
    schema = T.StructType([T.StructField("doc_id", id_type), *_COMPARED]).add("part", T.IntegerType()).add("edge", T.StringType()).add("text", T.StringType())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shape, ids, texts, seen = TaskContext.get().partitionId(), None, None, [], False
        rows = lambda ids, part, edge, text, columns: pa.RecordBatch.from_arrays(
            [ids, *(pa.array(columns.get(n, [None] * len(ids)), shape.field(n).type) for n in names),
             *(pa.array([x] * len(ids), t) for x, t in ((part, pa.int32()), (edge, pa.string()), (text, pa.string())))], schema=shape)
        for batch in batches:
            if not len(batch):
                continue
            if shape is None:
                from pyspark.sql.pandas.types import to_arrow_schema

                shape = to_arrow_schema(schema)
            new_ids, new = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            if not seen:
                yield rows(new_ids.slice(0, 1), part, "first", new[0], {})
                seen, ids, texts = True, new_ids.slice(0, 0), []
            ids, texts = pa.concat_arrays([ids, new_ids]), texts + new
            if len(texts) > 1:
                yield rows(ids.slice(0, len(ids) - 1), None, None, None, _against_next(texts))
            ids, texts = ids.slice(len(ids) - 1), texts[-1:]
        if seen:
            yield rows(ids, part, "last", texts[0], {})

    @F.arrow_udf(_COMPARED)
    def compare_pair(texts: pa.Array, following: pa.Array) -> pa.Array:
        found = [_against_next([a, b]) for a, b in zip(texts.to_pylist(), following.to_pylist())]
        types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array([r[n][0] for r in found], t) for n, t in zip(names, types)], names)

    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("key")).repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key")
    compared = materialize(ordered.select("doc_id", "text").mapInArrow(compare, schema), "neighbours")
    edges = compared.where("edge is not null")
    parts = [r["part"] for r in edges.where("edge = 'first'").select("part").orderBy("part").collect()]  # one row for each task
    after = documents.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    firsts = edges.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    pairs = edges.where("edge = 'last'").select("doc_id", "part", "text").join(after, "part").join(firsts, "next_part")
    met = pairs.select("doc_id", compare_pair("text", "following").alias("r")).select("doc_id", "r.*")
    return compared.where("edge is null").select("doc_id", *names).union(met)
