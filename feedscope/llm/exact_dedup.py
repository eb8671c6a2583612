"""Exact deduplication against an index of the texts seen before.

The index holds the distinct digests of the history in a minimal perfect hash:
each shard of digests has a small table of displacements that sends its n digests
to n slots without a collision. A slot holds the full digest, the row that stays
for it and how many rows it stands for. Looking up a digest gives one slot, whose
bytes decide whether the digest is a member; others are grouped among themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.session import materialize

# Digests of one shard on average; a shard's table is built by one task.
SHARD_DIGESTS = 50_000
_BUCKET = 4
# Stands for a null doc_id while groups are merged, below any other.
NO_ID = -(1 << 63)
_U = np.uint64


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text's UTF-8 bytes with A to Z in lower case; a null counts as an empty text."""
    return pa.array([hashlib.sha256((x or b"").lower()).digest() for x in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _words(digests: np.ndarray) -> tuple[np.ndarray, ...]:
    """Three 64-bit numbers from the bytes of each digest, behind the shard's eight."""
    return tuple(np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, k] for k in (1, 2, 3))


def displacements(digests: np.ndarray) -> np.ndarray:
    """For each bucket of the digests, the displacement that gives all its digests free slots.

    Buckets are placed from the fullest to the emptiest, each with the least
    displacement that works. Digests are distinct, so one always comes up.
    """
    n = len(digests)
    a, b, c = _words(digests)
    buckets = max(n // _BUCKET, 1)
    bucket = (a % _U(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    taken, out = np.zeros(n, bool), np.zeros(buckets, np.int64)
    for k in np.argsort(-np.diff(edges), kind="stable"):
        rows = order[edges[k] : edges[k + 1]]
        if not len(rows):
            break
        at = 0
        while True:
            tries = np.arange(at, at + (8 if at < 64 else 1024), dtype=_U)
            slots = slot_of(b[rows][:, None], c[rows][:, None], tries[None, :], n)
            good = ~taken[slots].any(axis=0)
            if len(rows) > 1:
                ranked = np.sort(slots, axis=0)
                good &= (ranked[1:] != ranked[:-1]).all(axis=0)
            if good.any():
                first = int(np.argmax(good))
                out[k] = at + first
                taken[slots[:, first]] = True
                break
            at += len(tries)
    return out


def slot_of(b: np.ndarray, c: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    x = (b ^ (displacement * _U(0x9E3779B97F4A7C15))) + c * (displacement | _U(1))
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> _U(29))) % _U(n)).astype(np.int64)


def slots(digests: np.ndarray, table: np.ndarray, n: int) -> np.ndarray:
    """The slot of each digest in a shard of ``n`` digests; non-members get some slot too."""
    a, b, c = _words(digests)
    return slot_of(b, c, table[(a % _U(len(table))).astype(np.int64)].astype(_U), n)


def group_digests(rows: DataFrame) -> DataFrame:
    """One row for each digest of ``rows`` (doc_id, digest): ``keep_id``, its largest ``doc_id``, and how many rows it has."""
    return rows.groupBy("digest").agg(F.coalesce(F.max("doc_id").cast("long"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("group_size"))


GROUP = "digest binary, keep_id long, group_size long"


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The minimal perfect hash of grouped digests, written to the shared folder.

    Each row is a slot: ``shard, slot``, the group's columns, and in a shard's slot 0 the table of displacements.
    """

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        digests = pdf["digest"].to_numpy()
        table = displacements(digests)
        pdf["slot"] = slots(digests, table, len(pdf))
        pdf["displacements"] = [table.tobytes() if slot == 0 else None for slot in pdf["slot"]]
        return pdf[["shard", "slot", "digest", "keep_id", "group_size", "displacements"]]

    placed = with_shard(groups, shards).groupBy("shard").applyInPandas(place, f"shard int, slot long, {GROUP}, displacements binary")
    return materialize(placed, "digest-index")


def with_shard(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Merges ``groups`` into those of the index: members add to their slot's group, others stay groups of their own."""

    def merge(held: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        columns = ["digest", "keep_id", "group_size"]
        if held.empty or new.empty:
            return (new if held.empty else held)[columns]
        held = held.sort_values("slot", ignore_index=True)
        table = np.frombuffer(held.at[0, "displacements"], np.int64)
        at = slots(new["digest"].to_numpy(), table, len(held))
        member = held["digest"].to_numpy()[at] == new["digest"].to_numpy()
        found, at = new[member], at[member]
        held.loc[at, "group_size"] += found["group_size"].to_numpy()
        held.loc[at, "keep_id"] = np.maximum(held["keep_id"].to_numpy()[at], found["keep_id"].to_numpy())
        return pd.concat([held[columns], new.loc[~member, columns]])

    return with_shard(groups, shards).groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(lambda new, held: merge(held, new), GROUP)


def exact_duplicates(history: DataFrame, documents: DataFrame, shard_digests: int = SHARD_DIGESTS) -> DataFrame:
    """For each row of both inputs: ``doc_id, text_key, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical once A to Z are in lower case; a null
    text counts as empty. The row with the largest ``doc_id`` of either input
    stays; a null ``doc_id`` is less than any other and stays only where its
    text has no other. Rows that share text and ``doc_id`` get equal results.
    ``text_key`` is the text's xxhash64. Columns other than ``doc_id`` and
    ``text`` are not read; either input may be empty.
    """
    digest = lambda df: df.select("doc_id", F.xxhash64("text").alias("text_key"), text_digest("text").alias("digest"))
    old, new = materialize(digest(history), "digests"), materialize(digest(documents), "digests")
    seen, fresh = group_digests(old), group_digests(new)
    shards = -(-max(old.count(), new.count(), 1) // shard_digests)
    groups = look_up(fresh, build_index(seen, shards), shards)
    groups = groups.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))
    return old.union(new).join(groups, "digest").select(
        "doc_id", "text_key", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
