"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary documents.

The models know words and pairs of neighbouring words, in lower case. Their counts
are discounted, and the mass set aside goes to one distribution that both share: in
how many different documents of either class a sequence was seen. A rare expression
therefore says little for or against a class. Only sequences that the toxic model
finds clearly likelier are compared: toxic words are few, and small differences add up
to noise over a long text. How clear they must be is fitted. The score is a logistic
function of the logarithm of the evidence per kilobyte of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import unused_name
from feedscope.functions.joins import broadcast_if_small
from feedscope.llm.text_batches import _BYTE_CODES, LOWER, Texts, chunks, windows
from feedscope.session import materialize

ORDER = 2
DISCOUNT = 0.75
# Least differences of log-likelihoods at which a sequence counts; the fit takes the best.
CLEAR = (1.0, 2.0, 3.0, 4.0)
# Tables of up to this many sequences are sent to the documents; larger ones are joined.
BROADCAST_SEQUENCES = 4_000_000
# Label tables up to this many rows are broadcast to the documents.
BROADCAST_LABELS = 1_000_000
# Labelled documents at most that the logistic function is fitted to.
FIT_DOCUMENTS = 5_000

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CODES = _BYTE_CODES[LOWER]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters and digits; characters of scripts without spaces, from Thai on, are words of their own."""
    data = texts.data
    lead = (data >= 0xE1) | (data == 0xE0) & (np.append(data[1:], 0) >= 0xB8)
    if not lead.any():
        return texts.runs(_WORD[data])
    alone = np.flatnonzero(lead)
    until = alone + 3 + (data[alone] >= 0xF0)
    inside = _WORD[data]
    for k in range(4):
        inside[np.minimum(alone + k, until - 1)] = False
    starts, ends = texts.runs(inside)
    starts, ends = np.concatenate([starts, alone]), np.concatenate([ends, until])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


def sequences(texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``ORDER``: the length, the hashes of all runs of so many words, and the text of each."""
    starts, ends = _words(texts)
    firsts, words = texts.firsts(starts), texts.hashes(starts, ends, _CODES)
    for size in range(1, ORDER + 1):
        found, at = windows(words, firsts, size)
        yield size, found.view(np.int64), np.searchsorted(firsts, at, side="right") - 1


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of labelled texts: their length, hashes, texts, and kinds (1 for toxic, 2 more for texts set apart)."""
    for batch in batches:
        kind = batch.column("toxic").to_numpy(zero_copy_only=False) + 2 * batch.column("apart").to_numpy(zero_copy_only=False)
        at = 0
        for chunk in chunks(batch.column("text")):
            for size, found, owner in sequences(chunk):
                yield size, found, owner, kind[at + owner]
            at += len(chunk)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes; always true at the first row."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sequence with one bit for its length and the kind of text that has it."""
    for size, found, _, kind in _kinds(batches):
        order = np.lexsort((kind, found))
        found, kind = found[order], kind[order]
        first = np.flatnonzero(_runs(found, kind))
        yield pa.record_batch({"sequence": found[first], "seen": (1 << (4 * (size - 1) + kind[first])).astype(np.int32)})


def _count(keep):
    """Uses of each kept sequence by kind, and the documents that have it. Rows without a sequence add up all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, found, owner, kind in _kinds(batches):
            order = np.lexsort((owner, kind, found))
            found, owner, kind = found[order], owner[order], kind[order]
            first = np.flatnonzero(_runs(found, kind))
            n = np.diff(np.append(first, len(found)))
            documents = np.add.reduceat(_runs(found, kind, owner).astype(np.int64), first) if len(first) else first
            found, kind = found[first], kind[first]
            sums = [np.bincount(kind, x, 4).astype(np.int64) for x in (n, documents)]
            kept = keep(size, found, kind)
            kind = np.append(kind[kept], np.arange(4))
            yield pa.record_batch({
                "sequence": pa.array(np.append(found[kept], np.zeros(4, np.int64)), mask=np.arange(len(kind)) >= len(kind) - 4),
                "size": np.full(len(kind), size, np.int32), "toxic": kind % 2 == 1, "apart": kind > 1,
                "n": np.append(n[kept], sums[0]), "documents": np.append(documents[kept], sums[1])})

    return run


COUNTS = "sequence long, size int, toxic boolean, apart boolean, n long, documents long"
CELL_BITS = 27


def _cells(sequence: np.ndarray) -> np.ndarray:
    return sequence.view(np.uint64) >> np.uint64(64 - CELL_BITS)


def _cells_of(toxic: DataFrame) -> np.ndarray:
    """A table of 2 ** ``CELL_BITS`` bits (16 MB at any size of the corpus), set in the cells of the sequences."""
    cell = F.shiftrightunsigned("sequence", 64 - CELL_BITS)
    bits = np.zeros((1 << CELL_BITS - 15, 1 << 12), np.uint8)
    for part, held in toxic.groupBy(F.shiftright(cell, 15)).agg(F.bitmap_construct_agg(cell.bitwiseAND(F.lit((1 << 15) - 1)))).toLocalIterator():
        bits[part] = np.frombuffer(held, np.uint8)
    return bits.ravel()


@dataclass(frozen=True)
class Totals:
    """Of all sequences of one length: documents that have each, uses and different sequences by class (ordinary, toxic)."""

    documents: int
    uses: tuple[int, int]
    types: tuple[int, int]

    def most_evidence_without_toxic_use(self) -> float:
        """No sequence unseen in toxic documents has more evidence; the highest is that of one used once."""
        if not all(self.uses):
            return float("-inf")
        toxic = DISCOUNT * self.types[1] / self.documents / self.uses[1]
        return float(np.log(toxic / ((1 - DISCOUNT + DISCOUNT * self.types[0] / self.documents) / self.uses[0])))


def _totals(labelled: DataFrame, sums: DataFrame) -> tuple[dict[int, Totals], dict[int, Totals]]:
    """Totals by length: of all labelled documents, and of those not set apart."""
    bit = lambda size, kinds: F.count_if(F.col("seen").bitwiseAND(F.lit(sum(1 << (4 * (size - 1) + k) for k in kinds))) != 0)
    sizes, classes = range(1, ORDER + 1), (((0, 2), (1, 3)), ((0,), (1,)))
    seen = labelled.mapInArrow(_seen, "sequence long, seen int").groupBy("sequence").agg(F.bit_or("seen").alias("seen"))
    types = iter(seen.agg(*(bit(size, kinds) for kind_sets in classes for size in sizes for kinds in kind_sets)).first())
    rows = sums.collect()  # one for each length and kind
    total = lambda column, size, kinds: sum(r[column] for r in rows if r["size"] == size and r["toxic"] + 2 * r["apart"] in kinds)
    return tuple(
        {size: Totals(total("documents", size, sum(kind_sets, ())), tuple(total("n", size, k) for k in kind_sets), tuple(next(types) for _ in kind_sets)) for size in sizes}
        for kind_sets in classes)


def sequence_evidence(counts: DataFrame, totals: dict[int, Totals]) -> DataFrame:
    """``sequence, evidence``: log of its probability in the toxic model over that in the ordinary one.

    ``counts`` has ``sequence``, its ``size`` in words, its uses ``ordinary`` and ``toxic``, and the number of ``documents`` with it.
    """
    known = {size: t for size, t in totals.items() if all(t.uses)}
    by_size = lambda value: F.coalesce(*(F.when(F.col("size") == size, F.lit(float(value(t)))) for size, t in known.items()), F.lit(None).cast("double"))
    shared = F.col("documents") / by_size(lambda t: t.documents)

    def probability(k: int, c: str) -> Column:
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * by_size(lambda t: t.types[k]) * shared) / by_size(lambda t: t.uses[k])

    both = counts.where((F.col("documents") > 0) & F.col("size").isin(list(known)))
    return both.select("sequence", F.log(probability(1, "toxic") / probability(0, "ordinary")).alias("evidence"))


class Lookup:
    """Evidence by sequence, in sorted arrays behind a bit table that turns most other sequences away."""

    def __init__(self, table: pa.Table):
        keys = table["sequence"].to_numpy()
        order = np.argsort(keys)
        self.keys, self.values = keys[order], table["evidence"].to_numpy()[order]
        self.bits = min(26, max(16, len(keys).bit_length() + 4))
        self.held = np.zeros(1 << self.bits, bool)
        self.held[self._cell(keys)] = True

    def _cell(self, found: np.ndarray) -> np.ndarray:
        return found.view(np.uint64) >> np.uint64(64 - self.bits)

    def sums(self, texts: pa.Array) -> np.ndarray:
        out = []
        for chunk in chunks(texts):
            total = np.zeros(len(chunk))
            for _, found, owner in sequences(chunk) if len(self.keys) else ():
                maybe = np.flatnonzero(self.held[self._cell(found)])
                place = np.minimum(np.searchsorted(self.keys, found[maybe]), len(self.keys) - 1)
                total += np.bincount(owner[maybe], np.where(self.keys[place] == found[maybe], self.values[place], 0), len(chunk))
            out.append(total)
        return np.concatenate(out) if out else np.zeros(0)


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct sequences and how often it has them."""
    for batch in batches:
        keys, at = batch.column("_text_key").to_numpy(), 0
        for chunk in chunks(batch.column("_text")):
            for _, found, owner in sequences(chunk):
                order = np.lexsort((found, owner))
                found, owner = found[order], owner[order]
                first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)])
                yield pa.record_batch({"_text_key": keys[at + owner[first]], "sequence": found[first], "n": np.diff(np.append(first, len(found)))})
            at += len(chunk)


def with_evidence(documents: DataFrame, table: DataFrame, text: str, into: str, max_broadcast: int = BROADCAST_SEQUENCES) -> DataFrame:
    """Adds the column ``into``: logarithm of one plus the text's evidence per kilobyte, by the sequences in ``table``."""
    per_kilobyte = lambda total: F.log1p(total * 1000 / F.greatest(F.coalesce(F.octet_length(F.col(text)), F.lit(0)), F.lit(1)))
    if table.limit(max_broadcast + 1).count() <= max_broadcast:
        lookup = Lookup(table.toArrow())

        @F.arrow_udf("double")
        def sums(texts: pa.Array) -> pa.Array:
            return pa.array(lookup.sums(texts))

        return documents.withColumn(into, per_kilobyte(sums(F.col(text))))
    listed = documents.select(F.xxhash64(text).alias("_text_key"), F.col(text).alias("_text")).mapInArrow(_list, "_text_key long, sequence long, n long")
    # Equal texts list the same sequences; each counts once.
    told = listed.join(table, "sequence").groupBy("_text_key", "sequence").agg(F.max(F.col("n") * F.col("evidence")).alias("part"))
    told = told.groupBy("_text_key").agg(F.sum("part").alias("_total"))
    joined = documents.join(told, F.xxhash64(documents[text]) == told["_text_key"], "left")
    return joined.withColumn(into, per_kilobyte(F.coalesce("_total", F.lit(0.0)))).drop("_text_key", "_total")


@dataclass(frozen=True)
class ToxicityModel:
    """``table`` has the ``evidence`` of each ``sequence`` that clearly speaks for toxic text."""

    table: DataFrame
    slope: float
    intercept: float


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one input, by Newton steps with a slight pull to zero."""
    scale = float(np.std(x)) or 1.0
    a = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.diag([1e-2, 1e-6]), a.T @ (y - p) - [1e-2 * w[0], 1e-6 * w[1]])
        w = np.clip(w, -50, 50)
    return float(w[0]) / scale, float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_fit: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Counts all labelled documents and fits the score.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows null in either are left
    out. The logistic function and the least difference that counts are fitted to up
    to ``max_fit`` documents of a quarter told by a hash of ``doc_id``, under models of
    the other three quarters, so that they see texts new to the models. Without labels of both classes every score is the
    share of toxic labels, or 0 without any.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    known = known.withColumn("apart", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    labelled = documents.select("doc_id", "text").join(broadcast_if_small(known, BROADCAST_LABELS), "doc_id")
    labelled = labelled.select("text", "toxic", "apart")
    # Only sequences of toxic documents are counted one by one, unless the totals leave room for evidence of others.
    toxic = labelled.mapInArrow(_count(lambda size, found, kind: kind % 2 == 1), COUNTS).groupBy("sequence", "size", F.when(F.col("sequence").isNull(), F.struct("toxic", "apart")).alias("kind"))
    toxic = materialize(toxic.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "toxic-sequences")
    totals, fit_totals = _totals(labelled, toxic.where("sequence is null").select("size", "kind.*", "n", "documents"))
    every = [size for size in totals if max(t[size].most_evidence_without_toxic_use() for t in (totals, fit_totals)) >= min(CLEAR) - 1e-6]
    held = documents.sparkSession.sparkContext.broadcast(_cells_of(toxic.where("sequence is not null")))

    def can_matter(size: int, found: np.ndarray, kind: np.ndarray) -> np.ndarray:
        cells = _cells(found)
        return np.ones(len(found), bool) if size in every else (held.value[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1

    counts = labelled.mapInArrow(_count(can_matter), COUNTS).where("sequence is not null")
    total = lambda n, *conditions: F.sum(F.when(F.expr(" and ".join(conditions)), F.col(n)).otherwise(0))
    counts = counts.groupBy("sequence", "size").agg(
        total("n", "not toxic").alias("ordinary"), total("n", "toxic").alias("toxic"), F.sum("documents").alias("documents"),
        total("n", "not toxic", "not apart").alias("fit_ordinary"), total("n", "toxic", "not apart").alias("fit_toxic"), total("documents", "not apart").alias("fit_documents"))
    counts = materialize(counts, "sequence-counts")

    drawn = known.where("apart").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit)
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    part = sequence_evidence(counts.selectExpr("sequence", "size", "fit_ordinary as ordinary", "fit_toxic as toxic", "fit_documents as documents"), fit_totals)
    part = materialize(part.where(F.col("evidence") > min(CLEAR)), "fit-evidence")
    for k, clear in enumerate(CLEAR):
        sample = with_evidence(sample, part.where(F.col("evidence") > clear), "text", f"x{k}")
    sample = sample.drop("text").toArrow()
    y = sample["toxic"].to_numpy().astype(float)
    table = sequence_evidence(counts, totals)
    if len(set(y)) < 2:
        return ToxicityModel(table.where(F.col("evidence") > max(CLEAR)), 0.0, float(np.log((y.mean() + 1e-9) / (1 - y.mean() + 1e-9))) if len(y) else -500.0)
    fits = []
    for k, clear in enumerate(CLEAR):
        x = sample[f"x{k}"].to_numpy()
        slope, intercept = _logistic(x, y)
        fits.append((float(np.logaddexp(0, (1 - 2 * y) * (slope * x + intercept)).mean()), clear, slope, intercept))
    _, clear, slope, intercept = min(fits)
    return ToxicityModel(materialize(table.where(F.col("evidence") > clear), "evidence"), slope, intercept)


def toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity", max_broadcast: int = BROADCAST_SEQUENCES) -> DataFrame:
    """Adds the column ``into``: the score of each row's whole text from 0 to 1, higher for likelier toxic ones.

    Works row by row, without a shuffle, unless the model has more than ``max_broadcast`` sequences: then
    they are joined to those of the texts. Null and empty texts get the score of no
    evidence; equal texts get equal scores. Other columns pass through, and a
    column already named ``into`` is replaced.
    """
    evidence = unused_name("evidence", documents)
    found = with_evidence(documents, model.table, text, evidence, max_broadcast)
    return found.withColumn(into, 1 / (1 + F.exp(-(model.slope * F.col(evidence) + model.intercept)))).drop(evidence)
