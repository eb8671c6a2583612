"""Fill-in-the-middle training text: the document's middle moved behind its prefix and suffix.

A text is cut between units: runs of ASCII letters, and single other characters.
The cuts are found without splitting the text. Its UTF-8 bytes are viewed as 64-bit
words, arithmetic on whole words marks the bytes that end a unit, and the marks are
counted word by word. The n-th unit's end is then found by a search in the running
counts and a select inside one word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.text_batches import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
U64 = np.uint64
_EACH = U64(0x0101010101010101)
_TOP = _EACH * U64(0x80)


class Marks:
    """Marked bytes of an array, eight to a word, with running counts; a mark is the top bit of its byte."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of marks before each byte position."""
        word = at >> 3
        below = (U64(1) << (U64(8) * (at & 7).astype(U64))) - U64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """Byte position of the ``n``-th mark, counted from 1."""
        word = np.minimum(np.searchsorted(self.before, n), len(self.words)) - 1
        left = (n - self.before[word]).astype(U64)
        # Multiplication adds up the marks: each byte holds the number of marks up to it.
        upto = (self.words[word] >> U64(7)) * _EACH
        reached = ((upto | _TOP) - left * _EACH) & _TOP
        return word * 8 + 8 - np.bitwise_count(reached)


def unit_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """The bytes that end a unit, and those that begin a character, of the texts in ``data``."""
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[: len(data)] = data
    x = padded.view("<u8")
    lower = (x | _EACH * U64(0x20)) & ~_TOP
    # Adding carries into the top bit from "a" on, and from the character after "z" on.
    letter = (lower + _EACH * U64(0x80 - ord("a"))) & ~(lower + _EACH * U64(0x7F - ord("z"))) & ~x & _TOP
    inner = x & ~(x << U64(1)) & _TOP
    following = lambda m: (m >> U64(8)) | (np.append(m[1:], U64(0)) << U64(56))
    ends = ((letter & ~following(letter)) | (~letter & ~following(inner))) & _TOP
    begins = ~inner & _TOP
    for marks in (ends, begins):
        marks.view(np.uint8)[len(data) :] = 0
    ends.view(np.uint8)[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80
    return Marks(ends), Marks(begins)


def fill_in_middle(documents: DataFrame, into: str = "fim", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Adds a struct ``output, form, units, prefix_chars, middle_chars``; a column named ``into`` is replaced.

    Both cuts fall on any place between units, the ends included, as the SHA-256 of ``seed`` and ``doc_id`` says;
    rows with equal ids are cut by the same numbers. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) for ``suffix_first_percent`` of the documents, or ``plain`` for ``plain_percent`` of them. Texts
    that are null or empty or hold a mark themselves are always plain; a plain output is the text, its two counts
    are null. An empty table stays empty.
    """

    @F.arrow_udf("output string, form string, units bigint, prefix_chars bigint, middle_chars bigint")
    def rearrange(texts: pa.Array, one: pa.Array, two: pa.Array, plain: pa.Array, spm: pa.Array) -> pa.Array:
        draws = [np.asarray(a.to_numpy(zero_copy_only=False)) for a in (one, two, plain, spm)]
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        outputs, forms, counts, at = [], [], [], 0
        for some in chunks(texts):
            h1, h2, plain_draw, spm_draw = (d[at : at + len(some)] for d in draws)
            at += len(some)
            ends, begins = unit_marks(some.data, some.offsets)
            start, end = some.offsets[:-1], some.offsets[1:]
            first = ends.rank(start)
            units = ends.rank(end) - first
            low, high = np.sort([h1 % (units + 1), h2 % (units + 1)], axis=0)
            cuts = [np.where(k > 0, ends.select(np.maximum(first + k, 1)) + 1, start) for k in (low, high)]
            chars = [begins.rank(b) - begins.rank(a) for a, b in ((start, cuts[0]), (cuts[0], cuts[1]))]
            data = some.data.tobytes()
            for i, (a, b, c, d) in enumerate(zip(start.tolist(), cuts[0].tolist(), cuts[1].tolist(), end.tolist())):
                text = data[a:d]
                if not text or plain_draw[i] or any(m in text for m in marks):
                    outputs.append(text)
                    forms.append("plain")
                    continue
                prefix, suffix = marks[0] + data[a:b], marks[1] + data[c:d]
                outputs.append((suffix + prefix if spm_draw[i] else prefix + suffix) + marks[2] + data[b:c])
                forms.append("spm" if spm_draw[i] else "psm")
            counts.append(np.stack([units, *chars]))
        units, *chars = np.concatenate(counts, axis=1) if counts else np.zeros((3, 0), np.int64)
        form = np.array(forms, object)
        fields = [pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()), pa.array(units, pa.int64())]
        fields += [pa.array(c, pa.int64(), mask=form == "plain") for c in chars]
        return pa.StructArray.from_arrays(fields, ["output", "form", "units", "prefix_chars", "middle_chars"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4))
    return documents.withColumn(into, rearrange("text", h1, h2, h3 % 100 >= 100 - plain_percent, h4 % 100 < suffix_first_percent))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    rebuilt = output
    for name, places in order.items():
        rebuilt = F.when(form == name, F.concat(*(F.get(parts, k) for k in places))).otherwise(rebuilt)
    return rebuilt
