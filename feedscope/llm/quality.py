"""Quality rules: hard limits on a text's words, then a line labeller that separates content from boilerplate.

A linear-chain conditional random field labels each line that has a word.
Viterbi decoding finds the most probable label sequence of a text, and the text
is kept if at least half of its word characters stand in content lines.

The field is fitted to document labels: every line of a good document counts as
content; the lines of a bad one start as boilerplate and are relabelled by the
fitted field, so that ordinary lines around the junk end up as content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.text_batches import Texts, chunks, windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5
# Labelled documents of each class that the line labeller is fitted to.
FIT_DOCUMENTS = 2_000

FEATURES = (
    "bias", "upper case", "symbols", "exclamation marks", "digits", "repeats in line", "repeated in text",
    "line seen before", "few words", "short words", "long words", "ends a sentence",
)
RESULT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "content_share:double,base_failed:boolean,kept:boolean>"
)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_LETTER = _table(bytes(range(65, 91)) + bytes(range(97, 123)))
_DIGIT = _table(b"0123456789")
_STOP = _table(b".?!:;\"')")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first with their value."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, again


@dataclass
class Lines:
    """Counts of some whole texts, and the features of their lines that have a word."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    firsts: np.ndarray
    weight: np.ndarray


def measure(texts: Texts) -> Lines:
    n, data = len(texts), texts.data
    starts, ends = texts.words()
    firsts = texts.firsts(starts)
    words = texts.hashes(starts, ends)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    per_text = lambda at, weights=None: np.bincount(at, weights, minlength=n).astype(np.int64)

    # Words inside an eight-word window that stands twice or more in its text.
    found, at = windows(words, firsts, REPEAT_WINDOW)
    twice = at[_repeats(found ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]]
    cover = np.zeros(len(words) + REPEAT_WINDOW + 1, np.int32)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[: len(words)] > 0

    line_from, line_to, line_text = texts.lines()
    line_first_word = np.searchsorted(starts, line_from, side="left")
    line_words = np.searchsorted(starts, line_to, side="left") - line_first_word
    has = line_words > 0
    line_from, line_to, line_text = line_from[has], line_to[has], line_text[has]
    line_first_word, line_words = line_first_word[has], line_words[has]
    key = texts.hashes(line_from, line_to) ^ (line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, seen = _repeats(key)

    def within(flag: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(flag, out=sums[1:])
        return sums[line_to] - sums[line_from]

    word_line = np.repeat(np.arange(len(line_words)), line_words)
    in_line = np.bincount(word_line, _repeats(words ^ (word_line.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)))[1], minlength=len(line_words)) if len(words) else np.zeros(0)
    in_text = np.bincount(word_line, repeated, minlength=len(line_words)) if len(words) else np.zeros(0)
    solid = (data & 0xC0) != 0x80
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    np.add.at(inside, ends, -1)
    chars = within(solid & (np.cumsum(inside[:-1], dtype=np.int8) > 0))
    symbols = _SYMBOL[data]
    size = np.maximum(chars, 1)
    mean_word = chars / np.maximum(line_words, 1)
    last = ends[line_first_word + line_words - 1] - 1
    features = np.stack([
        np.ones(len(size)), within(_UPPER[data]) / np.maximum(within(_LETTER[data]), 1), within(symbols) / size * 4,
        within(data == 33) / size * 4, within(_DIGIT[data]) / size, in_line / np.maximum(line_words, 1), in_text / np.maximum(line_words, 1),
        seen, line_words < 5, mean_word < 3, mean_word > 12, _STOP[data[last]],
    ], axis=1).astype(np.float64)
    counts = {
        "n_words": np.diff(firsts).astype(np.int64), "word_chars": per_text(line_text, chars),
        "n_symbols": per_text(texts.owner(np.flatnonzero(symbols))), "n_dup_lines": per_text(line_text, seen), "n_repeat_words": per_text(owner, repeated),
    }
    return Lines(counts, features, np.searchsorted(line_text, np.arange(n + 1)), chars.astype(np.float64))


def _steps(firsts: np.ndarray):
    """For each line number: the sequences that have such a line (longest first) and their lines."""
    counts = np.diff(firsts)
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order]
    for t in range(int(counts.max(initial=0))):
        live = order[: np.searchsorted(-sizes, -t, side="left")]
        yield live, firsts[live] + t


@dataclass(frozen=True)
class LineLabeller:
    """Weights of the features for the label content (against boilerplate), and of each pair of labels in a row."""

    weights: tuple[float, ...]
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def label(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The most probable label sequence of each text: 1 for content lines, 0 for boilerplate."""
        score, pairs = features @ np.array(self.weights), np.array(self.pairs)
        back = np.zeros((len(features), 2), np.int8)
        best = np.zeros((len(firsts) - 1, 2))
        steps = list(_steps(firsts))
        for t, (live, line) in enumerate(steps):
            if t:
                reach = best[live][:, :, None] + pairs[None]
                back[line] = reach.argmax(1)
                best[live] = reach.max(1)
            best[live, 1] += score[line]
        out = np.zeros(len(features), np.int8)
        now = (best[:, 1] >= best[:, 0]).astype(np.int8)
        for t in range(len(steps) - 1, -1, -1):
            live, line = steps[t]
            out[line] = now[live]
            now[live] = back[line, now[live]]
        return out


def _gradient(features, firsts, steps, labels, w, pairs):
    """Gradient of the log-likelihood of ``labels`` under the field, by forward and backward sums."""
    score = features @ w
    ahead, behind = np.zeros((len(features), 2)), np.zeros((len(features), 2))
    for t, (_, line) in enumerate(steps):
        if t:
            reach = ahead[line - 1][:, :, None] + pairs[None]
            ahead[line] = np.logaddexp(reach[:, 0], reach[:, 1])
        ahead[line, 1] += score[line]
    for t in range(len(steps) - 2, -1, -1):
        line = steps[t + 1][1]
        reach = behind[line].copy()
        reach[:, 1] += score[line]
        reach = pairs[None] + reach[:, None, :]
        behind[line - 1] = np.logaddexp(reach[:, :, 0], reach[:, :, 1])
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    content = np.exp(both[:, 1] - total)
    follows = np.ones(len(features), bool)
    follows[firsts[:-1][np.diff(firsts) > 0]] = False
    line = np.flatnonzero(follows)
    after = behind[line].copy()
    after[:, 1] += score[line]
    expected = np.exp(ahead[line - 1][:, :, None] + pairs[None] + after[:, None, :] - total[line][:, None, None]).sum(0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[line - 1], labels[line]), 1)
    return features.T @ (labels - content), seen - expected, content


def fit_lines(lines: Lines, good: np.ndarray, rounds: int = 4, steps: int = 60) -> LineLabeller:
    """Fits the field to whole documents marked good or bad; see the module text for the lines' labels."""
    features, firsts = lines.features, lines.firsts
    owner = np.repeat(np.arange(len(good)), np.diff(firsts))
    labels = good[owner].astype(np.int64)
    w, pairs = np.zeros(features.shape[1]), np.zeros((2, 2))
    order, n = list(_steps(firsts)), max(len(features), 1)
    for _ in range(rounds):
        square_w, square_p = np.full(w.shape, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(steps):
            to_w, to_p, content = _gradient(features, firsts, order, labels, w, pairs)
            to_w, to_p = to_w / n - 1e-4 * w, to_p / n - 1e-3 * pairs
            square_w += to_w**2
            square_p += to_p**2
            w, pairs = w + 0.5 * to_w / np.sqrt(square_w), pairs + 0.2 * to_p / np.sqrt(square_p)
        # In a bad document, lines that look like content are content; its least likely line stays boilerplate.
        least = np.ones(len(good))
        np.minimum.at(least, owner, content)
        labels = np.where(good[owner], 1, (content > 0.5) & (content > least[owner])).astype(np.int64)
    return LineLabeller(tuple(map(float, w)), tuple(tuple(map(float, row)) for row in pairs))


def fit_line_labeller(documents: DataFrame, labels: DataFrame, max_documents: int = FIT_DOCUMENTS) -> LineLabeller:
    """Fits the line labeller to at most ``max_documents`` documents of each quality label (0 and 1).

    The documents are drawn by a hash of ``doc_id``, so the draw repeats. Without
    labelled documents every line counts as content.
    """
    drawn = [
        labels.where((F.col("quality") == q) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        for q in (0, 1)
    ]
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "quality").toArrow()
    if not sample.num_rows:
        return LineLabeller((1.0,) + (0.0,) * (len(FEATURES) - 1), ((0.0, 0.0), (0.0, 0.0)))
    parts = [measure(c) for c in chunks(sample["text"].combine_chunks())]
    shift = np.cumsum([0] + [p.firsts[-1] for p in parts])
    lines = Lines(
        {}, np.concatenate([p.features for p in parts]),
        np.concatenate([p.firsts[:-1] + s for p, s in zip(parts, shift)] + [shift[-1:]]), np.concatenate([p.weight for p in parts]),
    )
    return fit_lines(lines, sample["quality"].to_numpy() == 1)


def judge(texts: pa.Array, labeller: LineLabeller) -> pa.Array:
    """Counts, content share and verdict of each text, as structs of type ``RESULT``."""
    out: dict[str, list[np.ndarray]] = {}
    for chunk in chunks(texts):
        m = measure(chunk)
        owner = np.repeat(np.arange(len(chunk)), np.diff(m.firsts))
        content = np.bincount(owner, m.weight * labeller.label(m.features, m.firsts), minlength=len(chunk))
        c = dict(m.counts)
        c["content_share"] = content / np.maximum(c["word_chars"], 1)
        c["base_failed"] = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
        c["kept"] = ~c["base_failed"] & (c["content_share"] >= MIN_CONTENT_SHARE)
        for k, v in c.items():
            out.setdefault(k, []).append(v)
    names = [x.split(":")[0] for x in RESULT[7:-1].split(",")]
    types = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_()]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(out[k]) if out else [], t) for k, t in zip(names, types)], names)


def quality(documents: DataFrame, labeller: LineLabeller, text: str = "text", into: str = "quality") -> DataFrame:
    """Adds the struct column ``into`` with the counts and verdict of each row's whole text.

    Works row by row, without a shuffle. A null or empty text has no words and is
    not kept. Repeated rows get equal verdicts; other columns pass through, and a
    column already named ``into`` is replaced.
    """

    @F.arrow_udf(RESULT)
    def verdict(texts: pa.Array) -> pa.Array:
        return judge(texts, labeller)

    return documents.withColumn(into, verdict(F.col(text)))
