"""SentencePiece BPE encoding as a shortest path through a weighted transducer, and decoding.

The model compiles into three parts: a normaliser (a marker before the text and
for each space), arcs that read one piece each, and byte fallback arcs for characters
without a piece. A path's weight is the sum of its arcs' weights over
the tropical semiring (minimum, plus). An arc may follow another at weight 0 if
merging the joined text gives exactly these two pieces back, and never otherwise.
BPE has one path of finite weight for each text, its encoding, and only one
for each prefix, so the search needs one state per position.

No piece has a marker behind another character, so texts are composed one marked
word at a time, and repeated words reuse their path.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Words whose paths a Python worker remembers.
REMEMBERED = 1_000_000
_MARKED_WORD = re.compile(rb" +[^ ]*")


class Transducer:
    """Compiled from the serialised bytes of a SentencePiece BPE model with identity normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        plain = [not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i)) for i in range(len(pieces))]
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.ranks = {p: -library.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.byte_ids = {int(p[3:-1], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        if any(MARK in p.lstrip(MARK) for p in self.ids) or len(self.byte_ids) != 256:
            raise ValueError("the model needs byte fallback and pieces with markers only in front")
        self.reach: dict[str, int] = {}  # the longest piece for each first three characters
        for piece in self.ids:
            if len(piece) > 2:
                self.reach[piece[:3]] = max(self.reach.get(piece[:3], 3), len(piece))
        self.bytes_of = [p.encode() if plain[i] else b"" for i, p in enumerate(pieces)]
        for b, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([b])
        self.split: dict[str, tuple[str, str] | None] = {}
        self.follows: dict[str, dict[str, bool]] = {}  # for each piece, those tried after it
        self.tried = 0
        self.paths = _Paths(self)

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece`` when it is encoded alone; None if merging makes something else."""
        if piece not in self.split:
            parts, last = list(piece), None
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                best = min(ranks)
                if best == np.inf:
                    break
                k = ranks.index(best)
                last = (parts[k], parts[k + 1])
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.split[piece] = last if len(parts) == 1 else None
        return self.split[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives back these two pieces, each known to be made by merging alone.

        Goes back through the merges that made the pieces, latest first. At each
        stage the pieces that touch must not have a merge that would have come
        before the one just undone; among equal merges the leftmost comes first.
        """
        ranks, undone, ties = self.ranks, np.inf, False
        while True:
            across = ranks.get(left + right)
            if across is not None and (across < undone or ties and across == undone):
                return False
            made_left = ranks[left] if len(left) > 1 else -1
            made_right = ranks[right] if len(right) > 1 else -1
            if made_left < 0 and made_right < 0:
                return True
            if ties := made_right >= made_left:
                undone, right = made_right, self.halves(right)[0]
            else:
                undone, left = made_left, self.halves(left)[1]

    def arc(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may come after ``last`` (empty at the start); remembered in ``follows``."""
        if self.tried > 2 * REMEMBERED:
            self.tried = 0
            for after in self.follows.values():
                after.clear()
        self.tried += 1
        made = len(piece) == 1 or self.halves(piece) is not None
        good = self.follows[last][piece] = made and (not last or self.may_follow(last, piece))
        return good

    def compose(self, segment: str) -> list[int]:
        """Ids along the shortest path that reads ``segment``.

        Only one path has finite weight, so the first complete one is it. Long arcs
        are tried first. A position left again is not entered anew: its prefix has no other path.
        """
        n, ids, follows, reach = len(segment), self.ids, self.follows, self.reach
        path, left = [], set()
        at, last, after = 0, "", follows.setdefault("", {})
        to = min(reach.get(segment[:3], 2), n)
        while at < n:
            while to > at:
                piece = segment[at:to]
                good = after.get(piece)
                if good is None and (piece in ids or to == at + 1):
                    good = self.arc(last, piece)
                if good and to not in left:
                    break
                to -= 1
            if to > at:
                path.append(piece)
                at, last = to, piece
                to = at + reach.get(segment[at : at + 3], 2)
                if to > n:
                    to = n
            else:
                left.add(at)
                to = at - 1
                at -= len(path.pop())
                last = path[-1] if path else ""
            after = follows.get(last)
            if after is None:
                after = follows[last] = {}
        found = list(map(ids.get, path))
        if None in found:
            return [i for p in path for i in ([ids[p]] if p in ids else [self.byte_ids[b] for b in p.encode()])]
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        # A marker character in the text and a space read alike; both are spaces until a word is composed.
        marked = b" " + text.encode().replace(MARK.encode(), b" ")
        return np.frombuffer(b"".join(map(self.paths.__getitem__, _MARKED_WORD.findall(marked))), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


class _Paths(dict):
    """Marked words as UTF-8 bytes, and the bytes of their ids: a few hundred bytes of memory each."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: bytes) -> bytes:
        path = array("i", self.transducer.compose(word.decode().replace(" ", MARK))).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 60:
            self[word] = path
        return path


_compiled: dict[bytes, Transducer] = {}


def _transducer(model: bytes) -> Transducer:
    if model not in _compiled:
        _compiled[model] = Transducer(model)
    return _compiled[model]


def encode(documents: DataFrame, model: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Adds the array column ``into``: the ids of each row's whole text under the model file ``model``.

    The driver reads the file; executors get its bytes. Null and empty texts have no ids. Other columns pass through.
    """
    with open(model, "rb") as f:
        content = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        transducer = _transducer(content.value)
        rows = [transducer.encode(t.as_py() or "") for t in texts]
        edges = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))

    return documents.withColumn(into, ids(F.col(text)))


def decode(documents: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the column ``into``: the text of each row's ids. It equals the encoded text, but for marker characters, which become spaces.

    Null and empty arrays give an empty text.
    """
    with open(model, "rb") as f:
        content = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        transducer = _transducer(content.value)
        return pa.array([transducer.decode(r.values.to_numpy() if r.is_valid else ()) for r in rows], pa.string())

    return documents.withColumn(into, texts(F.col(ids)))
