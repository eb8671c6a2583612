"""Byte-level BPE token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import json
import re
import zlib
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space up to this long is cut by the fast encoder, whose pattern search fails on far longer runs.
LONGEST_SPACE = 100_000


def load_vocabulary(content: dict) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The format spells bytes as characters: printable ones as themselves, the others
    as the characters from U+0100 on, in order. Added (special) tokens are left out.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class ByteBpe:
    """Ids as the ``tokenizers`` library gives them, without special tokens added.

    Most texts go through a faster encoder of the same vocabulary. It does not know the special tokens' strings and
    fails on very long white space, so texts with either are left to the library.
    """

    def __init__(self, content: str):
        vocabulary = json.loads(content)
        self.special = [t["content"] for t in vocabulary.get("added_tokens", [])]
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=load_vocabulary(vocabulary), special_tokens={})
        self.content = content

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.content)

    def ids(self, text: str) -> list[int]:
        spacious = len(text) > LONGEST_SPACE and any(len(run) > LONGEST_SPACE for run in re.findall(r"\s+", text))
        if spacious or any(s in text for s in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def _encoder(content: str) -> ByteBpe:
    return ByteBpe(content)


def token_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document's tokens: its columns but ``text``, then ``piece, start, length, ids_crc32``.

    A document is its text's ids followed by ``end_id``; a special token's string
    in a text has that token's id, as in the ``tokenizers`` library. Only documents longer than ``size`` are cut; all
    pieces but the first are ``size`` long. A null text counts as empty and has
    one piece, ``end_id`` alone. ``ids_crc32`` is the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers; ``with_ids`` adds the ids themselves.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = "array<struct<start:bigint,length:bigint,ids_crc32:bigint" + (",ids:array<int>" if with_ids else "") + ">>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array) -> pa.Array:
        encoder = _encoder(content.value)
        edges, starts, lengths, sums, ids = [0], [], [], [], []
        for text in texts:
            found = np.append(np.asarray(encoder.ids(text.as_py() or ""), "<u4"), np.uint32(end_id)).astype("<u4")
            first = len(found) % size or min(size, len(found))
            at = [0, *range(first, len(found), size), len(found)]
            for a, b in zip(at, at[1:]):
                starts.append(a)
                lengths.append(b - a)
                sums.append(zlib.crc32(found[a:b].tobytes()))
                if with_ids:
                    ids.append(found[a:b].astype(np.int32))
            edges.append(len(starts))
        fields = {"start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
        if with_ids:
            fields["ids"] = pa.array(ids, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    others = [c for c in documents.columns if c not in ("text", "piece", "start", "length", "ids_crc32", "ids")]
    return documents.select(*others, F.posexplode(cut("text")).alias("piece", "p")).select(*others, "piece", "p.*")
