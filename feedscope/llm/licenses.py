"""License notices in texts, found by MinHash over overlapping windows and verified by shingle containment.

The notices are whole license texts, their standard headers and the short wordings that
name a license. Words are runs of letters and digits in lower case. Each notice is a set of five-word
shingles (all its words, if it has fewer). A text is read in windows twice as long as a notice,
each half over the next, so that every copy of the notice lies whole in one. A
window is a candidate if its least shingle under any of the hash functions is the
notice's own; only windows that hold one of these shingles are hashed. Containing 0.8 of a
notice's shingles, a window shares at least 0.36 of the union, which 24 one-row bands hit
with probability 0.9999. Identifiers in SPDX lines are read as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.text_batches import _BYTE_CODES, LOWER, Texts, chunks, mix, windows

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 24

# License names and wordings that announce them.
WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0", "Apache-2.0 License", "apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License", "MIT License", "MIT-licensed", "License: MIT", "licensed under MIT", "opensource.org/licenses/MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "BSD License", "BSD-style license", "BSD-licensed",
    ],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License", "ISC-licensed", "License: ISC"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
        "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPLv2",
    ],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "creativecommons.org/publicdomain/zero/1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "the Unlicense", "unlicense.org"],
    "All rights reserved": ["All rights reserved"],
}
# The GNU licenses: name, short name and versions.
_GNU = {"General": ("GPL", ("2.0", "3.0")), "Lesser General": ("LGPL", ("2.1", "3.0")), "Affero General": ("AGPL", ("3.0",))}
# The Creative Commons licenses: short name and title.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# The AGPL has the terms of the GPL 3.0 but for this section.
_NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a
computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by
providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of
facilitating copying of software. """
_SPDX_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t(]*({_SPDX_NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_SPDX_NAME})*)", re.I)
_SPDX_LICENSE = re.compile(rf"\b(?!(?:AND|OR)\b){_SPDX_NAME}(?:[ \t]+WITH[ \t]+{_SPDX_NAME})?", re.I)
FOUND = "array<struct<license:string,start:int,end:int,containment:double>>"

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CODES = _BYTE_CODES[LOWER]
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def known_notices() -> dict[str, list[str]]:
    """License names, each with its whole text, its standard header and short wordings, as far as it has them."""
    notices = {name: list(wordings) for name, wordings in WORDINGS.items()}
    for title, (short, versions) in _GNU.items():
        title = f"GNU {title} Public License"
        terms = f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation"
        notices[short] = [terms, title, f"GNU {short}", f"{short} license"]
        for version in versions:
            one = version.removesuffix(".0")
            notices[f"{short}-{version}"] = [
                f"This work is licensed under the {title}, version {one}", f"{terms}, either version {one} of the License, or (at your option) any later version", f"{terms}, version {one}",
                *(f"{name}{v}" for name in (f"{title} ", f"GNU {short} ", f"{short} ", short) for v in (f"version {one}", f"v{one}", f"v{version}", version) if name != short or v[:2] == f"v{one[0]}"),
                f"version {one} of the {title}",
            ]
    for short, title in _COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            notices[f"CC-{short}-{version}"] = [
                f"This work is licensed under a Creative Commons {title} {version} International License", f"Licensed under CC {short} {version}",
                f"Creative Commons {title} {version}", f"CC {short} {version}", f"creativecommons.org/licenses/{short}/{version}",
            ]
    for file in files("feedscope.llm").joinpath("license_texts").iterdir():
        notices.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    terms = notices["GPL-3.0"][-1]
    before, after = terms.index("  13. Use with the GNU Affero"), terms.index("  14. Revised Versions")
    affero = lambda part: re.sub(r"GNU\s+General", "GNU Affero General", part)
    notices["AGPL-3.0"].append(affero(terms[:before]) + _NETWORK_USE + affero(terms[after:]))
    return notices


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = texts.runs(_WORD[texts.data])
    return starts, ends, texts.firsts(starts), texts.hashes(starts, ends, _CODES)


class Notice:
    """A notice's distinct shingles and its least hash under each hash function."""

    def __init__(self, name: str, text: str):
        (one,) = chunks(pa.array([text]))
        _, _, firsts, words = _words(one)
        self.name, self.size = name, min(SHINGLE_WORDS, len(words))
        self.shingles = np.unique(windows(words, firsts, self.size)[0])
        self.length = len(words) - self.size + 1
        hashed = self.shingles[:, None] * _SEEDS
        self.least = hashed.min(axis=0)
        self.sketch = np.unique(self.shingles[hashed.argmin(axis=0)])


class Sketches:
    """Notices of one shingle size, by the shingles that are least under a hash function."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices, self.size = notices, notices[0].size
        shingles = np.concatenate([n.sketch for n in notices])
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.notice = shingles[order], np.repeat(np.arange(len(notices)), [len(n.sketch) for n in notices])[order]
        self.lengths = np.array([n.length for n in notices])
        self.held = np.zeros(1 << 16, bool)
        self.held[shingles >> np.uint64(48)] = True

    def windows(self, found: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Rows of text, notice and block: each window (a block of the notice's length and the next one) with a shingle of its sketch."""
        at = np.flatnonzero(self.held[found >> np.uint64(48)])
        left, right = (np.searchsorted(self.shingles, found[at], side) for side in ("left", "right"))
        n = right - left
        place = np.repeat(at, n)
        notice = self.notice[np.repeat(left - np.cumsum(n) + n, n) + np.arange(len(place))]
        owner = np.searchsorted(edges, place, side="right") - 1
        block = (place - edges[owner]) // self.lengths[notice]
        both = np.concatenate([np.stack([owner, notice, b], axis=1) for b in (np.maximum(block - 1, 0), block)])
        return np.unique(both, axis=0)


def compile_notices(notices: Mapping[str, Sequence[str]]) -> list[Sketches]:
    compiled = [Notice(name, text) for name, texts in notices.items() for text in texts]
    return [Sketches([n for n in compiled if n.size == size]) for size in sorted({n.size for n in compiled})]


def scan(texts: pa.Array, sketches: list[Sketches]) -> list[list[tuple[str, int, int, float]]]:
    """For each text, the notices it holds: name, start and end in code points, and share of shingles found."""
    rows: list[list[tuple[int, str, int, int, float]]] = []
    for chunk in chunks(texts):
        starts, ends, firsts, words = _words(chunk)
        top = len(rows)
        rows += [[] for _ in range(len(chunk))]
        letters = None
        for group in sketches:
            found, at = windows(words, firsts, group.size)
            edges = np.searchsorted(at, firsts)
            for owner, which, block in group.windows(found, edges).tolist():
                notice = group.notices[which]
                a = int(edges[owner]) + block * notice.length
                window = found[a : min(a + 2 * notice.length, int(edges[owner + 1]))]
                if not ((window[:, None] * _SEEDS).min(axis=0) == notice.least).any():
                    continue
                best = _best_stretch(window, notice)
                if best is None:
                    continue
                if letters is None:
                    letters = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
                first, last, share = best
                base = letters[chunk.offsets[owner]]
                start = int(letters[starts[at[a + first]]] - base)
                end = int(letters[ends[at[a + last] + group.size - 1]] - base)
                rows[top + owner].append((round(share * len(notice.shingles)), notice.name, start, end, share))
    for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "spdx-license-identifier:", ignore_case=True), False).to_numpy(zero_copy_only=False)):
        text = texts[int(i)].as_py()
        rows[i] += [(1, m[0], *m.span(), 1.0) for line in _SPDX.finditer(text) for m in _SPDX_LICENSE.finditer(text, *line.span(1))]
    return [_prefer(row) for row in rows]


def _prefer(finds: list[tuple[int, str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """The finds by place, without those that lie for more than half in others with more shingles, or as many and longer."""
    taken, kept = bytearray(max((f[3] for f in finds), default=0)), []
    for _, name, start, end, share in sorted(finds, key=lambda f: (-f[0], f[2] - f[3], -f[4], f[1:3])):
        if 2 * taken.count(1, start, end) <= end - start:
            taken[start:end] = b"\1" * (end - start)
            kept.append((name, start, end, share))
    return sorted(kept, key=lambda f: f[1:3])


def _best_stretch(found: np.ndarray, notice: Notice) -> tuple[int, int, float] | None:
    """The run of shingles, of the notice's length, that holds most of the notice, if that is enough."""
    hits = np.flatnonzero(np.isin(found, notice.shingles))
    places, values, total = hits.tolist(), found[hits].tolist(), len(notice.shingles)
    inside: dict[int, int] = {}
    best, end = None, 0
    for first, value in zip(places, values):
        while end < len(places) and places[end] < first + notice.length:
            inside[values[end]] = inside.get(values[end], 0) + 1
            end += 1
        share = len(inside) / total
        if share >= CONTAINMENT and (best is None or share > best[2]):
            best = (first, places[end - 1], share)
        inside[value] -= 1
        if not inside[value]:
            del inside[value]
    return best


def licenses(documents: DataFrame, notices: Mapping[str, Sequence[str]] | None = None, text: str = "text", into: str = "licenses") -> DataFrame:
    """Adds the array column ``into``: each notice found in the row's whole text, by place.

    ``notices`` has the wordings of each license, ``known_notices()`` if left out.
    ``start`` and ``end`` (exclusive) are code points, ``containment`` the share of the notice's shingles.
    A notice inside a longer one, such as a license named in another's text, is not listed.
    Works row by row, without a shuffle. Null and empty texts hold nothing. Other columns pass
    through, and a column already named ``into`` is replaced.
    """
    compiled = compile_notices(known_notices() if notices is None else notices)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("containment", pa.float64())])
        rows = scan(texts, compiled)
        return pa.array([[dict(zip(("license", "start", "end", "containment"), r)) for r in row] for row in rows], pa.list_(kind))

    return documents.withColumn(into, find(F.col(text)))
