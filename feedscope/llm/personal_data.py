"""Personal data in texts: plain identifiers, and disguised ones found on a normalised copy.

Plain e-mail addresses, IP addresses, card and phone numbers are found on the
text as it is. Then finite-state transducers rewrite disguises and remember which
source characters each output character came from: look-alike letters and digits
to ASCII, hidden characters to nothing, spelled digits to digits, and "(at)" or
"dot" to the signs. The same detectors run on the result, and their spans map
back to the source. A found span is added unless a plain one of its kind covers it.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "struct<{0}>".format(",".join(f"{k}:array<struct<start:int,end:int,plain:boolean>>" for k in KINDS))

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A run of digits is entered at its start only: a match never ends inside one.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")

# Letters and digits that look like ASCII ones, as source characters above their readings.
_LOOKALIKES = str.maketrans(
    "авеікмнорсԁтухѕјһԛԝАВЕІКМНОРСТУХЅЈαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠．＋－（）",
    "abeikmhopcdtyxsjhqwABEIKMHOPCTYXSJaeikvoptuxABEZHIKMNOPTYX@.+-()",
) | {0xFF10 + k: str(k) for k in range(10)} | {0x660 + k: str(k) for k in range(10)} | {0x6F0 + k: str(k) for k in range(10)} | {
    0xFF21 + k: chr(65 + k) for k in range(26)} | {0xFF41 + k: chr(97 + k) for k in range(26)}
_LOOKALIKE = re.compile("[{0}]".format("".join(map(chr, _LOOKALIKES))))
_HIDDEN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
_DIGIT_NAMES = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_NAME = "(?:" + "|".join(_DIGIT_NAMES) + ")"
_SPELLED = re.compile(rf"\b{_NAME}(?:[ -]{{1,2}}{_NAME})*\b", re.I)
# One digit's name counts only beside a digit.
_AFTER_DIGIT = re.compile(rf"(?<=[0-9])([ -]{{1,2}})({_NAME})\b", re.I)
_BEFORE_DIGIT = re.compile(rf"\b{_NAME}(?=([ -]{{1,2}})[0-9])", re.I)
_BY_DOT = re.compile(rf"(?<= dot ){_NAME}\b|\b{_NAME}(?= dot )", re.I)
_PLUS = re.compile(r"\bplus ?(?=[0-9])", re.I)
_BRACKETED_AT = re.compile(r" ?[\[({<] ?(?:at|@) ?[\])}>] ?", re.I)
_BRACKETED_DOT = re.compile(r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?", re.I)
# The bare words count only together in one address: name at host dot domain.
_SPOKEN = re.compile(r"(?<=[A-Za-z0-9_%+-])( at )(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)* dot [A-Za-z0-9])", re.I)
_SPOKEN_DOT = re.compile(r"(?<=[A-Za-z0-9-]) dot (?=[A-Za-z0-9-])", re.I)
# Texts without any of these come out of the transducers as they went in.
_DISGUISED = (
    "[{0}\u00ad\u200b-\u200d\u2060\ufeff]".format("".join(map(chr, _LOOKALIKES)))
    + r"|(?i:[\[({<] ?(?:at|dot|@|\.) ?[\])}>]| dot |\bplus ?[0-9]|\b" + _NAME + r"[ -]{1,2}(?:[0-9]|" + _NAME + r"\b)|[0-9][ -]{1,2}" + _NAME + r"\b)"
)

Span = tuple[int, int]


def _emails(text: str) -> list[Span]:
    found, end, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > end and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < sign and (domain := _DOMAIN.match(text, sign + 1)):
            end = domain.end()
            found.append((start, end))
        end = max(end, sign + 1)
        sign = text.find("@", end)
    return found


def _ips(text: str) -> list[Span]:
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255
    return [m.span() for m in _IP.finditer(text) if all(map(small, m.groups()))]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> list[Span]:
    return [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _DIGITS.sub("", m[0])) <= 19 and _luhn(d)]


def _phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]


DETECTORS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


class Aligned:
    """A text and, for each of its characters, the source characters it stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, reading) -> None:
        """Replaces each match by ``reading(match)``; all its characters stand for the whole match.

        A one-to-one reading keeps the characters' own places.
        """
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            new = reading(m)
            parts += [self.text[at:a], new]
            starts += self.starts[at:a]
            ends += self.ends[at:a]
            if len(new) == b - a:
                starts += self.starts[a:b]
                ends += self.ends[a:b]
            else:
                starts += [self.starts[a]] * len(new)
                ends += [self.ends[b - 1]] * len(new)
            at = b
        if at:
            self.text = "".join(parts) + self.text[at:]
            self.starts, self.ends = starts + self.starts[at:], ends + self.ends[at:]


def normalise(text: str, complete: frozenset[int] = frozenset()) -> Aligned:
    """Runs the transducers over a text, in the order that lets one reading enable the next.

    ``complete`` holds the edges of numbers that are whole as they stand: one digit's name beside them is a word.
    """
    out = Aligned(text)
    out.rewrite(_LOOKALIKE, lambda m: _LOOKALIKES[ord(m[0])] if isinstance(_LOOKALIKES[ord(m[0])], str) else chr(_LOOKALIKES[ord(m[0])]))
    out.rewrite(_HIDDEN, lambda m: "")
    out.rewrite(_SPELLED, lambda m: "".join(_DIGIT_NAMES[w.lower()] for w in re.findall(_NAME, m[0], re.I)) if re.search("[ -]", m[0]) else m[0])
    follows = lambda m: out.ends[m.start() - 1] not in complete
    precedes = lambda m: out.starts[m.end() + len(m[1])] not in complete
    out.rewrite(_AFTER_DIGIT, lambda m: m[1] + _DIGIT_NAMES[m[2].lower()] if follows(m) else m[0])
    out.rewrite(_BEFORE_DIGIT, lambda m: _DIGIT_NAMES[m[0].lower()] if precedes(m) else m[0])
    out.rewrite(_PLUS, lambda m: "+")
    out.rewrite(_BRACKETED_AT, lambda m: "@")
    out.rewrite(_BRACKETED_DOT, lambda m: ".")
    if " dot " in out.text.lower():
        out.rewrite(_BY_DOT, lambda m: _DIGIT_NAMES[m[0].lower()])
        out.rewrite(_SPOKEN, lambda m: "@")
        out.rewrite(_SPOKEN_DOT, lambda m: ".")
    return out


def find(text: str, disguised: bool = True) -> dict[str, list[tuple[int, int, bool]]]:
    """Spans of each kind in code points, end exclusive, with whether they are plain; sorted by start."""
    found = {kind: [(a, b, True) for a, b in detect(text)] for kind, detect in DETECTORS.items()}
    if disguised:
        copy = normalise(text, frozenset(edge for kind in ("ip", "card", "phone") for a, b, _ in found[kind] for edge in (a, b)))
        if copy.text != text:
            for kind, detect in DETECTORS.items():
                spans = [(copy.starts[a], copy.ends[b - 1]) for a, b in detect(copy.text)]
                plain = found[kind]
                covers = iter(plain)
                cover = next(covers, None)
                added = []
                for a, b in spans:
                    while cover and cover[1] < b:
                        cover = next(covers, None)
                    if not (cover and cover[0] <= a):
                        added.append((a, b, False))
                found[kind] = sorted(plain + added)
    return found


def personal_data(documents: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Adds the struct column ``into``: for each kind, the spans ``start, end, plain`` in each row's whole text.

    Works row by row, without a shuffle. Null and empty texts have no spans;
    equal texts get equal spans. Other columns pass through, and a column
    already named ``into`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        disguised = pc.match_substring_regex(texts, _DISGUISED).to_pylist()
        # Every identifier has an @ or a digit.
        marked = pc.match_substring_regex(texts, "[@0-9]").to_pylist()
        rows = [find(t.as_py(), d) if d or m else {} for t, d, m in zip(texts, disguised, marked)]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
        columns = []
        for kind in KINDS:
            flat = [s for r in rows for s in r.get(kind, ())]
            edges = [0]
            for r in rows:
                edges.append(edges[-1] + len(r.get(kind, ())))
            parts = [pa.array([s[k] for s in flat], f.type) for k, f in enumerate(span)]
            columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(span))))
        return pa.StructArray.from_arrays(columns, list(KINDS))

    return documents.withColumn(into, spans(F.col(text)))
