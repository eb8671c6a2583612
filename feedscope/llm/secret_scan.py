"""Secrets in texts, by regular expressions behind an inverted index of trigrams.

Each rule's expression is turned into a Boolean query: alternatives, each a set of
trigrams that every match must hold. The index lists, for each queried trigram,
the rows whose text has it; a rule's candidates are the rows in all lists of one of
its alternatives. Only they are matched against the expression. A rule
without such trigrams is matched against every text. All steps are Spark
expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.columns import unused_name


@dataclass(frozen=True)
class Rule:
    """An expression that Python and Java read alike. A match counts if ``group`` of it has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key reaches from its BEGIN line to its END line. Without the latter it ends with its last line of
# Base64, where lines may be indented, quoted, parts of a string literal or joined by spaces. Repeats are
# possessive: Java then needs no stack for them, however long the key is.
_KEY = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"""(?:[\x20\t\r\n>#*|"'+,;]|\\++[nrt"])"""
_BASE64 = r"[A-Za-z0-9+/=]"
_LINE = rf"""{_BASE64}++(?![\x20\t]*+[^\x20\t\r\n\\"'])"""
_KEY_HEADERS = rf"(?:{_BREAK}*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+)*+"
_CUT_KEY = rf"{_KEY_HEADERS}(?:{_BREAK}*+(?:{_BASE64}{{20,}}+|{_LINE})(?:{_BREAK}++(?:{_BASE64}{{20,}}+|[A-Za-z]*+[0-9+/=]{_BASE64}*+|{_LINE}))*+)?+"
_PRIVATE_KEY = rf"-----BEGIN {_KEY}(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY}|{_CUT_KEY})"

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("hosting_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{20,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
SPAN = "struct<start:int,end:int,kind:string>"
# Alternatives that a query may grow to; beyond it an expression counts as having no mandatory trigrams.
MAX_ALTERNATIVES = 200
# Elements of an array, and characters of a text, that are handled as one block.
BLOCK = 512
CUT = 1000


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives of the lower-case trigrams that a match of ``pattern`` must hold; an empty set in it: any text may match."""

    def literals(tree, found: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        """Extends each alternative, a tuple of strings that stand in every match; its last string may go on."""
        for op, value in tree:
            name = str(op)
            if name == "LITERAL":
                found = [(*f[:-1], f[-1] + chr(value).lower()) for f in found]
            elif name == "SUBPATTERN":
                found = literals(value[-1], found)
            elif name == "BRANCH":
                found = [f for branch in value[1] for f in literals(branch, found)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                found = found + literals(value[2], found)
            elif name == "MAX_REPEAT" and value[0] >= 1:
                found = [(*f, "") for f in literals(value[2], found)]
            elif name != "AT":
                found = [(*f, "") for f in found]
            found = list(dict.fromkeys(found))
            if len(found) > MAX_ALTERNATIVES:
                return [("",)]
        return found

    return {frozenset(s[k : k + 3] for s in f for k in range(len(s) - 2)) for f in literals(regex_parser.parse(pattern), [("",)])}


def _minimal(query: set[frozenset[str]]) -> set[frozenset[str]]:
    """Without alternatives that another one covers."""
    return {q for q in query if not any(other < q for other in query)}


def build_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id, text_key`` of the given lower-case trigrams over all texts."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return rows.select("doc_id", "text_key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """Rows in all posting lists of one alternative of a rule: ``doc_id, text_key, kinds``."""
    terms = [(kind, n, t, len(q)) for kind, query in queries.items() for n, q in enumerate(sorted(query, key=sorted)) for t in sorted(q)]
    wanted = F.broadcast(postings.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int"))
    met = postings.join(wanted, "trigram").groupBy("doc_id", "text_key", "kind", "alternative", "needed").agg(F.count_distinct("trigram").alias("n"))
    return met.where("n = needed").groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("kinds"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine) -> Column:
    """Running totals of an array of whole numbers from 0 on: each element combined with all before it.

    Totals are built in blocks, so that adding one never copies a long array.
    """
    last, zero = lambda totals: F.element_at(totals, -1), F.array(F.lit(0))
    add = lambda totals, x: F.concat(totals, F.array(combine(last(totals), x)))
    numbers = lambda v: F.sequence(F.lit(0), F.floor(F.greatest(F.size(v) - 1, F.lit(0)) / BLOCK).cast("int"))
    blocks = _with(values, lambda v: F.transform(numbers(v), lambda k: F.aggregate(F.slice(v, k * BLOCK + 1, BLOCK), zero, add)))

    def join(parts: Column) -> Column:
        before = F.aggregate(parts, zero, lambda totals, part: add(totals, last(part)))
        return _with(before, lambda start: F.flatten(F.transform(parts, lambda part, k: F.transform(F.slice(part, 2, BLOCK), lambda x: combine(F.get(start, k), x)))))

    return _with(blocks, join)


def rule_spans(text: Column, rule: Rule) -> Column:
    """The rule's leftmost non-overlapping matches in a text as ``start, end, kind``, in code points."""
    hits, between = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern, -1)
    # The text behind the last match has no match of its own.
    pairs = F.filter(F.arrays_zip(between.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())

    def place(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b)
        good = lambda p: F.length(F.regexp_extract(p["hit"], rule.pattern, rule.group)) >= rule.least
        spans = F.zip_with(pairs, ends, lambda p, end: F.when(good(p), F.struct((end - F.length(p["hit"])).alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))))
        return F.array_compact(spans)

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), _with(pairs, place)).otherwise(F.array()).cast(f"array<{SPAN}>")


def secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Adds the array column ``into``: ``start, end, kind`` of each secret in the row's whole text, sorted by start.

    Rows need ``doc_id`` and ``text``. Null and empty texts have none; rows that share ``doc_id`` and text
    get equal results, and a null ``doc_id`` is like any other. Other columns pass
    through, and a column already named ``into`` is replaced.
    """
    queries = {r.kind: _minimal(trigram_query(r.pattern)) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if frozenset() not in q}
    found = candidates(build_index(documents, sorted({t for q in indexed.values() for a in q for t in a})), indexed)
    doc, key, kinds = (unused_name(c, documents) for c in ("found_in", "text_key", "kinds"))
    found = found.toDF(doc, key, kinds)
    rows = documents.drop(into)
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found[doc]) & (F.xxhash64(rows["text"]) == found[key]), "left")
    text, none = F.coalesce("text", F.lit("")), F.array().cast(f"array<{SPAN}>")
    spans = [rule_spans(text, r) if r.kind not in indexed else F.when(F.array_contains(kinds, r.kind), rule_spans(text, r)).otherwise(none) for r in rules]
    return joined.withColumn(into, F.sort_array(F.concat(*spans))).select(*(F.col(f"`{c}`") for c in (*rows.columns, into)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch covered by ``spans`` (sorted by start) replaced by ``mark``.

    The text is first cut into short strings, so that a piece is found without reading all before it.
    """

    def piece(cuts: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / CUT).cast("int"), F.floor(end / CUT).cast("int")
        cut = lambda k: F.coalesce(F.get(cuts, k), F.lit(""))
        within = F.substring(cut(first), start % CUT + 1, end - start)
        across = F.concat(F.substring(cut(first), start % CUT + 1, F.lit(CUT)), F.array_join(F.slice(cuts, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), F.substring(cut(last), F.lit(1), end % CUT))
        return F.when(first == last, within).otherwise(across)

    def rebuild(r: Column) -> Column:
        # How far the spans before each one reach; one that begins inside them has no mark of its own.
        reached = F.zip_with(r["spans"], F.concat(F.array(F.lit(0)), r["ends"]), lambda s, at: F.when(s.isNotNull() & (s["start"] >= at), F.struct(at.alias("at"), s["start"].alias("to"))))
        parts = F.transform(F.array_compact(reached), lambda p: F.concat(piece(r["cuts"], p["at"], p["to"]), F.lit(mark)))
        return F.concat(F.array_join(parts, ""), piece(r["cuts"], F.element_at(r["ends"], -1), r["length"]))

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    parts = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0)).alias("cuts"), spans.alias("spans"), ends.alias("ends"), F.length(text).alias("length"))
    return F.when(F.size(spans) > 0, _with(parts, rebuild)).otherwise(text)
