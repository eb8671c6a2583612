"""Fingerprints, vector codes and fill-in-the-middle texts against plain versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedscope.llm import fill_middle, fingerprints, vector_codes

pick = random.Random(11)
WORDS = ["".join(pick.choice("abdegiklmnorstu") for _ in range(pick.randint(2, 9))) for _ in range(400)]
prose = lambda n: " ".join(pick.choice(WORDS) for _ in range(n)) + ".\n"
TEXTS = [
    None, "", "a", "é", "\U0001f600", "ab", "a b", "<P>marked", "x" * 9, "zz" * 40_000, "1234567", "@AZ[`az{\x7f", "Grüße, Øre & \U0001f600\U0001f600 x", prose(300), prose(300), prose(2000),
    *(prose(pick.randint(1, 60)) for _ in range(60)),
]
ROWS = [(i, t, "en", "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None, None), (15, TEXTS[15], None, None, None), (15, "another text", "", None, 2)]
SCHEMA = "doc_id long, text string, edge string, fim string, part int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_digest(text):
    data = text.encode()
    counts = [0] * 256
    for i in range(len(data)):
        t = data[i] | (data[i - 1] << 8 if i > 0 else 0) | (data[i - 2] << 16 if i > 1 else 0)
        t = (t ^ t >> 15) * 0x2C1B3C6D % 2**32
        counts[(t ^ t >> 12) * 0x297A2D39 % 2**32 >> 24] += 1
    edges = [sorted(counts)[k] for k in (63, 127, 191)]
    quartiles = [sum(c > e for e in edges) for c in counts]
    packed = [quartiles[i] << 6 | quartiles[i + 1] << 4 | quartiles[i + 2] << 2 | quartiles[i + 3] for i in range(0, 256, 4)]
    return bytes([round(np.log1p(len(data)) * 8), *packed]).hex()


def test_fingerprints_equal_a_plain_count(docs, empty):
    got = fingerprints.fingerprints(docs, into="edge").collect()
    assert Counter((r["doc_id"], r["text"], r["edge"]) for r in got) == Counter((r[0], r[1], plain_digest(r[1] or "")) for r in ROWS)
    assert fingerprints.fingerprints(empty).count() == 0


def test_likeness_is_bounded_and_known(spark):
    a, b = plain_digest(TEXTS[13]), plain_digest("")
    rows = spark.createDataFrame([(a, a), (a, b), (b, a), (None, a), (b, b)], "a string, b string").select(fingerprints.likeness("a", "b")).collect()
    same, one, other, unknown, empty = (r[0] for r in rows)
    assert same == empty == 1 and one == other and 0 <= one < 0.6 and unknown is None


def test_edit_sensitivity_over_several_tasks(spark, docs, empty):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = fingerprints.edit_sensitivity(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(ROWS)
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] != 15}
    texts = {i: t or "" for i, t, *_ in ROWS}
    ids = [None, *range(15)]
    for i, following in zip(ids, ids[1:]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        r = by_id[i]
        assert r["n_chars"] == len(texts[i]) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), i
        assert r["fingerprint"] == plain_digest(texts[i]) and r["edited_fingerprint"] == plain_digest(edited), i
    last = by_id[len(TEXTS) - 1]  # followed by the row without an id
    text = TEXTS[-1]
    assert last["edited_sha256"] == hashlib.sha256((text[: len(text) - len(text) // 2] + "no id"[: len(text) // 2]).encode()).hexdigest()
    assert np.mean([r["near_edited"] > r["near_next"] for r in got if r["n_chars"] > 50]) > 0.95
    assert fingerprints.edit_sensitivity(empty).collect() == []
    alone = fingerprints.edit_sensitivity(docs.where("doc_id = 13")).collect()
    assert len(alone) == 1 and alone[0]["near_next"] == 1


def plain_middle(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, len(prefix), len(middle)


def test_fill_in_middle_equals_a_plain_cut_and_reads_back(docs, empty):
    made = fill_middle.fill_in_middle(docs)
    got = made.withColumn("restored", fill_middle.restore(made["fim.output"], made["fim.form"])).collect()
    assert Counter((r["doc_id"], r["text"], tuple(r["fim"])) for r in got) == Counter((r[0], r[1], plain_middle(*r[:2])) for r in ROWS)
    assert all(r["restored"] == (r["text"] or "") for r in got)
    assert {r["fim"]["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(empty).count() == 0


def plain_codes(vectors, entries, rounds):
    points = np.floor(np.array(vectors, float) * 256).astype(int).reshape(len(vectors), 4, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    near = lambda: ((points.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
    for _ in range(rounds):
        owner = near().argmin(2)
        for part, entry in np.ndindex(*books.shape[:2]):
            if (owner[part] == entry).any():
                books[part, entry] = points[owner[part] == entry, part].sum(0) // (owner[part] == entry).sum()
    return [bytes(c).hex() for c in near().argmin(2).T.astype(np.uint8)], near().min(2).sum(0).tolist(), books


@pytest.mark.parametrize("n, spread", [(1, 1.0), (5, 1.0), (900, 1.0), (900, 0.01)])
def test_vector_codes_equal_plain_k_means(spark, n, spread):
    draw = np.random.default_rng(n)
    vectors = (draw.normal(size=(n, 12)) * spread).round(3)
    vectors[n // 2 :: 3] = vectors[0]  # a third of the rows are copies
    rows = [(i, v.tolist(), "x", i % 3) for i, v in enumerate(vectors)]
    bad = [(-1, None, "x", 0), (-2, [None] + [0.0] * 11, "x", 0), (-3, [float("nan")] * 12, "x", 0), (-4, [float("-inf")] * 12, "x", None), (-5, [], "x", 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, code string, label int").repartition(3)
    got, books = vector_codes.vector_codes(table, parts=4, entries=20)
    code, error, expected = plain_codes(vectors, 20, 2)
    assert sorted((r["vec_id"], r["label"], r["code"], r["error"]) for r in got.collect()) == [(i, i % 3, c, e) for i, (c, e) in enumerate(zip(code, error))]
    assert (books == expected).all()


def test_vector_codes_without_vectors(spark):
    got, books = vector_codes.vector_codes(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert got.count() == 0 and got.columns == ["vec_id", "code", "error"] and books.size == 0


def test_most_balls_near_an_entry_are_owned_whole():
    draw = np.random.default_rng(3)
    centers = draw.integers(-500, 500, size=(4, 30, 3)).astype(float)
    points = centers[:, draw.integers(0, 30, 2000)] + draw.integers(-3, 4, size=(4, 2000, 3))
    trees = vector_codes.build_trees(points)
    _, _, single = vector_codes.assign(trees, centers)
    assert sum(len(places) for _, places, _ in single) < 0.05 * points.shape[0] * points.shape[1]
