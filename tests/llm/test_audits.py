"""Filter interactions, source divergence and vector duplicates against brute force on small rows."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tablescope.llm import vector_duplicates as vectors
from tablescope.llm.filter_audit import audit_texts
from tablescope.llm.source_divergence import distances, source_divergence
from tablescope.llm.vector_duplicates import vector_duplicates

DOCS = "doc_id long, text string, lang string, source string, digest int, part int, mask int, n int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in all combinations of faults, with copies, repeated rows and nulls."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "été", "delta9x", "Zeta", "eta", "theta"] + [f"w{c}{d}" for c in "abcdefghij" for d in "klmnopqrst"]
    texts = [None, "", " \t", "#", "A", "x" * 5000, "a b " * 600, "É" * 300]
    for i in range(160):
        own = rng.choices(words[: rng.choice([8, 108])], k=rng.choice([3, 199, 200, 230]))
        own = [w.upper() if rng.random() < (i % 3) / 20 else w for w in own]
        texts.append(rng.choice([" ", "\n", "  "]).join(own) + rng.choice(["", "", " |", "%"]))
        if i % 4 == 0:
            texts += [texts[-1], texts[-1]]
    docs = [(i, t, rng.choice(["en", "en", "fr", None]), rng.choice(["web", "books", "", None]), 1, 1, 1, 1) for i, t in enumerate(texts)]
    docs += [(10**6, "only here", "xx", "one", 1, 1, 1, 1), docs[20], docs[20], (None, docs[20][1], "en", "web", 1, 1, 1, 1)]
    rng.shuffle(docs)
    return docs


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


def test_filter_audit(spark, docs, rows):
    marks = [(i, i % 2 if i % 5 else None, int(i % 7 == 0)) for i in range(0, 200, 3)]
    labels = spark.createDataFrame([*marks, marks[0], (None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang, *_ in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > first[text],
        }
        parts[lang or ""].append(({f for f, failed in fails.items() if failed}, i in good, i in toxic))
    want, shapley = {}, Counter()
    for part, left_at_first in parts.items():
        for order in permutations("ABCDE"):
            left = left_at_first
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shapley[part, f] += len(gone)
                failing, alone = (sum(test(r[0]) for r in left_at_first) for test in (lambda s: f in s, lambda s: s == {f}))
                lost = [sum(r[1] for r in gone), sum(r[2] for r in gone)]
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, *lost)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_texts(docs, labels).collect()}
    assert got == {(part, order, step): (*v, shapley[part, order[step - 1]]) for (part, order, step), v in want.items()}
    assert len(got) == 4 * 120 * 5 and any(v[2] for v in got.values())


def test_source_divergence(docs, rows):
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))
        sources[lang].add(source)
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    want = set()
    for lang, own in sources.items():
        terms = [t for t, n in in_docs[lang].items() if n >= 12]
        counts[lang, None] = sum((counts[lang, s] for s in own), Counter())
        size = {s: sum(counts[lang, s][t] for t in terms) + 5 * len(terms) for s in [*own, None]}
        p = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 5) // size[s] for t in terms} for s in size}
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in terms), o.encode()) for o in own - {s})
            favoured = sorted((p[None][t] - p[s][t], t.encode()) for t in terms if counts[lang, s][t] and p[s][t] > p[None][t])
            for part, items in (("pair", pairs), ("term", favoured[:10])):
                want |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    got = [tuple(r) for r in source_divergence(docs, min_docs=12, top_terms=10).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[0] == "" and r[2] == "term" for r in got)


def test_distances_beyond_64_bits():
    """Counts whose frequencies need larger products than 64 bits hold."""
    counts, sizes = np.array([[10**13, 3], [7, 10**12]]), [10**13 + 7, 10**12 + 3]
    p = [[1 + 10**9 * (int(counts[t, s]) + 5) // (sizes[s] + 10) for t in range(2)] for s in range(2)]
    assert list(distances(counts, sizes, 2)) == [(0, 1, sum(abs(a - b) for a, b in zip(*p, strict=True)))]


def linked_vectors(rows, threshold):
    """Links and smallest reachable id of each vector, from all pairs."""
    usable = [i for i, (_, v, label) in enumerate(rows) if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = defaultdict(set)
    for i in usable:
        for j in usable:
            (_, v, a), (_, w, b) = rows[i], rows[j]
            if i != j and a == b and len(v) == len(w):
                v, w = (np.array(x) / np.abs(x).max() for x in (v, w))
                if v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                    links[i].add(j)
    out = {}
    for i, (own, *_) in enumerate(rows):
        seen, new = {i}, [i]
        while new:
            for j in links[new.pop()] - seen:
                seen.add(j)
                new.append(j)
        root = min(rows[j][0] for j in seen)
        out[own] = (own, len(links[i]), root, own == root)
    return out


@pytest.mark.parametrize("block", [2000, 20])
def test_vector_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    own = [(centres[i % 12] + rng.choice([0.05, 0.2, 0.3]) * rng.normal(size=24)).tolist() for i in range(260)]
    own += [own[0]] * 40 + [[1e200 * x for x in own[1]], [1.0, 2.0], [2.0, 4.0], [-1.0, -2.0], []]
    own += [None, [0.0] * 24, [float("nan")] * 24, [None, *own[2][1:]], [float("inf"), *own[2][1:]]]
    rows = [(1000 - i, v, None if i % 50 == 49 else i % 3) for i, v in enumerate(own)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int, cell int")
    want = linked_vectors(rows, 0.93)
    got = {r.vec_id: tuple(r) for r in vector_duplicates(table.repartition(4)).collect()}
    assert got.keys() == want.keys()
    total = sum(links for _, links, *_ in want.values())
    assert all(got[i][1] <= want[i][1] for i in want)
    assert 0.97 * total <= sum(links for _, links, *_ in got.values())
    assert sum(got[i] == want[i] for i in want) >= 0.95 * len(want)


def test_vectors_that_repeat_an_id(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (None, None, None)]
    got = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True), (None, 0, None, True)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert audit_texts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert source_divergence(docs).count() == 0
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
