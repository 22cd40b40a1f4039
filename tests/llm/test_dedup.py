"""Exact copies, near duplicates and repeated passages against brute force on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tablescope.llm.byte_repeats import drop_repeated_bytes
from tablescope.llm.exact_dedup import drop_exact_copies, exact_copies
from tablescope.llm.near_duplicates import (
    _signatures,
    bands_for,
    candidate_pairs,
    chain_similar,
    drop_near_duplicates,
    least_agreement,
    near_duplicates,
)
from tablescope.llm.word_repeats import drop_repeated_words

SCHEMA = "doc_id long, text string, keep_id string, words_a int, ranges int"


@pytest.fixture(scope="module")
def rows():
    """Random words with copies, near copies, shared passages, runs of one word, and odd rows."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=50)
    texts = [None, "", " ", "a", "A", "one two three four five", "É É é", "the " * 90, "the " * 60, "x" * 3000, "x" * 130]
    for i in range(60):
        own = rng.choices(words, k=rng.randint(3, 160))
        if i % 3 == 0:
            own[rng.randrange(len(own)) :] = passage
        texts.append(" ".join(own))
        if i % 5 == 0:
            own[len(own) // 2] = "changed"
            texts += [texts[-1], texts[-1].upper(), " ".join(own)]
    return [(i, t, "x", 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    got = {r.doc_id: r for r in exact_copies(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        group = groups[lower(text)]
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        assert tuple(got[i]) == (i, max(group), len(group), i == max(group), digest)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_copies(docs).collect()) == [False, False, False, True, True]
    assert sorted(map(tuple, drop_exact_copies(docs).collect()), key=repr) == [(1, "a"), (None, "b")]


def test_columns_with_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a", "x", 5), (2, "A", "y", 6)], "doc_id long, text string, _digest string, _kept_digest int")
    assert [tuple(r) for r in drop_exact_copies(docs).collect()] == [(2, "A", "y", 6)]


def test_near_duplicates(docs, rows):
    texts = {}
    for i, text, *_ in rows:
        texts.setdefault(tuple(lower(text).split()), i)
    runs = {w: {w[i : i + 5] for i in range(max(1, len(w) - 4))} for w in texts if w}
    links = {w: [v for v in runs if v != w and len(runs[v] & runs[w]) >= 0.8 * len(runs[v] | runs[w])] for w in runs}

    def smallest(w):
        seen, new = {w}, [w]
        while new:
            for v in links.get(new.pop(), []):
                if v not in seen:
                    seen.add(v)
                    new.append(v)
        return min(texts[v] for v in seen)

    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = tuple(lower(text).split())
        assert tuple(got[i]) == ((i, smallest(w), texts[w], len(links[w])) if w else (i, i, i, 0))
    assert any(links.values())
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i in got if got[i].class_id == i}


def test_banding_reaches_the_recall():
    bands, size = bands_for(0.8, 0.999, 96)
    assert bands * size <= 96 and 1 - (1 - 0.8**size) ** bands >= 0.999
    with pytest.raises(ValueError):
        bands_for(0.1, 0.9999, 4)


def test_texts_with_a_common_part_are_no_candidates(spark):
    """Texts of which half is the same have a similarity of a third; one near copy is among them."""
    rng = random.Random(5)
    common = " ".join(f"c{i}" for i in range(60))
    rows = [(i, common + " " + " ".join(f"{rng.random()}" for _ in range(60))) for i in range(600)]
    rows.append((600, rows[7][1] + " end"))
    signed = _signatures(spark.createDataFrame(rows, "doc_id long, text string"), *bands_for())
    pairs = candidate_pairs(signed, least_agreement(0.8, 90)).collect()
    assert {frozenset(p) for p in pairs} == {frozenset((7, 600))}


def test_least_agreement_misses_few_links():
    rng = np.random.default_rng(1)
    assert np.mean(rng.binomial(90, 0.8, 100_000) < least_agreement(0.8, 90)) < 3e-4


def test_chains_of_similar_sketches():
    sketches = np.zeros((5, 10), np.uint8)
    for i in range(4):
        sketches[i, : 3 * i] = i + 1
    sketches[1:4, :3], sketches[4] = 9, 77
    edges = list(chain_similar(np.arange(5) * 10, sketches, 7))
    near = {(a, b) for a in range(5) for b in range(5) if a != b and (sketches[a] == sketches[b]).sum() >= 7}
    assert all((a // 10, b // 10) in near for a, b in edges)
    reached = {0}
    for _ in range(5):
        reached |= {b for a, b in near if a in reached}
    linked = {0}
    for _ in range(5):
        linked |= {x // 10 for e in edges for x in e if set(y // 10 for y in e) & linked}
    assert linked == reached


def test_repeated_words(docs, rows):
    words = {i: (text or "").split() for i, text, *_ in rows}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in drop_repeated_words(docs).collect()}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                gone.update(range(k, k + 35))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert tuple(got[i]) == (i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)


def test_repeated_bytes(docs, rows):
    got = {r.doc_id: r for r in drop_repeated_bytes(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        assert tuple(got[i]) == (i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)


@pytest.fixture(scope="module")
def repetitive():
    """Texts of three words, long texts, and rows that repeat ids, texts or have no id."""
    rng = random.Random(3)
    rows = [(2**53 + i, " ".join(rng.choices(["a", "bb", "ccc"], [8, 1, 1], k=rng.randint(30, 260)))) for i in range(400)]
    long = " ".join(f"{i}" for i in range(400_000))
    return [*rows, *rows[:30], (rows[0][0], "x " * 80), (None, rows[1][1]), (None, "y " * 80), (5, long), (6, "start " + long)]


def test_repeated_words_of_repetitive_rows(spark, repetitive):
    words = [text.split() for _, text in repetitive]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (i, text), w in zip(repetitive, words, strict=True):
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    docs = spark.createDataFrame(repetitive, "doc_id long, text string").repartition(5)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in drop_repeated_words(docs).collect()) == want


def test_repeated_bytes_of_repetitive_rows(spark, repetitive):
    """Rows that share an id are equal or have nothing in common, so their order does not matter."""
    seen, want = set(), Counter()
    for i, text in sorted(repetitive, key=lambda r: r[0] or 0):
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(text[k : k + 100])
        want[i, len(text), sum(gone), "".join(c for c, g in zip(text, gone, strict=True) if not g)] += 1
    docs = spark.createDataFrame(repetitive, "doc_id long, text string").repartition(5)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept.decode()) for r in drop_repeated_bytes(docs).collect()) == want


@pytest.mark.parametrize("job", [exact_copies, near_duplicates, drop_repeated_words, drop_repeated_bytes, drop_exact_copies, drop_near_duplicates])
def test_empty_table(none, job):
    assert job(none).count() == 0
