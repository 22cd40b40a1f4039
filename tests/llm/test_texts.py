"""Formatting, leaks, personal data, quality, pieces and licences on small rows."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest

from tablescope.llm.chat import conversation_digests, format_conversations
from tablescope.llm.chat_template import ControlStrings, Template, TemplateError
from tablescope.llm.columnar import find_words, text_slices
from tablescope.llm.decontamination import drop_leaks, find_leaks
from tablescope.llm.licences import TEMPLATES, Automaton, scan_licences, word_hash
from tablescope.llm.pieces import MODEL_FILE, Vocabulary, encode_texts
from tablescope.llm.quality import document_quality, grade_texts, graded_labels, train_quality_model

DOCS = "doc_id long, text string, n_pieces string, score string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def test_conversations_read_back(spark):
    # Made-up turns; some hold the strings that mark structure in formatted text.
    turns = [
        (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, 1, "user", "[[INST]␛ ␛␛ [TURN]"),
        (1, 3, None, None),
        (1, 3, None, None),
        (2, None, "assistant", "é"),
        (None, 0, "user", ""),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(rows).collect()}
    plain = "user\n[[INST]␛ ␛␛ [TURN]\nassistant\n</s>[INST] ok [/INST]\n\n\n\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].loss_chars, got[None].n_turns) == (4, 21, 1, 1)
    assert got[1].loss_sha256 == hashlib.sha256(b"</s>[INST] ok [/INST]").hexdigest()
    assert format_conversations(rows.limit(0)).count() == 0


def test_templates():
    control = ControlStrings(["<s>", "</s>"])
    source = "{% if 1 == 2 %}no{% else %}yes{% endif %}{{ 'a' + 'b' }}{% for m in messages %}{{ loop.index }}{% if loop.last %}!{% endif %}{% endfor %}"
    template = Template(source, control)
    assert len(template._parts) == 2  # constants became one piece
    assert "".join(t for t, _ in template.render([("user", "x"), ("user", "y")])) == "yesab01!"
    for bad in ("{{ 'a' + 1 }}", "{{ m.text }}", "{{ ''.__class__ }}", "{% for m in messages %}{{ m.text.upper() }}{% endfor %}", "{% import os %}", "{% if 1 %}"):
        with pytest.raises(TemplateError):
            Template(bad, control)


def test_leaks(spark):
    passage = [f"word{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(passage)]
    half = [w if i % 2 else "other" for i, w in enumerate(passage)]
    docs = table(spark, ["so " + " ".join(passage), "A, " + ", ".join(changed).upper(), " ".join(half), None, "", "word1 word2"])
    items = spark.createDataFrame([(5, " ".join(passage)), (6, None), (None, "too short")], "item_id long, text string")
    assert {tuple(r)[:3] for r in find_leaks(docs, items).collect()} == {(0, 5, 1), (1, 5, 2)}
    clean = drop_leaks(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4, 5}
    assert find_leaks(docs, items.limit(0)).count() == 0 and drop_leaks(docs.limit(0), items).count() == 0


def test_leaks_by_length_and_changes(spark):
    """Passages of every length with as many words replaced as the rule allows, at random places."""
    rng = random.Random(4)
    docs, items, changed = [], [], {}
    for i in range(1200):
        size = rng.randint(5, 30)
        passage = [f"{rng.randrange(10**6)}" for _ in range(size)]
        changed[i] = (size, min(size, 25) // 5 if size >= 8 else i % 2)
        text = list(passage)
        for k in rng.sample(range(min(size, 25)), changed[i][1]):
            text[k] = "other"
        items.append((i, " ".join(passage)))
        docs.append((i, "before it " + " ".join(text) + " and after"))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id for r in found.where("doc_id = item_id").collect()}
    assert found.where("doc_id <> item_id").count() == 0
    short = {i for i, (size, _) in changed.items() if size < 8}
    assert got & short == {i for i in short if not changed[i][1]}
    for low, high in ((8, 9), (10, 11), (12, 30)):
        group = {i for i, (size, _) in changed.items() if low <= size <= high}
        assert len(got & group) >= (0.9 if low < 12 else 1) * len(group)


def test_quality_on_held_out_texts(spark, data_root):
    from tablescope.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), graded_labels(read_table(spark, folder, "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 4 <> 0"))
    held = grade_texts(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model)
    right, rows = held.selectExpr("sum(int((top_probability >= 0.5) = (grade = 2)))", "count(*)").first()
    assert rows > 200 and right / rows > 0.95
    odd = table(spark, [None, "", "a"])
    assert grade_texts(odd, train_quality_model(odd, labels.limit(0))).where("top_probability > 0.5").count() == 3
    assert document_quality(spark, os.path.join(data_root, "sf0.001")).columns[:2] == ["doc_id", "expected_grade"]


def test_pieces_restore_every_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    texts = ["", None, " ", "  a  bc ▁x", "hello world 中文 \x00\x01 ", "a" * 500, "\n\nÜber  die", " lead ", "hello world 中文 \x00\x01 "]
    coded = encode_texts(table(spark, texts), path)
    rows = {r.doc_id: r for r in coded.collect()}
    assert all(r.restored and len(r.piece_ids) == r.n_pieces for r in rows.values())
    assert rows[0].n_pieces == rows[1].n_pieces == 0 and coded.columns[-1] == "piece_ids"
    assert encode_texts(table(spark, texts).limit(0), path).count() == 0


def test_pieces_have_the_best_score():
    pieces = [f"<0x{i:02X}>" for i in range(256)] + ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "bab", "c"]
    scores = [0.0] * 256 + [-2.0, -3.0, -2.5, -2.0, -3.1, -6.0, -3.5, -3.9, -4.0]
    vocabulary = Vocabulary(pieces, scores)
    spelled = {p.replace("▁", " "): s for p, s in zip(pieces[256:], scores[256:], strict=True)}

    def best(text):
        top = [0.0]
        for i in range(1, len(text) + 1):
            options = [top[i - n] + spelled[text[i - n : i]] for n in range(1, min(i, 3) + 1) if text[i - n : i] in spelled]
            top.append(max([top[i - 1] + vocabulary.byte_score, *options]))
        return top[-1]

    for text in ["abab", "babab ab", "abcxab", "a  b"]:
        (part,) = text_slices(pa.array([text]))
        ids, _ = vocabulary.encode(part)
        assert sum(scores[i] if i >= 256 else vocabulary.byte_score for i in ids) == pytest.approx(best(" " + text))


def test_licences(spark):
    texts = [
        "Released under the MIT License. And, under the MIT license",
        "Licensed under the Apache License, Version 2.0.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "nothing cc-by nc",
        None,
        "",
    ]
    got = {r.doc_id: r for r in scan_licences(table(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 1, 6, "mit")
    assert (got[1].labels, got[1].score) == ("apache-2,apache-2.0", 1.0)
    assert (got[2].labels, got[2].n_base, got[2].first_word) == ("gpl-notice", 0, None)
    assert (got[3].labels, got[3].score) == ("cc-by-nc", 0.5)
    assert got[4].n_words == got[5].n_words == 0 and got[4].labels == ""


def plain(template):
    """A text that a template accepts: free regions get two words, of choices the first one stands."""
    template = re.sub(r"\[[^\]]*\]", "", re.sub(r"<\d+>", "Some Owner", template))
    return re.sub(r"\(([^|)]*)\|[^)]*\)", r"\1", template)


def test_full_licence_texts(spark):
    names = ["mit-text", "isc", "bsd-2-clause", "bsd-3-clause"]
    texts = [plain(TEMPLATES[n]) for n in names]
    altered = [t.replace("in no event shall", "in some events shall") for t in texts]
    got = {r.doc_id: r.labels for r in scan_licences(table(spark, [*texts, *altered])).collect()}
    assert [got[i] for i in range(8)] == [*names, "", "", "", ""]


def test_phrases_against_plain_search(spark):
    rng = random.Random(6)
    phrases = {"a b a": "x", "b b": "y", "a b": "z", "c": "x"}
    texts = [" ".join(rng.choices("ABbac", k=rng.randrange(30))) for _ in range(200)]
    got = {r.doc_id: r for r in scan_licences(table(spark, texts), {}, phrases).collect()}
    for i, text in enumerate(texts):
        words = text.lower().split()
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(places), first, last)
        assert got[i].base_labels == got[i].labels == ",".join(sorted({label for _, label in places}))


def test_licence_automata():
    automaton = Automaton.compile("a [b [c]] (d|e f) <2> g")

    def match(text):
        return automaton.match([word_hash(w) for w in text.split()])

    assert [match(t) for t in ("a d g", "a b c e f x y g z", "a c d g", "a d x y z g", "b")] == [3, 8, 0, 0, 0]
    for bad in ("[a]", "a [b", "<3> a"):
        with pytest.raises(ValueError):
            Automaton.compile(bad)


def test_words_on_bytes():
    texts = ["a b", "b", "", None, " é\tx "]
    (part,) = text_slices(pa.array(texts))
    words = find_words(part)
    assert [part.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends, strict=True)] == ["a", "b", "b", "é", "x"]
    assert words.offsets.tolist() == [0, 2, 3, 3, 3, 5]
    assert len(list(text_slices(pa.array(texts * 50), max_bytes=10))) > 10
