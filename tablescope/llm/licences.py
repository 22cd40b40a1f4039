"""Licence statements in texts, matched against templates with optional and free regions.

A template is the licence's wording with markup: ``[...]`` is optional, ``<n>`` stands
for up to ``n`` words of any kind (names, years, a product), ``(a|b)`` for either wording.
Everything else is mandatory and must match word for word. Templates compile to
automata over words; a text is read from each place where a template can begin.

Next to the templates, short phrases are looked up as plain runs of words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablescope.llm.columnar import BYTE_VALUES, LETTERS, RangeHash, Words, find_words, text_slices, word_hashes
from tablescope.sources.tables import read_table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met [1|a] redistributions of source code must retain the above copyright notice this list of"
    " conditions and the following disclaimer [2|b] redistributions in binary form must reproduce the above copyright notice"
    " this list of conditions and the following disclaimer in the documentation and or other materials provided with the"
    " distribution"
)
BSD_DISCLAIMER = (
    "this software is provided by <8> as is and any express or implied warranties including but not limited to the implied"
    " warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <8> be liable for"
    " any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of"
    " substitute goods or services loss of use data or profits or business interruption however caused and on any theory of"
    " liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the"
    " use of this software even if advised of the possibility of such damage"
)

TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "cc-by-nc-4.0": "licensed under [a] (cc by nc|creative commons attribution noncommercial) 4 0 [international] [license]",
    "cc-by-sa-4.0": "licensed under [a] (cc by sa|creative commons attribution sharealike) 4 0 [international] [license]",
    "cc-by-4.0": "licensed under [a] (cc by|creative commons attribution) 4 0 [international] [license]",
    "gpl-3.0": "licensed under the gnu general public license version 3 [0] [or [at your option] any later version]",
    "gpl-2.0": "licensed under the gnu general public license version 2 [0] [or [at your option] any later version]",
    "gpl-notice": "this <4> is free software you can redistribute it and or modify it under the terms of the gnu [lesser]"
    " general public license as published by the free software foundation",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files [the software] to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions the above copyright notice"
    " and this permission notice [including the next paragraph] shall be included in all copies or substantial portions"
    " of the software the software is provided as is without warranty of any kind express or implied including but not"
    " limited to the warranties of merchantability fitness for a particular purpose and (noninfringement|non infringement)"
    " in no event shall <8> be liable for any claim damages or other liability whether in an action of contract tort or"
    " otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies the software is"
    " provided as is and <6> (disclaims|disclaim) all warranties with regard to this software including all implied"
    " warranties of merchantability and fitness in no event shall <6> be liable for any special direct indirect or"
    " consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of"
    " contract negligence or other tortious action arising out of or in connection with the use or performance of this"
    " software",
    "bsd-2-clause": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "bsd-3-clause": f"{BSD_CONDITIONS} [3|c] neither the (name|names) of <8> nor the names of <4> contributors"
    f" may be used to endorse or promote products derived from this software without specific prior written permission {BSD_DISCLAIMER}",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


def word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(RangeHash(BYTE_VALUES[data]).of(np.array([0]), np.array([len(data)]))[0])


@dataclass
class Automaton:
    """``steps[state]`` maps a word to next states; ``free[state]`` are next states for any word."""

    steps: list[dict[int, set[int]]]
    free: list[set[int]]
    skips: list[set[int]]
    accept: int = 0

    @classmethod
    def compile(cls, template: str) -> Automaton:
        tokens = re.findall(r"<\d+>|[\[\]()|]|[^\s\[\]()|<>]+", template)
        self = cls([], [], [])
        at = 0

        def state() -> int:
            self.steps.append({})
            self.free.append(set())
            self.skips.append(set())
            return len(self.steps) - 1

        def sequence(start: int, closing: str) -> int:
            """Read tokens from ``at`` to ``closing``; the state after them."""
            nonlocal at
            here, ends, first = start, [], start
            while at < len(tokens) and tokens[at] != closing:
                token = tokens[at]
                at += 1
                if token == "|":
                    ends.append(here)
                    here = first
                elif token in "[(":
                    begin = state()
                    self.skips[here].add(begin)
                    end = sequence(begin, "]" if token == "[" else ")")
                    at += 1
                    if token == "[":
                        self.skips[here].add(end)
                    here = end
                elif token[0] == "<":
                    end = state()
                    self.skips[here].add(end)
                    for _ in range(int(token[1:-1])):
                        following = state()
                        self.free[here].add(following)
                        self.skips[following].add(end)
                        here = following
                    here = end
                else:
                    following = state()
                    self.steps[here].setdefault(word_hash(token), set()).add(following)
                    here = following
            if closing and at >= len(tokens):
                raise ValueError(f"missing {closing} in a licence template")
            if not ends:
                return here
            join = state()
            for end in [*ends, here]:
                self.skips[end].add(join)
            return join

        self.accept = sequence(state(), "")
        if self.accept in self.reach({0}) or self.free[0]:
            raise ValueError("a licence template needs mandatory words, first of all")
        return self

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that lie behind them without reading a word."""
        seen, new = set(states), list(states)
        while new:
            for state in self.skips[new.pop()] - seen:
                seen.add(state)
                new.append(state)
        return seen

    def first_words(self) -> set[int]:
        return {word for state in self.reach({0}) for word in self.steps[state]}

    def match(self, words: np.ndarray) -> int:
        """Length in words of the longest match at the start of ``words``, or 0."""
        states, longest = self.reach({0}), 0
        for n, word in enumerate(words, 1):
            word = int(word)
            states = self.reach({t for s in states for t in self.steps[s].get(word, set()) | self.free[s]})
            if self.accept in states:
                longest = n
            if not states:
                break
        return longest


class LicenceScanner:
    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.automata = [(label, Automaton.compile(t)) for label, t in templates.items()]
        self.phrases = [(label, [word_hash(w) for w in phrase.split()]) for phrase, label in phrases.items()]

    def phrase_places(self, hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every place of every phrase: its first word and the phrase's number."""
        places, which = [], []
        for number, (_, phrase) in enumerate(self.phrases):
            at = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else np.zeros(0, np.int64)
            for k, word in enumerate(phrase[1:], 1):
                at = at[hashes[at + k] == word]
            text_end = words.offsets[np.searchsorted(words.offsets, at, side="right")]
            at = at[at + len(phrase) <= text_end]
            places.append(at)
            which.append(np.full(len(at), number))
        return np.concatenate(places), np.concatenate(which)

    def template_places(self, hashes: np.ndarray, words: Words) -> list[tuple[int, str, int]]:
        """Where templates match: first word, label and length in words."""
        found = []
        for label, automaton in self.automata:
            begin = automaton.reach({0})
            starts = np.flatnonzero(np.isin(hashes, np.array(sorted(automaton.first_words()), np.uint64)))
            second = {w for s in begin for after in automaton.steps[s].values() for t in automaton.reach(after) for w in automaton.steps[t]}
            anything = any(automaton.free[t] for s in begin for after in automaton.steps[s].values() for t in automaton.reach(after))
            if not anything:
                starts = starts[starts + 1 < len(hashes)]
                starts = starts[np.isin(hashes[starts + 1], np.array(sorted(second), np.uint64))]
            ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                length = automaton.match(hashes[start:end])
                if length:
                    found.append((start, label, length))
        return found


SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,"
    " score double, matches array<struct<first_word:bigint,n_words:int,label:string>>"
)
_MATCHES = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int32()), ("label", pa.string())]))


def scan_licences(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    phrases: dict[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: where licence phrases stand and which templates match.

    ``n_base``, ``first_word`` and ``last_word`` are about phrases (places counted in
    words from 0, null without any), ``matches`` about templates, ``labels`` about both.
    ``score`` is 1 with a matching template, 0.5 with phrases only, else 0.
    A null or empty text has no words. Case is ignored for A-Z only.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    LicenceScanner(templates, phrases)  # a wrong template fails here, not in a task

    def run(batches):
        scanner = LicenceScanner(templates, phrases)
        phrase_labels = [label for label, _ in scanner.phrases]
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts, LETTERS)
                hashes = word_hashes(texts, words, fold_case=True)
                n = len(texts)
                count = np.zeros(n, np.int64)
                places: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for at, number in zip(*scanner.phrase_places(hashes, words), strict=True):
                    doc = int(np.searchsorted(words.offsets, at, side="right")) - 1
                    count[doc] += 1
                    places.setdefault(doc, []).append(int(at - words.offsets[doc]))
                    base.setdefault(doc, set()).add(phrase_labels[number])
                matches: dict[int, list[dict]] = {}
                for at, label, length in scanner.template_places(hashes, words):
                    doc = int(np.searchsorted(words.offsets, at, side="right")) - 1
                    matches.setdefault(doc, []).append({"first_word": int(at - words.offsets[doc]), "n_words": length, "label": label})
                both = [base.get(i, set()) | {m["label"] for m in matches.get(i, [])} for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, n),
                        pa.array(np.diff(words.offsets)),
                        pa.array(count),
                        pa.array([min(places[i]) if i in places else None for i in range(n)], pa.int64()),
                        pa.array([max(places[i]) if i in places else None for i in range(n)], pa.int64()),
                        pa.array([",".join(sorted(base.get(i, ()))) for i in range(n)], pa.string()),
                        pa.array([",".join(sorted(labels)) for labels in both], pa.string()),
                        pa.array([1.0 if i in matches else 0.5 if i in base else 0.0 for i in range(n)]),
                        pa.array([sorted(matches.get(i, []), key=lambda m: (m["first_word"], m["label"])) for i in range(n)], _MATCHES),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"],
                )

    return docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text").mapInArrow(run, SCAN_SCHEMA)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every text of ``documents``."""
    return scan_licences(read_table(spark, data_dir, "documents"))
