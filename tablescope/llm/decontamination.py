"""Benchmark passages in training texts, found although some words were replaced.

Each mask picks a few word positions and ignores those between them. The picked words
of every benchmark passage and of every text position are hashed; where hashes meet,
passage and text are laid side by side and equal words are counted. Any passage of 12
words or more with up to a fifth of its words replaced shares a hash by one mask at least
(checked for all placements of up to 5 replacements in 12 to 25 words). A passage of fewer
than eight words is found by its full wording only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablescope.llm.columnar import LETTERS, Texts, Words, concatenated_ranges, find_words, mix, text_slices, word_hashes
from tablescope.sources.tables import read_table

MASKS = ("11111", "1101011", "110010111", "1110001011")
# A stretch of this many words (or the whole passage, if shorter) must agree in this share.
STRETCH = 25
SHARE = 0.8
# Shorter passages must agree in every word: a few common words with one change say little.
SHORT = 8
# Benchmark words that go to the tasks at once; a larger benchmark takes several passes.
BLOCK_WORDS = 500_000

_TABLE_BITS = np.uint64(22)


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words a mask picks, for every position where it fits."""
    size = max(len(hashes) - len(mask) + 1, 0)
    out = np.full(size, len(mask), np.uint64)
    for place, pick in enumerate(mask):
        if pick == "1":
            out = (out ^ hashes[place : place + size]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return mix(out)


@dataclass
class PassageIndex:
    """Words of some benchmark passages and, by mask, their sorted hashes and places."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[tuple[int, str | None]]) -> PassageIndex:
        hashes, counts = [], []
        for texts in text_slices(pa.array([text for _, text in items], pa.string())):
            found = find_words(texts, LETTERS)
            hashes.append(word_hashes(texts, found, fold_case=True))
            counts.append(np.diff(found.offsets))
        words, offsets = np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        tables = []
        for mask in MASKS:
            places = np.arange(max(len(words) - len(mask) + 1, 0))
            inside = places + len(mask) <= offsets[np.searchsorted(offsets, places, side="right").clip(max=len(offsets) - 1)]
            values, places = seeds(words, mask)[inside], places[inside]
            order = np.argsort(values)
            tables.append((values[order], places[order]))
        return cls(np.array([i for i, _ in items], np.int64), words, offsets, tables)

    def find(self, texts: Texts) -> list[tuple[int, int, int, int, int]]:
        """Leaks: text, item id, first word in the text, words compared and words equal."""
        found = find_words(texts, LETTERS)
        hashes = word_hashes(texts, found, fold_case=True)
        pairs = []
        for mask, (values, places) in zip(MASKS, self.seeds, strict=True):
            if not len(values):
                continue
            table = np.zeros(1 << int(_TABLE_BITS), dtype=bool)
            table[values >> (np.uint64(64) - _TABLE_BITS)] = True
            own = seeds(hashes, mask)
            at = np.flatnonzero(table[own >> (np.uint64(64) - _TABLE_BITS)])
            low, high = np.searchsorted(values, own[at]), np.searchsorted(values, own[at], side="right")
            hits = np.repeat(at, high - low)
            item_place = places[concatenated_ranges(low, high - low)]
            item = np.searchsorted(self.offsets, item_place, side="right") - 1
            doc = np.searchsorted(found.offsets, hits, side="right") - 1
            pairs.append(np.stack([doc, item, hits - (item_place - self.offsets[item])], axis=1))
        if not pairs:
            return []
        leaks: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, start in np.unique(np.concatenate(pairs), axis=0).tolist():
            passage = self.words[self.offsets[item] : self.offsets[item + 1]]
            low = max(start, int(found.offsets[doc]))
            high = min(start + len(passage), int(found.offsets[doc + 1]))
            equal = np.zeros(len(passage), np.int64)
            equal[low - start : high - start] = hashes[low:high] == passage[low - start : high - start]
            size = min(STRETCH, len(passage))
            run = np.concatenate([[0], np.cumsum(equal)])
            run = run[size:] - run[:-size]
            best = int(run.argmax())
            known = leaks.get((doc, item))
            if run[best] >= (SHARE if size >= SHORT else 1) * size and (known is None or run[best] > known[2]):
                leaks[doc, item] = (start + best - int(found.offsets[doc]), size, int(run[best]))
        return [(doc, int(self.ids[item]), *leak) for (doc, item), leak in leaks.items()]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[PassageIndex]:
    """Passages in blocks of bounded size, read one after another."""
    held, size = [], 0
    for item, text in benchmark.selectExpr(f"cast(`{id_col}` as bigint)", f"`{text_col}`").toLocalIterator():
        held.append((-1 if item is None else item, text))
        size += len(text or "") // 4 + 1
        if size >= BLOCK_WORDS:
            yield PassageIndex.build(held)
            held, size = [], 0
    if held:
        yield PassageIndex.build(held)


LEAK_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words int, n_equal int"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    The best stretch is reported: its first word in the document, its length and how many
    of its words are equal. Words are runs of letters and digits; A-Z compare in lower case.
    Passages under five words tell nothing and never match, those under eight match as a whole; null texts are empty, and a
    null item id is -1.
    """
    context = docs.sparkSession.sparkContext
    source = docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text")
    found = docs.sparkSession.createDataFrame([], LEAK_SCHEMA)
    for block in _blocks(benchmark, item_col, "text"):
        shared = context.broadcast(block)

        def run(batches, shared=shared):
            for batch in batches:
                for texts in text_slices(batch.column(1)):
                    leaks = shared.value.find(texts)
                    if leaks:
                        docs, *columns = zip(*leaks, strict=True)
                        ids = batch.column(0).take(pa.array([texts.first_row + d for d in docs]))
                        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                        yield pa.RecordBatch.from_arrays(
                            [ids, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                            ["doc_id", "item_id", "first_word", "n_words", "n_equal"],
                        )

        found = found.unionByName(source.mapInArrow(run, LEAK_SCHEMA))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The input's rows and columns without the texts that hold a benchmark passage."""
    context = docs.sparkSession.sparkContext
    for block in _blocks(benchmark, item_col, "text"):
        shared = context.broadcast(block)

        def run(batches, shared=shared):
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for texts in text_slices(batch.column(text_col)):
                    clean[[texts.first_row + leak[0] for leak in shared.value.find(texts)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in the texts of ``documents``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
