"""Repeated word passages, found by recompression.

Recompression shortens a sequence in rounds: runs of one symbol become a new symbol, then
pairs do, where the first is of the left kind and the second of the right kind. Which symbol
is of which kind, and what a new symbol is called, follows from the symbols alone, so all
tasks name equal passages alike without a word between them, and equal passages are parsed
into the same symbols except near their ends.

For every border between symbols the words that its existence depends on are kept. A window
of words is represented by the border of the highest round that depends on the window alone:
equal windows share it, with the symbols on both sides. Spark gathers borders by these
symbols and all that they depend on; what meets there is verified on fingerprints of the full word sequences.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablescope.llm.columnar import RangeHash, Texts, find_words, mix, text_slices, word_hashes
from tablescope.llm.repeats import Units, covered, numbered, repeated_ranges
from tablescope.sources.tables import read_table

LENGTH = 35
# More rounds give longer symbols, but borders that depend on more words serve fewer windows.
ROUNDS = 2


def word_units(texts: Texts) -> Units:
    words = find_words(texts)
    return Units(word_hashes(texts, words), words.offsets)


class Parse:
    """Symbols of a sequence of texts: their names and starts, and what they depend on.

    Border ``i`` lies before symbol ``i``; ``low[i]`` to ``high[i]`` are the words on which its
    existence depends, and ``inner_low`` and ``inner_high`` those that joined a symbol inside.
    Every word has borders at first; once symbols were joined, the ends of texts are borders
    that a text going on there might not have.
    """

    def __init__(self, units: Units):
        self.names = units.hashes
        n = len(self.names)
        self.starts = np.arange(n + 1)
        self.low, self.high = self.starts, self.starts
        self.inner_low, self.inner_high = self.starts[1:], self.starts[:-1]
        self.ends = np.zeros(n + 1, dtype=bool)
        self.ends[units.offsets] = True

    def surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols on both sides of each inner border depend on, and their words."""
        left = np.minimum(np.minimum(self.low[:-1], self.starts[:-1]), self.inner_low)  # by symbol
        right = np.maximum(np.maximum(self.high[1:], self.starts[1:]), self.inner_high)
        low = np.minimum(np.minimum(left[:-1], left[1:]), self.low[2:])
        return low, np.maximum(np.maximum(right[:-1], right[1:]), self.high[:-2])

    def join(self, away: np.ndarray, names: np.ndarray) -> None:
        """Remove inner borders; ``names`` are those of the symbols that are left."""
        low, high = self.surroundings()
        stay = np.concatenate([[True], ~away, [True]])
        heads = np.flatnonzero(stay[:-1])
        beyond = int(self.starts[-1]) + 1
        self.inner_low = np.minimum.reduceat(np.minimum(self.inner_low, np.append(beyond, np.where(away, low, beyond))), heads)
        self.inner_high = np.maximum.reduceat(np.maximum(self.inner_high, np.append(-1, np.where(away, high, -1))), heads)
        self.names, self.starts, self.ends = names, self.starts[stay], self.ends[stay]
        self.low, self.high = np.concatenate([[0], low[~away], [0]]), np.concatenate([[0], high[~away], [0]])
        self.low[self.ends], self.high[self.ends] = -beyond, 2 * beyond

    def round(self, number: int) -> None:
        """Name runs of one symbol, then pairs of a left and a right symbol."""
        inner = ~self.ends[1:-1]
        same = inner & (self.names[1:] == self.names[:-1])
        heads = np.flatnonzero(np.concatenate([[True], ~same]))
        lengths = np.diff(np.append(heads, len(self.names))).astype(np.uint64)
        names = self.names[heads]
        self.join(same, np.where(lengths > 1, mix(names + lengths), names))

        left = (mix(self.names + np.uint64(number)) & np.uint64(1)).astype(bool)
        pair = ~self.ends[1:-1] & left[:-1] & ~left[1:]
        heads = np.concatenate([[True], ~pair])
        names = self.names.copy()
        names[:-1] = np.where(pair, mix(self.names[:-1] * np.uint64(3) + self.names[1:]), names[:-1])
        self.join(pair, names[heads])


def highest_borders(units: Units, size: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The border that represents each window, and a name for all that it depends on.

    A window in which no border is certain (one word over and over) represents itself.
    """
    n = len(units.hashes)
    bits = np.uint64(max(n, 2).bit_length())
    low_bits = (np.uint64(1) << bits) - np.uint64(1)
    levels = int(size).bit_length()
    best = np.zeros((levels, n + 1), np.uint64)
    lows, highs = np.zeros((2, ROUNDS + 1, n + 1), np.int32)
    words = RangeHash(units.hashes)
    parse = Parse(units)
    for number in range(1, ROUNDS + 1):
        parse.round(number)
        if len(parse.names) < 2:
            continue
        low, high = parse.surroundings()
        first = np.maximum(high - size, 0)  # windows from first to low hold all that matters
        fits = np.flatnonzero((first <= low) & ~parse.ends[1:-1])
        first, low, high = first[fits], low[fits], high[fits]
        name = words.of(low, high)
        place = parse.starts[fits + 1]
        rank = (np.uint64(number) << np.uint64(60)) | ((name >> np.uint64(4)) & ~low_bits) | (low_bits - place.astype(np.uint64))
        level = np.log2(low - first + 1).astype(np.int64)
        flat = best.reshape(-1)
        np.maximum.at(flat, level * (n + 1) + first, rank)
        np.maximum.at(flat, level * (n + 1) + low + 1 - (1 << level), rank)
        lows[number, place], highs[number, place] = low, high
    for level in range(levels - 1, 0, -1):
        half = 1 << (level - 1)
        np.maximum(best[level - 1], best[level], out=best[level - 1])
        np.maximum(best[level - 1, half:], best[level, :-half], out=best[level - 1, half:])
    won = best[0][windows]
    alone = won == 0
    place = (low_bits - (won & low_bits)).astype(np.int64) % (n + 1)
    number = (won >> np.uint64(60)).astype(np.int64)
    low = np.where(alone, windows, lows[number, place]).astype(np.int64)
    high = np.where(alone, windows + size, highs[number, place]).astype(np.int64)
    return np.where(alone, -1 - windows, place), words.of(low, high)


SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string"


def drop_repeated_words(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, without every word in a run of ``length`` words that occurs elsewhere.

    All occurrences go, in other documents or the same one; runs may overlap and are judged on
    the input. Words are separated by white space and compared unchanged. ``kept`` holds the
    remaining words joined by one space. A null text has no words. Ids may be null or
    repeated: every row is a document of its own.
    """
    source = numbered(docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text"))
    ranges = repeated_ranges(source, word_units, [highest_borders], length, every=True)

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                units = Units(words.starts, words.offsets)
                gone = covered(units, batch.column(2).slice(texts.first_row, len(texts)), length)
                out = []
                for i in range(len(texts)):
                    low, high = words.offsets[i], words.offsets[i + 1]
                    stay = ~gone[low:high]
                    kept = texts.text(i).split()
                    if len(kept) != high - low or not stay.all():
                        starts, ends = words.starts[low:high][stay].tolist(), words.ends[low:high][stay].tolist()
                        kept = [texts.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                    text = b" ".join(kept)
                    out.append((int(high - low), int(high - low) - len(kept), hashlib.sha256(text).hexdigest(), text))
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                columns[-1] = columns[-1].cast(pa.string())
                ids = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return source.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(run, SCHEMA)


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated word passages removed from ``documents``, as counts and digests."""
    return drop_repeated_words(read_table(spark, data_dir, "documents")).drop("kept")
