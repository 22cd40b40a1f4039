"""Words and fingerprints of many texts at once, on the bytes of an Arrow column.

Words are defined by ASCII separators, so they can be found on UTF-8 bytes
without decoding: every byte of a longer code point is a word byte or none is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds a task's memory
# by the slice (or by one longer text) and not by the size of an Arrow batch.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)

BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 256, dtype=np.uint64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true inside the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words between white space: everything but space and the control codes tab to return.
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
# Words of ASCII letters and digits and of all characters beyond ASCII.
LETTERS = ~byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes end to end, and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string or binary column into slices of whole texts; nulls are empty."""
    kind = pa.large_binary()
    column = pc.fill_null(column.cast(kind), b"") if column.null_count else column.cast(kind)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Byte range of every word; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of word bytes, never across texts."""
    inside = word_bytes[texts.data]
    n = len(inside)
    border = np.zeros(n + 1, dtype=bool)
    border[texts.offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | border[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | border[1:n]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """Fingerprints of any ranges of a sequence of 64-bit values, from running sums."""

    def __init__(self, values: np.ndarray, salt: int = 0):
        global _powers, _inverses
        n = len(values)
        if len(_powers) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            _powers = np.full(size, _BASE)
            _inverses = np.full(size, _INVERSE)
            _powers[0] = _inverses[0] = 1
            np.multiply.accumulate(_powers, out=_powers)
            np.multiply.accumulate(_inverses, out=_inverses)
        self.salt = np.uint64(salt)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers[:n], out=self.sums[1:])
        self.inverses = _inverses

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + length + self.salt)


def word_hashes(texts: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    values = BYTE_VALUES[LOWER] if fold_case else BYTE_VALUES
    return RangeHash(values[texts.data]).of(words.starts, words.ends)


def grams(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words within a text, and each run's text.

    A shorter text that has words gives one run with all of them.
    """
    counts = np.diff(words.offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = words.offsets[owner] + place
    return RangeHash(hashes).of(starts, np.minimum(starts + size, words.offsets[owner + 1])), owner


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit fingerprints as Spark's bigint."""
    return x.view(np.int64)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
