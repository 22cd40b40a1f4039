"""Repeated byte strings, by prefix doubling over a sample of positions.

Prefix doubling ranks positions by the string that begins there, at lengths that double
until a position is alone or the string is long enough. Ranks here are fingerprints, made
by doubling within a task, which need no agreement between tasks. Spark sorts pairs of ranks
at growing lengths: the 32, 64 and 96 bytes at a position with the longer string around it,
and at last the full length. What is alone at one length is not looked at again.

Only positions with the smallest rank in some 100-byte string take part. Equal strings
choose the same position, so no repeat is lost, and about 1 byte in 35 is sorted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablescope.llm.columnar import BYTE_VALUES, Texts, mix, text_slices
from tablescope.llm.repeats import Units, covered, numbered, repeated_ranges
from tablescope.sources.tables import read_table

LENGTH = 100
# Lengths at which Spark compares positions, before the full length.
RANKED_LENGTHS = (32, 64, 96)


def byte_units(texts: Texts) -> Units:
    return Units(BYTE_VALUES[texts.data], texts.offsets)


def doubled_ranks(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rank of the string of ``length`` units at each position, from pairs of ranks of half of it.

    Positions less than ``length`` from the end get ranks without a meaning.
    """
    ranks, known = hashes, 1
    while known < length:
        step = min(known, length - known)
        ranks = ranks * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([ranks[step:], ranks[:step]])
        ranks ^= ranks >> np.uint64(31)
        known += step
    return mix(ranks)


def smallest_ranks(length: int):
    """Anchors at the position in each window whose string of ``length`` has the smallest rank,
    the first one of equals."""

    def anchors(units: Units, size: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks = doubled_ranks(units.hashes, length)
        n = len(ranks)
        bits = np.uint64(max(n, 2).bit_length())
        low = (np.uint64(1) << bits) - np.uint64(1)
        least = (ranks & ~low) | np.arange(n, dtype=np.uint64)
        reach, held = size - length + 1, 1
        while held < reach:
            step = min(held, reach - held)
            least[: n - step] = np.minimum(least[: n - step], least[step:])
            held += step
        place = (least[windows] & low).astype(np.int64)
        return place, ranks[place]

    return anchors


SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, without every byte that lies in an earlier-seen string of ``length`` bytes.

    Earlier means in a document with a smaller id, or before in the same one; strings may
    overlap and are judged on the input. ``kept`` holds the remaining bytes of the text's UTF-8
    form, ``n_spans`` counts the removed stretches. A null text is empty. Every row is
    a document of its own; those without an id come first, and of rows that repeat an id one counts
    as earlier than the other.
    """
    source = numbered(docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text"))
    ranges = repeated_ranges(source, byte_units, [smallest_ranks(n) for n in RANKED_LENGTHS if n < length], length, every=False)

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                gone = covered(Units(texts.data, texts.offsets), batch.column(2).slice(texts.first_row, len(texts)), length)
                out = []
                for i in range(len(texts)):
                    low, high = texts.offsets[i], texts.offsets[i + 1]
                    mask = gone[low:high]
                    kept = texts.data[low:high][~mask].tobytes()
                    spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(len(mask) > 0 and mask[0])
                    out.append((len(mask), len(mask) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                ids = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return source.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(run, SCHEMA)


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated byte strings removed from ``documents``, as counts and digests."""
    return drop_repeated_bytes(read_table(spark, data_dir, "documents")).drop("kept")
