"""Texts as sub-word pieces of a SentencePiece vocabulary, and back.

The best split of a text is the one whose pieces have the largest sum of log scores
(a unigram model), found with Viterbi over a double-array trie. White space is part
of the pieces: a space is the marker that pieces carry, and a marker in front of the
text is dropped again when decoding. What no piece covers becomes single-byte pieces,
so decoding gives back every text exactly.

No piece reaches over the start of a run of spaces, so the best split of a text is
that of its units (spaces and the word after them), and equal units are split once.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.columnar import BYTE_VALUES, RangeHash, Texts, concatenated_ranges, text_slices
from tablescope.sources.tables import read_table

MARKER = "▁"
SPACE = 0x20
MODEL_FILE = "piece_bpe_32k.model"
# Log score of a byte without a piece, below that of the worst piece.
BYTE_PENALTY = 10.0
# A worker remembers the pieces of about this many different units.
KNOWN_UNITS = 1_000_000


@dataclass
class DoubleArray:
    """A trie in two arrays: node ``t = base[s] + byte`` is a child of ``s`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a node, or -1

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> DoubleArray:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for text, piece in pieces.items():
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = piece
        base, check, out = {}, {}, {}
        free = bytearray(b"\1") * (4 * len(children) + 4096)
        free[0] = 0
        slot, wide = {0: 0}, 1
        for node, below in enumerate(children):  # parents come before their children
            at = slot.pop(node)
            out[at] = ends.get(node, -1)
            if not below:
                continue
            codes = sorted(below)
            first = free.find(1, max(codes[0], wide if len(codes) > 1 else 0) + 1)
            while not all(free[first - codes[0] + code] for code in codes):
                first = free.find(1, first + 1)
            if len(codes) > 1:  # later wide nodes start near here; single children fill the gaps
                wide = max(wide, first - 512)
            base[at] = first - codes[0]
            for code in codes:
                target = base[at] + code
                free[target] = 0
                check[target] = at
                slot[below[code]] = target
            if first + 1024 > len(free):
                free.extend(b"\1" * len(free))
        size = max(out) + 257
        base, check, out = (
            np.array([values.get(i, missing) for i in range(size)], np.int32)
            for values, missing in ((base, 0), (check, -1), (out, -1))
        )
        return cls(base, check, out)


class Vocabulary:
    """Pieces with log scores, and the encoder and decoder over batches of texts."""

    def __init__(self, pieces: list[str], log_scores: list[float]):
        """Pieces of the form ``<0xNN>`` stand for bytes; all 256 are needed. ``<...>`` controls are ignored."""
        self.bytes_of: list[bytes] = []
        self.byte_piece = np.full(256, -1, np.int32)
        spelled = {}
        for i, piece in enumerate(pieces):
            hexed = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
            if hexed:
                self.byte_piece[int(hexed[1], 16)] = i
                self.bytes_of.append(bytes([int(hexed[1], 16)]))
            elif re.fullmatch(r"<[^<>]+>", piece) or not piece:
                self.bytes_of.append(b"")
            else:
                if re.search(f"[^{MARKER}]{MARKER}", piece):
                    raise ValueError(f"a piece reaches over a word's start: {piece}")
                self.bytes_of.append(piece.replace(MARKER, " ").encode())
                spelled.setdefault(self.bytes_of[-1], i)
        if (self.byte_piece < 0).any():
            raise ValueError("the vocabulary lacks byte pieces")
        self.scores = np.asarray(log_scores, dtype=np.float64)
        self.byte_score = float(self.scores[list(spelled.values())].min()) - BYTE_PENALTY
        self.trie = DoubleArray.build(spelled)
        self.longest = max(map(len, spelled))
        self.lengths = np.array([len(b) for b in self.bytes_of], dtype=np.int64)
        self.blob = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)
        self.blob_starts = np.cumsum(self.lengths) - self.lengths
        self._forget()

    def _forget(self) -> None:
        """Start with no known units: sorted fingerprints, where their ids are, and the ids."""
        self._known = np.zeros(0, np.uint64)
        self._begins = self._counts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    @classmethod
    def from_model(cls, path: str) -> Vocabulary:
        """Read a ``.model`` file. Merge ranks (whole numbers), which some models hold in place of
        log scores, become the log frequencies of a Zipf law; single characters come last."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        if (scores == np.round(scores)).all():
            scores = -np.log(np.minimum(-scores, size) + 2)
        return cls([model.id_to_piece(i) for i in range(size)], scores.tolist())

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and where each text's ids begin."""
        filled = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][filled], SPACE)  # the marker in front
        offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return np.zeros(0, np.int32), offsets
        starts = data == SPACE
        starts[1:] &= data[:-1] != SPACE
        starts[offsets[:-1][filled]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        units, first, which = np.unique(RangeHash(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_inverse=True)
        self._learn(units, data, starts[first], ends[first])
        which = np.searchsorted(self._known, units)[which]
        counts = self._counts[which]
        flat = self._ids[concatenated_ranges(self._begins[which], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return flat, before[np.searchsorted(starts, offsets)]

    def _learn(self, units: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Split the units not seen before; forget the old ones when they become too many."""
        if len(self._known) > KNOWN_UNITS:
            self._forget()
        at = np.searchsorted(self._known, units)
        new = np.ones(len(units), dtype=bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != units[inside]
        if not new.any():
            return
        ids, counts = self._split(data, starts[new], ends[new])
        self._known = np.insert(self._known, at[new], units[new])
        self._begins = np.insert(self._begins, at[new], len(self._ids) + np.cumsum(counts) - counts)
        self._counts = np.insert(self._counts, at[new], counts)
        self._ids = np.concatenate([self._ids, ids])

    def _split(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over all given units at once; ids unit by unit, and each unit's count."""
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")  # the units that reach a place come first
        starts, sizes = starts[order], sizes[order]
        flat = data[concatenated_ranges(starts, sizes)]
        zero = np.cumsum(sizes) - sizes + np.arange(len(sizes))  # one more place than bytes a unit
        place = concatenated_ranges(zero, sizes)
        stop = np.repeat(zero + sizes, sizes)
        text = np.zeros(len(flat) + len(sizes), np.uint8)
        text[place] = flat
        reach = len(sizes) - np.searchsorted(sizes[::-1], np.arange(int(sizes[0])), side="right")

        found = []  # pieces that begin at each place: (place, length, id)
        node, at, end = np.zeros(len(place), np.int64), place, stop
        for length in range(1, self.longest + 1):
            child = self.trie.base[node] + text[at + length - 1]
            alive = self.trie.check[child] == node
            node, at, end = child[alive], at[alive], end[alive]
            piece = self.trie.piece[node]
            hit = piece >= 0
            found.append((at[hit], np.full(int(hit.sum()), length), piece[hit]))
            more = at + length < end
            node, at, end = node[more], at[more], end[more]
            if not len(at):
                break
        found.append((place, np.ones(len(place), np.int64), self.byte_piece[flat]))
        begin, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        gain = self.scores[piece]
        gain[len(gain) - len(place) :] = self.byte_score
        inner = np.empty(len(text), np.uint16 if sizes[0] < 1 << 16 else np.int64)  # short keys sort faster
        inner[place] = concatenated_ranges(np.zeros(len(sizes), np.int64), sizes)
        steps = np.argsort(inner[begin], kind="stable")
        begin, length, piece, gain = begin[steps], length[steps], piece[steps], gain[steps]
        cuts = np.searchsorted(inner[begin], np.arange(int(sizes[0]) + 1))

        best = np.full(len(text), -np.inf)
        best[zero] = 0
        by, back = np.zeros(len(text), np.int32), np.zeros(len(text), np.int64)
        for i in range(int(sizes[0])):
            part = slice(cuts[i], cuts[i + 1])
            source = begin[part]
            # A byte and a one-byte piece may lead to the same place: the pieces go first.
            for choice in (slice(None, -int(reach[i])), slice(-int(reach[i]), None)):
                s, n = source[choice], length[part][choice]
                score = best[s] + gain[part][choice]
                better = score > best[s + n]
                target = s[better] + n[better]
                best[target] = score[better]
                by[target], back[target] = piece[part][choice][better], s[better]

        unit, at = np.arange(len(sizes)), zero + sizes
        taken = []
        while len(unit):
            taken.append((unit, by[at]))
            at = back[at]
            more = at > zero[unit]
            unit, at = unit[more], at[more]
        turn = np.repeat(np.arange(len(taken)), [len(u) for u, _ in taken])
        unit, ids = (np.concatenate(x) for x in zip(*taken, strict=True))
        unit = order[unit]
        return ids[np.lexsort((-turn, unit))], np.bincount(unit, minlength=len(sizes))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts end to end, and where each text begins."""
        sizes = self.lengths[ids]
        data = self.blob[concatenated_ranges(self.blob_starts[ids], sizes)]
        begins = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        marked = begins[:-1][np.diff(begins) > 0]
        marked = marked[data[marked] == SPACE]
        drop = np.zeros(len(begins), np.int64)
        drop[1:] = np.searchsorted(marked, begins[1:])
        return np.delete(data, marked), begins - drop


PIECE_FIELDS = [
    T.StructField("n_pieces", T.LongType()),
    T.StructField("n_byte_pieces", T.LongType()),
    T.StructField("restored", T.BooleanType()),
    T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
]


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """All rows and columns, with the text's pieces added (replacing columns of those names).

    ``piece_ids`` are the pieces, ``n_pieces`` their number, ``n_byte_pieces`` how many are
    single bytes, and ``restored`` tells whether decoding gives the text back. A null or
    empty text has no pieces. The model file is read once, on the driver.
    """
    names = [f.name for f in PIECE_FIELDS]
    docs = docs.drop(*names)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_model(model_path))
    schema = T.StructType([*docs.schema.fields, *PIECE_FIELDS])

    def run(batches):
        vocab = vocabulary.value
        is_byte = np.zeros(len(vocab.scores), dtype=bool)
        is_byte[vocab.byte_piece] = True
        for batch in batches:
            for texts in text_slices(batch.column(text_col)):
                ids, offsets = vocab.encode(texts)
                data, begins = vocab.decode(ids, offsets)
                if len(data) == len(texts.data) and (data == texts.data).all():
                    same = begins[1:] == texts.offsets[1:]
                else:
                    same = np.array([data[begins[i] : begins[i + 1]].tobytes() == texts.text(i) for i in range(len(texts))])
                spelled = np.concatenate([[0], np.cumsum(is_byte[ids])])
                added = [
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(spelled[offsets])),
                    pa.array(same),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                ]
                rows = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, *names])

    return docs.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every text of ``documents``; the model is by default that in ``TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text"))
    return encode_texts(docs, model_path).drop("text")
