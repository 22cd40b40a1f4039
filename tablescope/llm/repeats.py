"""Long passages that occur more than once, for any kind of unit (words or bytes).

Looking at every window of a fixed length would mean several rows per unit. Instead each
window names an anchor: a place inside it that depends on the window's content alone, so
equal windows name the same place. Neighbouring windows with one anchor form a cell,
described by the anchor's name and a fingerprint of all it covers.

Spark gathers cells by anchor. An anchor that occurs once settles its windows, and equal
cells settle theirs; only where an anchor occurs in different cells do windows go on to the
next step, which looks at longer anchors. In the last step every window is its own anchor.

Within a task, equal cells are merged before they are sent, so a passage in very many texts
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.columnar import RangeHash, Texts, concatenated_ranges, mix, signed, text_slices
from tablescope.session import shared_dir


@dataclass
class Units:
    """Fingerprints of the units of some texts, and where each text's units begin."""

    hashes: np.ndarray
    offsets: np.ndarray


# The place and the name of the anchor of each given window of some units, by window length.
Anchors = Callable[[Units, int, np.ndarray], tuple[np.ndarray, np.ndarray]]


def single_windows(units: Units, size: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window is its own anchor."""
    return windows, RangeHash(units.hashes ^ (units.hashes >> np.uint64(9)), salt=1).of(windows, windows + size)


CELLS = "anchor bigint, body bigint, row bigint, first int, last int, copies bigint"
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
_NAMES = ["anchor", "body", "row", "first", "last", "copies"]
# Copies of a row that its task has already settled.
SETTLED = 0


def _merged(cells: list[np.ndarray], settled: list[np.ndarray]) -> pa.RecordBatch:
    """One row per different cell, and one per stretch of windows that are known to repeat.

    ``cells`` are anchors, bodies, ids, first and last windows; ``settled`` ids, first and last.
    Of equal cells, the first one by row and place is sent, the others are settled.
    """
    order = np.lexsort((cells[3], cells[2], cells[1], cells[0]))
    anchor, body, row, first, last = (x[order] for x in cells)
    leads = np.ones(len(anchor), dtype=bool)
    leads[1:] = (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1])
    at = np.flatnonzero(leads)
    copies = np.diff(np.append(at, len(anchor)))

    known, low, high = (np.concatenate([x[~leads], y]) for x, y in zip((row, first, last), settled, strict=True))
    order = np.lexsort((low, known))
    known, low, high = known[order], low[order], high[order]
    opens = np.ones(len(known), dtype=bool)
    opens[1:] = (known[1:] != known[:-1]) | (low[1:] != high[:-1] + 1)
    begins = np.flatnonzero(opens)
    ends = np.append(begins[1:], len(known))[: len(begins)] - 1
    known, low, high = known[begins], low[begins], high[ends]
    own = mix(known.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + low.astype(np.uint64))
    columns = [
        np.concatenate([signed(anchor[at]), signed(own)]),
        np.concatenate([signed(body[at]), np.zeros(len(begins), np.int64)]),
        np.concatenate([row[at], known]),
        np.concatenate([first[at], low]),
        np.concatenate([last[at], high]),
        np.concatenate([copies, np.full(len(begins), SETTLED)]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS, strict=True)], _NAMES)


def _flat(ranges: pa.Array, name: str) -> np.ndarray:
    return ranges.flatten().field(name).to_numpy(zero_copy_only=False)


def _inside(begin: np.ndarray, low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` units lie in any range, given from a text's beginning, ends included."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begin + low, 1)
    np.add.at(change, begin + high + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _cells(docs: DataFrame, units_of: Callable[[Texts], Units], anchors: Anchors, size: int) -> DataFrame:
    """Cells of all windows, or with a column ``ranges`` of those that are still open in it."""
    later = "ranges" in docs.columns

    def run(batches):
        for batch in batches:
            if later:
                batch = batch.filter(pc.is_valid(batch.column(2)))
            cells, settled = [[np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3], [[np.zeros(0, np.int64)] * 3]
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                units = units_of(texts)
                own = ids[texts.first_row : texts.first_row + len(texts)]
                if later:
                    ranges = batch.column(2).slice(texts.first_row, len(texts))
                    owner = np.repeat(np.arange(len(texts)), ranges.value_lengths())
                    low, high = (_flat(ranges, name).astype(np.int64) for name in ("first", "last"))
                    is_open, repeat = (_flat(ranges, name).astype(bool) for name in ("open", "repeat"))
                    settled.append([own[owner[repeat]], low[repeat], high[repeat]])
                    begin = units.offsets[owner[is_open]]
                    windows = np.flatnonzero(_inside(begin, low[is_open], high[is_open], len(units.hashes)))
                else:
                    windows = concatenated_ranges(units.offsets[:-1], np.maximum(np.diff(units.offsets) - size + 1, 0))
                if not len(windows):
                    continue
                place, name = anchors(units, size, windows)
                new = np.ones(len(windows), dtype=bool)
                new[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (windows[1:] != windows[:-1] + 1)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(windows)) - 1
                body = RangeHash(units.hashes).of(windows[first], windows[last] + size)
                owner = np.searchsorted(units.offsets, windows[first], side="right") - 1
                begin = units.offsets[owner]
                cells.append([name[first], body, own[owner], windows[first] - begin, windows[last] - begin])
            yield _merged(*([np.concatenate(x) for x in zip(*rows, strict=True)] for rows in (cells, settled)))

    return docs.mapInArrow(run, CELLS)


def numbered(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a ``row`` that no other row has, in the order of ids.

    Unique ids serve as they are. Otherwise rows are sorted, numbered and written out, so that
    a repeated task cannot number them in another way; rows without an id come first.
    """
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").head(1):
        return docs.withColumn("row", F.col("doc_id"))
    shared_dir(docs.sparkSession)
    return docs.orderBy("doc_id", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id()).checkpoint()


def repeated_ranges(docs: DataFrame, units_of: Callable[[Texts], Units], steps: list[Anchors], size: int, every: bool) -> DataFrame:
    """``row`` and ``ranges``: first and last start of repeated windows of ``size`` units.

    Takes ``row``, a number of each row from :func:`numbered`, and ``text``. With ``every``, all occurrences of a repeated window count,
    otherwise only those after the first by row and place. Ranges may overlap or touch.
    """
    cell, anchor = Window.partitionBy("anchor", "body"), Window.partitionBy("anchor")
    place = F.row_number().over(cell.orderBy("row", "first"))
    ranges = None
    for anchors in [*steps, single_windows]:
        # The texts are joined with the same columns in each step and after the last, so that Spark moves them once.
        source = docs.select("row", "text") if ranges is None else docs.join(ranges, "row", "left").select("row", "text", "ranges", "doc_id")
        found = _cells(source, units_of, anchors, size).select("*", place.alias("place"), F.sum("copies").over(cell).alias("equal"))
        found = found.select("*", (F.min("body").over(anchor) < F.max("body").over(anchor)).alias("mixed"))
        repeat = F.expr(f"{'equal' if every else 'place'} > 1 or copies = {SETTLED}")
        more = F.expr("mixed and place = 1") if anchors is not single_windows else F.lit(False)
        found = found.select("row", "first", "last", repeat.alias("repeat"), more.alias("open")).where("repeat or open")
        ranges = found.groupBy("row").agg(F.collect_list(F.struct("first", "last", "repeat", "open")).alias("ranges"))
    return ranges


def covered(units: Units, ranges: pa.Array, size: int) -> np.ndarray:
    """Which units lie in a repeated window, from each text's ``ranges`` (null: none)."""
    begin = np.repeat(units.offsets[:-1], np.array(ranges.value_lengths().fill_null(0)))
    low, high = (_flat(ranges, name).astype(np.int64) for name in ("first", "last"))
    return _inside(begin, low, high + size - 1, int(units.offsets[-1]))
