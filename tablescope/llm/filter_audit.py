"""How text filters act together: what each one removes in every order of applying them.

Rows are first counted by the set of filters that they fail, so a table of any size becomes
at most ``2 ** n`` cells for each part of it. A walk in Gray code order then switches one
filter on or off at a time. Each cell keeps the number of active filters that it fails, and
cells whose number leaves or reaches zero change the running count of survivors. The counts
after every subset of filters give each step of each order as the difference of two subsets.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.session import shared_dir
from tablescope.sources.tables import read_table

# Parts of the table whose steps are written out at once.
PARTS_AT_ONCE = 100
MEASURES = ["n", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of filters.

    ``cells[part, mask]`` counts the rows that fail exactly the filters in ``mask``;
    the result has the same shape, with subsets of active filters in place of masks.
    """
    masks = np.arange(cells.shape[1])
    active_failures = np.zeros(len(masks), int)
    running, subset = cells.sum(axis=1), 0
    states = np.empty_like(cells)
    states[:, 0] = running
    for step in range(1, len(masks)):
        toggled = step & -step
        subset ^= toggled
        failing = (masks & toggled) > 0
        if subset & toggled:
            running = running - cells[:, failing & (active_failures == 0)].sum(axis=1)
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            running = running + cells[:, failing & (active_failures == 0)].sum(axis=1)
        states[:, subset] = running
    return states


def steps(states: np.ndarray, n_filters: int) -> np.ndarray:
    """``COUNTS`` of every part, order of filters and step, from :func:`survivors`."""
    orders = np.array(list(permutations(range(n_filters))))
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    everything = states.shape[1] - 1
    kept = states[:, after]
    lost = states[:, before] - kept
    removed = lost[..., 0]
    alone = 1 << np.arange(n_filters)
    failing = (states[:, :1] - states[:, alone])[..., 0]
    only = (states[:, everything ^ alone] - states[:, everything :])[..., 0]
    shapley = np.stack([removed[:, orders == i].sum(axis=1) for i in range(n_filters)], axis=1)
    return np.stack(
        [kept[..., 0], removed, failing[:, orders] - removed, only[:, orders], lost[..., 1], lost[..., 2], shapley[:, orders]],
        axis=-1,
    )


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, good: str, toxic: str) -> DataFrame:
    """One row per value of ``part``, order of ``filters`` and step of that order.

    ``filters`` are boolean columns named by one letter each, true where a row fails; ``good``
    and ``toxic`` are boolean columns whose losses are counted. A null counts as false, a null
    part as an empty string. ``kept`` rows are left after the step and ``removed`` ones go in it;
    ``redundant`` rows fail its filter but were gone before, ``unique_fails`` fail no other one.
    ``shapley`` adds up what the filter removes over all orders. Repeated rows all count.
    """
    n = len(filters)
    mask = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    cells = rows.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")
    )
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    names = ["".join(order) for order in permutations(filters)]

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, PARTS_AT_ONCE):
                own = batch.slice(low, PARTS_AT_ONCE)
                found = own.column("cells").flatten()
                table = np.zeros((own.num_rows, 1 << n, len(MEASURES)), np.int64)
                owner = np.repeat(np.arange(own.num_rows), own.column("cells").value_lengths())
                table[owner, found.field("mask")] = np.stack([found.field(m) for m in MEASURES], axis=1)
                counts = steps(survivors(table), n).reshape(-1, len(COUNTS))
                per_part = len(names) * n
                columns = [
                    own.column("part").take(pa.array(np.repeat(np.arange(own.num_rows), per_part))),
                    pa.array(names).take(pa.array(np.tile(np.repeat(np.arange(len(names)), n), own.num_rows))),
                    pa.array(np.tile(np.arange(1, n + 1), len(counts) // n), pa.int32()),
                    *(pa.array(c) for c in counts.T),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))


def quality_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text that is not null, by letter: what fails them.

    A: under 200 words. B: more than half of the words are repeats. C: over 3 % capital
    letters A-Z. D: holds one of the characters ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * F.size(words).cast("bigint"),
        "C": 100 * capitals.cast("bigint") > 3 * F.length(text).cast("bigint"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """:func:`audit_filters` for the four text filters and E: the text of a smaller id.

    ``labels`` says for some ids whether ``quality`` or ``toxic`` is 1; if an id is repeated
    there, one such row is enough. A null text is empty. Rows that repeat an id and a text are
    both the first ones of it, and a row without an id is never a copy and has no label.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(part_col).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *(fails.alias(name) for name, fails in quality_failures(text).items()),
    ).checkpoint()
    # Joined on both columns, so that a text with very many copies is no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    rows = judged.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    return audit_filters(rows.withColumn("E", F.expr("doc_id is not null and is_first is null")), "ABCDE", "part", "good", "toxic")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from ``documents`` in every order, by language."""
    return audit_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
