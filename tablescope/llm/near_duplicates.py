"""Similarity join of texts on their runs of five words (Jaccard similarity, MinHash banding).

Equal texts are joined first, so only different ones are compared. Each text gets MinHash
values in bands; texts that share a band are candidates if all their values, kept in one byte
each, agree often enough for the wanted similarity. Texts that merely have a common part thus
do not chain up into large groups. Groups of candidates, joined over all bands, are then
compared on their complete sets of word runs: a task counts common runs for all texts of a
group at once and returns one row per text, never the pairs. A large group is compared in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.columnar import RangeHash, find_words, grams, mix, signed, text_slices, whole_groups, word_hashes
from tablescope.llm.components import components
from tablescope.session import shared_dir
from tablescope.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 96
# Texts of a large group that one task compares with as many others. A band shared by more
# texts joins them all without a look at their other values.
BLOCK_TEXTS = 4000
# How often the values of two texts at the threshold may agree too rarely.
SKETCH_MISSES = 1e-4


def bands_for(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective banding that finds a link at the threshold with
    probability ``recall`` within ``max_hashes`` hash functions."""
    for rows in range(max_hashes, 0, -1):
        shared = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-shared)) if shared < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("too few hash functions for this recall")


def least_agreement(threshold: float, hashes: int, misses: float = SKETCH_MISSES) -> int:
    """Equal MinHash values that two texts at the threshold have, but for a share of ``misses``."""
    below = 0.0
    for equal in range(hashes):
        below += math.comb(hashes, equal) * threshold**equal * (1 - threshold) ** (hashes - equal)
        if below > misses:
            return equal
    return hashes


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, two fingerprints of the word sequence (null without words), band hashes, and a byte of each MinHash value."""
    multipliers = np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                hashes = word_hashes(texts, words, fold_case=True)
                values, owner = grams(words, hashes, WORDS)
                filled = np.diff(words.offsets) > 0
                starts = np.searchsorted(owner, np.flatnonzero(filled))
                least = np.empty((len(starts), bands * rows), np.uint64)
                if len(starts):
                    for i, multiplier in enumerate(multipliers):
                        least[:, i] = np.minimum.reduceat(values * multiplier, starts)
                flat = RangeHash(least.ravel())
                begins = np.arange(len(starts) * bands) * rows
                keys = flat.of(begins, begins + rows) + np.tile(np.arange(bands, dtype=np.uint64), len(starts))
                begin, end = words.offsets[:-1], words.offsets[1:]
                lists = np.concatenate([[0], np.cumsum(filled * bands)])
                sketches = pa.py_buffer((mix(least) & np.uint64(255)).astype(np.uint8))
                cuts = pa.py_buffer((lists * rows).astype(np.int32))
                columns = [
                    batch.column(0).slice(texts.first_row, len(texts)),
                    pa.array(signed(RangeHash(hashes).of(begin, end)), mask=~filled),
                    pa.array(signed(RangeHash(hashes ^ (hashes >> np.uint64(7)), salt=1).of(begin, end)), mask=~filled),
                    pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(signed(keys))),
                    pa.Array.from_buffers(pa.binary(), len(texts), [None, cuts, sketches]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words_a", "words_b", "bands", "sketch"])

    return docs.mapInArrow(run, "doc_id bigint, words_a bigint, words_b bigint, bands array<bigint>, sketch binary")


def chain_similar(nodes: np.ndarray, sketches: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Edges that join texts of one band whose sketches agree in ``least`` places, directly or by way of others."""
    left = np.arange(len(nodes))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            near = np.count_nonzero(sketches[left] == sketches[i], axis=1) >= least
            for j in left[near]:
                yield int(nodes[j]), int(nodes[i])
            waiting.extend(left[near])
            left = left[~near]


def candidate_pairs(signed_docs: DataFrame, least: int) -> DataFrame:
    """Edges ``a``, ``b`` that join all texts which share a band and have sketches that agree in ``least`` places.

    Takes one row of ``doc_id``, ``bands`` and ``sketch`` for each text. Sketches travel only
    for bands that several texts share.
    """
    keyed = signed_docs.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = keyed.join(shared, "band").checkpoint()
    crowded = members.where(F.col("texts") > BLOCK_TEXTS).select(F.col("node").alias("a"), F.col("first").alias("b"))

    def run(batches):
        for table in whole_groups(batches, "band"):
            table = table.combine_chunks()
            bands, nodes = table.column("band").to_numpy(), table.column("node").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
            begins = np.concatenate([[0], np.flatnonzero(bands[1:] != bands[:-1]) + 1])
            sizes = np.diff(np.append(begins, len(bands)))
            heads = np.repeat(begins, sizes)
            near = np.count_nonzero(sketches == sketches[heads], axis=1) >= least
            # Most bands hold texts that all resemble the first one; only the others need a closer look.
            plain = np.repeat(np.logical_and.reduceat(near, begins), sizes)
            out = [np.stack([nodes[plain], nodes[heads[plain]]], axis=1)]
            for begin in begins[~plain[begins]]:
                end = begin + sizes[np.searchsorted(begins, begin)]
                out.append(np.array(list(chain_similar(nodes[begin:end], sketches[begin:end], least)), np.int64).reshape(-1, 2))
            edges = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

    sketches = signed_docs.select(F.col("doc_id").alias("node"), "sketch")
    compared = members.where(F.col("texts") <= BLOCK_TEXTS).select("node", "band").join(sketches, "node")
    near = compared.repartition("band").sortWithinPartitions("band").mapInArrow(run, "a bigint, b bigint")
    return near.unionByName(crowded).where("a <> b").distinct()


def _word_sets(members: DataFrame) -> DataFrame:
    """Replace ``text`` by ``runs``, the sorted distinct fingerprints of its word runs."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                values, owner = grams(words, word_hashes(texts, words, fold_case=True), WORDS)
                order = np.lexsort((values, owner))
                values, owner = values[order], owner[order]
                new = np.ones(len(values), dtype=bool)
                new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
                offsets = np.searchsorted(owner[new], np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed(values[new])))
                rows = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([rows.column("group"), rows.column("node"), lists], ["group", "node", "runs"])

    return members.select("group", "node", "text").mapInArrow(run, "group bigint, node bigint, runs array<bigint>")


def compare_group(nodes: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int, int]]:
    """``node``, the smallest node linked to it directly or not, and its number of links.

    With two blocks, only links between them count; the others are found elsewhere.
    """
    n = len(nodes)
    sizes = np.array([len(s) for s in sets])
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(which, kind="stable")
    holders = owner[order]  # texts by word run
    begins = np.searchsorted(which[order], np.arange(len(values) + 1))
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    counts = np.diff(begins)
    across = len(np.unique(blocks)) > 1
    unseen = np.ones(n, dtype=bool)
    for seed in np.argsort(nodes, kind="stable"):
        if not unseen[seed]:
            continue
        unseen[seed] = False
        waiting = [seed]
        while waiting:
            i = waiting.pop()
            runs = which[cuts[i] : cuts[i + 1]]
            runs = runs[counts[runs] > 1]
            if len(runs):
                common = np.bincount(np.concatenate([holders[begins[r] : begins[r + 1]] for r in runs]), minlength=n)
                linked = common >= threshold * (sizes + sizes[i] - common) - 1e-9
                linked[i] = False
                if across:
                    linked &= blocks != blocks[i]
            else:
                linked = np.zeros(n, dtype=bool)
            new = np.flatnonzero(linked & unseen)
            unseen[new] = False
            waiting.extend(new)
            yield int(nodes[i]), int(nodes[seed]), int(linked.sum())


def _compare(sets: DataFrame, threshold: float) -> DataFrame:
    """Links within each ``cell``: a group, or two blocks of a large one."""

    def run(batches):
        for table in whole_groups(batches, "cell"):
            table = table.combine_chunks()
            cells, nodes, blocks = (table.column(c).to_numpy() for c in ("cell", "node", "block"))
            runs = table.column("runs").chunk(0)
            offsets, values = runs.offsets.to_numpy(), runs.values.to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]])
            out = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                own = [values[offsets[i] : offsets[i + 1]] for i in range(low, high)]
                out += compare_group(nodes[low:high], blocks[low:high], own, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["node", "root", "n_links"])

    return (
        sets.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "node bigint, root bigint, n_links bigint")
    )


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``class_id``, ``text_id`` and ``n_links``.

    Documents belong to one class if links lead from one to the other; ``class_id`` is the
    smallest id in it. ``text_id`` is the smallest id with the same words in the same order,
    and ``n_links`` is the number of different texts with a similarity of at least
    ``threshold``. Words are separated by white space, A-Z count as lower case; a text under
    five words is one run. A text without words is alone. Ids are expected to be unique:
    rows that repeat one are taken for the same document, and rows without an id stay alone.
    """
    shared_dir(docs.sparkSession)
    source = docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text")
    bands, rows = bands_for(threshold)
    signed_docs = _signatures(source, bands, rows).checkpoint()
    texts = (
        signed_docs.where("words_a is not null and doc_id is not null")
        .groupBy("words_a", "words_b")
        .agg(F.min("doc_id").alias("text_id"))
        .checkpoint()
    )
    different = signed_docs.join(texts.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    candidates = components(candidate_pairs(different.dropDuplicates(["doc_id"]), least_agreement(threshold, bands * rows)))

    members = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())
    members = members.withColumnRenamed("root", "group")
    large = members.groupBy("group").count().where(F.col("count") > BLOCK_TEXTS)
    sets = _word_sets(members.join(source.withColumnRenamed("doc_id", "node"), "node").dropDuplicates(["node"]))
    n_blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_TEXTS), F.lit(1))
    blocked = (
        sets.join(large, "group", "left")
        .withColumn("n_blocks", n_blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
        .select(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "node", "block", "runs")
    )
    links = _compare(blocked, threshold).checkpoint()
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    per_text = texts.join(linked, texts["text_id"] == linked["node"], "left").drop("node")
    per_text = per_text.join(classes, per_text["text_id"] == classes["node"], "left").select(
        "words_a", "words_b", "text_id", F.coalesce("root", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return signed_docs.join(per_text, ["words_a", "words_b"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns with one document left of each class: that with the smallest id."""
    dropped = near_duplicates(docs, threshold, id_col, text_col).where("doc_id <> class_id")
    dropped = dropped.select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near duplicates in ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
