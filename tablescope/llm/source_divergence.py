"""How differently the sources of a language use its words.

Each source gives every common term of the language a smoothed frequency, which depends on
the term's count alone. To compare two sources it is therefore enough to know how many terms
have count ``a`` in one and ``b`` in the other. For a block of terms, an indicator matrix has
one column per source and count that occurs; its product with its own transpose holds these
joint tables for all pairs of sources at once. Products are exact, as their entries are
small whole numbers. Each table is priced by the difference of both frequencies and only the
sums of a block leave its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.columnar import LOWER, Texts, byte_table, find_words, text_slices
from tablescope.session import shared_dir
from tablescope.sources.tables import read_table

# ASCII letters and all characters beyond ASCII.
TERM_BYTES = ~byte_table((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# A term belongs to a language if so many of its documents hold it.
MIN_DOCS = 30
# Frequencies are whole numbers out of SCALE; SMOOTHING is added to every count.
SCALE, SMOOTHING = 1_000_000_000, 5
TOP_TERMS = 50
# The sources of all languages are sent to every executor up to this number, and joined beyond it.
SENT_SOURCES = 100_000
# Terms of one block, and columns of one factor of a product.
BLOCK_TERMS, BLOCK_COLUMNS = 256, 1024
SLICE_BYTES = 8 << 20


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = pc.fill_null(column, "").dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _terms(texts: Texts) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of each term, the distinct terms, and the text that each one stands in."""
    words = find_words(texts, TERM_BYTES)
    letters = LOWER[texts.data[TERM_BYTES[texts.data]]]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    values = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    encoded = values.dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(pa.string()), owner


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` with it.

    Counts are partial ones, to be added up. Each source also has rows with a null term, so
    that it is known without any.
    """

    def run(batches):
        for batch in batches:
            (lang, langs), (source, sources) = _codes(batch.column(0)), _codes(batch.column(1))
            group = lang * len(sources) + source
            for texts in text_slices(batch.column(2), SLICE_BYTES):
                term, terms, owner = _terms(texts)
                own = group[texts.first_row : texts.first_row + len(texts)]
                in_text, times = np.unique(owner * len(terms) + term, return_counts=True)
                if len(terms):
                    key = own[in_text // len(terms)] * len(terms) + in_text % len(terms)
                    order = np.argsort(key, kind="stable")
                    keys, begins = np.unique(key[order], return_index=True)
                    n, n_docs = np.add.reduceat(times[order], begins), np.diff(np.append(begins, len(key)))
                    groups, which = keys // len(terms), keys % len(terms)
                else:
                    groups = which = n = n_docs = np.zeros(0, np.int64)
                seen = np.unique(own)
                groups, none = np.concatenate([groups, seen]), np.zeros(len(seen), np.int64)
                columns = [
                    langs.take(pa.array(groups // len(sources))),
                    sources.take(pa.array(groups % len(sources))),
                    pa.chunked_array([terms.take(pa.array(which)), pa.nulls(len(seen), pa.string())]).combine_chunks(),
                    pa.array(np.concatenate([n, none])),
                    pa.array(np.concatenate([n_docs, none])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def frequency(count: str, size: str, n_terms: str) -> F.Column:
    """The smoothed frequency of a count, in exact whole numbers, as a column."""
    over = f"cast({size} as decimal(20,0)) + {SMOOTHING} * cast({n_terms} as decimal(18,0))"
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(20,0)) * {SCALE}) div ({over})")


def distances(counts: np.ndarray, sizes: list[int], n_terms: int) -> Iterator[tuple[int, int, int]]:
    """Summed differences of frequencies over a block of terms, for pairs of sources.

    ``counts`` has a row per term and a column per source, ``sizes`` the sources' total counts.
    """
    factors, width = [[]], 0
    for source, size in enumerate(sizes):
        levels, level = np.unique(counts[:, source], return_inverse=True)
        prices = [1 + SCALE * (int(c) + SMOOTHING) // (size + SMOOTHING * n_terms) for c in levels]
        if width and width + len(levels) > BLOCK_COLUMNS:
            factors.append([])
            width = 0
        width += len(levels)
        factors[-1].append((source, np.array(prices, np.int64), level[:, None] == np.arange(len(levels))))
    factors = [
        (
            [source for source, _, _ in factor],
            np.concatenate([[0], np.cumsum([len(prices) for _, prices, _ in factor])[:-1]]),
            np.concatenate([prices for _, prices, _ in factor]),
            np.concatenate([indicator for _, _, indicator in factor], axis=1).astype(np.float32),
        )
        for factor in factors
    ]
    for i, (own, begins, prices, indicators) in enumerate(factors):
        for others, other_begins, other_prices, other_indicators in factors[i:]:
            joint = (indicators.T @ other_indicators).astype(np.int64)
            priced = joint * np.abs(prices[:, None] - other_prices)
            sums = np.add.reduceat(np.add.reduceat(priced, begins, axis=0), other_begins, axis=1)
            for a, row in zip(own, sums.tolist(), strict=True):
                yield from ((a, b, value) for b, value in zip(others, row, strict=True) if a < b)


def _pair_sums(blocks: DataFrame) -> DataFrame:
    """Distances of all pairs of sources within each block, in both directions."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                lang, n_terms = batch.column("lang")[i], batch.column("n_terms")[i].as_py()
                groups, terms = batch.column("groups")[i].values, batch.column("terms")[i].values
                sources, found = groups.field("source"), terms.flatten()
                counts = np.zeros((len(terms), len(sources)), np.int64)
                row = np.repeat(np.arange(len(terms)), terms.value_lengths())
                counts[row, pc.index_in(found.field("source"), sources)] = found.field("n")
                out = list(distances(counts, groups.field("size").to_pylist(), n_terms))
                if out:
                    a, b, value = (np.array(c) for c in zip(*out, strict=True))
                    both = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
                    columns = [pa.repeat(lang, 2 * len(a)), *(sources.take(c) for c in both), pa.array(np.tile(value, 2))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return blocks.mapInArrow(run, "lang string, source string, item string, value bigint")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For every source of a language, its distance from the others and the terms it favours.

    Takes ``lang``, ``source`` and ``text``; nulls are empty strings. Terms are runs of letters,
    with A-Z in lower case; those in at least ``min_docs`` documents of the language count.
    Part ``pair`` has one row per other source with the summed difference of frequencies (0
    without terms), part ``term`` the ``top_terms`` terms that are more frequent than in the
    language as a whole. ``rank`` orders each part by value, then by item. Repeated rows all count.
    """
    shared_dir(docs.sparkSession)
    counts = term_counts(docs.select("lang", "source", "text")).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(f"term is null or docs >= {min_docs}")
        .drop("docs")
        .checkpoint()
    )
    single = kept.select("lang", "term", "total", F.inline("counts"))
    groups = single.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("groups"))
    langs = kept.groupBy("lang").agg(F.count("term").alias("n_terms"), F.sum("total").alias("lang_size")).join(groups, "lang").checkpoint()

    if (langs.select(F.sum(F.size("groups"))).first()[0] or 0) <= SENT_SOURCES:
        langs = F.broadcast(langs)

    n_blocks = F.ceil(F.col("n_terms") / BLOCK_TERMS)
    blocks = (
        kept.where("term is not null")
        .join(langs, "lang")
        .groupBy("lang", F.pmod(F.xxhash64("term"), n_blocks).alias("block"))
        .agg(F.collect_list("counts").alias("terms"))
        .join(langs, "lang")
    )
    others = langs.select("lang", "groups.source", F.explode("groups.source").alias("item"))
    none = others.select("lang", F.explode("source").alias("source"), "item", F.lit(0).cast("bigint").alias("value")).where("source <> item")
    pairs = _pair_sums(blocks).unionByName(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    sizes = langs.select("lang", "n_terms", "lang_size", F.inline("groups"))
    favoured = single.where("term is not null and n > 0").join(sizes, ["lang", "source"])
    own, whole = frequency("n", "size", "n_terms"), frequency("total", "lang_size", "n_terms")
    favoured = favoured.select("lang", "source", F.col("term").alias("item"), (own - whole).alias("value")).where("value > 0")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return _ranked(pairs, "pair", place).unionByName(_ranked(favoured, "term", place).where(F.col("rank") <= top_terms))


def _ranked(rows: DataFrame, part: str, place: F.Column) -> DataFrame:
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
