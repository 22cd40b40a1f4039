"""Near duplicates among embedding vectors, found with a pivot permutation index.

Vectors that point the same way are close to the same reference points (pivots), in nearly
the same order. Each vector is described by its nearest pivots and stored in their inverted
lists. Two vectors that share enough pivots are candidates, and their exact cosine decides.

With ``SHARED`` of ``NEAREST`` pivots in common, the first common one is always among the
first ``NEAREST - SHARED + 1`` of both, in the pivots' own order. So only those lists are
kept, and a pair is looked at in the list of its first common pivot alone. One task compares a
list at a time by matrix products and returns a row per linked vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tablescope.llm.columnar import whole_groups
from tablescope.llm.components import components
from tablescope.session import shared_dir
from tablescope.sources.tables import read_table

THRESHOLD = 0.93
PIVOTS = 256
# For random vectors of 64 components this finds 99 % of pairs at the threshold and makes
# 0.3 % of unrelated pairs candidates.
NEAREST, SHARED = 8, 3
# Pivots are picked from so many vectors, none closer to another than this cosine.
SAMPLE_VECTORS, PIVOT_SPREAD = 2000, 0.5
# Vectors of a long list that one task compares with as many others; rows of one product.
BLOCK_VECTORS, PRODUCT_ROWS = 2000, 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the same directions, also where squares would leave the number range."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(vectors, -exponent)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Unit vectors from the sample that lie apart, filled up with random directions.

    Pivots close together would split a dense group of vectors by chance.
    """
    chosen = np.zeros((0, sample.shape[1]))
    for vector in unit(sample):
        if len(chosen) < count and (chosen @ vector < PIVOT_SPREAD).all():
            chosen = np.vstack([chosen, vector])
    fill = np.random.Generator(np.random.PCG64(3)).normal(size=(count - len(chosen), sample.shape[1]))
    return np.vstack([chosen, unit(fill)])


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, in ascending order."""
    closeness = unit(vectors) @ pivots.T
    return np.sort(np.argpartition(-closeness, NEAREST - 1, axis=1)[:, :NEAREST], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _postings(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The inverted lists: a row for each vector and each pivot under which it is kept."""

    def run(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                near = nearest_pivots(_matrix(own.column("vector")), np.resize(pivots, (len(pivots), length)))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel(), pa.int32()), NEAREST)
                yield own.append_column("pivots", lists.cast(pa.list_(pa.int32())))

    schema = StructType([*vectors.schema, StructField("pivots", ArrayType(IntegerType()))])
    kept = F.slice("pivots", 1, NEAREST - SHARED + 1)
    return vectors.mapInArrow(run, schema).select("*", F.explode(kept).alias("pivot"))


def compare_list(vectors: np.ndarray, pivots: np.ndarray, pivot: int, blocks: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors of one inverted list are linked, as a boolean matrix.

    Only pairs that share enough pivots and have ``pivot`` as the first one count, and with
    two blocks only pairs between them; other lists and blocks find the others.
    """
    numbers, which = np.unique(pivots, return_inverse=True)
    marks = np.zeros((len(vectors), len(numbers)), np.float32)
    # An earlier pivot in common lifts the product above any number of later ones.
    earlier = NEAREST + 1
    marks[np.arange(len(vectors))[:, None], which.reshape(pivots.shape)] = np.where(pivots < pivot, earlier, 1)
    directions = unit(vectors)
    across = len(np.unique(blocks)) > 1
    linked = np.zeros((len(vectors), len(vectors)), dtype=bool)
    for low in range(0, len(vectors), PRODUCT_ROWS):
        rows = slice(low, low + PRODUCT_ROWS)
        shared = marks[rows] @ marks.T
        linked[rows] = (shared >= SHARED) & (shared < earlier) & (directions[rows] @ directions.T >= threshold)
        if across:
            linked[rows] &= blocks[rows, None] != blocks
    np.fill_diagonal(linked, False)
    return linked


def _reached(linked: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Every linked vector's place, and the smallest node that links lead to."""
    unseen = linked.any(axis=1)
    for seed in np.argsort(nodes, kind="stable"):
        if not unseen[seed]:
            continue
        unseen[seed] = False
        new = np.array([seed])
        while len(new):
            yield from ((i, int(nodes[seed])) for i in new.tolist())
            new = np.flatnonzero(linked[new].any(axis=0) & unseen)
            unseen[new] = False


def _links(postings: DataFrame, threshold: float) -> DataFrame:
    """Links found in each ``cell``: an inverted list, or two blocks of a long one."""

    def run(batches):
        for table in whole_groups(batches, "cell"):
            table = table.combine_chunks()
            cells, nodes, blocks, copies, pivot = (table.column(c).to_numpy() for c in ("cell", "node", "block", "copies", "pivot"))
            vectors, pivots = (table.column(c).chunk(0) for c in ("vector", "pivots"))
            edges = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]])
            out = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high - low < 2:
                    continue
                own = slice(low, high)
                linked = compare_list(_matrix(vectors[own]), _matrix(pivots[own]).astype(int), pivot[low], blocks[own], threshold)
                for i, root in _reached(linked, nodes[own]):
                    out.append((int(nodes[low + i]), root, int(copies[own][linked[i]].sum())))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["node", "root", "n_links"])

    return postings.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "node bigint, root bigint, n_links bigint")


def vector_duplicates(table: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label are linked if their cosine is at least ``threshold``; equal
    vectors always are. ``n_links`` counts a vector's direct links and ``component_id`` is the
    smallest id that links lead to; ``kept`` is true for that vector. Vectors without an id or a
    label, empty or zero ones and those that hold a null, NaN or infinite component have no
    links, and vectors of different lengths are not compared. Rows that repeat an id and a
    vector are linked with each other; different vectors under one id share their links. Pivots come from at most ``SAMPLE_VECTORS`` vectors; all
    vectors are indexed.
    """
    spark = table.sparkSession
    shared_dir(spark)
    source = table.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = F.expr(
        "vec_id is not null and label is not null and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    )
    # Equal vectors are one entry of the index, however many there are.
    distinct = source.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    sample = [row["vector"] for row in distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).collect()]
    length = len(sample[0]) if sample else 1
    sample = [vector for vector in sample if len(vector) == length]
    postings = _postings(distinct, choose_pivots(np.array(sample, float).reshape(-1, length)))

    entries = ["label", "length", "pivot"]
    postings = postings.withColumn("length", F.size("vector"))
    long = postings.groupBy(entries).count().where(F.col("count") > BLOCK_VECTORS)
    blocked = (
        postings.join(long, entries, "left")
        .withColumn("n_blocks", F.coalesce(F.ceil(F.col("count") / BLOCK_VECTORS), F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
        .withColumn("cell", F.xxhash64(*entries, F.least("block", "other"), F.greatest("block", "other")))
    )
    links = _links(blocked.select("cell", "pivot", "block", "node", "copies", "pivots", "vector"), threshold).checkpoint()
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.join(links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
        .join(classes, "node", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    keys = source.withColumn("usable", usable)
    joined = keys.join(found, ["label", "vector"], "left")
    component = F.when(F.col("usable"), F.col("root")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id",
        F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates in ``embeddings``."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"))
