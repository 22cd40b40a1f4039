"""Text quality on an ordered scale, by cumulative-link regression on hashed features.

One weight per feature moves a text along a single line; ordered thresholds cut the line
into grades. That gives an expected grade and the probability of reaching the top one,
by which texts are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.columnar import BYTE_VALUES, LETTERS, LOWER, NOT_SPACE, RangeHash, Texts, byte_table, find_words, text_slices, word_hashes
from tablescope.sources.tables import read_table

FEATURE_BITS = 18
# Labelled texts used for fitting, at most; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
# A feature counts if at least this many training texts have it.
LEAST_TEXTS = 10
# Bytes of a word's beginning that are features too, so that inflected forms count together.
BEGINNINGS = (4,)
UPPER = byte_table((0x41, 0x5A))
SYMBOLS = ~LETTERS & NOT_SPACE


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each text, end to end, and where each text's begin.

    Features are words (A-Z in lower case) and their beginnings, runs of symbols, and coarse shares: of distinct
    words, of capitals and of symbols, each in tenths, and the length in powers of two.
    """
    words, marks = find_words(texts, LETTERS), find_words(texts, SYMBOLS)
    n, size = len(texts), np.diff(texts.offsets)
    low = np.uint64(1 << FEATURE_BITS) - np.uint64(1)
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    keys = [(owner << FEATURE_BITS) | (word_hashes(texts, words, fold_case=True) & low).astype(np.int64)]
    beginnings = RangeHash(BYTE_VALUES[LOWER][texts.data], salt=1)
    for length in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > length)
        hashes = beginnings.of(words.starts[longer], words.starts[longer] + length)
        keys.append((owner[longer] << FEATURE_BITS) | (hashes & low).astype(np.int64))
    distinct = np.bincount(np.unique(keys[0]) >> FEATURE_BITS, minlength=n)
    mark_owner = np.repeat(np.arange(n), np.diff(marks.offsets))
    keys.append((mark_owner << FEATURE_BITS) | ((word_hashes(texts, marks) >> np.uint64(40)) & low).astype(np.int64))

    def counted(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[texts.data])])
        return np.diff(sums[texts.offsets])

    n_words = np.diff(words.offsets)
    tenths = [10 * distinct // np.maximum(n_words, 1), 10 * counted(UPPER) // np.maximum(size, 1), 10 * counted(SYMBOLS) // np.maximum(size, 1)]
    for kind, value in enumerate([*tenths, np.log2(n_words + 1).astype(np.int64)]):
        keys.append((np.arange(n) << FEATURE_BITS) | (64 * kind + value))
    keys = np.unique(np.concatenate(keys))
    return (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(keys, np.arange(n + 1) << FEATURE_BITS)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class OrdinalModel:
    """Grade above ``k`` has the probability sigmoid(score - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 4e-4) -> OrdinalModel:
        """Maximum likelihood with a squared penalty on the weights, by Adam.

        Grades are 0, 1, ...; without labelled rows every text reaches the top grade.
        """
        top = int(grades.max()) if len(grades) else 1
        weights = np.zeros(1 << FEATURE_BITS)
        if not len(grades) or not top:
            return cls(weights, np.full(max(top, 1), -50.0))
        seen = np.bincount(np.concatenate(rows), minlength=len(weights))
        used = np.flatnonzero(seen >= min(LEAST_TEXTS, len(rows)))
        slot = np.full(len(weights), len(used))
        slot[used] = np.arange(len(used))
        counts = np.array([len(r) for r in rows])
        columns = slot[np.concatenate(rows)]
        owner = np.repeat(np.arange(len(rows)), counts)
        owner, columns = owner[columns < len(used)], columns[columns < len(used)]
        x = np.zeros(len(used) + top)
        x[len(used) :] = np.linspace(-1, 1, top) if top > 1 else 0
        speed, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1):
            score = np.bincount(owner, x[:-top][columns], minlength=len(rows))
            cuts = np.sort(x[-top:])
            passed = _chance(score[:, None] - cuts)
            edge = np.concatenate([np.ones((len(rows), 1)), passed, np.zeros((len(rows), 1))], axis=1)
            likely = np.take_along_axis(edge[:, :-1] - edge[:, 1:], grades[:, None], axis=1).clip(min=1e-9)
            # Only the two thresholds around a grade enter its probability.
            near = (np.arange(top) == grades[:, None] - 1) * 1.0 - (np.arange(top) == grades[:, None])
            pull = -near * passed * (1 - passed) / likely
            slope = np.concatenate([np.bincount(columns, pull.sum(axis=1)[owner], minlength=len(used)), -pull.sum(axis=0)]) / len(rows)
            slope[:-top] += decay * x[:-top]
            speed = 0.9 * speed + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            x = x - rate * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights[used] = x[:-top]
        return cls(weights, np.sort(x[-top:]))

    def grade(self, columns: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and probability of the top grade of each text."""
        sums = np.concatenate([[0], np.cumsum(self.weights[columns])])
        passed = _chance(np.diff(sums[offsets])[:, None] - self.thresholds)
        return passed.sum(axis=1), passed[:, -1]


def train_quality_model(docs: DataFrame, ratings: DataFrame, max_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit to ``ratings`` (``doc_id``, ``grade``) of ``docs`` (``doc_id``, ``text``).

    At most ``max_rows`` ratings are used, those with the smallest hash of the id; this
    bounds what comes to the driver. Null ids and grades are left out.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "grade").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                columns, offsets = features(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(columns))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), lists], ["grade", "columns"])

    table = labelled.mapInArrow(run, "grade int, columns array<int>").toArrow()
    rows = [r for chunk in table.column("columns").chunks for r in np.split(chunk.flatten().to_numpy(), np.cumsum(np.diff(chunk.offsets))[:-1])]
    return OrdinalModel.fit(rows, table.column("grade").to_numpy())


GRADE_FIELDS = [T.StructField("expected_grade", T.DoubleType()), T.StructField("top_probability", T.DoubleType())]


def grade_texts(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``expected_grade`` and ``top_probability`` added (replacing such columns)."""
    names = [f.name for f in GRADE_FIELDS]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(text_col)):
                rows = batch.slice(texts.first_row, len(texts))
                added = [pa.array(v) for v in shared.value.grade(*features(texts))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, *names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *GRADE_FIELDS]))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from the ``labels`` table: 0 toxic, 1 poor, 2 good.

    Toxic comes last, as each further toxic word moves a text further down.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """The model of a folder's ``documents`` and ``labels``."""
    return train_quality_model(read_table(spark, data_dir, "documents"), graded_labels(read_table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of every text of ``documents``, and whether it is more likely good than not."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = grade_texts(docs, quality_model(spark, data_dir))
    return graded.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("kept"))
