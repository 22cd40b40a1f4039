"""What forests and boosted trees share: binned features in compact blocks, and models that are stored as JSON."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
QUANTILE_ERROR = 0.001
# Rows of a block: large ones take twice as long to store and to read again.
BLOCK_ROWS = 32_768
# How blocks are kept between passes: they are compact already, and compressing them costs more than it saves.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER


def feature_arrays(dataset: DataFrame, column: str) -> Column:
    """The features of each row as an array. A column of arrays is much faster to read than one of vectors; both will do."""
    return vector_to_array(column) if isinstance(dataset.schema[column].dataType, VectorUDT) else F.col(column)


def bin_edges(rows: DataFrame) -> list[list[float]]:
    """Borders of up to ``MAX_BINS`` bins for each element of the ``features`` arrays, with about equally many rows in each."""
    first = rows.first()
    each = rows.select(*[F.col("features")[i].alias(f"f{i}") for i in range(len(first["features"]) if first else 0)])
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    return [sorted(set(e)) for e in each.approxQuantile(each.columns, shares, QUANTILE_ERROR)]


def binned(values: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """Bin numbers of each row's features; an edge belongs to the bin below it."""
    return np.stack([np.searchsorted(e, values[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def blocks(rows: DataFrame, edges: list[list[float]], size: int = BLOCK_ROWS) -> RDD:
    """``(number, labels, bins)`` for every ``size`` rows of a partition: a byte for every feature of a row.

    The blocks are dealt out to as many tasks as can run at once, so that a pass has few tasks.
    """

    def pack(batches):
        parts = []
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                parts.append((batch.column(0).to_numpy().astype(np.int32), binned(values, edges)))
        if parts:
            packed = [pa.array([np.concatenate(part).tobytes()], pa.binary()) for part in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays(packed, ["labels", "bins"])

    def unpack(number, packed):
        for row in packed:
            labels = np.frombuffer(row["labels"], np.int32)
            bins = np.frombuffer(row["bins"], np.uint8).reshape(len(labels), -1)
            for place, start in enumerate(range(0, len(labels), size)):
                yield (number << 32) + place, labels[start : start + size], bins[start : start + size]

    packed = rows.select("label", "features").mapInArrow(pack, "labels binary, bins binary").rdd
    return packed.mapPartitionsWithIndex(unpack).coalesce(rows.sparkSession.sparkContext.defaultParallelism)


class TreeModel(Model, HasFeaturesCol, HasPredictionCol, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the probability of every class, which sum to 1, and the most probable class."""

    fitted = Param(Params._dummy(), "fitted", "trees, bin edges and importances as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction", probabilityCol="probability")

    @property
    def feature_importances(self) -> list[float]:
        """Each feature's share of what all splits gained."""
        return json.loads(self.getOrDefault("fitted"))["importance"]

    def _scorer(self, fitted: dict):
        """A function from the bins of some rows to their class probabilities."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault("fitted"))
        edges, score = fitted["edges"], self._scorer(fitted)

        @F.arrow_udf("array<double>")
        def probabilities(features: pa.Array) -> pa.Array:
            values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
            found = score(binned(values, edges)) if len(values) else np.zeros((0, 1))
            return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), found.ravel())

        found = dataset.withColumn(self.getProbabilityCol(), probabilities(feature_arrays(dataset, self.getFeaturesCol())))
        best = F.array_position(self.getProbabilityCol(), F.array_max(self.getProbabilityCol())) - 1
        found = found.withColumn(self.getPredictionCol(), best.cast("double"))
        return found.withColumn(self.getProbabilityCol(), array_to_vector(self.getProbabilityCol()))
