"""Random forests whose trees grow together, one pass over compact blocks of rows for each level.

Each task counts its rows by tree, node, feature, bin and class; Spark sums these histograms by
tree and chooses the splits where they are summed. Between levels a row keeps one byte or two
for each tree whose sample holds it: the node that it has reached.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.trees import BLOCK_ROWS, KEPT, MAX_BINS, TreeModel, bin_edges, blocks, feature_arrays

# Trees that grow together. More would take fewer passes, but more memory for each row.
TREES_AT_ONCE = 50
# Rows that are counted at once, so that what is worked on fits the processor's cache.
CHUNK = 16_384
# How often a row is drawn into a tree's sample: Poisson with mean 1. Each chunk of rows reads this table from a random place.
DRAWS = np.random.default_rng(0).poisson(1, 1 << 20).astype(float)
DRAWN = np.flatnonzero(DRAWS)
TIMES = DRAWS[DRAWN]


def sample(seed: Sequence[int], rows: int, chunk: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """The rows of a block that are in a tree's sample, chunk by chunk: their numbers, how often each is drawn, and their places in the sample."""
    starts, size = range(0, rows, chunk), 0
    for start, place in zip(starts, np.random.default_rng(seed).integers(0, len(DRAWS) - chunk, len(starts)), strict=True):
        first, last = DRAWN.searchsorted([place, place + min(chunk, rows - start)])
        yield DRAWN[first:last] + (start - place), TIMES[first:last], slice(size, size + last - first)
        size += last - first


@dataclass
class Level:
    """The splits of one level of a tree. A row goes to node ``child`` of the next level, or to the one after it if its bin is above the node's.

    A node that is not split has one child.
    """

    feature: np.ndarray
    bin: np.ndarray
    child: np.ndarray

    def moved(self, bins: np.ndarray, node: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """The node of the next level that each row reaches, or each of ``rows``."""
        first = (np.arange(len(bins)) if rows is None else rows) * bins.shape[1]
        value = _at(bins.reshape(-1), first + _at(self.feature, node))
        return _at(self.child, node) + (value > _at(self.bin, node))


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``; the places are known to exist, and not checking them halves the time."""
    return values.take(places, mode="clip")


def _histogram(labels, bins, nodes, drawn, features, classes) -> np.ndarray:
    """Rows drawn, by place among the node's ``features``, node, bin and class."""
    size = len(features) * classes * MAX_BINS
    found, flat = np.zeros((features.shape[1], size)), bins.reshape(-1)
    columns = np.ascontiguousarray(features.T)
    for rows, times, places in drawn:
        node, first = nodes[places].astype(np.intp), rows * bins.shape[1]
        base = (node * classes + _at(labels, rows)) * MAX_BINS
        for counts, feature in zip(found, columns, strict=True):
            counts += np.bincount(base + _at(flat, first + _at(feature, node)), times, size)
    return found.reshape(-1, len(features), classes, MAX_BINS).swapaxes(2, 3)


def _moved(level: Level, bins, nodes, drawn) -> np.ndarray:
    """The nodes of the next level that the rows of a sample reach."""
    # Each node has two children at most.
    kind = np.min_scalar_type(2 * len(level.child) - 1)
    return np.concatenate([level.moved(bins, nodes[places].astype(np.intp), rows).astype(kind) for rows, _, places in drawn])


def _split(counts: np.ndarray, features: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """The best split of every node by Gini impurity, what it gains, and the class counts of the next level's nodes."""

    def purity(c):
        return (c * c).sum(axis=-1) / np.maximum(c.sum(axis=-1), 1)

    left = np.cumsum(counts, axis=2)
    total = left[:, :, -1:]
    gain = (purity(left) + purity(total - left) - purity(total)).transpose(1, 0, 2).reshape(len(features), -1)
    best, node = gain.argmax(axis=1), np.arange(len(features))
    place, bin_ = np.divmod(best, MAX_BINS)
    gain = gain[node, best]
    split = gain > 1e-9 * total[0, :, 0].sum(axis=-1)
    bin_ = np.where(split, bin_, MAX_BINS - 1)
    below = left[place, node, bin_]
    sides = np.stack([below, total[0, :, 0] - below], axis=1)
    kept = np.stack([np.ones_like(split), split], axis=1)
    child = np.cumsum(1 + split) - 1 - split
    return Level(features[node, place], bin_, child), np.where(split, gain, 0), sides[kept]


class ForestClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasSeed):
    """``numTrees`` trees of up to ``maxDepth`` levels, each on its own sample of the rows, drawn with replacement.

    Every node chooses among as many random features as the square root of their number. Labels are
    class indexes from 0. The samples follow from the seed and the partitions of the rows.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in each tree", TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numClasses, featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=100, maxDepth=8, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=100, maxDepth=8, seed=42)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        rows = dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"), feature_arrays(dataset, self.getFeaturesCol()).alias("features"))
        edges = bin_edges(rows)
        data = blocks(rows, edges, max(BLOCK_ROWS, self._chunk())).persist(KEPT)
        trees, importance = [], np.zeros(len(edges))
        for first in range(0, self.getOrDefault("numTrees"), TREES_AT_ONCE):
            numbers = range(first, min(first + TREES_AT_ONCE, self.getOrDefault("numTrees")))
            for levels, leaves, gains in self._grown(data, numbers, len(edges)):
                trees.append([[part.tolist() for part in (level.feature, level.bin, level.child)] for level in levels] + [leaves.astype(int).tolist()])
                importance += gains / (gains.sum() or 1)
        data.unpersist()
        fitted = {"edges": edges, "importance": (importance / (importance.sum() or 1)).tolist(), "trees": trees}
        return self._copyValues(ForestModel()._set(fitted=json.dumps(fitted)))

    def _chunk(self) -> int:
        """Rows to count at once: no fewer than the largest histogram has cells, or adding these up would take longer than counting."""
        cells = self.getOrDefault("numClasses") * MAX_BINS << max(self.getOrDefault("maxDepth") - 1, 0)
        return min(max(CHUNK, cells), len(DRAWS) // 2)

    def _grown(self, data: RDD, numbers: range, n_features: int) -> list[tuple[list[Level], np.ndarray, np.ndarray]]:
        """The levels, the class counts of the leaves, and the gain by feature, of each of the trees ``numbers``."""
        classes, seed = self.getOrDefault("numClasses"), self.getSeed() % (1 << 63)
        chosen = math.ceil(math.sqrt(n_features))
        random = np.random.default_rng([seed, numbers[0]])
        chunk = self._chunk()
        levels, gains = {tree: [] for tree in numbers}, {tree: np.zeros(n_features) for tree in numbers}
        leaves = {tree: np.zeros((1, classes)) for tree in numbers}
        # At first all rows are in node 0; a sample's part of these is as long as the sample.
        reached = old = data.map(lambda block: (*block, [np.zeros(len(block[1]), np.uint8)] * len(numbers)))
        for _ in range(self.getOrDefault("maxDepth")):
            features = {t: random.random((len(leaves[t]), n_features)).argsort(axis=1)[:, :chosen] for t in numbers}

            def count(part, features=features):
                sums = {}
                for number, labels, bins, nodes in part:
                    for tree, node in zip(numbers, nodes, strict=True):
                        drawn = sample([seed, tree, number], len(labels), chunk)
                        sums[tree] = sums.get(tree, 0) + _histogram(labels, bins, node, drawn, features[tree], classes)
                return ((tree, found.astype(np.int64)) for tree, found in sums.items())

            def split(item, features=features):
                return item[0], _split(item[1], features[item[0]])

            found = reached.mapPartitions(count).reduceByKey(np.add, data.getNumPartitions()).map(split).collect()
            old.unpersist()
            newest = {}
            for tree, (level, gain, below) in found:
                levels[tree].append(level)
                gains[tree] += np.bincount(level.feature, gain, n_features)
                newest[tree], leaves[tree] = level, below

            def move(block, newest=newest):
                number, labels, bins, nodes = block
                samples = [sample([seed, tree, number], len(labels), chunk) for tree in numbers]
                return number, labels, bins, [_moved(newest[tree], bins, *part) for tree, *part in zip(numbers, nodes, samples, strict=True)]

            # The next pass stores these and reads the ones before for the last time.
            reached, old = reached.map(move).persist(KEPT), reached
        old.unpersist()
        reached.unpersist()
        return [(levels[tree], leaves[tree], gains[tree]) for tree in numbers]


class ForestModel(TreeModel):
    """The mean of the class shares in the leaves that a row reaches."""

    def _scorer(self, fitted: dict):
        trees = [([Level(*map(np.array, level)) for level in levels], np.array(leaves, float)) for *levels, leaves in fitted["trees"]]
        trees = [(levels, leaves / np.maximum(leaves.sum(axis=1, keepdims=True), 1)) for levels, leaves in trees]

        def score(bins: np.ndarray) -> np.ndarray:
            total = 0
            for levels, shares in trees:
                node = np.zeros(len(bins), np.intp)
                for level in levels:
                    node = level.moved(bins, node)
                total = total + shares[node]
            return total / total.sum(axis=1, keepdims=True)

        return score
