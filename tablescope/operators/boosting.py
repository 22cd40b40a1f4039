"""Gradient-boosted trees: one softmax model, one tree per class and round, or one per round for two classes.

Feature values are binned once. Each task then keeps its rows as compact blocks and adds up
gradients by tree, node, feature and bin; Spark sums these histograms, and the driver
chooses the splits from them, so what it sees does not grow with the rows. All trees of a
round grow together, one pass over the blocks for each level. Gradients are summed as whole
numbers, so a fit is the same on every cluster.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasProbabilityCol, HasStepSize
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.trees import KEPT, MAX_BINS, TreeModel, bin_edges, blocks, feature_arrays
from tablescope.session import shared_dir

# Rounds after which the rows' scores are written out, so that a lost executor does not cost all rounds.
WRITTEN_ROUNDS = 20
# Rows that are summed at once, so that what is worked on fits the processor's cache.
CHUNK = 16_384
# Gradients are summed in units of this.
UNIT = 2.0**-20
# Added to the curvature of a leaf, so that a few rows do not give a large value.
SMOOTHING = 1.0


@dataclass
class Trees:
    """The trees of one round, a row per tree: complete binary trees whose nodes are stored level by level.

    A row goes left if its bin is at most the node's.
    """

    features: np.ndarray
    bins: np.ndarray
    values: np.ndarray

    def leaves(self, rows: np.ndarray, tree: int) -> np.ndarray:
        """The node that each row reaches on the last level that has been grown."""
        depth = int(np.log2(self.features.shape[1] + 1))
        node = np.zeros(len(rows), np.min_scalar_type((1 << depth) - 1))
        for level in range(depth):
            right = np.zeros(len(rows), bool)
            # Comparing whole columns of bytes for every node is faster than looking up each row's node.
            for place in range(1 << level):
                at = (1 << level) - 1 + place
                right |= (node == place) & (rows[:, self.features[tree, at]] > self.bins[tree, at])
            node += node
            node += right
        return node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        found = np.empty((len(self.values), len(rows)))
        for start in range(0, len(rows), CHUNK):
            part = slice(start, start + CHUNK)
            for k, values in enumerate(self.values):
                found[k, part] = values.take(self.leaves(rows[part], k), mode="clip")
        return found


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Class probabilities, a row per class, from a row of scores per tree; with one tree, the first class scores 0."""
    if len(scores) == 1:
        second = 1 / (1 + np.exp(-scores))
        return np.concatenate([1 - second, second])
    powers = np.exp(scores - scores.max(axis=0))
    return powers / powers.sum(axis=0)


def _sums(blocks: RDD, growing: Trees, n_features: int) -> np.ndarray:
    """Summed gradients and curvatures by tree, node of the level to be grown, feature and bin.

    Rows are summed by the bins of two features at once, which gives the sums of both in one go.
    """
    n_trees, nodes, pairs = len(growing.features), growing.features.shape[1] + 1, (n_features + 1) // 2
    size = nodes * MAX_BINS**2
    step = max(CHUNK, size)

    def run(part):
        sums = np.zeros((2, n_trees, pairs, size))
        for _, labels, bins, scores in part:
            for start in range(0, len(labels), step):
                rows = slice(start, start + step)
                columns = np.zeros((2 * pairs, len(labels[rows])), np.uint16)
                columns[:n_features] = bins[rows].T
                both = columns[::2] * MAX_BINS + columns[1::2]
                p = probabilities(scores[:, rows])[-n_trees:]
                for k in range(n_trees):
                    gradient = (labels[rows] == (k if n_trees > 1 else 1)) - p[k]
                    curvature = p[k] * (1 - p[k])
                    for values in (gradient, curvature):
                        values /= UNIT
                        np.rint(values, out=values)
                    node = growing.leaves(bins[rows], k) * np.intp(MAX_BINS**2)
                    for pair, bin_ in enumerate(both):
                        cells = node + bin_
                        sums[0, k, pair] += np.bincount(cells, gradient, size)
                        sums[1, k, pair] += np.bincount(cells, curvature, size)
        sums = sums.reshape(2, n_trees, pairs, nodes, MAX_BINS, MAX_BINS)
        each = np.stack([sums.sum(axis=-1), sums.sum(axis=-2)], axis=3)
        yield each.reshape(2, n_trees, 2 * pairs, nodes, MAX_BINS)[:, :, :n_features]

    sums = blocks.mapPartitions(run).treeReduce(np.add, 1 if blocks.getNumPartitions() <= 64 else 2)
    return sums.swapaxes(2, 3) * UNIT


def _grown(trees: Trees, sums: np.ndarray) -> tuple[Trees, np.ndarray]:
    """Add a level: the best split of every node. Also returns the gain by feature.

    ``values`` become those of the new nodes.
    """
    n_trees, nodes, n_features, _ = sums.shape[1:]
    left = np.cumsum(sums, axis=-1)
    right = left[..., -1:] - left
    gain = sum(g * g / (h + SMOOTHING) for g, h in (left, right)) - left[0, ..., -1:] ** 2 / (left[1, ..., -1:] + SMOOTHING)
    flat = gain.reshape(n_trees, nodes, -1)
    best = flat.argmax(axis=-1)
    feature, bin_ = np.divmod(best, MAX_BINS)
    k, node = np.ogrid[:n_trees, :nodes]
    sides = np.stack([left[:, k, node, feature, bin_], right[:, k, node, feature, bin_]], axis=-1)
    share = (n_trees - 1) / n_trees if n_trees > 1 else 1
    values = (sides[0] / (sides[1] + SMOOTHING)).reshape(n_trees, -1) * share
    gains = np.bincount(feature.ravel(), np.take_along_axis(flat, best[..., None], -1).ravel(), n_features)
    return Trees(np.hstack([trees.features, feature]), np.hstack([trees.bins, bin_]), values), gains


class BoostingClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasMaxIter, HasStepSize):
    """Boosted trees on the log loss: ``maxIter`` rounds of trees of depth ``maxDepth``.

    Labels are class indexes from 0. Features must be complete; each gets up to ``MAX_BINS`` bins.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in each tree", TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numClasses, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=100, maxDepth=3, stepSize=0.1):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=100, maxDepth=3, stepSize=0.1)

    def _fit(self, dataset: DataFrame) -> BoostingModel:
        shared_dir(dataset.sparkSession)
        classes, step = self.getOrDefault("numClasses"), self.getStepSize()
        rows = dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"), feature_arrays(dataset, self.getFeaturesCol()).alias("features"))
        counts = dict(rows.groupBy("label").count().collect())
        start = np.log([max(counts.get(k, 0), 0.5) for k in range(max(classes, 2))])
        if classes <= 2:
            start = start[1:] - start[0]
        edges = bin_edges(rows)

        def begin(block):
            number, labels, bins = block
            # A column of bins lies in one piece of memory.
            return number, labels.astype(np.min_scalar_type(classes)), np.asfortranarray(bins), np.tile(start[:, None], len(labels))

        scored = old = blocks(rows, edges).map(begin).persist(KEPT)
        rounds, importance = [], np.zeros(len(edges))
        for number in range(1, self.getMaxIter() + 1):
            trees = Trees(*np.zeros((2, len(start), 0), int), np.zeros((len(start), 1)))
            for _ in range(self.getOrDefault("maxDepth")):
                trees, gains = _grown(trees, _sums(scored, trees, len(edges)))
                importance += gains
                if old is not scored:
                    old.unpersist()
            trees.values *= step
            rounds.append(trees)

            def rescore(block, trees=trees):
                return *block[:3], block[3] + trees.scores(block[2])

            # The next pass stores these and reads the ones before for the last time.
            scored, old = scored.map(rescore).persist(KEPT), scored
            if number % WRITTEN_ROUNDS == 0 and number < self.getMaxIter():
                scored.checkpoint()
        old.unpersist()
        scored.unpersist()
        fitted = {
            "start": start.tolist(),
            "edges": edges,
            "importance": (importance / (importance.sum() or 1)).tolist(),
            "trees": [[part.tolist() for part in (t.features, t.bins, t.values)] for t in rounds],
        }
        return self._copyValues(BoostingModel()._set(fitted=json.dumps(fitted)))


class BoostingModel(TreeModel):
    """The probabilities that follow from the summed scores of all rounds."""

    def _scorer(self, fitted: dict):
        rounds = [Trees(*map(np.array, parts)) for parts in fitted["trees"]]
        start = np.array(fitted["start"])[:, None]

        def score(bins: np.ndarray) -> np.ndarray:
            return probabilities(sum((trees.scores(bins) for trees in rounds), np.tile(start, len(bins)))).T

        return score
