"""Boosted trees stored as NumPy arrays, so that hundreds of models are cheap to hold and send to executors."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from liftledger.learners.ensembles import Booster, Ensemble, as_ensemble


@dataclass(frozen=True)
class Tree:
    """An array-backed decision tree. The root is node 0, and split k creates nodes 2k + 1 and 2k + 2.

    ``splits`` holds each split's node, feature and highest bin sent to the left child. ``totals`` holds each node's row
    count, total weight and sum of weighted residuals.
    """

    weight: float
    splits: np.ndarray
    totals: np.ndarray

    @property
    def values(self) -> np.ndarray:
        _, weight, residuals = self.totals.T
        return np.divide(
            residuals, weight, out=np.zeros(len(weight)), where=weight != 0
        )

    def saved_nodes(self, thresholds: list[np.ndarray]) -> list[dict]:
        """Return the nodes in MLlib's persistence format. Impurity is NaN, since no split or prediction needs it."""
        paths, splits, totals, values = (
            [""],
            {},
            self.totals.tolist(),
            self.values.tolist(),
        )
        for node, feature, cut in self.splits.tolist():
            splits[node] = (
                feature,
                [float(thresholds[feature][cut])],
                [len(paths), len(paths) + 1],
            )
            paths += f"{paths[node]}0", f"{paths[node]}1"
        preorder_ids = {
            node: preorder_id
            for preorder_id, node in enumerate(np.argsort(paths).tolist())
        }
        records = []
        for node, preorder_id in preorder_ids.items():
            (row_count, weight, residuals), (feature, threshold, children) = totals[
                node
            ], splits.get(node, (-1, [], []))
            gain = sum(
                totals[child][1] * (values[child] - values[node]) ** 2 / weight
                for child in children
            )
            left, right = [preorder_ids[child] for child in children] or (-1, -1)
            records.append(
                {
                    "id": preorder_id,
                    "prediction": values[node],
                    "impurity": math.nan,
                    "impurityStats": [weight, residuals, math.nan],
                    "rawCount": int(row_count),
                    "gain": gain if children else -1.0,
                    "leftChild": left,
                    "rightChild": right,
                    "split": {
                        "featureIndex": feature,
                        "leftCategoriesOrThreshold": threshold,
                        "numCategories": -1,
                    },
                }
            )
        return records


@dataclass(frozen=True)
class Forest:
    """One model's trees, with the upper bin edges of each feature in ``thresholds``."""

    trees: list[Tree]
    thresholds: list[np.ndarray]

    def as_ensemble(self, spark: SparkSession, booster: Booster) -> Ensemble:
        """Convert the forest to an MLlib model."""
        nodes = [tree.saved_nodes(self.thresholds) for tree in self.trees]
        weights = [tree.weight for tree in self.trees]
        return as_ensemble(spark, booster, len(self.thresholds), nodes, weights)

    def predict(self, feature_matrix: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the tree predictions for the given rows of a dense feature matrix."""
        offsets = np.cumsum([0, *map(len, self.thresholds)])
        bin_edges = np.concatenate(self.thresholds)
        flat_values = feature_matrix.T.ravel()
        predictions = np.zeros(len(row_idx))
        for tree in self.trees:
            (split_nodes, features, cuts), num_nodes = tree.splits.T, len(tree.totals)
            # Each leaf is its own left child and has an infinite threshold, so rows that reach it stay there.
            left_child = np.arange(num_nodes)
            col_offset = np.zeros(num_nodes, np.intp)
            threshold = np.full(num_nodes, np.inf)
            left_child[split_nodes], col_offset[split_nodes] = np.arange(
                1, num_nodes, 2
            ), features * len(feature_matrix)
            threshold[split_nodes], node_ids = bin_edges[
                offsets[features] + cuts
            ], np.zeros(len(row_idx), np.intp)
            # The last node has the maximum depth, so walking from it to the root iterates once per level.
            node = num_nodes - 1
            while node:
                node_ids = left_child.take(node_ids) + (
                    flat_values.take(col_offset.take(node_ids) + row_idx)
                    > threshold.take(node_ids)
                )
                node = split_nodes[(node - 1) // 2]
            predictions += (tree.weight * tree.values).take(node_ids)
        return predictions
