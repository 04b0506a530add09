"""Exact Shapley values for boosted trees (TreeSHAP; Lundberg, Erion and Lee 2018).

An excluded feature is marginalised by weighting both branches by their share of the training rows. A leaf's
contribution to each feature then depends only on which of its few path conditions a customer satisfies, so the
contributions are precomputed once per leaf and explaining a batch of customers is a table lookup (Yang 2021).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Row, SparkSession

from liftledger.learners.trees import TreeModel


@dataclass(frozen=True)
class _Leaf:
    """A leaf, reached if ``lower < value <= upper`` for all its features.

    The columns of ``table`` are indexed by the bitmask of satisfied conditions.
    """

    features: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    table: np.ndarray


@dataclass(frozen=True)
class TreeExplainer:
    """Decomposes a regression ensemble's prediction into its training mean (``baseline``) and feature contributions."""

    baseline: float
    leaves: list[_Leaf]

    @classmethod
    def of(cls, spark: SparkSession, model: TreeModel) -> "TreeExplainer":
        nodes = {(node.tree, node.node): node for node in model.nodes(spark).collect()}
        baseline, leaves = 0.0, []
        for tree_id, weight in enumerate(model.ensemble.treeWeights):
            for value, conditions in _iter_leaf_paths(nodes, nodes[tree_id, 0], {}):
                lower, upper, cover_ratios = np.reshape(
                    list(conditions.values()), (-1, 3)
                ).T
                baseline += weight * value * cover_ratios.prod()
                if conditions:
                    table = weight * value * _build_shapley_table(cover_ratios)
                    leaves.append(
                        _Leaf(np.array(list(conditions)), lower, upper, table)
                    )
        return cls(baseline, leaves)

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the Shapley value of each feature for each row of a customers-by-features matrix."""
        values = np.ascontiguousarray(feature_matrix.T)
        shap_values = np.zeros_like(values)

        @cache
        def is_in_bounds(feature: int, lower: float, upper: float) -> np.ndarray:
            return ((values[feature] > lower) & (values[feature] <= upper)).view(
                np.uint8
            )

        for leaf in self.leaves:
            bitmask = np.zeros(
                len(feature_matrix), np.min_scalar_type(leaf.table.shape[1] - 1)
            )
            for condition in zip(
                leaf.features[::-1], leaf.lower[::-1], leaf.upper[::-1], strict=True
            ):
                bitmask += bitmask + is_in_bounds(*condition)
            indices = bitmask.astype(np.intp)
            for feature, shap_by_bitmask in zip(leaf.features, leaf.table, strict=True):
                shap_values[feature] += shap_by_bitmask.take(indices)
        return shap_values.T


_Nodes = dict[tuple[int, int], Row]
_Conditions = dict[int, tuple[float, float, float]]


def _iter_leaf_paths(
    nodes: _Nodes, node: Row, conditions: _Conditions
) -> Iterator[tuple[float, _Conditions]]:
    """Yield each leaf's value and path conditions: per feature, its bounds and the share of training rows in them."""
    if node.feature < 0:
        yield node.value, conditions
        return
    lower, upper, cover_ratio = conditions.get(node.feature, (-math.inf, math.inf, 1.0))
    branches = (
        (node.left, lower, min(upper, node.threshold)),
        (node.right, max(lower, node.threshold), upper),
    )
    for child_id, *bounds in branches:
        child = nodes[node.tree, child_id]
        child_condition = (*bounds, cover_ratio * child.customers / node.customers)
        yield from _iter_leaf_paths(
            nodes, child, {**conditions, node.feature: child_condition}
        )


def _build_shapley_table(cover_ratios: np.ndarray) -> np.ndarray:
    """Compute Shapley values for the probability of reaching a leaf, indexed by feature and condition bitmask.

    The probability is a product over the features, so each Shapley value is the integral of its partial derivative
    along the line from no features known to all known (Owen 1972), which Gauss-Legendre quadrature gives exactly.
    """
    n_features = len(cover_ratios)
    delta = (
        np.arange(2**n_features) >> np.arange(n_features)[:, None] & 1
    ) - cover_ratios[:, None]
    points, weights = np.polynomial.legendre.leggauss(n_features)
    factors = cover_ratios[:, None, None] + delta[:, :, None] * (points + 1) / 2
    return delta * (factors.prod(axis=0) / factors @ weights / 2)
