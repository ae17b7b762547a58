"""Gradient-boosted trees that Spark evaluates as a single compact SQL expression.

The trees are oblivious: all nodes at a level share one split, so the split outcomes form the bits of the leaf index.
They are fitted by Newton steps on the logistic loss, as in Chen and Guestrin, "XGBoost" (2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class ObliviousTree:
    """A decision tree in which level i adds 2 ** i to the leaf index if feature `asked[i]` exceeds `limits[i]`."""

    asked: Sequence[int]
    limits: Sequence[int]
    leaves: Sequence[float]

    @property
    def literal(self) -> str:
        """The tree as a SQL struct literal."""
        arrays = {
            "asked": self.asked,
            "limits": self.limits,
            "leaves": [f"{leaf!r}D" for leaf in self.leaves],
        }
        fields = (
            f"array({', '.join(map(str, values))}) AS {name}"
            for name, values in arrays.items()
        )
        return f"struct({', '.join(fields)})"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to the log odds of the positive class."""

    trees: Sequence[ObliviousTree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 5
    ) -> BoostedTrees:
        """Fit the ensemble to an integer feature matrix and boolean labels."""
        unique_rows, inverse_indices = np.unique(features, axis=0, return_inverse=True)
        n_rows = np.bincount(inverse_indices)
        n_positive = np.bincount(inverse_indices, labels)
        splits = [
            (feature, threshold)
            for feature, column in enumerate(unique_rows.T)
            for threshold in np.unique(column).tolist()
        ]
        split_outcomes = np.array(
            [unique_rows[:, feature] > threshold for feature, threshold in splits],
            np.int64,
        )
        margins, trees = np.zeros(len(unique_rows)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = n_positive - n_rows * probs, n_rows * probs * (
                1 - probs
            )
            leaf_indices = np.zeros(len(unique_rows), np.int64)
            best_splits = []
            for level in range(depth):
                assignments = leaf_indices + (split_outcomes << level)
                residual_sums, hessian_sums = (
                    _sum_by_leaf(assignments, values, 2 << level)
                    for values in (residuals, hessians)
                )
                newton_steps = residual_sums / (hessian_sums + _L2_PENALTY)
                best_index = int(np.argmax((residual_sums * newton_steps).sum(axis=1)))
                leaf_indices = assignments[best_index]
                leaf_values = _LEARNING_RATE * newton_steps[best_index]
                best_splits.append(splits[best_index])
            margins += leaf_values[leaf_indices]
            trees.append(ObliviousTree(*zip(*best_splits), leaf_values.tolist()))
        return cls(trees)

    def margin(self, features: Column) -> Column:
        """Return the predicted log odds for an array column of features."""
        trees = F.expr(f"array({', '.join(tree.literal for tree in self.trees)})")

        def get_leaf_value(values: Column, tree: Column) -> Column:
            levels = range(len(self.trees[0].asked))
            index_bits = (
                (values[tree["asked"][i]] > tree["limits"][i]).cast("int") * 2**i
                for i in levels
            )
            return tree["leaves"][sum(index_bits)]

        def sum_leaf_values(values: Column) -> Column:
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(values, tree)
            )

        # Bind the features to a lambda argument to compute them once. Spark would inline a plain column in every split.
        return F.transform(F.array(features), sum_leaf_values)[0]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _sum_by_leaf(
    assignments: np.ndarray, values: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Sum `values` per leaf for each candidate assignment of rows to leaves."""
    bin_indices = assignments + n_leaves * np.arange(len(assignments))[:, None]
    return np.bincount(
        bin_indices.ravel(),
        np.tile(values, len(assignments)),
        n_leaves * len(assignments),
    ).reshape(-1, n_leaves)
