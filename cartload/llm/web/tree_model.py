"""A conditional random field (CRF) over DOM trees that labels each element as content or non-content.

The edge potential between a content element and its parent is the exponential of the sum of the element's feature
weights, with separate weights for non-content and content parents. Non-content elements have potential 1.
Upward and downward sum-product passes compute exact marginals, level by level across all trees in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from cartload.llm.web.features import FEATURE_SHAPE, FEATURE_NAMES, Region

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class Tree:
    """Each element's parent index, region and feature values. Parents precede children, and a root's parent is -1."""

    parents: Sequence[int]
    regions: Sequence[Region]
    traits: Sequence[Sequence[int]]


class Forest:
    """A batch of trees flattened into arrays. All roots share a virtual parent, at index -1, that is never content."""

    def __init__(self, trees: Iterable[Tree]) -> None:
        parents = []
        depths = []
        regions = []
        feature_values = []
        for tree in trees:
            offset = len(parents)
            for parent in tree.parents:
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
            regions += tree.regions
            feature_values += tree.traits
        self.parents = np.array(parents)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        coordinates = (
            np.array(regions)[:, None],
            np.arange(len(FEATURE_NAMES)),
            np.array(feature_values),
        )
        self.features = np.ravel_multi_index(coordinates, FEATURE_SHAPE)


@dataclass(frozen=True)
class ContentModel:
    """A CRF content classifier with one row of feature weights per parent state."""

    weights: np.ndarray

    @classmethod
    def untrained(cls) -> ContentModel:
        """Return the prior, which weakly follows markup hints, falling back to the element with most non-link text."""
        weights = np.zeros((2, *FEATURE_SHAPE))
        bias_index = FEATURE_NAMES.index("constant")
        weights[:, :, bias_index, 0] = -3
        weights[:, Region.ARTICLE_ROOT, bias_index, 0] = weights[
            1, Region.ARTICLE, bias_index, 0
        ] = 3
        weights[:, Region.UNMARKED, bias_index, 0] = -4, 0.5
        weights[0, Region.UNMARKED, FEATURE_NAMES.index("paragraph_share"), 4:] = 7
        weights[:, Region.UNMARKED, FEATURE_NAMES.index("link_share"), 4:] = -3
        return cls(weights.reshape(2, -1))

    @classmethod
    def fit(cls, forest: Forest, is_content: np.ndarray) -> ContentModel:
        """Maximise the label likelihood with AdaGrad, under a Gaussian prior centred on the `untrained` weights."""
        prior = cls.untrained().weights
        parent_is_content = np.append(is_content, False)[forest.parents]
        observed = np.stack(
            [is_content & ~parent_is_content, is_content & parent_is_content]
        )
        weights = prior.copy()
        squared_gradient_sum = np.ones_like(prior)
        features = forest.features.ravel()
        for _ in range(_TRAINING_STEPS):
            errors = np.repeat(
                observed - cls(weights).edge_marginals(forest),
                len(FEATURE_NAMES),
                axis=1,
            )
            gradient = np.stack(
                [np.bincount(features, error, prior.shape[1]) for error in errors]
            )
            gradient -= _L2_PENALTY * (weights - prior)
            squared_gradient_sum += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        return cls(weights)

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each element is content."""
        return self.edge_marginals(forest).sum(axis=0)

    def edge_marginals(self, forest: Forest) -> np.ndarray:
        """Return the joint probability that each element is content and its parent is not (row 0) or is (row 1)."""
        log_potentials = np.stack(
            [row[forest.features].sum(axis=1) for row in self.weights]
        )
        # Upward pass: accumulate from each element's subtree the log odds that it is content.
        evidence = np.zeros(len(forest.parents) + 1)
        for level in reversed(forest.levels):
            messages = np.logaddexp(0, log_potentials[:, level] + evidence[level])
            np.add.at(evidence, forest.parents[level], messages[1] - messages[0])
        # Downward pass: given its parent's state, an element depends only on its own subtree.
        joint = np.exp(-np.logaddexp(0, -log_potentials - evidence[:-1]))
        marginal = np.zeros_like(evidence)
        for level in forest.levels:
            parent_marginal = marginal[forest.parents[level]]
            joint[:, level] *= [1 - parent_marginal, parent_marginal]
            marginal[level] = joint[:, level].sum(axis=0)
        return joint
