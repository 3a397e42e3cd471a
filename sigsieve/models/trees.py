"""Evaluate decision trees that are stored as lists of nodes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as one array per node field, with the root at index 0.

    A row goes to ``left_child`` if its value at index ``feature`` is at most ``threshold``, and
    otherwise to ``right_child``. A leaf has feature -1 and outputs its ``value``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: Mapping[str, Sequence], weight: float = 1.0) -> "Tree":
        """Build a tree from columns of node fields, multiplying leaf values by ``weight``."""
        return cls(
            feature=np.asarray(nodes["feature"], np.intp),
            threshold=np.asarray(nodes["threshold"], float),
            left_child=np.asarray(nodes["left_child"], np.intp),
            right_child=np.asarray(nodes["right_child"], np.intp),
            value=np.asarray(nodes["value"], float) * weight,
        )

    def levels(self) -> list[np.ndarray]:
        """Return the indices of the split nodes at each depth, starting from the root."""
        levels, nodes = [], np.zeros(1, np.intp)
        while (splits := nodes[self.feature[nodes] >= 0]).size:
            if len(levels) == len(self.feature):
                raise ValueError("The nodes form a cycle, not a tree")
            levels.append(splits)
            nodes = np.union1d(self.left_child[splits], self.right_child[splits])
        return levels

    def moves(self) -> np.ndarray:
        """Return the transition table: node n's left child at 2n and its right child at 2n + 1.

        Leaves point to themselves.
        """
        children = np.column_stack([self.left_child, self.right_child])
        node_indices = np.arange(len(children))[:, None]
        return np.where(self.feature[:, None] < 0, node_indices, children).ravel()


def sum_leaf_values(
    trees: Sequence[Tree], vector: Column, running: bool = False
) -> Column:
    """Sum a complete vector's leaf values across trees, or return cumulative sums if ``running``.

    A null vector returns null. Traversal is vectorised over each Arrow batch, one level at a time.
    As nested SQL conditions, even 30 small trees would exceed what Spark can compile.
    """
    # The UDF closure captures only plain arrays, so executors do not need this package installed.
    tree_arrays = [
        (
            np.maximum(tree.feature, 0),
            tree.threshold,
            tree.moves(),
            tree.value,
            len(tree.levels()),
        )
        for tree in trees
    ]
    min_length = 1 + max(int(tree.feature.max()) for tree in trees)

    @arrow_udf("array<double>" if running else "double")
    def traverse_trees(vectors: pa.Array) -> pa.Array:
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        lengths = vectors.value_lengths().drop_null().to_numpy()
        if (lengths < min_length).any():
            raise ValueError(
                f"The trees need vectors of at least {min_length} elements"
            )
        elements = vectors.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths, dtype=np.intp) - lengths
        sums = [np.zeros(len(starts))]
        for feature, threshold, transitions, value, depth in tree_arrays:
            node = np.zeros(len(starts), np.intp)
            for _ in range(depth):
                goes_right = elements.take(
                    starts + feature.take(node)
                ) > threshold.take(node)
                node = transitions.take(2 * node + goes_right)
            sums.append((sums[-1] if running else sums.pop()) + value.take(node))
        if running:
            offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(tree_arrays)
            result = pa.ListArray.from_arrays(
                offsets, np.column_stack(sums[1:]).ravel()
            )
        else:
            result = pa.array(sums[-1])
        return result.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))

    return traverse_trees(vector)
