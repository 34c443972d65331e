"""A multiclass tree ensemble stored in flat arrays for vectorized batch inference within a task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from channelscope.errors import ModelError

BRANCHES = ("if_below", "if_not_below", "if_missing")
# Traversals (rows times trees) per chunk, sized to fit in the CPU cache.
WALKS_PER_CHUNK = 1 << 15


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An ensemble with one tree per class and boosting round. A class's margin sums the leaf values a row reaches.

    ``labels`` are in code point order, so taking the first highest margin breaks ties by label.
    ``categories`` lists the levels of each categorical feature; a level is encoded as its index in that list.
    A leaf is stored as a node whose branches all point to itself.
    """

    signature: tuple[str, ...]
    labels: tuple[str, ...]
    categories: Mapping[str, Sequence[str]]
    depth: int
    tree_root: np.ndarray
    tree_class: np.ndarray
    tree_round: np.ndarray
    node_feature: np.ndarray
    node_threshold: np.ndarray
    node_children: np.ndarray
    node_value: np.ndarray

    @classmethod
    def from_trees(
        cls,
        signature: Sequence[str],
        trees: Sequence[Mapping],
        categories: Mapping[str, Sequence[str]] | None = None,
    ) -> TreeEnsemble:
        """Build an ensemble from trees in the model registry's format."""
        if not trees:
            raise ModelError("the model has no trees")
        trees = sorted(trees, key=lambda tree: (tree["class_label"], tree["round_no"]))
        labels = sorted({tree["class_label"] for tree in trees})
        feature_indices = {name: index for index, name in enumerate(signature)}
        class_codes = {label: code for code, label in enumerate(labels)}
        roots, nodes, children = [], [], []
        for tree in trees:
            roots.append(len(nodes))
            for node in tree["nodes"]:
                is_leaf = node["feature"] is None
                if not is_leaf and node["feature"] not in feature_indices:
                    raise ModelError(
                        f"a tree tests {node['feature']}, which is not in the model's signature"
                    )
                children.append(
                    [
                        len(nodes) if is_leaf else roots[-1] + node[branch]
                        for branch in BRANCHES
                    ]
                )
                nodes.append(node)
        return cls(
            signature=tuple(signature),
            labels=tuple(labels),
            categories=dict(categories or {}),
            depth=_max_tree_depth(np.array(roots), np.array(children)),
            tree_root=np.array(roots),
            tree_class=np.array([class_codes[tree["class_label"]] for tree in trees]),
            tree_round=np.array([tree["round_no"] for tree in trees]),
            node_feature=np.array(
                [feature_indices.get(node["feature"], 0) for node in nodes]
            ),
            node_threshold=np.array(
                [node.get("threshold") for node in nodes], dtype=float
            ),
            node_children=np.array(children),
            node_value=np.array([node["node_value"] for node in nodes], dtype=float),
        )

    @property
    def numeric_features(self) -> list[str]:
        return [name for name in self.signature if name not in self.categories]

    def split_counts(self) -> list[int]:
        """Return the number of nodes that split on each feature, in signature order."""
        is_split = self.node_children[:, 0] != np.arange(len(self.node_children))
        return np.bincount(
            self.node_feature[is_split], minlength=len(self.signature)
        ).tolist()

    def chunks(self, row_count: int) -> Iterator[slice]:
        chunk_size = max(1, WALKS_PER_CHUNK // len(self.tree_root))
        return (
            slice(start, start + chunk_size)
            for start in range(0, row_count, chunk_size)
        )

    def walk(
        self, matrix: np.ndarray, row_indices: np.ndarray, roots: np.ndarray
    ) -> list[np.ndarray]:
        """Traverse the trees from ``roots`` for the given matrix rows and return the nodes visited at each level."""
        flat_matrix = matrix.ravel()
        offsets = row_indices * matrix.shape[1]
        flat_children = self.node_children.ravel()
        path = [np.broadcast_arrays(roots, row_indices)[0]]
        for _ in range(self.depth):
            nodes = path[-1]
            values = flat_matrix.take(offsets + self.node_feature.take(nodes))
            branch = (~(values < self.node_threshold.take(nodes))).view(
                np.int8
            ) + np.isnan(values)
            path.append(flat_children.take(len(BRANCHES) * nodes + branch))
        return path

    def walk_all(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Run ``walk`` for every row and tree. Each level has shape (rows, trees)."""
        return self.walk(matrix, np.arange(len(matrix))[:, None], self.tree_root)

    def margins_at(self, leaves: np.ndarray) -> np.ndarray:
        """Compute margins of shape (rows, classes) from the leaf that each row reached in each tree."""
        class_offsets = np.searchsorted(self.tree_class, np.arange(len(self.labels)))
        return np.add.reduceat(self.node_value.take(leaves), class_offsets, axis=1)

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Compute (rows, classes) margins for a matrix with one column per signature feature and NaN for missing values."""
        margins = np.empty((len(matrix), len(self.labels)))
        for chunk in self.chunks(len(matrix)):
            margins[chunk] = self.margins_at(self.walk_all(matrix[chunk])[-1])
        return margins


def _max_tree_depth(roots: np.ndarray, children: np.ndarray) -> int:
    level_nodes = roots
    for depth in range(len(children)):
        split_nodes = level_nodes[children[level_nodes, 0] != level_nodes]
        if not len(split_nodes):
            return depth
        level_nodes = np.unique(children[split_nodes])
    raise ModelError("a tree has a cycle")
