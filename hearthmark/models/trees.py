"""Regression trees and boosted tree models over binned features."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa

from hearthmark.models.ensemble import Ensemble, to_filled_array, level_indices
from hearthmark.operators import recipes

# For small trees and large batches, column-wise comparisons are faster than per-row traversal.
_COMPARED_NODES = 64
_COMPARED_HOMES_PER_NODE = 256
_COMPARED_TURNS = 12


@dataclass(frozen=True)
class Binning:
    """Encodes values as integer bin codes. A numeric value's code is the number of edges below it,
    with nulls in the lowest bin; a level's code is its index, with unknown levels in the last.
    """

    edges: dict[str, list[float]]
    levels: dict[str, list[str]]

    @cached_property
    def features(self) -> list[str]:
        return [*self.edges, *self.levels]

    @cached_property
    def sizes(self) -> list[int]:
        return [
            len(values) + 1 for values in (*self.edges.values(), *self.levels.values())
        ]

    @cached_property
    def width(self) -> int:
        return max(self.sizes, default=1)

    def encode(self, feature: str, values: pa.Array) -> np.ndarray:
        if feature in self.edges:
            codes = np.searchsorted(
                self.edges[feature], to_filled_array(values, -np.inf)
            )
        else:
            codes = level_indices(values, self.levels[feature])
        return codes.astype(np.min_scalar_type(self.width - 1))

    @cached_property
    def node_type(self) -> np.dtype:
        """The structured node dtype. ``sends_right`` is a bitmask over the split feature's bins."""
        scalar_fields = {
            "feature": "i2",
            "depth": "i2",
            "left": "i4",
            "value": "f8",
            "cover": "i8",
            "gain": "f4",
        }
        return np.dtype(
            [*scalar_fields.items(), ("sends_right", "u1", (-(-self.width // 8),))]
        )


@dataclass(frozen=True)
class Tree:
    """An array-backed tree rooted at node 0. A split's children are at ``left`` and ``left + 1``,
    always after their parent; a leaf's ``left`` points to itself."""

    nodes: np.ndarray

    @property
    def splits(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["left"] != np.arange(len(self.nodes)))

    @property
    def height(self) -> int:
        return int(np.ptp(self.nodes["depth"]))

    @property
    def sends_right(self) -> np.ndarray:
        return np.unpackbits(self.nodes["sends_right"], axis=1)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``codes``."""
        if len(self.nodes) == 1:
            return np.zeros(len(codes), np.intp)
        is_column_major = codes.flags.f_contiguous
        max_nodes = min(_COMPARED_NODES, len(codes) // _COMPARED_HOMES_PER_NODE)
        if is_column_major and len(self.nodes) <= max_nodes:
            return self._leaves_by_columns(codes.T)
        feature, left = (
            self.nodes[name].astype(np.intp) for name in ("feature", "left")
        )
        children = left[:, None] + self.sends_right
        row_stride, column_stride = (
            (1, len(codes)) if is_column_major else (codes.shape[1], 1)
        )
        row_starts = np.arange(len(codes)) * row_stride
        offsets = feature * column_stride
        flat_codes = codes.ravel("F" if is_column_major else "C")
        node_ids = children[0].take(codes[:, feature[0]])
        for _ in range(self.height - 1):
            split_codes = flat_codes.take(row_starts + offsets.take(node_ids))
            node_ids = children.take(node_ids * children.shape[1] + split_codes)
        return node_ids

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.nodes["value"].take(self.leaves(codes))

    def _leaves_by_columns(self, columns: np.ndarray) -> np.ndarray:
        """Find leaf indices bottom-up, computing the leaf each row would reach from each split."""
        leaf_ids = list(np.arange(len(self.nodes), dtype=np.uint8))
        for node, feature, left, sends_right, boundaries in reversed(self._rules):
            column = columns[feature]
            if 0 < len(boundaries) <= _COMPARED_TURNS:
                goes_right = column >= boundaries[0]
                for boundary in boundaries[1:]:
                    goes_right ^= column >= boundary
            else:
                goes_right = sends_right.take(column)
            leaf_ids[node] = leaf_ids[left] ^ goes_right.view(np.uint8) * (
                leaf_ids[left] ^ leaf_ids[left + 1]
            )
        return leaf_ids[0].astype(np.intp)

    @cached_property
    def _rules(self) -> list[tuple]:
        """One tuple per split: node, feature, left child, direction per bin, and the bin codes at
        which the direction flips."""
        splits = self.splits
        directions = self.sends_right[splits]
        boundaries = [
            row.nonzero()[0].tolist()
            for row in np.diff(directions, prepend=np.uint8(0))
        ]
        feature, left = (
            self.nodes[name][splits].tolist() for name in ("feature", "left")
        )
        return list(zip(splits.tolist(), feature, left, directions, boundaries))


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    binning: Binning
    trees: list[Tree]

    @classmethod
    def from_checkpoint(cls, row: pa.StructScalar) -> Self:
        """Load a model, keeping only the trees up to the best boosting round."""
        nodes_by_tree = defaultdict(dict)
        trees_used = row["trees_used"].as_py()
        edges, levels = defaultdict(set), defaultdict(set)
        nodes = pa.RecordBatch.from_struct_array(row["nodes"].values).to_pandas()
        for node in nodes[nodes["tree"] <= trees_used].itertuples():
            nodes_by_tree[node.tree][node.node] = node
            if node.levels is not None:
                levels[node.feature].update(node.levels)
            elif not math.isnan(node.threshold):
                edges[node.feature].add(node.threshold)
        binning = Binning(
            {name: sorted(thresholds) for name, thresholds in edges.items()},
            {name: sorted(feature_levels) for name, feature_levels in levels.items()},
        )
        trees = [
            _deserialize_tree(nodes_by_tree[tree_id], binning)
            for tree_id in sorted(nodes_by_tree)
        ]
        return cls(row["bias"].as_py(), binning, trees)

    def to_checkpoint(self) -> dict:
        nodes = [
            {"tree": tree_id, **node}
            for tree_id, tree in enumerate(self.trees, 1)
            for node in _serialize_tree(tree, self.binning)
        ]
        return {"bias": self.bias, "trees_used": len(self.trees), "nodes": nodes}

    @property
    def features(self) -> list[str]:
        return self.binning.features

    @property
    def levels(self) -> dict[str, list[str]]:
        return self.binning.levels

    def encode(self, feature: str, values: pa.Array) -> np.ndarray:
        return self.binning.encode(feature, values)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        inputs = np.asfortranarray(inputs)
        return sum(
            (tree.predict(inputs) for tree in self.trees),
            np.full(len(inputs), self.bias),
        )

    def splitting_on(self, features: Collection[str]) -> "BoostedTrees":
        """Return a zero-bias model with only the trees that split on any of ``features``."""
        tree_mask = (not used.isdisjoint(features) for used in self._used_by_tree)
        return BoostedTrees(0.0, self.binning, list(compress(self.trees, tree_mask)))

    @cached_property
    def _used_by_tree(self) -> list[set[str]]:
        indices_by_tree = (tree.nodes["feature"][tree.splits] for tree in self.trees)
        return [
            {self.features[index] for index in indices} for indices in indices_by_tree
        ]


class TreeEnsemble(Ensemble):
    table = "tree_checkpoints"
    model_type = BoostedTrees
    base_recipe = recipes.BOOSTING_RECIPE


def _deserialize_tree(nodes_by_id: dict[int, tuple], binning: Binning) -> Tree:
    """Build a tree in breadth-first order from root node 0; other node IDs may be arbitrary."""
    queue, nodes = [(nodes_by_id[0], 0)], []
    sends_right = np.zeros((len(nodes_by_id), binning.width), bool)
    for (node, depth), goes_right in zip(queue, sends_right):
        name = node.feature
        if math.isnan(node.left_node):
            nodes.append((0, depth, len(nodes), node.leaf_value, node.cover, 0, 0))
            continue
        if name in binning.edges:
            goes_right[bisect_right(binning.edges[name], node.threshold) :] = True
        else:
            goes_right[:] = True
            goes_right[
                [bisect_left(binning.levels[name], level) for level in node.levels]
            ] = False
        feature = binning.features.index(name)
        nodes.append((feature, depth, len(queue), 0, node.cover, node.gain, 0))
        queue += [
            (nodes_by_id[node.left_node], depth + 1),
            (nodes_by_id[node.right_node], depth + 1),
        ]
    tree = Tree(np.array(nodes, binning.node_type))
    tree.nodes["sends_right"] = np.packbits(sends_right[: len(nodes)], axis=1)
    return tree


def _serialize_tree(tree: Tree, binning: Binning) -> list[dict]:
    """Convert a tree to node records, numbered breadth-first regardless of growth order."""
    fields = tree.nodes[["feature", "left", "value", "cover", "gain"]].tolist()
    sends_right = tree.sends_right
    queue, records = [0], []
    for node_id in queue:
        feature, left, value, cover, gain = fields[node_id]
        node = {"node": len(records), "cover": cover}
        if left == node_id:
            node["leaf_value"] = value
        else:
            name = binning.features[feature]
            left_codes = np.flatnonzero(
                sends_right[node_id, : binning.sizes[feature]] == 0
            )
            node |= {
                "feature": name,
                "left_node": len(queue),
                "right_node": len(queue) + 1,
                "gain": gain,
            }
            if name in binning.edges:
                node["threshold"] = binning.edges[name][left_codes[-1]]
            else:
                node["levels"] = [binning.levels[name][code] for code in left_codes]
            queue += [left, left + 1]
        records.append(node)
    return records
