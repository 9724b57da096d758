"""Test that boosting optimizations for large shards preserve leaf assignments and sums."""

import numpy as np
import pytest
from hearthmark.models.trees import Binning, Tree


@pytest.mark.parametrize(
    "depth, width, rows", [(4, 40, 3000), (3, 300, 3000), (7, 9, 50)]
)
def test_row_wise_and_columnar_leaf_assignments_match(depth, width, rows):
    rng = np.random.default_rng(0)
    num_nodes = 2 ** (depth + 1) - 1
    binning = Binning({"x": list(range(width - 1))}, {})
    nodes = np.zeros(num_nodes, binning.node_type)
    node_ids = np.arange(num_nodes)
    nodes["left"], nodes["depth"] = np.where(
        node_ids < num_nodes // 2, 2 * node_ids + 1, node_ids
    ), np.log2(node_ids + 1)
    nodes["feature"] = rng.integers(0, 5, num_nodes)
    right_mask = rng.random((num_nodes, width)) < 0.5
    right_mask[::2] = np.arange(width) >= rng.integers(0, width, (num_nodes, 1))[::2]
    nodes["sends_right"][: num_nodes // 2] = np.packbits(
        right_mask[: num_nodes // 2], axis=1
    )
    tree = Tree(nodes)
    bin_codes = rng.integers(0, width, (rows, 5), np.min_scalar_type(width))
    assert np.array_equal(
        tree.leaves(np.asfortranarray(bin_codes)), tree.leaves(bin_codes)
    )
    assert np.array_equal(tree._leaves_by_columns(bin_codes.T), tree.leaves(bin_codes))
