"""Load trees from a table with the ``model_nodes`` schema (one row per node)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.models.trees import Trees

# Models are sent to every task. At 40 bytes per node, this limit keeps them under 100 MB.
MAX_NODES = 2_000_000


def collect_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect the nodes to the driver as an Arrow table, raising ``ValueError`` if the count exceeds ``MAX_NODES``."""
    nodes = nodes_df.limit(MAX_NODES + 1).toArrow()
    if len(nodes) > MAX_NODES:
        raise ValueError(f"expected at most {MAX_NODES} tree nodes")
    return nodes


def rebuild_trees(nodes: pa.Table, feature_names: Sequence[str]) -> Trees:
    """Rebuild the trees breadth-first. Each root must be node 0; other nodes can be numbered in any order."""
    feature_index = {name: idx for idx, name in enumerate(feature_names)}
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    tree_key = columns["tree_no"].astype(np.int64) << 32
    keys = tree_key + columns["node_no"]
    children = np.searchsorted(
        keys,
        np.column_stack(
            [tree_key + columns["left_no"], tree_key + columns["right_no"]]
        ),
    )

    rows = np.flatnonzero(columns["node_no"] == 0)
    trees = Trees.seedlings(len(rows))
    frontier = trees.roots
    while len(rows):
        trees.value[frontier], trees.cover[frontier] = (
            columns["leaf_value"][rows],
            columns["cover"][rows],
        )
        is_internal = ~columns["is_leaf"][rows]
        rows = rows[is_internal]
        features = [feature_index[name] for name in columns["feature_name"][rows]]
        left = trees.split(
            frontier[is_internal], features, columns["split_value"][rows]
        )
        frontier, rows = (
            np.column_stack([left, left + 1]).ravel(),
            children[rows].ravel(),
        )
    return trees
