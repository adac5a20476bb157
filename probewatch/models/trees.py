"""Isolation tree construction and traversal within a task (Liu, Ting and Zhou, ICDM 2008).

Trees are node tables that follow ``schemas.TREE_NODE_SCHEMA``; points are ``(n, 2)`` arrays of
``FEATURES``.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

FEATURES = ("temperature", "z_score")
LEAF = "leaf"

_EULER_GAMMA = 0.5772156649
_SCORING_BATCH_SIZE = 512
_MIN_POINTS_FOR_GRID = 2_000
_MAX_GRID_ENTRIES = 8_000_000


def to_feature_matrix(table: pa.Table) -> np.ndarray:
    """Stack the feature columns into an ``(n, 2)`` array, converting nulls to NaN."""
    return np.column_stack([table[name].to_numpy() for name in FEATURES])


def expected_depth(count: np.ndarray) -> np.ndarray:
    """Return c(n), the mean depth at which a random tree isolates one of ``count`` points."""
    n = np.maximum(count, 2).astype(float)
    return np.where(
        count > 2, 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n, count - 1.0
    )


def build_trees(
    points: np.ndarray, tree_ids: range, sample_size: int, seed: int
) -> pa.Table:
    """Build all trees together, level by level, each from its own sample of the points.

    The result does not depend on the order of the points.
    """
    rng = np.random.default_rng([seed, tree_ids.start])
    size = min(sample_size, len(points))
    depth_limit = math.ceil(math.log2(size))
    samples = [
        rng.choice(len(points), size, replace=False, shuffle=False) for _ in tree_ids
    ]
    values = points[np.lexsort(points.T)].T.take(np.concatenate(samples), axis=1)

    # At each level, points are stored contiguously by node. Within a tree, the children of the
    # node at heap position p are at 2p and 2p + 1.
    tree = np.array(tree_ids)
    heap_pos = np.ones_like(tree)
    count = np.full_like(tree, size)
    levels = []
    while len(tree):
        feature, threshold = _choose_splits(values, count, rng)
        is_split = ~np.isnan(threshold) & (len(levels) < depth_limit)
        levels.append(
            (
                tree,
                heap_pos,
                np.full_like(tree, len(levels)),
                is_split,
                feature,
                threshold,
                count,
            )
        )

        node_index = np.repeat(np.arange(len(tree)), count)
        value = np.where(feature.take(node_index), values[1], values[0])
        point_threshold = np.where(is_split, threshold, np.nan).take(node_index)
        left = np.flatnonzero(value <= point_threshold)
        right = np.flatnonzero(value > point_threshold)
        values = values.take(np.concatenate([left, right]), axis=1)
        left_count = np.bincount(node_index.take(left), minlength=len(tree))[is_split]
        count = np.concatenate([left_count, count[is_split] - left_count])
        heap_pos = np.concatenate([2 * heap_pos[is_split], 2 * heap_pos[is_split] + 1])
        tree = np.tile(tree[is_split], 2)

    tree, heap_pos, depth, is_split, feature, threshold, count = map(
        np.concatenate, zip(*levels)
    )
    node_id = (tree << (depth_limit + 1)) + heap_pos
    return pa.table(
        {
            "node_id": node_id,
            "tree_id": tree,
            "node_depth": depth.astype(np.int32),
            "feature": pa.array([*FEATURES, LEAF]).take(
                np.where(is_split, feature, len(FEATURES))
            ),
            "split_value": np.where(is_split, threshold, 0.0),
            "left_id": node_id + is_split * heap_pos,
            "right_id": node_id + is_split * (heap_pos + 1),
            "sample_count": count.astype(np.int32),
        }
    )


def _choose_splits(
    values: np.ndarray, count: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a random non-constant feature and split threshold for each node.

    The threshold is NaN if every feature is constant within the node.
    """
    starts = np.cumsum(count) - count
    mins = [np.minimum.reduceat(column, starts) for column in values]
    maxs = [np.maximum.reduceat(column, starts) for column in values]
    feature_draw, fraction = rng.random((2, len(count)))
    feature = (mins[1] < maxs[1]) & ((feature_draw < 0.5) | (mins[0] == maxs[0]))
    low = np.where(feature, mins[1], mins[0])
    high = np.where(feature, maxs[1], maxs[0])
    threshold = low * (1 - fraction) + high * fraction
    # Rounding must not leave either side of the split empty.
    threshold = np.where((low <= threshold) & (threshold < high), threshold, low)
    return feature, np.where(low < high, threshold, np.nan)


def serialize_nodes(nodes: pa.Table) -> bytes:
    """Serialize a node table to Parquet bytes, for tables that store one forest per row."""
    id_columns = ("node_id", "left_id", "right_id")
    buffer = pa.BufferOutputStream()
    pq.write_table(
        nodes,
        buffer,
        compression="zstd",
        use_dictionary=["tree_id", "node_depth", "feature", "sample_count"],
        column_encoding=dict.fromkeys(id_columns, "BYTE_STREAM_SPLIT"),
        write_statistics=False,
    )
    return buffer.getvalue().to_pybytes()


def deserialize_nodes(serialized: bytes) -> pa.Table:
    """Read a node table from the bytes produced by ``serialize_nodes``."""
    return pq.ParquetFile(pa.BufferReader(serialized)).read(use_threads=False)


class ForestScorer:
    """A node table, validated and indexed for scoring.

    Raises ``ValueError`` if the nodes do not form a valid forest.
    """

    def __init__(self, nodes: pa.Table):
        feature_index = pc.index_in(nodes["feature"], pa.array([*FEATURES, LEAF]))
        children = [
            pc.index_in(nodes[side], nodes["node_id"])
            for side in ("left_id", "right_id")
        ]
        if any(
            column.null_count for column in (feature_index, *children, *nodes.columns)
        ):
            raise ValueError(
                "A node is incomplete, or names an unknown feature or child"
            )
        depth = nodes["node_depth"].to_numpy()
        count = nodes["sample_count"].to_numpy()
        self._is_split = feature_index.to_numpy() < len(FEATURES)
        self._feature = np.where(self._is_split, feature_index.to_numpy(), 0).astype(
            np.int8
        )
        self._cut = nodes["split_value"].to_numpy()
        self._tree = nodes["tree_id"].to_numpy()
        self._children = np.column_stack([side.to_numpy() for side in children])
        roots = np.flatnonzero(depth == 0)
        self._roots = roots[np.argsort(self._tree[roots])]

        is_child_depth_valid = (
            depth[self._children] == (depth + self._is_split)[:, None]
        )
        has_one_root_per_tree = np.array_equal(
            self._tree[self._roots], np.unique(self._tree)
        )
        if not (len(roots) and has_one_root_per_tree and is_child_depth_valid.all()):
            raise ValueError("The nodes do not form trees with one root each")
        self._height = depth.max()
        self._path = depth + expected_depth(count)
        self._usual_path = expected_depth(count[self._roots]).mean()

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1], or all 0.5 if each tree was built from one point."""
        if not self._usual_path:
            return np.full(len(points), 0.5)
        use_grid = len(points) >= _MIN_POINTS_FOR_GRID and self._grids is not None
        get_path_lengths = self._look_up if use_grid else self._walk_all_trees
        mean_path_length = np.empty(len(points))
        for start in range(0, len(points), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            mean_path_length[batch] = get_path_lengths(points[batch]).mean(axis=1)
        return np.exp2(-mean_path_length / self._usual_path)

    def _walk_all_trees(self, points: np.ndarray) -> np.ndarray:
        return self._walk(points, self._roots)

    def _walk(self, points: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the path length of each point in each of the given trees."""
        node = np.tile(roots, (len(points), 1))
        for _ in range(self._height):
            value = np.where(self._feature.take(node), points[:, 1:], points[:, :1])
            node = self._children.take(2 * node + (value > self._cut.take(node)))
        return self._path.take(node)

    def _look_up(self, points: np.ndarray) -> np.ndarray:
        thresholds, cells, path_lengths = self._grids
        rows, columns = (
            cells[f][np.searchsorted(thresholds[f], points[:, f])] for f in (0, 1)
        )
        return path_lengths.take(rows + columns)

    @cached_property
    def _grids(self) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray] | None:
        """Lookup tables that replace tree traversal, or None if they would be too large.

        A tree's split thresholds divide the plane into grid cells of constant path length. One
        binary search per feature over the forest's thresholds finds a point's cell in every tree.
        """

        def get_thresholds(nodes: np.ndarray) -> list[np.ndarray]:
            return [
                np.append(np.unique(self._cut[nodes & (self._feature == f)]), np.inf)
                for f in (0, 1)
            ]

        thresholds = get_thresholds(self._is_split)
        tree_thresholds = [
            get_thresholds(self._is_split & (self._tree == t))
            for t in self._tree[self._roots]
        ]
        num_entries = sum(
            len(x) * len(y) + len(thresholds[0]) + len(thresholds[1])
            for x, y in tree_thresholds
        )
        if num_entries > _MAX_GRID_ENTRIES:
            return None
        rows = []
        columns = []
        path_lengths = []
        offset = 0
        for root, (x, y) in zip(self._roots, tree_thresholds):
            corners = np.column_stack([np.repeat(x, len(y)), np.tile(y, len(x))])
            path_lengths.append(self._walk(corners, root).ravel())
            rows.append(offset + len(y) * np.searchsorted(x, thresholds[0]))
            columns.append(np.searchsorted(y, thresholds[1]))
            offset += len(corners)
        cells = [np.column_stack(axis).astype(np.int32) for axis in (rows, columns)]
        return thresholds, cells, np.concatenate(path_lengths)
