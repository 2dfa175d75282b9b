"""Executor-side k-d tree with vectorised batch queries, used by the nearest-neighbour join."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 8

# Also search boxes this far outside the search radius, because their targets may tie once distances are rounded.
_DISTANCE_TOLERANCE = 2e-9
_POINT_BATCH_SIZE = 2048


class BoxTree(NamedTuple):
    """A k-d tree of bounding boxes in heap order: node 1 is the root, and node n has children 2n and 2n + 1.

    ``sites`` (padded with NaN) and ``ids`` hold each leaf's targets. Unless the root is the only node, every box holds
    at least ``k`` targets, so its farthest corner gives an upper bound on the distance to a point's k-th nearest target.
    """

    k: int
    sites: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, sites: np.ndarray, ids: np.ndarray, k: int) -> "BoxTree":
        """Build the tree by repeatedly splitting the targets at the median of their bounding box's longest axis."""
        retained_idx = _lowest_ids_per_site(sites, ids, k)
        sites, ids = (
            (sites[retained_idx], ids[retained_idx])
            if len(retained_idx)
            else (np.full((1, sites.shape[1]), np.nan), np.zeros(1))
        )
        n_sites = len(sites)
        site_idx = np.arange(len(sites))
        depth = max(n_sites // max(LEAF_SIZE, k), 1).bit_length() - 1
        for level in range(depth + 1):
            offsets = (np.arange(2**level) * n_sites) >> level
            node = np.repeat(np.arange(2**level), np.diff(offsets, append=n_sites))
            low = np.minimum.reduceat(sites, offsets)
            high = np.maximum.reduceat(sites, offsets)
            if level < depth:
                axis = (high - low).argmax(axis=1)[node]
                extent = (high - low).max(axis=1)[node]
                order = np.argsort(
                    2 * node
                    + (sites[site_idx, axis] - low[node, axis])
                    / np.maximum(extent, 1e-300)
                )
                sites, ids = sites.take(order, axis=0), ids[order]
        shape = (2**depth, max(-(-n_sites >> depth), k))
        leaf_sites = np.full((*shape, sites.shape[1]), np.nan)
        leaf_ids = np.zeros(shape, dtype=np.int64)
        (
            leaf_sites[node, site_idx - offsets[node]],
            leaf_ids[node, site_idx - offsets[node]],
        ) = (sites, ids)
        return cls(
            k,
            leaf_sites,
            leaf_ids,
            _build_heap(low, np.minimum),
            _build_heap(high, np.maximum),
        )

    def widened(self, leaf: np.ndarray, low: np.ndarray, high: np.ndarray) -> "BoxTree":
        """Return a copy of the tree with the bounds of the given leaves expanded to cover the given boxes."""
        lows = self.low[len(self.sites) :].copy()
        highs = self.high[len(self.sites) :].copy()
        lows[leaf], highs[leaf] = np.fmin(lows[leaf], low), np.fmax(highs[leaf], high)
        return self._replace(
            low=_build_heap(lows, np.minimum), high=_build_heap(highs, np.maximum)
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point, found by greedily descending to the nearer child."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(len(self.sites).bit_length() - 1):
            node = 2 * node + (
                self._gap(points, 2 * node + 1) < self._gap(points, 2 * node)
            )
        return node - len(self.sites)

    def reachable(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, leaf) index pairs where the leaf may contain one of the point's k nearest targets."""
        radius = np.sort(
            _euclidean_norm(self.sites[self.home(points)] - points[:, None]), axis=1
        )[:, self.k - 1]
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(len(self.sites).bit_length() - 1):
            point_idx = np.repeat(point_idx, 2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            coords = points.take(point_idx, axis=0)
            far_corner = np.maximum(
                coords - self.low.take(node, axis=0),
                self.high.take(node, axis=0) - coords,
            )
            np.minimum.at(radius, point_idx, _euclidean_norm(far_corner))
            within_radius = (
                self._gap(coords, node) <= radius[point_idx] + _DISTANCE_TOLERANCE
            )
            point_idx = point_idx[within_radius]
            node = node[within_radius]
        return point_idx, node - len(self.sites)

    def nearest(
        self, points: np.ndarray, decimals: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point index, target id and distance for each point's k nearest targets, by distance and then id."""
        results = []
        for start in range(0, max(len(points), 1), _POINT_BATCH_SIZE):
            batch = points[start : start + _POINT_BATCH_SIZE]
            point_idx, leaf = self.reachable(batch)
            distances = _euclidean_norm(self.sites[leaf] - batch[point_idx, None])
            pair_idx, slot = np.nonzero(~np.isnan(distances))
            point_idx = point_idx[pair_idx] + start
            target_id = self.ids[leaf[pair_idx], slot]
            distance = distances[pair_idx, slot]
            order = np.lexsort(
                (target_id, distance_sort_keys(distance, decimals), point_idx)
            )
            top_k = order[
                np.arange(len(order)) - np.searchsorted(point_idx, point_idx) < self.k
            ]
            results.append((point_idx[top_k], target_id[top_k], distance[top_k]))
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def _gap(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        return _euclidean_norm(
            points
            - np.clip(points, self.low.take(node, axis=0), self.high.take(node, axis=0))
        )


def distance_sort_keys(distances: np.ndarray, decimals: int | None) -> np.ndarray:
    """Return distances scaled by ``10**decimals`` and rounded half up, or unchanged if ``decimals`` is None."""
    return distances if decimals is None else np.floor(distances * 10.0**decimals + 0.5)


def to_matrix(locations: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert the non-null coordinate lists to a matrix with one row per location."""
    lists = (
        locations.combine_chunks()
        if isinstance(locations, pa.ChunkedArray)
        else locations
    )
    return lists.flatten().to_numpy().reshape(-1, dimensions)


def group_by_location(
    locations: pa.Array, point_idx: np.ndarray, values: pa.Array
) -> pa.Array:
    """Group ``values`` into one list per location. ``point_idx`` must be sorted and indexes the non-null locations."""
    row_idx = np.flatnonzero(locations.is_valid().to_numpy(zero_copy_only=False))[
        point_idx
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(len(locations) + 1)).astype(np.int32), values
    )


def _lowest_ids_per_site(sites: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    order = np.lexsort((ids, *sites.T))
    return np.concatenate(
        [order[:k], order[k:][(sites[order[k:]] != sites[order[:-k]]).any(axis=1)]]
    )


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(component * component for component in np.moveaxis(vectors, -1, 0))
    )


def _build_heap(leaves: np.ndarray, merge_bounds: np.ufunc) -> np.ndarray:
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, merge_bounds(levels[0][0::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])
