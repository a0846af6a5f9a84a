"""Vantage-point trees for Hamming distance search over 64-bit fingerprints."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

EMPTY_POINTS = np.empty(0, np.uint64)

_VANTAGE_CANDIDATES = 4
_VANTAGE_SAMPLE_SIZE = 512
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Leaf:
    number: int
    points: np.ndarray


@dataclass(frozen=True)
class Branch:
    """Internal node: ``inner`` holds the points within ``radius`` of ``vantage``, and ``outer`` the rest."""

    vantage: np.uint64
    radius: int
    inner: "Leaf | Branch"
    outer: "Leaf | Branch"


def build_tree(
    points: np.ndarray, leaf_size: int, keep_points: bool = True
) -> Leaf | Branch:
    """Recursively split distinct points at the median distance until each leaf has at most ``leaf_size``."""
    leaf_ids = count()

    def build_subtree(points: np.ndarray) -> Leaf | Branch:
        if len(points) <= leaf_size:
            return Leaf(next(leaf_ids), points if keep_points else EMPTY_POINTS)
        vantage = _select_vantage_point(points)
        distances = np.bitwise_count(points ^ vantage)
        cum_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cum_counts - len(points)).argmin())
        is_inner = distances <= radius
        return Branch(
            vantage,
            radius,
            build_subtree(points[is_inner]),
            build_subtree(points[~is_inner]),
        )

    return build_subtree(np.sort(points))


def route_to_leaves(
    tree: Leaf | Branch,
    local_points: np.ndarray,
    boundary_queries: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf with the local points assigned to it and the boundary queries that must search it.

    By the triangle inequality, two points within ``max_distance`` of each other differ by at most that
    much in their distances to a vantage point, so queries prune branches beyond that bound. A local
    point just inside a boundary also queries the outer subtree. The reverse isn't needed, so each
    pair is compared in only one leaf.
    """
    if not len(local_points) and not len(boundary_queries):
        return
    if isinstance(tree, Leaf):
        yield tree, local_points, boundary_queries
        return
    local_dist = np.bitwise_count(local_points ^ tree.vantage)
    query_dist = np.bitwise_count(boundary_queries ^ tree.vantage)
    is_inner = local_dist <= tree.radius
    outer_queries = [
        boundary_queries[query_dist > tree.radius - max_distance],
        local_points[is_inner & (local_dist > tree.radius - max_distance)],
    ]
    yield from route_to_leaves(
        tree.inner,
        local_points[is_inner],
        boundary_queries[query_dist <= tree.radius + max_distance],
        max_distance,
    )
    yield from route_to_leaves(
        tree.outer, local_points[~is_inner], np.concatenate(outer_queries), max_distance
    )


def find_close_pairs(
    tree: Leaf | Branch,
    local_points: np.ndarray,
    boundary_queries: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield batches of (query point, tree point) pairs within ``max_distance`` bits, excluding self-matches."""
    for leaf, *point_arrays in route_to_leaves(
        tree, local_points, boundary_queries, max_distance
    ):
        queries = np.concatenate(point_arrays)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            matches = np.flatnonzero(
                np.bitwise_count(batch[:, None] ^ leaf.points) <= max_distance
            )
            if len(matches):
                rows, columns = np.divmod(matches, len(leaf.points))
                pairs = np.column_stack((batch[rows], leaf.points[columns]))
                yield pairs[pairs[:, 0] != pairs[:, 1]]


def _select_vantage_point(points: np.ndarray) -> np.uint64:
    """Select the candidate with the highest distance variance, to minimize points near the split boundary."""
    candidates = points[:: -(-len(points) // _VANTAGE_CANDIDATES)]
    sample = points[:: -(-len(points) // _VANTAGE_SAMPLE_SIZE)]
    return candidates[
        np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
    ]
