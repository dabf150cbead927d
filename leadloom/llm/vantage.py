"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Each node splits fingerprints at a radius around its vantage point. By the triangle inequality, two fingerprints
within ``reach`` of each other differ by at most ``reach`` in their distance to that point. A fingerprint further
than ``reach`` from the boundary therefore has no match on the other side, and that branch is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_PAIRS = 1 << 17
ALL_BITS = np.uint64(2**64 - 1)

_TOLERATED_IMBALANCE = 0.15


@dataclass(frozen=True)
class ShardTree:
    """Top levels of a tree, with shards as leaves. Node ``n`` has inner child ``2n`` and outer child ``2n + 1``.

    A tree may cover only the pairs that match exactly on one block of bits. A node that measures distance on
    that block alone never separates such a pair, so its children need not overlap. If the block cannot give a
    balanced split, as in a dense cluster of near-duplicates, the node falls back to all bits.
    """

    depth: int
    vantages: np.ndarray
    radii: np.ndarray
    measured: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, depth: int, block_mask: np.uint64 = ALL_BITS
    ) -> "ShardTree":
        """Build ``depth`` levels from a sample of distinct fingerprints. The sample affects only shard balance."""
        size = 1 << depth
        rng = np.random.default_rng(0)
        points_by_node = {1: sample}
        vantages = np.zeros(size, np.uint64)
        radii = np.full(size, 32, np.int16)
        masks = np.full(size, ALL_BITS)
        for node in range(1, size):
            points = points_by_node.pop(node)
            is_inner = np.ones(len(points), bool)
            for mask in (
                (block_mask, block_mask, block_mask, ALL_BITS)
                if len(points) > 1
                else ()
            ):
                masks[node], (vantages[node], radii[node]) = mask, _choose_split(
                    points & mask, rng
                )
                is_inner = (
                    _hamming_distances(points & mask, vantages[node]) <= radii[node]
                )
                if abs(is_inner.mean() - 0.5) <= _TOLERATED_IMBALANCE:
                    break
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[is_inner],
                points[~is_inner],
            )
        return cls(depth, vantages, radii, masks)

    def shards_within(
        self, points: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(point, shard)`` indices, in point order, for every shard that may contain a match.

        A ``reach`` of 0 returns only each point's own shard.
        """
        point_indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            masks = self.measured[nodes]
            margins = (
                _hamming_distances(points[point_indices] & masks, self.vantages[nodes])
                - self.radii[nodes]
            )
            overlap = np.where(masks == ALL_BITS, reach, 0)
            parent_indices, branches = np.nonzero(
                np.column_stack([margins <= overlap, margins > -overlap])
            )
            point_indices = point_indices[parent_indices]
            nodes = 2 * nodes[parent_indices] + branches
        return point_indices, nodes - (1 << self.depth)


def build_shard_trees(sample: np.ndarray, depth: int, reach: int) -> list[ShardTree]:
    """Build trees that together cover every pair within ``reach``, minimising fingerprint replication.

    With a single tree over all bits, overlap compounds at each level. A close pair matches exactly on at least one
    of ``reach + 1`` disjoint blocks, so with many shards, one tree per block needs less replication.
    """
    single_tree = ShardTree.grow(sample, depth)
    subsample = sample[:: len(sample) // 100 + 1]
    if len(single_tree.shards_within(subsample, reach)[0]) <= (reach + 1) * len(
        subsample
    ):
        return [single_tree]
    block_masks = (
        sum(1 << bit for bit in range(first_bit, 64, reach + 1))
        for first_bit in range(reach + 1)
    )
    return [
        ShardTree.grow(sample, depth, np.uint64(block_mask))
        for block_mask in block_masks
    ]


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair within Hamming distance ``reach`` exactly once, in bounded batches.

    Compares ``left`` with ``right``, or with itself if ``right`` is None. Fingerprints must be distinct. The tree
    is built during the search, and both sides are pruned at every node.
    """
    rng = np.random.default_rng(0)
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        is_self_join = right is None
        left, right = (
            (left, left)
            if is_self_join
            else sorted((left, right), key=len, reverse=True)
        )
        if len(left) * len(right) <= LEAF_PAIRS:
            matches = np.flatnonzero(np.bitwise_count(right[:, None] ^ left) <= reach)
            right_indices, left_indices = np.divmod(matches, max(1, len(left)))
            pair_filter = right_indices < left_indices if is_self_join else slice(None)
            yield left[left_indices[pair_filter]], right[right_indices[pair_filter]]
            continue
        vantage, radius = _choose_split(left, rng)
        inner, outer, inner_boundary, outer_boundary = _split(
            left, vantage, radius, reach
        )
        if is_self_join:
            stack += [(inner, None), (outer, None), (inner_boundary, outer_boundary)]
        else:
            right_inner, right_outer, right_inner_boundary, right_outer_boundary = (
                _split(right, vantage, radius, reach)
            )
            stack += [
                (inner, right_inner),
                (outer, right_outer),
                (inner_boundary, right_outer_boundary),
                (outer_boundary, right_inner_boundary),
            ]


def _hamming_distances(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int16)


def _choose_split(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.uint64, int]:
    """Choose a random vantage point and the radius that splits the points most evenly."""
    vantage = points[rng.integers(len(points))]
    cumulative_counts = np.cumsum(np.bincount(_hamming_distances(points, vantage)))
    return vantage, int(np.abs(2 * cumulative_counts - len(points)).argmin())


def _split(
    points: np.ndarray, vantage: np.uint64, radius: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the points inside and outside the radius, then the subset of each within ``reach`` of the other side."""
    margins = _hamming_distances(points, vantage) - radius
    is_inner = margins <= 0
    near_boundary = (margins > -reach) & (margins <= reach)
    return (
        points[is_inner],
        points[~is_inner],
        points[is_inner & near_boundary],
        points[~is_inner & near_boundary],
    )
