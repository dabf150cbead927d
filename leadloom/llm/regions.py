"""Top level of a vector index: a random-projection tree that partitions vectors into regions by direction.

Directions are quantised to integers so that dot products are exact. Routing is therefore deterministic,
regardless of batching or task retries.
"""

from dataclasses import dataclass

import numpy as np

_RESOLUTION = 1 << 12


@dataclass(frozen=True)
class Regions:
    """Random-projection tree. Node ``n`` has child ``2n`` below its hyperplane and ``2n + 1`` above it.

    ``sampled`` holds the number of sample vectors in each region.
    """

    normals: np.ndarray
    offsets: np.ndarray
    sampled: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, seed: int) -> "Regions":
        """Build ``depth`` levels, splitting each node at the median along the line between two random sample points."""
        num_regions = 1 << depth
        rng = np.random.default_rng(seed)
        points_by_node = {1: _quantise_directions(sample)}
        normals = np.zeros((num_regions, sample.shape[1]))
        offsets = np.zeros(num_regions)
        for node in range(1, num_regions):
            points = points_by_node.pop(node)
            if len(points) > 1:
                normals[node] = _quantise_directions(
                    np.subtract(*rng.choice(points, 2, replace=False))
                )
                offsets[node] = np.median(points @ normals[node])
            is_above = points @ normals[node] > offsets[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(
            normals,
            offsets,
            np.array(
                [
                    len(points_by_node[num_regions + region])
                    for region in range(num_regions)
                ]
            ),
        )

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to the region containing it. Return ``(vector, region)`` indices in vector order."""
        points = _quantise_directions(vectors)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(len(self.sampled).bit_length() - 1):
            nodes = 2 * nodes + (
                np.vecdot(points, self.normals[nodes]) > self.offsets[nodes]
            )
        return np.arange(len(vectors)), nodes - len(self.sampled)

    def priorities(self, queries: np.ndarray) -> np.ndarray:
        """For each query and region, sum the squared distances to the hyperplanes crossed to reach that region."""
        margins = _quantise_directions(queries) @ self.normals.T - self.offsets
        costs = np.zeros((len(queries), 1))
        while (width := costs.shape[1]) < len(self.sampled):
            level_margins = margins[:, width : 2 * width]
            child_margins = np.stack(
                [np.maximum(level_margins, 0), np.minimum(level_margins, 0)], axis=2
            )
            costs = (costs[..., None] + child_margins * child_margins).reshape(
                len(queries), 2 * width
            )
        return costs

    def visits(
        self, queries: np.ndarray, reach: float, wanted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(query, region)`` indices to probe, in query order: those with priority at most ``reach``.

        The threshold is raised as needed to include the nearest region known to contain ``wanted`` vectors.
        If there is no such region, all regions are probed.
        """
        priorities = self.priorities(queries)
        min_reach = priorities[:, self.sampled >= wanted].min(
            axis=1, initial=np.inf, keepdims=True
        )
        return np.nonzero(priorities <= np.maximum(reach, min_reach))


def _quantise_directions(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to a common norm and round them to integer values. Zero vectors remain zero."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return np.rint(
        _RESOLUTION
        * scaled
        / np.maximum(1, np.linalg.norm(scaled, axis=-1, keepdims=True))
    )
