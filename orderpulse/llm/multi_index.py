"""Cell grid for an inverted multi-index (Babenko and Lempitsky, "The inverted multi-index", 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_ITERATIONS = 8
_DISTANCES_PER_BATCH = 2**20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, one for each half of a vector. Each cell is a pair of centroids, numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Train the codebooks by running k-means on each half of the sample vectors."""
        return cls(
            *(
                _k_means(half, n_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        """The vector dimensionality."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def rows_at_once(self) -> int:
        """The batch size, in vectors, that limits the distance matrices to a few megabytes."""
        return max(
            1,
            _DISTANCES_PER_BATCH // max(len(self.first), len(self.second), self.width),
        )

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's squared distance to every centroid, minus its squared distance to the nearest one."""
        halves = zip(np.array_split(vectors, 2, axis=1), (self.first, self.second))
        dists1, dists2 = (
            _excess_distances(half, codebook) for half, codebook in halves
        )
        return dists1, dists2

    def homes(self, dists1: np.ndarray, dists2: np.ndarray) -> np.ndarray:
        """Return the id of each vector's nearest cell, given its :meth:`distances`."""
        return dists1.argmin(axis=1) * len(self.second) + dists2.argmin(axis=1)

    def traverse(
        self, dists1: np.ndarray, dists2: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe cells nearest first, up to ``radius`` beyond the nearest cell, and return row indices and cell ids.

        This is the multi-sequence algorithm, with each step vectorized across all inputs. With both halves' centroids
        sorted by distance, ``frontier`` holds the distance to the nearest unvisited cell in each grid row.
        """
        order1 = dists1.argsort(axis=1)
        order2 = dists2.argsort(axis=1)
        dists1 = np.take_along_axis(dists1, order1, axis=1)[
            :, : (dists1 <= radius).sum(axis=1).max()
        ]
        dists2 = np.pad(
            np.take_along_axis(dists2, order2, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        frontier = dists1.copy()
        visited = np.zeros(dists1.shape, np.int64)
        active = np.arange(len(dists1))
        rows = []
        cells = []
        while len(active := active[frontier[active].min(axis=1) <= radius]):
            i = frontier[active].argmin(axis=1)
            j = visited[active, i]
            rows.append(active)
            cells.append(order1[active, i] * len(self.second) + order2[active, j])
            visited[active, i] = j + 1
            frontier[active, i] = dists1[active, i] + dists2[active, j + 1]
        row_order = np.concatenate(rows).argsort(kind="stable")
        return np.concatenate(rows)[row_order], np.concatenate(cells)[row_order]

    def reach_needed(
        self, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
    ) -> np.ndarray:
        """Return the minimum search radius that makes ``left[i]`` and ``right[j]`` a candidate pair.

        The vector whose nearest cell has the lower id must probe the other vector's nearest cell.
        """
        left_dist = self.distances(left)
        right_dist = self.distances(right)
        left_cell = self.homes(*left_dist)[i]
        right_cell = self.homes(*right_dist)[j]
        row, col = np.divmod(np.maximum(left_cell, right_cell), len(self.second))
        return np.maximum(
            left_dist[0][i, row] + left_dist[1][i, col],
            right_dist[0][j, row] + right_dist[1][j, col],
        )


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization, which places few centroids in a tight cluster of any size."""
    sq_norms = (points**2).sum(axis=1)
    seeds = [0]
    min_dists = np.full(len(points), np.inf)
    while len(seeds) < n_centroids:
        min_dists = np.minimum(
            min_dists,
            (sq_norms + sq_norms[seeds[-1]] - 2 * points @ points[seeds[-1]]).clip(
                min=0
            ),
        )
        if min_dists.max() < 1e-9:
            break
        seeds.append(rng.choice(len(points), p=min_dists / min_dists.sum()))
    centroids = points[seeds]
    batches = np.array_split(
        points, min(len(points), 1 + len(points) * len(seeds) // _DISTANCES_PER_BATCH)
    )
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [_excess_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
