"""Query-aware locality-sensitive hashing (QALSH; Huang, Feng, Zhang, Fang and Ng, 2015) over one shard of vectors.

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query if its
projection falls in a window centred on the query's. Vectors that reach the collision threshold become candidates and
are verified by computing the exact inner product. Widening the windows searches a larger radius without rebuilding
the arrays (virtual rehashing).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakemill.llm.arrays import concat_ranges, runs
from lakemill.llm.vectors import random_directions

_QUERY_BATCH_SIZE = 32
_VERIFY_BATCH_SIZE = 1024

# A vector's squared projections on an orthogonal basis have a fixed sum, which reduces collision count variance.
_FULL_BASIS_VARIANCE_REDUCTION = 0.65


@dataclass(frozen=True)
class CollisionSettings:
    """Tuning parameters for collision counting.

    A window extends `half_width` times the search radius on each side of the query. The collision threshold is
    `margin` standard deviations below the expected count for a vector at exactly that radius; a larger margin
    improves recall but yields more candidates to verify. Each iteration multiplies the radius by at most `growth`.
    """

    projections: int = 128
    half_width: float = 1.5
    margin: float = 1.7
    growth: float = 1.25
    seed: int = 0

    def threshold(self, dimensions: int) -> int:
        """Return the minimum number of collisions for a vector to become a candidate."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        variance_reduction = _FULL_BASIS_VARIANCE_REDUCTION * min(
            self.projections / dimensions, 1
        )
        variance = (
            self.projections
            * collision_prob
            * (1 - collision_prob)
            * (1 - variance_reduction)
        )
        return math.floor(
            self.projections * collision_prob - self.margin * math.sqrt(variance)
        )


class CollisionIndex:
    """Index for approximate maximum inner product search (MIPS).

    Vectors are scaled and augmented with one extra coordinate to lie on the unit sphere, where the nearest neighbour
    of a normalized query has the largest inner product. `verified` counts the inner products computed by all searches.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        self.verified = 0
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        norms = np.linalg.norm(vectors, axis=1)
        self._longest = norms.max()
        augmented = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )
        self._directions = random_directions(
            settings.projections, augmented.shape[1], settings.seed
        )
        self._threshold = settings.threshold(augmented.shape[1])
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._positions = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._positions, order, np.arange(len(ids)), axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query id, vector id, inner product) arrays with up to `k` matches per query, excluding its own id.

        Queries run in batches. Each batch starts from a radius that was large enough for most of the previous batch.
        """
        radius = 0.5
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            scores, kth_best, radii = self._verify_nearby(
                ids[batch], queries[batch], min(k, len(self._ids)), radius
            )
            radius = max(np.quantile(radii, 0.85, method="higher"), 0.01)
            query_idx, vec_idx = np.nonzero(
                (scores >= kth_best[:, None]) & (scores > -np.inf)
            )
            order = np.lexsort(
                [self._ids[vec_idx], -scores[query_idx, vec_idx], query_idx]
            )
            top_k = order[concat_ranges(0, runs(query_idx)[1]) < k]
            yield ids[batch][query_idx[top_k]], self._ids[vec_idx[top_k]], scores[
                query_idx[top_k], vec_idx[top_k]
            ]

    def _verify_nearby(
        self, ids: np.ndarray, queries: np.ndarray, k: int, initial_radius: float
    ) -> tuple[np.ndarray, ...]:
        """Expand each query's search radius until it contains `k` verified vectors or all vectors are verified.

        Returns the inner product matrix (-inf where not computed), each query's k-th best score, and the
        corresponding distance, capped at the final search radius.
        """
        norms = np.linalg.norm(queries, axis=1)
        query_projections = self._directions[:, :-1] @ (queries / norms[:, None]).T
        scores = np.full((len(ids), len(self._ids)), -np.inf)
        unverified = ids[:, None] != self._ids
        radius, kth_best, distance = np.full((3, len(ids)), initial_radius)
        active = np.arange(len(ids))
        while len(active):
            meets_threshold = (
                self._collisions(query_projections[:, active], radius[active])
                >= self._threshold
            )
            candidates = np.flatnonzero(meets_threshold & unverified[active])
            self.verified += len(candidates)
            for start in range(0, len(candidates), _VERIFY_BATCH_SIZE):
                active_idx, vec_idx = np.divmod(
                    candidates[start : start + _VERIFY_BATCH_SIZE], len(self._ids)
                )
                query_idx = active[active_idx]
                scores[query_idx, vec_idx] = np.einsum(
                    "ij,ij->i",
                    queries.take(query_idx, 0),
                    self._vectors.take(vec_idx, 0),
                )
                unverified[query_idx, vec_idx] = False

            for query_idx in active:
                verified_scores = scores[query_idx][~unverified[query_idx]]
                kth_best[query_idx] = (
                    np.partition(verified_scores, -k)[-k]
                    if len(verified_scores) >= k
                    else -np.inf
                )
            distance[active] = np.sqrt(
                np.maximum(2 - 2 * kth_best[active] / norms[active] / self._longest, 0)
            )
            active = active[
                (distance[active] > radius[active]) & unverified[active].any(axis=1)
            ]
            radius[active] = np.minimum(
                radius[active] * self._settings.growth, distance[active]
            )
        return scores, kth_best, np.minimum(distance, radius)

    def _collisions(
        self, query_projections: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """For each (query, vector) pair, count the projections in which the vector falls inside the query's window."""
        half_widths = self._settings.half_width * radii
        window_bounds = np.stack(
            [query_projections - half_widths, query_projections + half_widths], axis=1
        )
        counts = np.zeros(
            (len(radii), len(self._ids)), np.min_scalar_type(self._settings.projections)
        )
        for values, positions, window in zip(
            self._sorted, self._positions, window_bounds
        ):
            low, high = values.searchsorted(window).astype(positions.dtype)[:, :, None]
            # Unsigned subtraction wraps around for positions below the window, so one comparison checks both bounds.
            counts += (positions - low < high - low).view(np.uint8)
        return counts
