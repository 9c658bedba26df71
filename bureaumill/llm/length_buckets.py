"""Exact maximum inner product search with norm-based and coordinate-based pruning.

This is the COORD method of Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries
in a Matrix Product", 2015. Vectors are bucketed by length (L2 norm). To reach a given score, a
vector in a bucket must lie within some angle of the anchor. This bounds each coordinate of its unit
vector, most tightly where the anchor's coordinate is large, and the vectors within those bounds
form a contiguous range of the coordinate's sorted list. Inner products are computed only for
vectors that are in range for every focus coordinate.

All vectors have integer components, so any nonzero vector has a norm of at least 1.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

FOCUS_COORDINATES = 4

# A bucket ends when the norm drops to this fraction of its first norm, subject to the size limits.
_SIMILAR_LENGTH = 0.9
_MIN_BUCKET, _MAX_BUCKET = 256, 4096
# Tolerance on norm, angle and coordinate bounds, so rounding errors never prune a valid result.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Anchor:
    """A query vector and its angle to the axis of each focus coordinate."""

    vector: np.ndarray
    length: float
    angles: dict[int, float]

    @classmethod
    def of(cls, vector: np.ndarray) -> "Anchor":
        """Build an anchor using the largest-magnitude components as focus coordinates."""
        float_vector = vector.astype(np.float64)
        norm = float(np.linalg.norm(float_vector))
        focus_coordinates = np.argsort(-np.abs(float_vector))[:FOCUS_COORDINATES]
        angles = np.arccos(
            np.clip(float_vector[focus_coordinates] / max(norm, 1), -1, 1)
        )
        return cls(vector, norm, dict(zip(focus_coordinates.tolist(), angles.tolist())))


class Bucket:
    """Vectors in descending norm order, with one sorted list per unit-vector coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self.rows, self.vectors = rows, vectors
        self.longest = float(norms[0])
        self.shortest = float(norms[-1])
        unit_vectors = np.ascontiguousarray(vectors.T / np.maximum(norms, 1))
        self._lists = np.argsort(unit_vectors, axis=1).astype(np.int16)
        self._values = np.take_along_axis(unit_vectors, self._lists, axis=1)
        self._places = np.argsort(self._lists, axis=1).astype(np.int16)

    def candidates(self, anchor: Anchor, threshold: int) -> np.ndarray:
        """Return local indices of vectors whose focus coordinates allow scoring ``threshold``."""
        # Use the norm that permits the widest angle.
        norm_product = anchor.length * (
            self.longest if threshold > 0 else self.shortest
        )
        if threshold <= -norm_product:
            return np.arange(len(self.rows))
        max_angle = math.acos(min(threshold / norm_product, 1)) + _BOUND_TOLERANCE
        ranges = []
        for coordinate, angle in anchor.angles.items():
            lower_bound = math.cos(min(angle + max_angle, math.pi)) - _BOUND_TOLERANCE
            upper_bound = math.cos(max(angle - max_angle, 0)) + _BOUND_TOLERANCE
            start, stop = (
                self._values[coordinate]
                .searchsorted((lower_bound, upper_bound))
                .tolist()
            )
            ranges.append((stop - start, coordinate, start, stop))

        (_, coordinate, start, stop), *wider_ranges = sorted(ranges)
        indices = self._lists[coordinate, start:stop].astype(np.intp)
        for size, coordinate, start, stop in wider_ranges:
            if size < len(self.rows):
                ranks = self._places[coordinate][indices]
                indices = indices[(start <= ranks) & (ranks < stop)]
        return indices


class LengthBuckets:
    """An index over the rows of a matrix. The matrix dtype must represent scores exactly."""

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-norms, kind="stable")
        self.buckets = [
            Bucket(rows, vectors[rows], norms[rows])
            for rows in (
                order[bucket_slice] for bucket_slice in _split_by_length(norms[order])
            )
        ]

    def best(
        self,
        anchor: Anchor,
        bands: Sequence[tuple[int, int]],
        k: int,
        is_allowed: Callable[[np.ndarray], np.ndarray],
    ) -> list[list[tuple[int, int]]]:
        """Return the top ``k`` allowed (row, score) pairs in each score band.

        Ties are broken by lowest row index. Once a band has ``k`` rows, their minimum score becomes
        its threshold. The lowest threshold across bands is used to prune the next bucket, or to
        stop early if that bucket's norms are too small to reach it.
        """
        results: list[list[tuple[int, int]]] = [[] for _ in bands]
        thresholds = [min_score for min_score, _ in bands]
        for bucket in self.buckets:
            threshold = min(thresholds)
            if anchor.length * bucket.longest * (1 + _BOUND_TOLERANCE) < threshold:
                break
            indices = bucket.candidates(anchor, threshold)
            indices = indices[is_allowed(bucket.rows[indices])]
            rows = bucket.rows[indices]
            scores = (bucket.vectors.take(indices, axis=0) @ anchor.vector).astype(
                np.int64
            )
            for band, (_, max_score) in enumerate(bands):
                in_band = np.flatnonzero(
                    (thresholds[band] <= scores) & (scores <= max_score)
                )
                candidates = results[band] + _top_k(rows[in_band], scores[in_band], k)
                results[band] = sorted(
                    candidates, key=lambda pair: (-pair[1], pair[0])
                )[:k]
                if len(results[band]) == k:
                    thresholds[band] = results[band][-1][1]
        return results


def _split_by_length(descending_norms: np.ndarray) -> Iterator[slice]:
    """Yield one slice per bucket. The first buckets are small to establish a threshold early."""
    start, negated_norms = 0, -descending_norms
    while start < len(descending_norms):
        n_similar = (
            negated_norms.searchsorted(negated_norms[start] * _SIMILAR_LENGTH, "right")
            - start
        )
        size = max(_MIN_BUCKET, min(n_similar, 3 * start, _MAX_BUCKET))
        yield slice(start, start + size)
        start += size


def _top_k(rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    if len(rows) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        top_indices = candidates[
            np.lexsort((rows[candidates], -scores[candidates]))[:k]
        ]
        rows = rows[top_indices]
        scores = scores[top_indices]
    return list(zip(rows.tolist(), scores.tolist()))
