"""Learned 64-bit binary codes for vectors, and an index for exact Hamming radius search."""

from dataclasses import dataclass

import numpy as np

from bureaumill.llm.words import sizes_to_offsets, ranges

CODE_BITS = 64
SUBSTRING_BITS = 16
SUBSTRINGS = CODE_BITS // SUBSTRING_BITS

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Coder:
    """Binary quantizer that encodes a vector as the signs of its rotated principal components."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Coder":
        """Learn the rotation that minimizes the quantization error of the principal components.

        Alternates sign and rotation updates (Gong and Lazebnik, "Iterative Quantization", 2011).
        Inputs with fewer dimensions than code bits are rotated into the higher-dimensional space.
        """
        mean = sample.mean(axis=0)
        centred = sample - mean
        centred /= np.abs(centred).max() or 1
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        reduced = centred @ components
        rotation = _nearest_rotation(rng.normal(size=(reduced.shape[1], CODE_BITS)))
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(mean, components @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        signs = (vectors - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64)[:, 0]


class SubstringTable:
    """A multi-index hash table, or a partition of one, that indexes codes by one substring.

    Two codes within Hamming distance r differ by at most (r - t) // 4 bits in some substring t of
    the four. Each radius increment therefore widens the probe by one bit in just one table
    (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, codes: np.ndarray, table: int):
        self._codes, self._table = codes, table
        keys = extract_substring(codes, table)
        self._rows = np.argsort(keys, kind="stable")
        self._keys, self._sizes = np.unique(keys, return_counts=True)
        self._starts = sizes_to_offsets(self._sizes)

    def probed_keys(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of non-empty buckets that the pigeonhole principle can't rule out."""
        distances = np.bitwise_count(self._keys ^ extract_substring(code, self._table))
        return np.flatnonzero(distances <= get_probe_radius(radius, self._table))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return sorted row indices within the radius found by this table but no earlier one."""
        buckets = self.probed_keys(code, radius)
        rows = self._rows[ranges(self._starts[buckets], self._sizes[buckets])]
        rows = rows[np.bitwise_count(self._codes[rows] ^ code) <= radius]
        for prev_table in range(self._table):
            distances = np.bitwise_count(
                extract_substring(self._codes[rows] ^ code, prev_table)
            )
            rows = rows[distances > get_probe_radius(radius, prev_table)]
        return np.sort(rows)


def extract_substring(codes: np.ndarray, table: int) -> np.ndarray:
    """Extract each code's 16-bit key for the given table."""
    return (codes >> np.uint64(table * SUBSTRING_BITS)).astype(np.uint16)


def get_probe_radius(radius: int, table: int) -> int:
    """Return the Hamming radius to probe in a table. A negative value means it can be skipped."""
    return (radius - table) // SUBSTRINGS


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
