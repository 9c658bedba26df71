"""Shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bureaumill.llm.words import Words, mix64, hash_ngrams

_STEP_SEED = 0x9E3779B97F4A7C15
_FRACTION_BITS = np.uint64(44)
_CHOICE_BITS = np.uint64(64) - _FRACTION_BITS
_UNFILLED = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle,
    or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, width)
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < width:
            shingle_sets.append(
                hash_ngrams(hashes[start : start + count], max(count, 1))
            )
        else:
            ngrams = np.sort(shingles[start : start + count - width + 1])
            shingle_sets.append(
                np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute one signature row of ``size`` values per non-empty set.

    The fraction of matching values in two signatures estimates the sets' Jaccard similarity.

    Each element seeds a random permutation of the slots and generates the candidate value j + u
    for the slot at rank j, with u uniform in [0, 1). Each slot keeps its minimum. An element can't
    rank first in two slots, so the estimate has lower variance than standard MinHash.

    The permutations are drawn one rank at a time. Processing of a set stops once all its slots are
    filled, since later candidates are larger; a large set needs only one rank.
    """
    signatures = np.full((len(shingle_sets), size), _UNFILLED)
    elements = np.concatenate(shingle_sets)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    swap_idx, candidates = _draw_swap_and_value(elements, 0, size)
    np.minimum.at(signatures.ravel(), set_ids * size + swap_idx, candidates)

    # Only small sets still have unfilled slots, so store permutations for their elements only.
    is_pending = (signatures == _UNFILLED).any(axis=1)
    elements, set_ids, swap_idx = (
        array[is_pending[set_ids]] for array in (elements, set_ids, swap_idx)
    )
    active = np.arange(len(elements))
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), (len(active), 1)
    )
    permutations[active, swap_idx] = 0
    for rank in range(1, size):
        if not len(active):
            break
        swap_idx, candidates = _draw_swap_and_value(elements[active], rank, size)
        np.minimum.at(
            signatures.ravel(),
            set_ids[active] * size + permutations[active, swap_idx],
            candidates,
        )
        permutations[active, swap_idx] = permutations[active, rank]
        is_pending[is_pending] = (signatures[is_pending] == _UNFILLED).any(axis=1)
        active = active[is_pending[set_ids[active]]]
    return signatures


def _draw_swap_and_value(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and candidate value for ``rank``."""
    bits = mix64(elements + np.uint64(_STEP_SEED * (rank + 1) % 2**64))
    swap_offsets = (bits >> _FRACTION_BITS) * np.uint64(size - rank) >> _CHOICE_BITS
    fractions = bits << _CHOICE_BITS >> _CHOICE_BITS
    return (
        rank + swap_offsets.astype(np.int64),
        np.uint64(rank) << _FRACTION_BITS | fractions,
    )
