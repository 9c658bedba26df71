"""Words and word sequences of a batch of texts as flat arrays, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_DTYPE = np.dtype([("check", np.uint64), ("start", np.int32), ("size", np.int32)])


def chunk_ranges(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Runs of rows whose sizes add up to ``limit`` plus one row at most. No row is ever cut."""
    chunk = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(chunk, prepend=-1)), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """The memory that each text stands for."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def text_chunks(
    arrays: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """The texts in portions that bound the working memory of a task."""
    for texts in arrays:
        for rows in chunk_ranges(byte_sizes(texts), limit):
            yield texts[rows]


def row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for rows with a ``text`` column."""
    for batch in batches:
        for rows in chunk_ranges(byte_sizes(batch["text"])):
            yield batch[rows]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, with the constants of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, _words_to_bytes(words)), np.uint64)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes along the last axis."""
    count = max(hashes.shape[-1] - width + 1, 0)
    combined = hashes[..., :count].copy()
    for shift in range(1, width):
        combined *= _MULTIPLIER
        combined += hashes[..., shift : shift + count]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of several texts in one array. Text ``i`` has ``offsets[i]:offsets[i + 1]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        filled = pc.binary_length(lists.values).to_numpy() > 0
        return cls(
            lists.values.filter(filled),
            sizes_to_offsets(filled)[lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and for each word its place among them."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct, places = self.distinct()
        return hash_words(distinct)[places]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For all ``width`` consecutive words in a text: the text, and the start in ``flat``."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.offsets[:-1], counts
        )

    def joined(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Stretches of ``flat``, each as one text with single spaces."""
        words = self.flat.cast(pa.string()).take(ranges(starts, sizes))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words), " "
        )


class WordCache:
    """Remembers a few costly numbers per word, in a table of fixed size.

    ``compute`` gives the numbers of some words in one array, and how many each word has. One half
    of a word's 128-bit hash picks its slot, and the other tells whether the slot still holds it.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype,
        slots: int = 1 << 22,
    ):
        self._compute = compute
        self._slots = np.zeros(slots, _SLOT_DTYPE)
        self._pool = np.empty(2 * slots, dtype)
        self._used = 0

    def __call__(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What ``compute`` would give for these words."""
        digests = b"".join(map(xxhash.xxh3_128_digest, _words_to_bytes(distinct)))
        places, checks = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        places = places % len(self._slots)
        slots = self._slots[places]
        is_new = slots["check"] != checks
        new_words = distinct.filter(is_new).to_numpy(zero_copy_only=False).tolist()
        new_numbers, slots["size"][is_new] = self._compute(new_words)

        are_new = np.repeat(is_new, slots["size"])
        numbers = np.empty(len(are_new), self._pool.dtype)
        numbers[~are_new] = self._pool[
            ranges(slots["start"][~is_new], slots["size"][~is_new])
        ]
        numbers[are_new] = new_numbers
        slots["check"] = checks
        self._remember(places[is_new], slots[is_new], new_numbers)
        return numbers, slots["size"]

    def _remember(
        self, places: np.ndarray, slots: np.ndarray, numbers: np.ndarray
    ) -> None:
        end = self._used + len(numbers)
        if end > len(self._pool):
            self._slots["check"], self._used = 0, 0
            return
        slots["start"] = self._used + sizes_to_offsets(slots["size"])[:-1]
        self._slots[places] = slots
        self._pool[self._used : end] = numbers
        self._used = end


def _words_to_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
