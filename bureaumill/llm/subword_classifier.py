"""A text classifier using averaged hashed subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017. Its
features are the byte n-grams (n = 1 to 4) of each lowercased word, including word boundaries.

A softmax can only predict known labels. To detect out-of-distribution texts, the model also
computes a *familiarity* score: the mean log frequency of the subwords under the predicted label.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bureaumill.llm.words import Words, sizes_to_offsets, ranges, sum_runs, text_chunks

BUCKET_BITS = 18
DIMENSIONS = 16

_SUBWORD_BYTES = 4
_SPACE = ord(" ")
# Fibonacci hashing: 2^32 divided by the golden ratio.
_HASH_FACTOR = np.uint32(0x9E3779B1)

_EPOCHS = 5
_MIN_STEPS = 20_000
_LEARNING_RATE = 0.5
# Hashing uses about 60 bytes of memory per input byte, so limit the chunk size.
_HASH_CHUNK_BYTES = 1 << 19
_HASH_CHUNK_WORDS = 1 << 15

# Calibration search grid: logit scale factors and text length exponents.
_SCALES = np.geomspace(0.1, 4, 17)
_LENGTH_POWERS = (0.0, 0.25, 0.5)
_TYPICAL_SUBWORD_COUNT = 100
_RELIABILITY_BINS = 10
# Maximum fraction of held-out texts flagged as out-of-distribution.
_FALSE_REJECTION_RATE = 0.01


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted subword classifier.

    Both layers are linear, so the logits of a text's mean embedding are the mean of its subwords'
    logits. ``buckets`` has one logit column per label, then one familiarity column per label.
    """

    labels: list[str]
    buckets: np.ndarray
    scale: float = 1.0
    length_power: float = 0.0
    # Reliability curve: softmax confidences and the observed accuracy at each.
    reliability: tuple[Sequence[float], Sequence[float]] = ((0, 1), (0, 1))
    min_familiarity: np.ndarray | float = 0.0
    tolerance: float = 0.0

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted label index, probability and out-of-distribution flag."""
        logits, familiarity, n_subwords = self._averages(texts)
        probabilities = _softmax(logits * self._sharpness(n_subwords))
        preds = probabilities.argmax(axis=1)
        is_outlier = self._shortfall(familiarity, preds, n_subwords) > self.tolerance
        return (
            preds,
            np.interp(probabilities.max(axis=1), *self.reliability),
            is_outlier,
        )

    def calibrated(self, texts: pa.Array, targets: np.ndarray) -> "SubwordClassifier":
        """Return a copy with probabilities and familiarity thresholds calibrated on held-out texts.

        Uses temperature scaling that allows higher confidence for longer texts. The targets are
        smoothed as in Platt scaling, so that a small, error-free sample can't yield a probability
        of 1. Histogram binning corrects any remaining bias in the predicted label's probability.

        The other labels serve as out-of-distribution examples: each label's threshold is the
        midpoint between the median familiarity of its own texts and that of the nearest other
        label's texts. The tolerance accounts for the higher variance of short texts.
        """
        logits, familiarity, n_subwords = self._averages(texts)
        n_classes = len(self.labels)
        soft_targets = (np.eye(n_classes)[targets] * len(targets) + 1) / (
            len(targets) + n_classes
        )

        def log_loss(model: SubwordClassifier) -> float:
            return -(
                soft_targets * _log_softmax(logits * model._sharpness(n_subwords))
            ).sum()

        medians = np.zeros((n_classes, n_classes))
        for label in np.unique(targets):
            medians[label] = np.median(familiarity[targets == label], axis=0)
        in_class = medians.diagonal()
        out_of_class = np.minimum((medians - np.diag(in_class)).max(axis=0), in_class)
        base_model = replace(self, min_familiarity=(in_class + out_of_class) / 2)
        shortfalls = base_model._shortfall(
            familiarity, logits.argmax(axis=1), n_subwords
        )
        tolerance = max(float(np.quantile(shortfalls, 1 - _FALSE_REJECTION_RATE)), 0)
        candidates = (
            replace(
                base_model, scale=float(scale), length_power=power, tolerance=tolerance
            )
            for power in _LENGTH_POWERS
            for scale in _SCALES
        )
        model = min(candidates, key=log_loss)
        confidences = _softmax(logits * model._sharpness(n_subwords)).max(axis=1)
        return replace(
            model,
            reliability=_fit_reliability_curve(
                confidences, logits.argmax(axis=1) == targets
            ),
        )

    def _sharpness(self, n_subwords: np.ndarray) -> np.ndarray:
        return (
            self.scale
            * (n_subwords[:, None] / _TYPICAL_SUBWORD_COUNT) ** self.length_power
        )

    def _shortfall(
        self, familiarity: np.ndarray, preds: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return each text's gap below its label's threshold, scaled by sqrt(n) as in a z-test."""
        return (self.min_familiarity - familiarity)[
            np.arange(len(preds)), preds
        ] * np.sqrt(n_subwords)

    def _averages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean logits, mean familiarity scores and subword count of each text."""
        sums = np.concatenate([self._sums(chunk) for chunk in text_chunks([texts])])
        return *np.hsplit(sums[:, :-1] / np.maximum(sums[:, -1:], 1), 2), sums[:, -1]

    def _sums(self, texts: pa.Array) -> np.ndarray:
        """Sum the subword scores of each text, looking up each distinct word once.

        The last column holds the subword count.
        """
        words = Words.split(texts)
        distinct, inverse = words.distinct()
        word_sums = np.empty((self.buckets.shape[1] + 1, len(distinct)))
        start = 0
        for chunk in text_chunks([distinct]):
            bucket_ids, offsets = hash_subwords(chunk)
            sums = sum_runs(self.buckets.take(bucket_ids, axis=0), offsets)
            word_sums[:, start : start + len(chunk)] = [*sums.T, np.diff(offsets)]
            start += len(chunk)
        return np.column_stack(
            [sum_runs(row.take(inverse), words.offsets) for row in word_sums]
        )


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subword hash buckets and each text's offset into it."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM]+", " "
    )
    padded = pc.binary_join_element_wise(" ", letters, " ", "")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    size = offsets[-1]
    data = np.full(size + _SUBWORD_BYTES, _SPACE, np.uint32)
    data[:size] = np.frombuffer(padded.buffers()[2] or b"", np.uint8, size)
    in_word = data != _SPACE

    buckets = np.empty((size, _SUBWORD_BYTES), np.uint32)
    valid = np.empty((size, _SUBWORD_BYTES), bool)
    packed = np.zeros(size, np.uint32)
    in_same_word = np.ones(size, bool)
    has_letter = np.zeros(size, bool)
    for shift in range(_SUBWORD_BYTES):
        packed = (packed << 8) | data[shift : shift + size]
        has_letter |= in_word[shift : shift + size]
        buckets[:, shift] = (packed * _HASH_FACTOR) >> (32 - BUCKET_BITS)
        valid[:, shift] = in_same_word & has_letter
        if shift:
            in_same_word &= in_word[shift : shift + size]
    valid_indices = np.flatnonzero(valid)
    return buckets.ravel()[valid_indices], np.searchsorted(
        valid_indices, offsets * _SUBWORD_BYTES
    )


def train(
    texts: pa.Array, targets: np.ndarray, labels: list[str], rng: np.random.Generator
) -> SubwordClassifier:
    """Fit the embeddings and softmax layer by stochastic gradient descent, one text per step."""
    examples = list(_compute_subword_frequencies(texts))
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(0, 1, (DIMENSIONS, len(labels))).astype(np.float32)
    epochs = max(_EPOCHS, _MIN_STEPS // len(examples))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order):
        rate = _LEARNING_RATE * (1 - step / len(order))
        apply_sgd_step(
            embeddings, output_weights, *examples[index], targets[index], rate
        )

    # Familiarity is roughly the log ratio of a bucket's frequency to the mean bucket frequency.
    frequencies = np.zeros((len(embeddings), len(labels)), np.float32)
    for (buckets, bucket_freqs), target in zip(examples, targets):
        frequencies[buckets, target] += bucket_freqs
    frequencies *= len(frequencies) / np.maximum(frequencies.sum(axis=0), 1)
    return SubwordClassifier(
        labels, np.hstack([embeddings @ output_weights, np.log1p(frequencies)])
    )


def apply_sgd_step(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    buckets: np.ndarray,
    bucket_freqs: np.ndarray,
    target: int,
    rate: float,
) -> None:
    """Update both layers in place with one gradient descent step on a single text's log loss."""
    rows = embeddings[buckets]
    hidden = bucket_freqs @ rows
    error = _softmax(hidden @ output_weights)
    error[target] -= 1
    error *= rate
    embeddings[buckets] = rows - np.outer(bucket_freqs, output_weights @ error)
    output_weights -= np.outer(hidden, error)


def _compute_subword_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and relative frequencies, counting long texts in parts."""
    for chunk in text_chunks([texts], _HASH_CHUNK_BYTES):
        words = Words.split(chunk)
        n_parts = words.counts // _HASH_CHUNK_WORDS + 1
        part_offsets = ranges(0 * n_parts, n_parts) * _HASH_CHUNK_WORDS
        sizes = np.minimum(
            np.repeat(words.counts, n_parts) - part_offsets, _HASH_CHUNK_WORDS
        )
        starts = np.repeat(words.offsets[:-1], n_parts) + part_offsets
        parts = _count_buckets(words.joined(starts, sizes))
        for part_count in n_parts:
            buckets, counts = map(np.concatenate, zip(*islice(parts, part_count)))
            if part_count > 1:
                buckets, inverse = np.unique(buckets, return_inverse=True)
                counts = np.bincount(inverse, counts)
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _count_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in text_chunks([texts], _HASH_CHUNK_BYTES):
        bucket_ids, offsets = hash_subwords(chunk)
        yield from (
            np.unique(ids, return_counts=True)
            for ids in np.split(bucket_ids, offsets[1:-1])
        )


def _fit_reliability_curve(
    confidences: np.ndarray, is_correct: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean confidence and the smoothed, non-decreasing accuracy of each bin."""
    _, bins, sizes = np.unique(
        np.ceil(confidences * _RELIABILITY_BINS),
        return_inverse=True,
        return_counts=True,
    )
    mean_confidence = np.bincount(bins, confidences) / sizes
    accuracy = (np.bincount(bins, is_correct) + mean_confidence) / (sizes + 1)
    return np.append(0, mean_confidence), np.append(
        0, np.minimum.accumulate(accuracy[::-1])[::-1]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))
