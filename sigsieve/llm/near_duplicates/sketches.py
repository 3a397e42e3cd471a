"""Shingle sets, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two sets cancel when their sketches are XORed, so the popcount reflects only their differences.
At high similarities this is far more precise than a MinHash signature of the same size.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sigsieve.errors import InvalidOptionError
from sigsieve.llm.support.arrays import from_lists, hash_columns, lengths_to_offsets
from sigsieve.llm.support.words import split_lowercase_words, ngram_hashes

N_SAMPLES = 512
SKETCH_BITS = 1024
MAX_BANDS = 48

# Maximum probability that a pair exactly at the threshold shares no band. The false negative rate
# drops quickly above the threshold.
MISS_RATE = 1e-6

# Reject a pair only if its sketch estimate is this many standard deviations below the threshold.
_DEVIATIONS = 5.5

_SAMPLE_NUMBERS = np.arange(N_SAMPLES, dtype=np.uint32)
_MULTIPLIERS = hash_columns([_SAMPLE_NUMBERS]).astype(np.uint32) | 1


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the per-text offsets.

    A text shorter than ``shingle_size`` words yields one shingle; a text with no words yields none.
    """
    words = split_lowercase_words(texts)
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0)
    word_offsets = lengths_to_offsets(words.lengths + pad_lengths)
    shingles, starts = ngram_hashes(padded, word_offsets, shingle_size)
    offsets = np.searchsorted(starts, word_offsets)
    for start, stop in itertools.pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def min_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures, with one row per permutation and one column per set."""
    values = shingles.astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    samples = np.zeros((N_SAMPLES, len(offsets) - 1), np.uint32)
    for row, multiplier in zip(samples, _MULTIPLIERS):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return samples


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Compute the odd sketch of each set, packed into a row of 64-bit words."""
    n_sets = samples.shape[1]
    bits = (
        hash_columns([np.repeat(_SAMPLE_NUMBERS, n_sets), samples.ravel()])
        & SKETCH_BITS - 1
    )
    bit_indices = bits.view(np.int64).reshape(samples.shape) + SKETCH_BITS * np.arange(
        n_sets
    )
    parities = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * n_sets) & 1
    return (
        np.packbits(parities.astype(bool))
        .view(np.int64)
        .reshape(n_sets, SKETCH_BITS // 64)
    )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of sketches."""
    n_odd = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    parity_bias = np.maximum(1 - 2 * n_odd / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(parity_bias), 0)


@dataclass(frozen=True)
class Similarity:
    """Shingle size and minimum Jaccard similarity for linking two texts as near duplicates."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 30 <= self.min_percent <= 100:
            raise InvalidOptionError(
                "A shingle has a word at least, and 30 to 100% must be shared"
            )

    @property
    def band_shape(self) -> tuple[int, int]:
        """Samples per band and number of bands, using the widest bands that meet ``MISS_RATE``."""
        shapes = (
            (width, n_bands)
            for width in range(N_SAMPLES // MAX_BANDS, 0, -1)
            for n_bands in range(1, MAX_BANDS + 1)
            if (1 - (self.min_percent / 100) ** width) ** n_bands <= MISS_RATE
        )
        return next(shapes)

    @property
    def min_estimate(self) -> float:
        """The similarity threshold minus a margin for sampling and sketching error."""
        threshold = self.min_percent / 100
        load = 8 * N_SAMPLES * (1 - threshold) / SKETCH_BITS
        sketch_variance = SKETCH_BITS * (math.expm1(load) - load) / (4 * N_SAMPLES) ** 2
        sampling_variance = threshold * (1 - threshold) / N_SAMPLES
        return threshold - _DEVIATIONS * math.sqrt(sampling_variance + sketch_variance)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys, with one row per set and one column per band."""
        width, n_bands = self.band_shape
        band_ids = np.repeat(_SAMPLE_NUMBERS[:n_bands], samples.shape[1])
        keys = hash_columns(
            [band_ids, *samples[: width * n_bands].reshape(width, len(band_ids))]
        )
        return keys.view(np.int64).reshape(n_bands, samples.shape[1]).T

    def sketch_test(self, batch: pa.RecordBatch) -> Callable:
        """Return a predicate that flags candidate row pairs using the ``sketch`` column."""
        sketches = from_lists(batch["sketch"])[0].reshape(len(batch), -1)
        cutoff = self.min_estimate
        return (
            lambda left, right: estimate_similarity(sketches[left], sketches[right])
            >= cutoff
        )

    def exact_test(self, batch: pa.RecordBatch) -> Callable:
        """Return a predicate that prefilters pairs on ``sketch`` and verifies on ``shingles``."""
        is_candidate = self.sketch_test(batch)
        shingles, offsets = from_lists(batch["shingles"])
        sets = np.split(shingles.view(np.uint64), offsets[1:-1])

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            n_shared = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            return 100 * n_shared >= self.min_percent * (
                len(left) + len(right) - n_shared
            )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = is_candidate(left, right)
            candidates = np.flatnonzero(is_match)
            pairs = zip(left[candidates].tolist(), right[candidates].tolist())
            is_match[candidates] = [meets_threshold(sets[i], sets[j]) for i, j in pairs]
            return is_match

        return verify_pairs
