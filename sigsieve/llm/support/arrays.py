"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of equal-length unsigned columns. Column order matters."""
    state = np.full(len(columns[0]), _GOLDEN_RATIO)
    for column in columns:
        state ^= column
        state *= _FIRST_MULTIPLIER
        state ^= state >> 32
    state *= _SECOND_MULTIPLIER
    state ^= state >> 31
    return state


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row independently to a 64-bit value. Empty rows reduce to 0."""
    result = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(np.add, values, offsets)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct value, and each value's dictionary code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    return positions, codes


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))), copy=False)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric lists to flat values and offsets. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)
