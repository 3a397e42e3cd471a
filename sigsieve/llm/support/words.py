"""Split texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sigsieve.llm.support.arrays import hash_columns, lengths_to_offsets, concat_ranges

# Matches characters of scripts without spaces (one word each) and non-ASCII separators.
_WIDE_SEPARATORS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN\x00-\x7F]"

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return one hash per word occurrence."""
        return hash_strings(self.distinct)[self.codes]


def python_strings(strings: pa.Array) -> list:
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = python_strings(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and the offset of each text."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and 64-bit offsets."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, r" \1 ")
    data, offsets = get_utf8_buffers(spaced)
    return split_words(
        strings_from_buffers(
            data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets
        )
    )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and flat start index of every word n-gram within each text."""
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    )
    n_windows = max(len(hashes) - ngram_size + 1, 0)
    window_hashes = hash_columns(
        [hashes[shift : shift + n_windows] for shift in range(ngram_size)]
    )
    return window_hashes[starts], starts
