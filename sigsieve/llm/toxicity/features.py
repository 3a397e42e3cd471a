"""Extract dense text features for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sigsieve.llm.support.arrays import factorize, row_numbers, sum_rows
from sigsieve.llm.support.words import (
    Words,
    strings_from_buffers,
    split_words,
    get_utf8_buffers,
)
from sigsieve.llm.toxicity.lexicon import (
    INSULTS,
    SECOND_PERSON,
    SWEAR_WORDS,
    THREAT_WORDS,
    Lexicon,
    normalize_words,
)

FEATURES = (
    "insult_density",
    "swearing_density",
    "threat_density",
    "learned_density",
    "second_person_density",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "second_person_proximity",
    "log_words",
    "strongest_word",
    "two_strongest_words",
    "three_strongest_words",
)

# Maps leetspeak digits and symbols back to letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

# Matches leetspeak or masking characters inside a word, or letters separated by punctuation.
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL|^(\pL[.\-_*]){3,}"


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(word_list, words.type)))


def _second_person_proximity(
    words: Words, is_hostile: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between hostile and second-person words."""
    positions = np.flatnonzero((is_hostile | is_second_person).take(words.codes))
    text_ids = np.searchsorted(words.offsets, positions, "right") - 1
    is_pronoun = is_second_person[words.codes[positions]]
    is_mixed_pair = (text_ids[1:] == text_ids[:-1]) & (
        is_pronoun[1:] != is_pronoun[:-1]
    )
    proximity = np.zeros(len(words.lengths))
    np.maximum.at(
        proximity, text_ids[1:][is_mixed_pair], 1 / np.diff(positions)[is_mixed_pair]
    )
    return proximity


def _top_word_weights(
    words: Words, normalized: pa.Array, weights: np.ndarray, n: int
) -> np.ndarray:
    """Return the weights of each text's top ``n`` distinct words, one row per rank."""
    positions = np.flatnonzero(weights.take(words.codes))
    text_ids = row_numbers(words.offsets)[positions]
    codes = words.codes[positions]
    unique_indices, _ = factorize(
        text_ids * len(normalized)
        + normalized.take(codes).dictionary_encode().indices.to_numpy()
    )
    order = unique_indices[
        np.lexsort((-weights[codes[unique_indices]], text_ids[unique_indices]))
    ]
    text_ids = text_ids[order]
    sorted_weights = weights[codes[order]]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    result = np.zeros((n, len(words.lengths)))
    result[ranks[ranks < n], text_ids[ranks < n]] = sorted_weights[ranks < n]
    return result


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Build a matrix with a row per text and a column per ``FEATURES`` name. Rates are per word."""
    words = split_words(texts)
    normalized = normalize_words(words.distinct)
    data, offsets = get_utf8_buffers(normalized)
    deobfuscated = strings_from_buffers(
        data.tobytes().translate(_LEETSPEAK_TABLE), offsets
    )
    category_masks = [
        _is_in(deobfuscated, word_list)
        for word_list in (INSULTS, SWEAR_WORDS, THREAT_WORDS)
    ]
    weights = lexicon.strengths(normalized)
    is_second_person = _is_in(normalized, SECOND_PERSON)
    is_uppercase = np.asarray(pc.utf8_is_upper(words.distinct)) & (np.diff(offsets) > 1)
    data, offsets = get_utf8_buffers(words.distinct)
    n_punctuation = sum_rows((data == ord("!")) | (data == ord("?")), offsets)
    is_obfuscated = np.asarray(
        pc.match_substring_regex(words.distinct, _OBFUSCATION_PATTERN)
    )

    rates = [
        sum_rows(per_word.take(words.codes), words.offsets)
        / np.maximum(words.lengths, 1)
        for per_word in (
            *category_masks,
            weights,
            is_second_person,
            is_uppercase,
            n_punctuation,
            is_obfuscated,
        )
    ]
    proximity = _second_person_proximity(
        words, np.any(category_masks, axis=0) | (weights >= 0.5), is_second_person
    )
    top_weight_sums = _top_word_weights(words, normalized, weights, 3).cumsum(axis=0)
    return np.column_stack(
        [*rates, proximity, np.log1p(words.lengths), *top_weight_sums]
    )
