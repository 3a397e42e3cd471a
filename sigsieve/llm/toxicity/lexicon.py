"""Toxicity lexicons: static English word lists, and one learned from labels in any language."""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sigsieve.llm.support.arrays import factorize, row_numbers
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    map_batches,
    text_slices,
)
from sigsieve.llm.support.words import split_words

# Common English insults, swear words, threat words, and second-person pronouns.
INSULTS = """
    clown coward creep cretin degenerate disgusting dumb filth fool freak garbage idiot idiotic
    idiots imbecile jerk liar loser losers moron morons pathetic pig scum scumbag stupid trash ugly
    useless vermin worthless""".split()
SWEAR_WORDS = """
    arse ass asshole bastard bitch bullshit crap damn dick fuck fucked fucker fucking piss prick
    shit shitty slut whore""".split()
THREAT_WORDS = (
    "beat burn choke destroy die hang hate hurt kill murder punch shoot stab".split()
)
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine tu toi vous votre tú usted""".split()

# Punctuation to strip from both ends of a word.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"

# Prefix lengths used as stems, so that inflected forms share counts.
_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum toxic document frequency per term, and the clean pseudo-count used for smoothing.
_MIN_TOXIC_TEXTS = 2
_PRIOR_CLEAN_TEXTS = 4


def normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _extract_terms(normalized: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their space-suffixed stems per length (null if a word is too short)."""
    yield normalized
    lengths = pc.utf8_length(normalized)
    max_length = pc.max(lengths).as_py() or 0
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            normalized, stem_length, max(stem_length, max_length), " "
        )
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _lookup_term_indices(terms: pa.Array, normalized: pa.Array) -> np.ndarray:
    """Return the index in ``terms`` of each word and stem (-1 if absent), one row per term type."""
    indices = pc.index_in(
        pa.chunked_array(_extract_terms(normalized)), terms.cast(normalized.type)
    )
    return (
        indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), len(normalized))
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their document frequencies by fold and label."""

    terms: pa.Array
    n_texts: np.ndarray

    def without_fold(self, fold: int) -> "Lexicon":
        return Lexicon(self.terms, np.delete(self.n_texts, fold, axis=0))

    def strengths(self, normalized: pa.Array) -> np.ndarray:
        """Return each word's weight: the highest smoothed toxic rate among its terms."""
        n_clean, n_toxic = self.n_texts.sum(axis=0)
        is_predictive = (n_toxic >= _MIN_TOXIC_TEXTS) & (n_toxic > n_clean)
        toxic_rates = is_predictive * n_toxic / (n_toxic + n_clean + _PRIOR_CLEAN_TEXTS)
        return np.append(toxic_rates, 0.0)[
            _lookup_term_indices(self.terms, normalized)
        ].max(axis=0)


def _document_frequencies(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and their document frequencies. If ``terms`` is None, count all terms."""
    words = split_words(texts)
    normalized = normalize_words(words.distinct)
    if terms is None:
        terms = pc.unique(pa.chunked_array(_extract_terms(normalized))).drop_null()
    text_ids = row_numbers(words.offsets)
    counts = np.zeros(len(terms), np.int64)
    for word_to_term in _lookup_term_indices(terms, normalized):
        term_ids = word_to_term.take(words.codes)
        matches = np.flatnonzero(term_ids >= 0)
        unique_indices, _ = factorize(
            text_ids[matches] * len(terms) + term_ids[matches]
        )
        counts += np.bincount(term_ids[matches[unique_indices]], minlength=len(terms))
    return terms, counts


def _count_all_terms(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches, 2 * MEGABYTE):
        yield _document_frequencies(batch["text"], None)


def _count_given_terms(terms: pa.Array, batches: Batches) -> Iterator[Columns]:
    """Yield nonzero document frequencies, keyed by flattened (fold, label, term) index."""
    for batch in batches:
        for group_id in pc.unique(batch["part"]).to_pylist():
            chunks = text_slices(
                [batch.filter(pc.equal(batch["part"], group_id))], 4 * MEGABYTE
            )
            counts = sum(
                _document_frequencies(chunk["text"], terms)[1] for chunk in chunks
            )
            term_ids = np.flatnonzero(counts)
            yield group_id * len(terms) + term_ids, counts[term_ids]


def learn_lexicon(sample_df: DataFrame, n_folds: int, max_terms: int) -> Lexicon:
    """Learn the most frequent terms of toxic texts from ``text``, ``label`` and ``fold`` rows."""
    toxic_df = sample_df.where("label = 1").select("text")
    term_counts = map_batches(
        toxic_df, _count_all_terms, "term string, n bigint"
    ).groupBy("term")
    term_counts = term_counts.agg(F.sum("n").alias("n")).where(
        col("n") >= _MIN_TOXIC_TEXTS
    )
    top_terms_df = term_counts.orderBy(desc("n"), "term").limit(max_terms)
    terms = top_terms_df.toArrow()["term"].combine_chunks()

    keyed_df = sample_df.selectExpr("text", "2 * fold + label AS part")
    count_terms = functools.partial(_count_given_terms, terms)
    cell_counts = map_batches(keyed_df, count_terms, "cell bigint, n bigint")
    cell_counts = cell_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    n_texts = np.zeros((n_folds, 2, len(terms)), np.int32)
    n_texts.put(cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy())

    # Keep a term only if it occurs in more toxic than clean texts with some fold held out.
    out_of_fold_counts = n_texts.sum(axis=0) - n_texts
    is_predictive = (out_of_fold_counts[:, 1] > out_of_fold_counts[:, 0]).any(axis=0)
    return Lexicon(terms.filter(is_predictive), n_texts[:, :, is_predictive])
