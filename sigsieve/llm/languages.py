"""Identify the language of texts with one Kneser-Ney character model per language.

Each model scores every run of letters and its end boundary independently of the surrounding text.
The predicted language is the one with the lowest cross-entropy per symbol. Held-out texts calibrate
both the confidence and the cross-entropy threshold above which a text is rejected as unknown.
"""

import dataclasses
import functools
import json
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count_if,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from sigsieve.errors import InvalidOptionError
from sigsieve.llm.support import kneser_ney
from sigsieve.llm.support.arrays import (
    factorize,
    hash_columns,
    lengths_to_offsets,
    row_numbers,
    sum_rows,
)
from sigsieve.llm.support.counting import Counts
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    annotate,
    column,
    map_batches,
    text_column,
    text_slices,
)
from sigsieve.llm.support.kneser_ney import KneserNey
from sigsieve.llm.support.tables import scratch_tables
from sigsieve.llm.support.words import python_strings, split_words
from sigsieve.operators.frames import collect_bounded
from sigsieve.sources import files

UNDETERMINED = "und"

# A symbol packs a code point into its low bits and the language ID into its high bits.
_CODE_POINT_BITS = 21
MAX_LANGUAGES = 1 << 32 - _CODE_POINT_BITS

# Hold out calibration texts for a language only if at least this many training texts remain.
_MIN_COUNTED_TEXTS = 20
_CALIBRATION_MODULUS = 10

# Search grid for temperature scaling of the log likelihoods.
_TEMPERATURES = 2.0 ** np.arange(0, 7, 0.5)

_METADATA_FILE = "languages.json"
_SLICE_BYTES = 8 * MEGABYTE
_CHARACTERS_PER_BATCH = 1_000_000


class _CharNgrams(NamedTuple):
    """Distinct n-grams, with the n-gram index and word index of each scored symbol."""

    grams: np.ndarray
    gram_of: np.ndarray
    word_of: np.ndarray


def _normalize_code_point(code_point: int) -> int:
    """Return the lowercase code point of a letter or mark, or 0 for any other character."""
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _extract_char_ngrams(words: pa.Array, order: int) -> Iterator[_CharNgrams]:
    """Yield bounded batches of the n-grams ending at each letter and after each run of letters."""
    joined = " " * order + " ".join(python_strings(words)) + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    alphabet = pc.unique(pa.array(code_points)).to_pylist()
    lookup = np.zeros(max(alphabet) + 1, np.uint32)
    lookup[alphabet] = [_normalize_code_point(code_point) for code_point in alphabet]
    symbols = lookup[code_points]
    word_starts = order + lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)

    for start in range(order, len(symbols), _CHARACTERS_PER_BATCH):
        stop = min(start + _CHARACTERS_PER_BATCH, len(symbols))
        positions = np.flatnonzero(symbols[start:stop] | symbols[start - 1 : stop - 1])
        ngrams = np.stack(
            [symbols[start - lag : stop - lag] for lag in reversed(range(order))]
        )
        for row in reversed(range(order - 2)):
            ngrams[row] *= ngrams[row + 1] != 0
        unique_idx, ngram_idx = factorize(hash_columns(ngrams)[positions])
        word_idx = row_numbers(word_starts.clip(start, stop))[positions]
        yield _CharNgrams(ngrams[:, positions[unique_idx]], ngram_idx, word_idx)


def _log_posteriors(bits: np.ndarray, temperature: float) -> np.ndarray:
    logits = (bits.min(axis=0) - bits) / temperature
    return logits - np.log2(np.exp2(logits).sum(axis=0))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models stored in sorted hash arrays, with per-language cross-entropy thresholds."""

    languages: list[str]
    models: KneserNey
    limits: np.ndarray
    temperature: float = 1.0

    @property
    def _slice_bytes(self) -> int:
        """Slice size, reduced for many languages as each distinct word has a score per language."""
        return _SLICE_BYTES // (1 + len(self.languages) // 32)

    def _code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits by language and symbol count (0 if no letters)."""
        words = split_words(texts)
        n_words = len(words.distinct)
        alphabet_size = int(self.models.tallies[0, :, 1].sum()) + 1
        bits = np.zeros((len(self.limits), n_words))
        n_symbols = np.zeros(n_words, np.int64)
        for ngrams, ngram_idx, word_idx in _extract_char_ngrams(
            words.distinct, self.models.order
        ):
            n_symbols += np.bincount(word_idx, minlength=n_words)
            for lang_id, word_bits in enumerate(bits):
                lang_ngrams = ngrams | lang_id << _CODE_POINT_BITS
                ngram_bits = -np.log2(
                    self.models.probabilities(lang_ngrams, alphabet_size, lang_id)
                )
                word_bits += np.bincount(word_idx, ngram_bits.take(ngram_idx), n_words)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return sum_rows(word_values.take(words.codes), words.offsets)

        has_letter = (
            sum_per_text(np.asarray(pc.match_substring_regex(words.distinct, r"\pL")))
            > 0
        )
        return (
            np.stack([sum_per_text(row) for row in bits]),
            sum_per_text(n_symbols) * has_letter,
        )

    def _identify(self, texts: pa.Array) -> Columns:
        bits, n_symbols = self._code_lengths(texts)
        undetermined = (n_symbols == 0) | (not self.languages)
        predicted_ids = bits.argmin(axis=0)
        entropy = bits.min(axis=0) / np.maximum(n_symbols, 1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(undetermined, 0, predicted_ids + 1)
        )
        confidence = (
            np.exp2(_log_posteriors(bits, self.temperature).max(axis=0)) * ~undetermined
        )
        rejected = undetermined | (entropy > self.limits[predicted_ids])
        return labels, confidence, pa.array(entropy, mask=undetermined), rejected

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected``.

        Cross-entropy is in bits per symbol; ties are broken by language name in ascending order.
        Rejected texts keep their predicted language. If a text is null or has no letters, or no
        languages were trained, it is labelled ``und``, scored 0 and rejected.
        """
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return annotate(
            docs, text_column(text), self._identify, schema, self._slice_bytes
        )

    def _measure(self, batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches, self._slice_bytes):
            bits, n_symbols = self._code_lengths(batch["text"])
            text_idx = np.flatnonzero(n_symbols)
            lang_ids = batch["number"].to_numpy()[text_idx]
            losses = [
                -_log_posteriors(bits, value)[lang_ids, text_idx]
                for value in _TEMPERATURES
            ]
            yield lang_ids, bits[lang_ids, text_idx] / n_symbols[text_idx], *losses

    def _calibrated(
        self, held_out: DataFrame, rejection_rate: float
    ) -> "LanguageIdentifier":
        loss_cols = [f"loss_{i}" for i in range(len(_TEMPERATURES))]
        schema = "number int, entropy double, " + ", ".join(
            f"{name} double" for name in loss_cols
        )
        threshold = percentile(ceil(col("entropy") * 1000) / 1000, 1 - rejection_rate)
        metrics = map_batches(held_out, self._measure, schema)
        stats = (
            metrics.groupBy("number").agg(threshold, *map(F.sum, loss_cols)).collect()
        )
        thresholds = np.full(
            len(self.limits), max((row[1] for row in stats), default=math.inf)
        )
        total_loss = np.zeros(len(loss_cols))
        for lang_id, lang_threshold, *lang_losses in stats:
            thresholds[lang_id] = lang_threshold
            total_loss += lang_losses
        temperature = float(_TEMPERATURES[total_loss.argmin()])
        return dataclasses.replace(self, limits=thresholds, temperature=temperature)


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches, _SLICE_BYTES):
        for lang_id in pc.unique(batch["number"]).to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["number"], lang_id))
            )
            frequencies = words.frequencies()
            for ngrams, ngram_idx, word_idx in _extract_char_ngrams(
                words.distinct, order
            ):
                totals = np.bincount(ngram_idx, frequencies[word_idx]).astype(np.int64)
                counts = Counts(ngrams | lang_id << _CODE_POINT_BITS, totals[None])
                yield [len(counts)], [counts.pack()]


def _unpack_counts(batches: Batches) -> Iterator[Counts]:
    for batch in batches:
        yield from (Counts.unpack(block.as_py()) for block in batch["block"])


def train_language_identifier(
    docs: DataFrame,
    folder: str,
    order: int = 5,
    rejection_rate: float = 0.01,
    text: str = "text",
    language: str = "lang",
) -> LanguageIdentifier:
    """Train on texts with a non-null language label, and save the models to a shared folder.

    Texts are not deduplicated. About 10% are held out for calibration, with duplicates in the same
    split, and each language's threshold rejects ``rejection_rate`` of its held-out texts. A language
    with too few texts for a holdout set uses the highest threshold among the other languages.
    """
    if order < 1 or not 0 <= rejection_rate < 1:
        raise InvalidOptionError(
            "The order is at least 1, and the rejected share is below 1"
        )
    spark = docs.sparkSession
    label = column(language).cast("string").alias("lang")
    labelled = docs.select(label, text_column(text).alias("text")).where(
        "lang IS NOT NULL"
    )
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
    train_sizes = labelled.groupBy("lang").agg(count_if(~is_held_out).alias("n"))
    train_sizes = dict(
        zip(
            *collect_bounded(train_sizes, MAX_LANGUAGES, "languages")
            .to_pydict()
            .values()
        )
    )
    languages = sorted(train_sizes)
    is_held_out &= col("lang").isin(
        [name for name, n in train_sizes.items() if n >= _MIN_COUNTED_TEXTS]
    )
    lang_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    indexed = labelled.withColumn("number", lang_id)

    with scratch_tables(spark, "character-counts") as scratch:
        count_ngrams = functools.partial(_count_ngrams, order)
        blocks = map_batches(
            indexed.where(~is_held_out), count_ngrams, "n_grams bigint, block binary"
        )
        blocks = scratch.store(blocks, "blocks")
        (ngram_count,) = blocks.selectExpr("coalesce(sum(n_grams), 0)").first()
        n_models = max(len(languages), 1)
        models = kneser_ney.estimate_model(
            blocks,
            _unpack_counts,
            folder,
            [ngram_count] * order,
            n_models,
            _CODE_POINT_BITS,
        )
    models.publish(spark)
    identifier = LanguageIdentifier(languages, models, np.full(n_models, math.inf))
    identifier = identifier._calibrated(indexed.where(is_held_out), rejection_rate)
    metadata = vars(identifier) | {
        "models": models.describe(),
        "limits": list(identifier.limits),
    }
    files.write_text(spark, files.join(folder, _METADATA_FILE), json.dumps(metadata))
    return identifier


def load_language_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    """Load the models saved to ``folder`` by ``train_language_identifier``."""
    metadata = json.loads(files.read_text(spark, files.join(folder, _METADATA_FILE)))
    models = KneserNey.from_description(
        files.qualify_path(spark, folder), **metadata["models"]
    )
    models.publish(spark)
    return LanguageIdentifier(
        **metadata | {"models": models, "limits": np.array(metadata["limits"])}
    )
