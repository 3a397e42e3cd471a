"""Score texts by their perplexity under a word n-gram model with modified Kneser-Ney smoothing.

Each text is tokenized into ASCII-lowercased words followed by an end token. The model is trained on
all training texts, stored as sorted hash arrays, and memory-mapped by the workers, so scoring needs
neither a shuffle nor a broadcast. Scoring is fastest when the model fits in a machine's page cache;
a trigram model takes about eight bytes per training word.
"""

import functools
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsieve.errors import InvalidOptionError, TooLargeError
from sigsieve.llm.support import counting, kneser_ney
from sigsieve.llm.support.arrays import (
    hash_columns,
    downcast_unsigned,
    concat_ranges,
    sum_rows,
)
from sigsieve.llm.support.counting import Counts
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    annotate,
    map_batches,
    text_column,
    text_slices,
)
from sigsieve.llm.support.hash_arrays import HashArrays
from sigsieve.llm.support.kneser_ney import KneserNey
from sigsieve.llm.support.tables import scratch_tables
from sigsieve.llm.support.words import Words, hash_strings, split_lowercase_words
from sigsieve.operators.frames import session_settings
from sigsieve.sources import files

_SLICE_BYTES = 4 * MEGABYTE
_METADATA_FILE = "model.json"

# Token ids are 32-bit; the limit leaves headroom for unevenly sized shards.
_MAX_VOCABULARY = 4_000_000_000

# Without this, shuffle files remain until garbage collection and use disk space the n-grams need.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCORE_SCHEMA = """
    n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"""


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append the end token, the last entry of ``distinct``."""
    words = split_lowercase_words(texts)
    distinct = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def _split_hashes(hashes: np.ndarray) -> np.ndarray:
    """Split 64-bit hashes into pairs of 32-bit symbols."""
    return hashes.view(np.uint32).reshape(-1, 2).T


def _look_up_tokens(vocabulary: HashArrays, tokens: Words) -> np.ndarray:
    """Return each distinct token's id and training count; both are 0 if it is out of vocabulary."""
    return vocabulary.lookup(hash_columns(_split_hashes(hash_strings(tokens.distinct))))


def _ngrams(tokens: Words, ids: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with end tokens."""
    token_ids = ids.astype(np.uint32).take(tokens.codes)
    ngrams = np.stack([np.roll(token_ids, lag) for lag in reversed(range(order))])
    for lag in range(1, order):
        ngrams[
            -1 - lag,
            concat_ranges(tokens.offsets[:-1], np.minimum(tokens.lengths, lag)),
        ] = ids[-1]
    return ngrams


@dataclass(frozen=True)
class WordModel:
    """A persisted word n-gram model with its total and distinct training token counts."""

    vocabulary: HashArrays
    ngrams: KneserNey
    n_tokens: int
    n_distinct: int

    def _score(self, texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        ids, counts = _look_up_tokens(self.vocabulary, tokens)
        vocab_size = self.n_distinct + 1
        unigram_log_probs = np.log10((counts + 1) / (self.n_tokens + vocab_size))
        ngram_probs = self.ngrams.probabilities(
            _ngrams(tokens, ids, self.ngrams.order), vocab_size
        )
        score = sum_rows(np.log10(ngram_probs), tokens.offsets)
        n_known = sum_rows((counts > 0).take(tokens.codes), tokens.offsets)
        unigram_score = sum_rows(unigram_log_probs.take(tokens.codes), tokens.offsets)
        return (
            tokens.lengths,
            n_known,
            unigram_score,
            score,
            10 ** (-score / tokens.lengths),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

        ``score`` is the log10 probability of the text, and ``unigram_score`` is the same under a
        baseline unigram model with add-one smoothing. All out-of-vocabulary words map to one
        symbol. A null or empty text is a single end token. Duplicate rows are each scored.
        """
        return annotate(
            docs, text_column(text_col), self._score, _SCORE_SCHEMA, _SLICE_BYTES
        )


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches, 2 * _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        yield hash_strings(tokens.distinct).view(np.int64), tokens.frequencies()


def _partition_tokens(vocabulary: HashArrays, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        counts = Counts(
            _split_hashes(batch["token"].to_numpy()), batch["n"].to_numpy()[None]
        )
        yield counting.partition_counts(counts, vocabulary)


def _store_vocabulary_shard(
    vocabulary: HashArrays, shard: int, blocks: Iterator[bytes | None]
) -> tuple:
    """Write a vocabulary shard, giving frequent tokens small ids to reduce shuffle size."""
    counts = counting.merge_count_blocks(blocks, Counts.empty(2, 1))
    frequencies = counts.measures[0].astype(np.int64)
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
    ids = ranks * vocabulary.n_shards + shard + 1
    values = downcast_unsigned(np.stack([ids, frequencies]))
    vocabulary.write_shard(shard, hash_columns(counts.grams), values)
    return ()


def _count_ngrams(
    vocabulary: HashArrays, order: int, batches: Batches
) -> Iterator[Counts]:
    for batch in text_slices(batches, 2 * _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        ids, _ = _look_up_tokens(vocabulary, tokens)
        yield Counts(
            _ngrams(tokens, ids, order), np.ones((1, len(tokens.codes)), np.uint8)
        )


def _vocabulary(model_dir: str, name: str, n_shards: int) -> HashArrays:
    return HashArrays(
        files.join(model_dir, name), n_shards, n_values=2, fingerprint_bits=64
    )


def train_word_model(
    docs: DataFrame, model_dir: str, order: int = 3, text_col: str = "text"
) -> WordModel:
    """Train a model on all texts, including duplicates, and save it to a shared directory.

    Any existing model in the directory is superseded once the new one is complete. With empty
    input, the vocabulary contains only the unknown symbol and every score is 0.
    """
    if order < 1:
        raise InvalidOptionError("The order of an n-gram model is at least 1")
    spark = docs.sparkSession
    model_dir = files.qualify_path(spark, model_dir)
    texts = docs.select(text_column(text_col).alias("text"))

    with scratch_tables(spark, "vocabulary") as scratch:
        counts = map_batches(texts, _count_tokens, "token bigint, n bigint")
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            totals = scratch.store(
                counts.groupBy("token").agg(F.sum("n").alias("n")), "tokens"
            )
        n_distinct, n_tokens = totals.selectExpr(
            "count(*)", "coalesce(sum(n), 0)"
        ).first()
        if n_distinct > _MAX_VOCABULARY:
            raise TooLargeError(
                f"Cannot number more than {_MAX_VOCABULARY} different words"
            )
        layout = {
            "name": f"words-{uuid.uuid4().hex}",
            "n_shards": counting.required_shards(n_distinct),
        }
        vocabulary = _vocabulary(model_dir, **layout)
        partition_fn, store_fn = (
            functools.partial(f, vocabulary)
            for f in (_partition_tokens, _store_vocabulary_shard)
        )
        blocks = map_batches(totals, partition_fn, counting.BLOCK_SCHEMA)
        counting.reduce_shards(blocks, vocabulary.n_shards, store_fn).write.save(
            format="noop", mode="append"
        )
    vocabulary.publish(spark)

    count_fn = functools.partial(_count_ngrams, vocabulary, order)
    max_entries = [min(n_tokens, n_distinct**n) for n in range(1, order + 1)]
    metadata = {
        "vocabulary": layout,
        "ngrams": kneser_ney.estimate_model(
            texts, count_fn, model_dir, max_entries
        ).describe(),
        "n_tokens": n_tokens,
        "n_distinct": n_distinct,
    }
    files.write_text(spark, files.join(model_dir, _METADATA_FILE), json.dumps(metadata))
    return load_word_model(spark, model_dir)


def load_word_model(spark: SparkSession, model_dir: str) -> WordModel:
    """Load the model that ``train_word_model`` saved to ``model_dir``."""
    model_dir = files.qualify_path(spark, model_dir)
    metadata = json.loads(files.read_text(spark, files.join(model_dir, _METADATA_FILE)))
    vocabulary = _vocabulary(model_dir, **metadata["vocabulary"])
    ngrams = KneserNey.from_description(model_dir, **metadata["ngrams"])
    vocabulary.publish(spark)
    ngrams.publish(spark)
    return WordModel(vocabulary, ngrams, metadata["n_tokens"], metadata["n_distinct"])
