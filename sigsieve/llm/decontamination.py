"""Find documents that contain an exact or fuzzy match of a benchmark item.

1. A first corpus scan finds which benchmark word n-grams occur in the corpus.
2. These become seeds regardless of frequency, since a widely copied excerpt has no rare n-grams.
3. A second scan extracts the passages around seeds, which are joined to their candidate items.
4. Smith-Waterman alignment scores each passage against its item.

Matching ignores case, punctuation and whitespace. Scan tasks prefilter n-grams with a size-bounded
Bloom filter, which avoids both broadcasting the benchmark and shuffling the corpus.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    posexplode,
    sequence,
    xxhash64,
)

from sigsieve.errors import InvalidOptionError
from sigsieve.llm.support.arrays import (
    as_lists,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sum_rows,
)
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    column,
    map_batches,
    text_column,
    text_slices,
)
from sigsieve.llm.support.tables import (
    ROW_KEY_TYPE,
    reliable_checkpoint,
    join_row_keys,
    row_key,
    scratch_tables,
)
from sigsieve.llm.support.words import ngram_hashes, split_alphanumeric_words
from sigsieve.operators.frames import first_row_per_group

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

# Maximum segment length in words. Longer items are aligned in overlapping segments.
SEGMENT_WORDS = 128

# A passage is a document chunk (cell) containing a seed, plus this many context words per side.
_MARGIN = 3 * SEGMENT_WORDS // 2

_MIN_BITMAP_BITS, _MAX_BITMAP_BITS = 20, 28
_SLICE_BYTES = 2 * MEGABYTE
_START_BITS = 12
_ALIGNMENT_BATCH_SIZE = 256

_SEGMENT_SCHEMA = "item_hash bigint, words array<bigint>, seeds array<bigint>"
_PASSAGE_SCHEMA = f"""
    row_key {ROW_KEY_TYPE}, cell bigint, start bigint, passage array<bigint>, seeds array<bigint>"""
_ALIGNMENT_SCHEMA = f"""
    row_key {ROW_KEY_TYPE}, segment bigint, n_words int,
    score int, start_word bigint, end_word bigint"""


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a passage to a benchmark item.

    The alignment must reach ``min_similarity`` times the perfect score. This threshold is at least
    the score of ``min_words`` matching words (or the whole item, if shorter), and is capped at the
    score of ``enough_words`` matching words.

    Every n-gram is a seed, regardless of document or item frequency. Text shared by more than
    ``boilerplate_items`` distinct items is treated as regular content if it has at least
    ``content_words`` words or covers ``content_share`` of the item (or segment). Otherwise it is a
    prompt template, and a match also requires non-template text: an n-gram, or non-contiguous words
    that reach the same score. With ``content_share=0``, template-only matches also count.
    """

    seed_words: int = 4
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    boilerplate_items: int = 10
    content_words: int = 50
    content_share: float = 0.75

    def __post_init__(self):
        if not 1 <= self.seed_words <= SEGMENT_WORDS // 2:
            raise InvalidOptionError("Seeds have 1 to 64 words")


@dataclass(frozen=True)
class _Bitmap:
    """A Bloom filter that sets two bits of one 64-bit word per hash."""

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "_Bitmap":
        bits = min(
            max((1024 * seeds.count()).bit_length(), _MIN_BITMAP_BITS), _MAX_BITMAP_BITS
        )
        words = np.zeros(1 << bits - 6, np.int64)
        mask = "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
        by_word = seeds.groupBy(
            expr(f"shiftright(seed, 12) & {len(words) - 1} AS place")
        )
        word_masks = by_word.agg(expr(f"bit_or({mask}) AS mask")).toArrow()
        words[word_masks["place"].to_numpy()] = word_masks["mask"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self.words.take(hashes >> 12 & len(self.words) - 1)
        return np.flatnonzero(words >> (hashes & 63) & words >> (hashes >> 6 & 63) & 1)


def _extract_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return as_lists(
        values[concat_ranges(starts, lengths)].view(np.int64),
        lengths_to_offsets(lengths),
    )


def _split_segments(seed_words: int, batches: Batches) -> Iterator[Columns]:
    """Split each item into segments with 50% overlap, aligning the last to the item's end."""
    stride = SEGMENT_WORDS // 2
    for batch in text_slices(batches, _SLICE_BYTES):
        words = split_alphanumeric_words(batch["text"])
        excess = np.maximum(words.lengths - SEGMENT_WORDS, 0)
        n_segments = (1 + (excess + stride - 1) // stride) * (
            words.lengths >= seed_words
        )
        item_idx = np.repeat(np.arange(len(batch)), n_segments)
        starts = np.minimum(
            stride * concat_ranges(np.zeros_like(n_segments), n_segments),
            excess[item_idx],
        )
        lengths = (words.lengths - excess)[item_idx]
        word_hashes = words.hashes()
        item_hashes = sum_rows(word_hashes.view(np.int64), words.offsets)
        segments = _extract_ranges(
            word_hashes, words.offsets[item_idx] + starts, lengths
        )
        hashes, offsets = from_lists(segments)
        seeds, _ = ngram_hashes(hashes.view(np.uint64), offsets, seed_words)
        seed_lists = as_lists(
            seeds.view(np.int64), lengths_to_offsets(lengths - seed_words + 1)
        )
        yield batch["item_id"].take(item_idx), item_hashes[
            item_idx
        ], segments, seed_lists


def _find_matching_seeds(
    bitmap: _Bitmap, seed_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch in text_slices(batches, _SLICE_BYTES):
        words = split_alphanumeric_words(batch["text"])
        seeds = ngram_hashes(words.hashes(), words.offsets, seed_words)[0].view(
            np.int64
        )
        yield [np.unique(seeds[bitmap.may_hold(seeds)])]


def _extract_passages(
    bitmap: _Bitmap, seed_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch in text_slices(batches, _SLICE_BYTES):
        words = split_alphanumeric_words(batch["text"])
        hashes = words.hashes()
        seeds, positions = ngram_hashes(hashes, words.offsets, seed_words)
        hits = bitmap.may_hold(seeds.view(np.int64))
        doc_idx = np.searchsorted(words.offsets, positions[hits], "right") - 1
        cell_starts = (
            (positions[hits] - words.offsets[doc_idx]) // SEGMENT_WORDS * SEGMENT_WORDS
        )
        first_hits = run_starts(words.offsets[doc_idx] + cell_starts)
        doc_idx = doc_idx[first_hits]
        cell_starts = cell_starts[first_hits]
        starts = np.maximum(cell_starts - _MARGIN, 0)
        stops = np.minimum(
            cell_starts + SEGMENT_WORDS + _MARGIN, words.lengths[doc_idx]
        )
        passages = _extract_ranges(
            hashes, words.offsets[doc_idx] + starts, stops - starts
        )
        seed_lists = as_lists(
            seeds[hits].view(np.int64), np.append(first_hits, len(hits))
        )
        yield batch["row_key"].take(doc_idx), cell_starts, starts, passages, seed_lists


def _pad_lists(lists: pa.ListArray, fill_value: int) -> np.ndarray:
    values, offsets = from_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max()), fill_value, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def align(items: pa.ListArray, passages: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the best local alignment's score and passage span for each pair of word lists.

    Vectorized across pairs, processing one item word at a time. Each matrix cell packs the score
    into its high bits and the start offset into its low bits, so taking a maximum also propagates
    the start offset. Horizontal gaps are computed with a cumulative maximum.
    """
    item_words = _pad_lists(items, -1)
    passage_words = _pad_lists(passages, -2)
    positions = np.arange(passage_words.shape[1] + 1, dtype=np.int32)
    reward = np.int32(MATCH << _START_BITS)
    penalty = np.int32(PENALTY << _START_BITS)
    row = np.tile(positions, (len(item_words), 1))
    best = row.copy()
    for word in item_words.T:
        diagonal = row[:, :-1] + np.where(
            passage_words == word[:, None], reward, -penalty
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] - penalty), positions[1:]
        )
        row = (
            np.maximum.accumulate(row + penalty * positions, axis=1)
            - penalty * positions
        )
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    best_cells = best[np.arange(len(best)), ends]
    return best_cells >> _START_BITS, best_cells & (1 << _START_BITS) - 1, ends


def _align_pairs(seed_words: int, batches: Batches) -> Iterator[Columns]:
    """Align candidate pairs, skipping those that match only on template text."""
    for batch in batches:
        for batch_start in range(0, len(batch), _ALIGNMENT_BATCH_SIZE):
            pairs = batch[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
            has_content_match = np.array(pairs["has_own_seed"])
            if len(template_pairs := pairs.filter(~has_content_match)):
                content_scores, _, _ = align(
                    template_pairs["own_words"], template_pairs["passage"]
                )
                has_content_match[~has_content_match] = (
                    content_scores >= MATCH * seed_words
                )
            if not len(pairs := pairs.filter(has_content_match)):
                continue
            scores, starts, ends = align(pairs["words"], pairs["passage"])
            offsets = pairs["start"].to_numpy()
            n_words = pairs["words"].value_lengths()
            yield pairs["row_key"], pairs[
                "segment"
            ], n_words, scores, offsets + starts, offsets + ends


def _with_templates(item_segments: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return distinct segments, adding template seeds and non-template words where applicable."""
    seeds = item_segments.select(
        "segment", "item_hash", posexplode("seeds").alias("place", "seed")
    )
    item_counts = seeds.groupBy("seed").agg(
        count_distinct("item_hash").alias("n_items")
    )
    shared_seeds = seeds.join(
        item_counts.where(col("n_items") > criteria.boilerplate_items), "seed"
    )
    covered_positions = explode(
        sequence("place", col("place") + criteria.seed_words - 1)
    )
    coverage = shared_seeds.withColumn("covered", covered_positions).groupBy("segment")
    coverage = coverage.agg(
        collect_set("seed").alias("shared_seeds"),
        collect_set("covered").alias("covered"),
    )
    content_threshold = (
        f"least({criteria.content_words}, {criteria.content_share} * size(words))"
    )
    is_template = f"size(covered) < {content_threshold}"
    non_template_words = (
        "filter(words, (word, place) -> NOT array_contains(covered, place))"
    )
    segments = (
        item_segments.select("segment", "words")
        .distinct()
        .join(coverage, "segment", "left")
    )
    return segments.selectExpr(
        "segment",
        "words",
        f"if({is_template}, shared_seeds, NULL) AS template_seeds",
        f"if({is_template}, {non_template_words}, NULL) AS own_words",
    )


def _build_seed_index(item_segments: DataFrame, segments: DataFrame) -> DataFrame:
    """Build an inverted index from seeds to segments, flagging non-template seeds as ``is_own``."""
    with_templates = item_segments.join(
        segments.select("segment", "template_seeds"), "segment"
    )
    seeds = with_templates.withColumn("seed", explode("seeds"))
    is_content_seed = "array_contains(template_seeds, seed) IS NOT TRUE AS is_own"
    return seeds.selectExpr("seed", "segment", is_content_seed).distinct()


def _find_matches(
    passages: DataFrame, seeds: DataFrame, segments: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Align passages and segments that share a seed, and keep alignments that meet the criteria."""
    hits = passages.select("row_key", "cell", explode("seeds").alias("seed"))
    hits_by_pair = hits.join(seeds, "seed").groupBy("row_key", "cell", "segment")
    candidates = hits_by_pair.agg(bool_or("is_own").alias("has_own_seed"))
    candidates = candidates.join(segments.drop("template_seeds"), "segment")
    pairs = candidates.join(passages.drop("seeds"), ["row_key", "cell"])
    similarity_words = f"{criteria.min_similarity} * n_words"
    required_words = (
        f"greatest(least(n_words, {criteria.min_words}), {similarity_words})"
    )
    align_pairs = functools.partial(_align_pairs, criteria.seed_words)
    alignments = map_batches(pairs, align_pairs, _ALIGNMENT_SCHEMA)
    return alignments.where(
        f"score >= {MATCH} * least({required_words}, {criteria.enough_words})"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item.

    The columns are both IDs, ``score``, ``similarity`` (1 for an exact item or segment match), the
    span ``start_word`` to ``end_word`` (zero-based, end-exclusive; the earliest on ties), and
    ``row_key``. Null or empty texts and items shorter than a seed never match. Null IDs are kept,
    and duplicate rows are reported once. Other columns are ignored.
    """
    texts = docs.select(
        row_key(key, text).alias("row_key"), text_column(text).alias("text")
    )
    items = benchmark.select(
        column(item_key).alias("item_id"), text_column(item_text).alias("text")
    )

    def scan_corpus(
        seeds: DataFrame, batch_fn: Callable, df: DataFrame, schema: str
    ) -> DataFrame:
        scan_fn = functools.partial(batch_fn, _Bitmap.of(seeds), criteria.seed_words)
        return map_batches(df, scan_fn, schema)

    with scratch_tables(docs.sparkSession, "decontamination") as scratch:
        schema = f"item_id {items.dtypes[0][1]}, {_SEGMENT_SCHEMA}"
        item_segments = map_batches(
            items, functools.partial(_split_segments, criteria.seed_words), schema
        )
        item_segments = scratch.store(
            item_segments.distinct().withColumn("segment", xxhash64("words")), "items"
        )
        segments = scratch.store(_with_templates(item_segments, criteria), "segments")
        seeds = scratch.store(_build_seed_index(item_segments, segments), "seeds")

        corpus_seeds = scan_corpus(
            seeds, _find_matching_seeds, texts.select("text"), "seed bigint"
        ).distinct()
        seeds = scratch.store(seeds.join(corpus_seeds, "seed"), "held-seeds")
        passages = scratch.store(
            scan_corpus(seeds, _extract_passages, texts, _PASSAGE_SCHEMA), "passages"
        )

        segment_matches = _find_matches(passages, seeds, segments, criteria)
        item_matches = segment_matches.join(
            item_segments.select("segment", "item_id"), "segment"
        )
        order_by = "score DESC, start_word, end_word, n_words"
        matches = first_row_per_group(
            item_matches, ["row_key", "item_id"], order_by
        ).select(
            col("row_key.id").alias(key),
            col("item_id").alias(item_key),
            "score",
            expr(f"score / ({MATCH} * n_words) AS similarity"),
            "start_word",
            "end_word",
            "row_key",
        )
        return reliable_checkpoint(matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the remaining rows unchanged."""
    matches = find_contamination(docs, benchmark, key=key, text=text)
    return join_row_keys(docs, matches, key, text, "anti")
