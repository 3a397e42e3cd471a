"""Count tokens with a unigram tokenizer, without materialising the tokens.

Each task inserts the distinct pre-tokens of its texts into a trie. A node stores the forward
(Viterbi) score of its prefix and the token count of the best path, so each shared prefix is
computed only once. A text's token count is the sum over its terminal nodes.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sigsieve.llm.support.arrays import sum_rows
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Columns,
    annotate,
    slice_by_size,
    text_column,
)
from sigsieve.llm.support.pieces import PieceModel, build_automaton, read_model_file
from sigsieve.llm.support.words import python_strings

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 12 * MEGABYTE

# Start a new trie after this many bytes of sorted pre-tokens to keep each trie small.
_TRIE_BYTES = 20_000

# Longer prefixes are rarely shared, so they are scored but not cached in the trie.
_TRIE_DEPTH = 256


def unigram_scores(model: PieceModel) -> dict[str, float]:
    """Return the log probability of each piece.

    Merge-based (BPE) models only have ranks, so their pieces get Zipf probabilities in id order.
    """
    if not model.is_merge_type:
        return model.scores
    harmonic = sum(1 / rank for rank in range(1, len(model.scores) + 1))
    return {
        text: -math.log(rank * harmonic) for rank, text in enumerate(model.scores, 1)
    }


class _TokenCounter:
    def __init__(self, content: bytes):
        self.model = PieceModel(content)
        self.scores = unigram_scores(self.model)
        self.start = build_automaton(
            {text: (-len(text), score) for text, score in self.scores.items()}
        )
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.longest_piece = max(map(len, self.scores))

    def _extend(self, path: list[tuple], character: str) -> tuple:
        """Return the next trie node: (score, token count, ends in unknown, state, children)."""
        best_score, n_tokens, prev_is_unknown, state, _ = path[-1]
        state = state.step(character)
        is_unknown = character not in self.scores
        if is_unknown:
            best_score += self.unknown_score
            n_tokens += (
                len(character.encode())
                if self.model.has_byte_pieces
                else not prev_is_unknown
            )
        else:
            best_score = -math.inf
        for offset, score in reversed(state.matches):
            prev_node = path[offset]
            if prev_node[0] + score >= best_score:
                best_score = prev_node[0] + score
                n_tokens = prev_node[1] + 1
                is_unknown = False
        return best_score, n_tokens, is_unknown, state, {}

    def _terminals(self, pre_tokens: Iterable[str]) -> Iterator[tuple[float, int]]:
        """Insert the pre-tokens into one trie and yield each terminal's score and token count."""
        root = 0.0, 0, False, self.start, {}
        for pre_token in pre_tokens:
            if pre_token in self.model.user_defined:
                yield 0.0, 1
                continue
            node, path = root, [root]
            for character in pre_token[:_TRIE_DEPTH]:
                children = node[-1]
                node = children.get(character)
                if node is None:
                    node = children[character] = self._extend(path, character)
                path.append(node)
            for character in pre_token[_TRIE_DEPTH:]:
                path = [*path[-self.longest_piece :], self._extend(path, character)]
            yield path[-1][:2]

    def count(self, texts: pa.Array) -> Columns:
        pre_tokens = self.model.pre_tokens(texts)
        order = pc.sort_indices(pre_tokens.distinct).to_numpy()
        sorted_pre_tokens = pre_tokens.distinct.take(order)
        scores = np.zeros(len(order))
        counts = np.zeros(len(order), np.int64)
        for chunk in slice_by_size(
            pc.binary_length(sorted_pre_tokens).to_numpy(), _TRIE_BYTES
        ):
            terminals = self._terminals(python_strings(sorted_pre_tokens[chunk]))
            scores[order[chunk]], counts[order[chunk]] = zip(*terminals)
        totals = (
            sum_rows(values[pre_tokens.codes], pre_tokens.offsets)
            for values in (counts, scores)
        )
        return pre_tokens.lengths, *totals


@functools.lru_cache(maxsize=2)
def _get_token_counter(content: bytes) -> _TokenCounter:
    return _TokenCounter(content)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_pre_tokens``, plus ``n_tokens`` and ``log_probability`` of the best segmentation.

    Ties go to the segmentation with the longer last piece. With byte fallback, an unknown
    character counts as one token per byte; otherwise consecutive unknown characters count as one
    token. A user-defined piece is always one token with probability 1. Null or empty texts have
    no tokens. Duplicate rows are counted independently.
    """
    content = read_model_file(model_path)
    _get_token_counter(content)

    def count_batch(texts: pa.Array) -> Columns:
        return _get_token_counter(content).count(texts)

    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return annotate(docs, text_column(text), count_batch, schema, _SLICE_BYTES)
