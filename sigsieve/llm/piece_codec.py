"""Encode and decode texts with a BPE model, matching SentencePiece exactly.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
that pair's text. Each prefix therefore has one possible last token: of the pieces the automaton
matches ending there, the one compatible with the preceding token. The encoder fills a table of last
tokens from left to right, then backtracks through it to recover the ids. This is linear in the word
length, and sorting the words lets them reuse the table entries for their common prefix.
"""

import codecs
import functools
import itertools
import math
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sigsieve.errors import InvalidOptionError
from sigsieve.llm.support.arrays import as_lists, lengths_to_offsets
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Columns,
    annotate,
    column,
    text_column,
)
from sigsieve.llm.support.pieces import (
    PieceKind,
    PieceModel,
    build_automaton,
    read_model_file,
)
from sigsieve.llm.support.words import python_strings

_SLICE_BYTES = 3 * MEGABYTE
_SLICE_IDS = 1_000_000
_PAIR_CACHE_SIZE = 100_000

# SentencePiece emits one replacement character per byte of an invalid UTF-8 sequence.
_DECODE_ERROR_HANDLER = "sigsieve.replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


class _Encoder:
    def __init__(self, model: PieceModel):
        if not model.is_merge_type:
            raise InvalidOptionError("Encoding needs a merge-type (BPE) model")
        self.model = model
        self.ids = {
            (kind, text): piece_id
            for piece_id, (text, _, kind) in enumerate(model.pieces)
        }
        self.unknown_id = [piece.kind for piece in model.pieces].index(
            PieceKind.UNKNOWN
        )
        self.start = build_automaton(
            {text: text for text in model.scores if len(text) > 1}
        )
        self._history = functools.lru_cache(len(model.pieces))(self._replay_merges)
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _replay_merges(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each BPE merge step of a token."""
        parts, steps = list(token), []
        while True:
            scores = [
                self.model.scores.get(a + b, -math.inf)
                for a, b in itertools.pairwise(parts)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``left + right`` encodes to these two tokens. Leftmost merges win ties."""
        right_steps = self._history(right)
        if right_steps[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = self._history(left)
        left_index = 0
        right_index = 0
        while True:
            left_score, _, left_edge = left_steps[left_index]
            right_score, right_edge, _ = right_steps[right_index]
            boundary_score = self.model.scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _read_backwards(self, last_tokens: list[str]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            token = last_tokens[end]
            end -= len(token)
            if (piece_id := self.ids.get((PieceKind.NORMAL, token))) is not None:
                ids.append(piece_id)
            elif self.model.has_byte_pieces:
                ids += [
                    self.ids[PieceKind.BYTE, f"<0x{byte:02X}>"]
                    for byte in token.encode()[::-1]
                ]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]

    def _encode_sorted(self, words: Iterable[str]) -> pa.ListArray:
        ids = array("i")
        offsets = [0]
        is_compatible = self._compatible
        prev_word = ""
        states = [self.start]
        last_tokens = [""]
        for word in words:
            if word in self.model.user_defined:
                ids.append(self.ids[PieceKind.USER_DEFINED, word])
                offsets.append(len(ids))
                continue
            prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            for char in word[prefix_len:]:
                states.append(states[-1].step(char))
                for token in states[-1].matches:
                    if is_compatible(last_tokens[-len(token)], token):
                        break
                else:
                    token = char
                last_tokens.append(token)
            ids.extend(self._read_backwards(last_tokens))
            offsets.append(len(ids))
            prev_word = word
        return as_lists(np.asarray(ids, np.int32), np.array(offsets))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self.model.pre_tokens(texts)
        sort_order = pc.sort_indices(words.distinct).to_numpy()
        encoded = self._encode_sorted(python_strings(words.distinct.take(sort_order)))
        ids_per_word = encoded.take(np.argsort(sort_order).take(words.codes))
        return as_lists(
            ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[words.offsets]
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        kinds = [piece.kind for piece in model.pieces]
        self.unknown_id = kinds.index(PieceKind.UNKNOWN)
        self.is_control = np.array(kinds) == PieceKind.CONTROL
        special = {PieceKind.CONTROL: b"", PieceKind.UNKNOWN: model.unknown_surface}
        surfaces = [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceKind.BYTE
                else special.get(kind, text.encode())
            )
            for text, _, kind in model.pieces
        ]
        prefix = b" " if model.adds_space or model.squeezes_spaces else b""
        text_kinds = PieceKind.NORMAL, PieceKind.USER_DEFINED
        stripped = [
            s.removeprefix(prefix) if k in text_kinds else s
            for s, k in zip(surfaces, kinds)
        ]
        self.surfaces = pa.array(surfaces + stripped, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        n_pieces = len(self.is_control)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self.unknown_id)

        # Strip the leading space added during encoding from the first piece of each text.
        is_control = self.is_control[ids]
        non_control = np.flatnonzero(~is_control)
        ids[
            non_control[np.unique(np.searchsorted(non_control, offsets))[:-1]]
        ] += n_pieces

        # Split at control pieces so that bytes on either side never combine into one character.
        bounds = np.union1d(offsets, np.flatnonzero(is_control))
        segments = pc.binary_join(as_lists(self.surfaces.take(ids), bounds), b"")
        parts = [
            segment.decode(errors=_DECODE_ERROR_HANDLER)
            for segment in python_strings(segments)
        ]
        return [
            "".join(parts[a:b])
            for a, b in itertools.pairwise(np.searchsorted(bounds, offsets))
        ]


@functools.lru_cache(maxsize=2)
def _get_encoder(content: bytes) -> _Encoder:
    return _Encoder(PieceModel(content))


@functools.lru_cache(maxsize=2)
def _get_decoder(content: bytes) -> _Decoder:
    return _Decoder(PieceModel(content))


def encode(
    docs: DataFrame, model_path: str, text: str = "text", with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, without BOS or EOS ids, and optionally ``decoded``, as produced by ``decode``.

    User-defined pieces, such as chat markers, keep their own ids and are never merged. A null or
    empty text yields an empty array. Duplicate rows are each encoded.
    """
    content = read_model_file(model_path)
    _get_encoder(content)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = _get_encoder(content).encode(texts)
        return (ids, _get_decoder(content).decode(ids)) if with_decoded else (ids,)

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return annotate(docs, text_column(text), encode_batch, schema, _SLICE_BYTES)


def decode(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode an array column of token ids into a ``decoded`` text column.

    A null or empty array decodes to an empty string. Control ids are skipped, and null or
    out-of-range ids decode to the unknown piece.
    """
    content = read_model_file(model_path)

    def decode_batch(id_lists: pa.ListArray) -> Columns:
        return (_get_decoder(content).decode(id_lists),)

    return annotate(
        df,
        column(ids).cast("array<bigint>"),
        decode_batch,
        "decoded string",
        _SLICE_IDS,
    )
