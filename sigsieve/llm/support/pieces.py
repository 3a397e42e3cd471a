"""Parse a SentencePiece model file, split texts into pre-tokens, and match pieces in them."""

import itertools
import os
import re
import struct
from collections import deque
from collections.abc import Iterator, Mapping
from enum import IntEnum
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from sigsieve.errors import InvalidOptionError
from sigsieve.llm.support.shared_files import open_file
from sigsieve.llm.support.words import (
    Words,
    strings_from_buffers,
    python_strings,
    get_utf8_buffers,
)

# SentencePiece's whitespace marker. It is converted back to a space in both pieces and texts.
SPACE_SIGN = "▁"

# Field numbers in SentencePiece's ModelProto and its nested messages.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_TRAINER_UNKNOWN_SURFACE = 44
_NORMALIZER_RULES = 2
_NORMALIZER_ADDS_SPACE = 3
_NORMALIZER_SQUEEZES_SPACES = 4

_MERGE_MODEL_TYPE = 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


def read_model_file(path: str) -> bytes:
    with open_file(path if ":" in path else os.path.abspath(path)) as file:
        return file.read()


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while data[end] & 0x80:
        end += 1
    varint_bytes = data[offset : end + 1]
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint_bytes)), end + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    text = fields[_PIECE_TEXT].decode().replace(SPACE_SIGN, " ")
    return Piece(text, score, PieceKind(fields.get(_PIECE_KIND, PieceKind.NORMAL)))


class PieceModel:
    """A parsed SentencePiece model: its pieces indexed by id, and its normalisation rules."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_MODEL_TRAINER, _MODEL_NORMALIZER)
        )
        self.pieces = [
            _parse_piece(value) for number, value in fields if number == _MODEL_PIECE
        ]
        self.scores = {
            text: score for text, score, kind in self.pieces if kind == PieceKind.NORMAL
        }
        self.is_merge_type = trainer.get(_TRAINER_MODEL_TYPE) == _MERGE_MODEL_TYPE
        self.unknown_surface = trainer.get(_TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.adds_space = bool(normalizer.get(_NORMALIZER_ADDS_SPACE, True))
        self.squeezes_spaces = bool(normalizer.get(_NORMALIZER_SQUEEZES_SPACES, True))

        kinds = {piece.kind for piece in self.pieces}
        self.has_byte_pieces = PieceKind.BYTE in kinds
        self.user_defined = {
            text for text, _, kind in self.pieces if kind == PieceKind.USER_DEFINED
        }
        if PieceKind.UNUSED in kinds:
            raise InvalidOptionError("Models with unused pieces are not supported")
        if any(re.search("[^ ] ", text) for text in self.scores):
            raise InvalidOptionError(
                "Models whose pieces span several words are not supported"
            )

        # Delegate precompiled normalisation rules, such as NFKC, to the sentencepiece library.
        self._rules = None
        if self.squeezes_spaces or normalizer.get(_NORMALIZER_RULES):
            self._rules = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._rules is not None:
            texts = pa.array(self._rules.normalize(python_strings(texts)), texts.type)
        elif self.adds_space:
            is_empty = pc.equal(pc.binary_length(texts), 0)
            texts = pc.if_else(is_empty, texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        return pc.replace_substring(texts, SPACE_SIGN, " ")

    def _user_defined_spans(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the spans of user-defined pieces in each text, using leftmost-longest matching."""
        longest_first = sorted(self.user_defined, key=len, reverse=True)
        pattern = re.compile(
            b"|".join(re.escape(piece.encode()) for piece in longest_first)
        )
        for start, stop in itertools.pairwise(offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(data, start, stop))

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Normalise texts and split them before each run of spaces and around user-defined pieces.

        No piece crosses a pre-token boundary.
        """
        data, offsets = get_utf8_buffers(self._normalize(texts))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        if self.user_defined:
            for start, stop in self._user_defined_spans(data.tobytes(), offsets):
                is_boundary[start + 1 : stop] = False
                is_boundary[start] = is_boundary[stop] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = strings_from_buffers(data, boundaries).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class MatchState:
    """An Aho-Corasick automaton state. ``matches`` lists the matches ending here, longest first."""

    __slots__ = ("children", "fallback", "matches")

    def __init__(self):
        self.children = {}
        self.fallback = None
        self.matches = ()

    def step(self, character: str) -> Self:
        state = self
        while character not in state.children:
            if state.fallback is None:
                return state
            state = state.fallback
        return state.children[character]


def build_automaton(patterns: Mapping[str, object]) -> MatchState:
    """Build an Aho-Corasick automaton and return its root state.

    Matches are reported as the patterns' mapped values, and matching can resume from any state.
    """
    root = MatchState()
    for pattern, value in patterns.items():
        state = root
        for character in pattern:
            if character not in state.children:
                state.children[character] = MatchState()
            state = state.children[character]
        state.matches = (value,)

    queue = deque([root])
    while queue:
        state = queue.popleft()
        for character, child in state.children.items():
            child.fallback = state.fallback.step(character) if state.fallback else root
            child.matches += child.fallback.matches
            queue.append(child)
    return root
