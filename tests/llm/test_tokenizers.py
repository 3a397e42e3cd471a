"""Test encoding, decoding and token counting against the sentencepiece library."""

import struct
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from sigsieve.errors import InvalidOptionError
from sigsieve.llm import piece_codec, token_counts
from sigsieve.llm.queries import piece_model_path
from sigsieve.llm.support.pieces import (
    SPACE_SIGN,
    PieceKind,
    PieceModel,
    read_model_file,
)
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import fail_first_task_attempt, get_query_plan

UNIGRAM, MERGES = 1, 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[3:5],
    generate_prose(Random(0), 300),
    "=-" * 20_000,
]
FRAGMENTS = st.sampled_from(
    ["the", "in", "ing", " ", "  ", "\n", "=", "--", "▁", "é", "🙂", "\\"]
)
TEXT_STRATEGY = st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


def _encode_protobuf_field(field_number: int, content: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(content)]) + content


def _build_model_proto(
    scores: dict[str, float],
    model_type: int,
    with_bytes: bool = False,
    markers: Iterable[str] = (),
) -> bytes:
    """Serialize a model with the given pieces whose only normalization is a leading space."""
    pieces = [
        ("<unk>", 0, PieceKind.UNKNOWN),
        *((text, s, PieceKind.NORMAL) for text, s in scores.items()),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceKind.BYTE) for byte in range(256 * with_bytes)
    ]
    pieces += [(marker, 0, PieceKind.USER_DEFINED) for marker in markers]
    serialized_pieces = b"".join(
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.replace(" ", SPACE_SIGN).encode())
            + struct.pack("<BfBB", *rest),
        )
        for text, *rest in (
            (text, 0x15, score, 0x18, kind) for text, score, kind in pieces
        )
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, with_bytes])
    return (
        serialized_pieces
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, b"\x20\x00")
    )


def _encode(content: bytes, texts: list[str]) -> list[list[int]]:
    return piece_codec._get_encoder(content).encode(pa.array(texts)).to_pylist()


def _load_reference_processor(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def content():
    return read_model_file(piece_model_path())


@pytest.fixture(scope="module")
def library(content):
    return _load_reference_processor(content)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_matches_sentencepiece_for_arbitrary_text(content, library, texts):
    assert _encode(content, texts) == library.encode(texts)


def test_encode_matches_sentencepiece_for_all_pieces_and_random_concatenations(
    content, library
):
    pieces = list(PieceModel(content).scores)
    random = Random(0)
    texts = [
        *pieces,
        *("".join(random.choices(pieces, k=3)).replace(" ", "") for _ in range(5000)),
    ]
    assert _encode(content, texts) == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    ids=st.lists(
        st.integers(0, 275) | st.sampled_from([1, 229, 153, 132, 28705]), max_size=8
    ),
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(content, library, ids):
    id_lists = pa.array([ids, [], ids], pa.list_(pa.int32()))
    assert piece_codec._get_decoder(content).decode(id_lists) == list(
        map(library.decode, [ids, [], ids])
    )


@settings(deadline=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-5, -1), min_size=1
    ),
    texts=st.lists(st.text("abcé ", max_size=14), min_size=1, max_size=8),
    with_bytes=st.booleans(),
)
def test_tied_scores_and_missing_pieces_match_sentencepiece(scores, texts, with_bytes):
    bpe_model, unigram_model = (
        _build_model_proto(scores | {" ": -3}, t, with_bytes) for t in (MERGES, UNIGRAM)
    )
    assert _encode(bpe_model, texts) == _load_reference_processor(bpe_model).encode(
        texts
    )
    _, counts, _ = token_counts._get_token_counter(unigram_model).count(pa.array(texts))
    assert list(counts) == [
        len(ids) for ids in _load_reference_processor(unigram_model).encode(texts)
    ]


@settings(deadline=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-5, -1), min_size=1
    ),
    markers=st.sets(st.text("abé* ", min_size=1, max_size=3), min_size=1, max_size=4),
    texts=st.lists(st.text("abcé* ", max_size=14), min_size=1, max_size=8),
    with_bytes=st.booleans(),
)
def test_user_defined_pieces_match_sentencepiece(scores, markers, texts, with_bytes):
    scores = scores | {" ": -3}
    model = _build_model_proto(
        scores, MERGES, with_bytes, sorted(markers - scores.keys())
    )
    id_lists = _load_reference_processor(model).encode(texts)
    assert _encode(model, texts) == id_lists
    decoded = piece_codec._get_decoder(model).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded == [_load_reference_processor(model).decode(ids) for ids in id_lists]


def test_user_defined_piece_counts_as_one_token():
    model = _build_model_proto(
        {" ": -2, "a": -3, " a": -1, "<": -3}, UNIGRAM, markers=["<a a>"]
    )
    texts = ["a<a a>a <a a><a a>", "<a", "a>", ""]
    _, counts, _ = token_counts._get_token_counter(model).count(pa.array(texts))
    assert list(counts) == [
        len(ids) for ids in _load_reference_processor(model).encode(texts)
    ]


def test_documents_are_encoded_and_decoded_without_a_shuffle(spark, library):
    docs = with_conflicting_columns(
        fail_first_task_attempt(create_documents_df(spark, TEXTS).coalesce(1)),
        "ids",
        "decoded",
    )
    round_trip_df = piece_codec.decode(
        piece_codec.encode(docs, piece_model_path()), piece_model_path()
    )
    assert "Exchange" not in get_query_plan(round_trip_df)
    for row, text in zip(collect_sorted_by_id(round_trip_df), TEXTS, strict=True):
        assert row.ids == library.encode(text or "") and row.decoded == library.decode(
            row.ids
        )


def test_null_and_out_of_range_ids_decode_as_unknown(spark, library):
    ids_df = create_small_dataframe(
        spark, [(0, None), (1, [None, -1, 2**40])], "doc_id int, ids array<bigint>"
    )
    decoded = collect_sorted_by_id(
        piece_codec.decode(ids_df.coalesce(1), piece_model_path())
    )
    assert [row.decoded for row in decoded] == ["", library.decode([0, 0, 0])]


def test_token_counts_match_sentencepiece_with_same_scores(spark, content):
    scores = token_counts.unigram_scores(PieceModel(content))
    unigram_processor = _load_reference_processor(
        _build_model_proto(scores, UNIGRAM, with_bytes=True)
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, TEXTS).coalesce(1), "n_tokens"
    )
    rows = collect_sorted_by_id(token_counts.count_tokens(docs, piece_model_path()))
    # SentencePiece sums scores in float32, so near ties may resolve differently in long texts.
    expected = [len(unigram_processor.encode(text or "")) for text in TEXTS]
    assert [row.n_tokens for row in rows] == approx(expected, rel=2e-3)
    assert (
        rows[3].log_probability == approx(scores[" one"]) and rows[4].n_pre_tokens == 5
    )


def test_normalization_rules_are_applied_before_counting():
    normalizer_proto = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    whitespace_options = _encode_protobuf_field(3, b"\x18\x01\x20\x01\x28\x01")
    model = (
        normalizer_proto
        + _build_model_proto({" ": -2, "f": -3, "i": -3, " fi": -1, "2": -1}, UNIGRAM)
        + whitespace_options
    )
    texts = ["  ﬁ\t²  fi\n", "", " "]
    _, counts, _ = token_counts._get_token_counter(model).count(pa.array(texts))
    assert (
        list(counts)
        == [len(ids) for ids in _load_reference_processor(model).encode(texts)]
        == [4, 0, 0]
    )


def test_shared_prefix_is_scored_once(content, monkeypatch):
    counter = token_counts._TokenCounter(content)
    steps = []
    original_extend = counter._extend
    monkeypatch.setattr(
        counter,
        "_extend",
        lambda *args: steps.append(args[1]) or original_extend(*args),
    )
    counter.count(pa.array(["walk walked walking", "walked"]))
    assert "".join(steps) == " walkeding"


def test_handles_empty_input_and_rejects_unsupported_models(spark, tmp_path):
    for operator in (piece_codec.encode, token_counts.count_tokens):
        assert (
            operator(create_documents_df(spark, []), piece_model_path()).collect() == []
        )
    (tmp_path / "unigram.model").write_bytes(_build_model_proto({"a": -1}, UNIGRAM))
    with pytest.raises(InvalidOptionError, match="merge-type"):
        piece_codec.encode(
            create_documents_df(spark, []), str(tmp_path / "unigram.model")
        )
    with pytest.raises(InvalidOptionError, match="several words"):
        PieceModel(_build_model_proto({"a b": -1}, MERGES))
