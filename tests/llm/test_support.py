from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigsieve.llm.support import counting, tables
from sigsieve.llm.support.counting import Counts
from sigsieve.llm.support.execution import annotate, slice_by_size, text_column
from sigsieve.llm.support.hash_arrays import HashArrays
from sigsieve.llm.support.words import split_lowercase_words, split_alphanumeric_words
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df
from tests.support.frames import get_query_plan


def _to_word_lists(words) -> list[list[str]]:
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAÉé \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=9), min_size=2, max_size=6
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [
        [word.decode() for word in text.encode().lower().split()] for text in texts[1:]
    ]
    assert _to_word_lists(split_lowercase_words(pa.array(texts)[1:])) == expected


def test_alphanumeric_split_ignores_case_and_punctuation():
    texts = pa.array(["Don’t—ÉTÉ, 42!", "", "?!", "日本 x"])
    assert _to_word_lists(split_alphanumeric_words(texts)) == [
        ["don", "t", "été", "42"],
        [],
        [],
        ["日", "本", "x"],
    ]


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = slice_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), limit=4)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


@pytest.mark.parametrize("n_entries", [0, 1, 50_000])
@pytest.mark.parametrize("bits", [32, 64])
def test_hash_arrays_return_stored_values_and_zero_for_missing_keys(
    tmp_path, n_entries, bits
):
    random = np.random.default_rng(0)
    hashes = np.sort(random.integers(0, 2**64, n_entries, np.uint64))
    values = random.integers(1, 2**40, (2, n_entries), np.uint64)
    table = HashArrays(str(tmp_path), 3, 2, bits)
    for shard in range(3):
        shard_mask = table.shard_of(hashes) == shard
        table.write_shard(shard, hashes[shard_mask], values[:, shard_mask])
    assert (table.lookup(hashes[::-1]) == values[:, ::-1]).all()
    missing_hashes = np.array(
        [0, 2**64 - 1, *random.integers(0, 2**64, 9999, np.uint64)], np.uint64
    )
    assert not table.lookup(missing_hashes).any()


def test_incremental_merge_of_packed_counts_is_exact(monkeypatch):
    monkeypatch.setattr(counting, "ENTRIES_PER_SHARD", 100)
    random = np.random.default_rng(0)
    ngrams = random.choice(np.array([0, 7, 2**32 - 1], np.uint32), (3, 1000))
    measures = random.choice([1, 255, 2**40], (1, 1000))
    blocks = [
        Counts(ngrams, measures).take(indices).pack()
        for indices in np.arange(1000).reshape(10, -1)
    ]
    merged = counting.merge_count_blocks(
        [*blocks, None, Counts.empty(3, 1).pack()], Counts.empty(3, 1)
    )
    expected = Counter()
    for ngram, count in zip(map(tuple, ngrams.T), measures[0]):
        expected[ngram] += count
    assert dict(zip(map(tuple, merged.grams.T), merged.measures[0])) == expected


def test_filtered_annotation_udf_runs_once_and_receives_valid_utf8(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    annotated_df = annotate(
        invalid_utf8_df,
        text_column("text"),
        lambda texts: [texts.to_pylist()],
        "seen string",
    )
    annotated_df = annotated_df.where("length(seen) > 0").select("seen")
    assert get_query_plan(annotated_df, "simple").count("ArrowEvalPython") == 1
    assert annotated_df.collect() == [("a\ufffd",)]


@pytest.mark.parametrize(
    ("limit", "join"), [(9, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_row_keys_are_broadcast_only_within_row_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = create_documents_df(session, EDGE_CASE_TEXTS)
    keys_df = docs.where("doc_id < 3").select(
        tables.row_key("doc_id", "text").alias("row_key")
    )
    unmatched_df = tables.join_row_keys(docs, keys_df, "doc_id", "text", "anti")
    assert (
        join in get_query_plan(unmatched_df)
        and unmatched_df.count() == len(EDGE_CASE_TEXTS) - 3
    )
