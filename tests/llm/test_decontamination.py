from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigsieve.llm.decontamination import align, drop_contaminated, find_contamination
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=12)

_random = Random(0)
ITEMS = [words(_random, n_words) for n_words in (40, 40, 40, 600, 6, 3)]
TEMPLATE = words(_random, 30)
ITEMS += [TEMPLATE + words(_random, 15) for _ in range(12)]


def _embed_in_random_text(snippet: list[str], n_prefix_words: int = 50) -> str:
    return " ".join([*words(_random, n_prefix_words), *snippet, *words(_random, 30)])


# Case name -> (document text, ID of the benchmark item it should match, or None).
CASES = {
    "verbatim": (_embed_in_random_text(ITEMS[0], 110), 0),
    "restyled": (",\n".join(ITEMS[0]).upper(), 0),
    "every fifth word changed": (
        _embed_in_random_text([w if i % 5 else "x" for i, w in enumerate(ITEMS[1])]),
        1,
    ),
    "added and lost": (
        _embed_in_random_text(
            [*ITEMS[1][:9], "a", "b", *ITEMS[1][9:19], *ITEMS[1][22:30]]
        ),
        1,
    ),
    "end of a very long text": (_embed_in_random_text(ITEMS[1], 200_000), 1),
    "middle of a long item": (_embed_in_random_text(ITEMS[3][300:330]), 3),
    "whole short item": (_embed_in_random_text(ITEMS[4]), 4),
    "item with a template": (_embed_in_random_text(ITEMS[7]), 7),
    "template alone": (_embed_in_random_text(TEMPLATE), None),
    "one phrase": (_embed_in_random_text(ITEMS[0][10:17]), None),
    "most of a short item": (_embed_in_random_text(ITEMS[4][1:]), None),
    "item shorter than a seed": (_embed_in_random_text(ITEMS[5]), None),
    "shuffled": (_embed_in_random_text(_random.sample(ITEMS[0], 40)), None),
}


def _reference_score(item: list[int], passage: list[int]) -> int:
    scores = {}
    for i, j in product(range(len(item)), range(len(passage))):
        diagonal = scores.get((i - 1, j - 1), 0) + (2 if item[i] == passage[j] else -1)
        scores[i, j] = max(
            0, diagonal, scores.get((i - 1, j), 0) - 1, scores.get((i, j - 1), 0) - 1
        )
    return max(scores.values(), default=0)


@settings(deadline=None)
@given(st.lists(st.tuples(WORD_LISTS, WORD_LISTS), min_size=1, max_size=4))
def test_align_matches_smith_waterman_reference(pairs):
    for (item, passage), score, start, end in zip(
        pairs, *align(*map(pa.array, zip(*pairs)))
    ):
        assert (
            score
            == _reference_score(item, passage)
            == _reference_score(item, passage[start:end])
        )


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *enumerate(map(" ".join, ITEMS)),
        (0, " ".join(ITEMS[0])),
        (98, None),
        (99, ""),
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, ITEM_SCHEMA), "doc_id"
    )


@pytest.fixture(scope="module")
def matches(spark, benchmark):
    duplicate_texts = [
        _embed_in_random_text([w if i % 6 else "x" for i, w in enumerate(ITEMS[2])])
    ] * 400
    texts = [*(text for text, _ in CASES.values()), *EDGE_CASE_TEXTS, *duplicate_texts]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "item_id", "score"
    )
    return find_contamination(docs_df, benchmark).collect()


@pytest.mark.parametrize(("doc_id", "case"), list(enumerate(CASES)))
def test_flags_only_contaminated_documents(matches, doc_id, case):
    item_id = CASES[case][1]
    assert [row.item_id for row in matches if row.doc_id == doc_id] == [item_id] * (
        item_id is not None
    )


def test_verbatim_match_reports_exact_span(matches):
    (row,) = [row for row in matches if row.doc_id == 0]
    assert (row.score, row.similarity, row.start_word, row.end_word) == (
        80,
        1.0,
        110,
        150,
    )


def test_detects_every_duplicate_of_edited_copy(matches):
    assert [row.item_id for row in matches if row.doc_id >= len(CASES)] == [2] * 400


def _compute_scores(
    spark, items: list[list[str]], snippets: list[list[str]]
) -> dict[tuple[int, int], int]:
    """Pad each snippet with non-benchmark words and return scores keyed by (doc_id, item_id)."""
    texts = [
        " ".join(["y"] * (i % 150) + snippet + ["z"] * 30)
        for i, snippet in enumerate(snippets)
    ]
    benchmark_df = create_small_dataframe(
        spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    rows = find_contamination(create_documents_df(spark, texts), benchmark_df).collect()
    return {(row.doc_id, row.item_id): row.score for row in rows}


@pytest.mark.parametrize(
    ("n_copies", "with_whole"), [(1, False), (400, False), (400, True)]
)
def test_detects_copy_with_low_ngram_overlap(spark, n_copies, with_whole):
    # The benchmark items and their modified copies are synthetic.
    rng = Random(1)
    long_item = words(rng, 128)
    short_item = words(rng, 50)
    edited = [
        "x" if i >= 7 and i % 3 == 1 else word for i, word in enumerate(short_item)
    ]
    cases = [(long_item[40:53], 0, 26), (edited, 1, 56)] * n_copies
    cases += [(long_item, 0, 256), (short_item, 1, 100)] * with_whole
    snippets = [snippet for snippet, *_ in cases] + [long_item[40:52]]
    expected = {
        (doc_id, item_id): score for doc_id, (_, item_id, score) in enumerate(cases)
    }
    assert _compute_scores(spark, [long_item, short_item], snippets) == expected


@pytest.mark.parametrize("n_questions", [10, 11, 60])
def test_detects_passage_shared_by_many_questions(spark, n_questions):
    rng = Random(2)
    items, snippets, expected = [], [], {}
    for passage_length, question_length in [(100, 10), (40, 8), (60, 60), (300, 10)]:
        passage = words(rng, passage_length)
        item_ids = range(len(items), len(items) + n_questions)
        items += [passage + words(rng, question_length) for _ in item_ids]
        for snippet in (passage, passage[-13:]):
            expected |= {
                (len(snippets), item_id): 2 * min(len(snippet), 128)
                for item_id in item_ids
            }
            snippets.append(snippet)
    assert _compute_scores(spark, items, snippets) == expected


def test_template_with_edited_question_matches_only_source_item(spark):
    # The benchmark items and the edited question are synthetic.
    items = [TEMPLATE + [f"q{item_id}w{i}" for i in range(15)] for item_id in range(12)]
    edited = [word if i % 3 else "x" for i, word in enumerate(items[5][30:])]
    assert _compute_scores(spark, items, [TEMPLATE + edited, TEMPLATE]) == {(0, 5): 75}


def test_drop_contaminated_filters_by_text_with_duplicate_or_null_ids(spark, benchmark):
    contaminated_text = CASES["verbatim"][0]
    clean_text = CASES["one phrase"][0]
    rows = list(product([1, 1, None], [contaminated_text, clean_text, None]))
    docs_df = with_conflicting_columns(create_small_dataframe(spark, rows, DOC_SCHEMA))
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row[:2]) for row in clean_df.collect()) == sorted(
        str(row) for row in rows if row[1] != contaminated_text
    )


def test_empty_inputs_return_no_matches(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert (
        find_contamination(
            create_documents_df(spark, EDGE_CASE_TEXTS), benchmark.limit(0)
        ).collect()
        == []
    )
