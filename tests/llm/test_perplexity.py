import math
from collections import Counter
from random import Random

import pytest
from pytest import approx

from sigsieve.llm.perplexity import load_word_model, train_word_model
from sigsieve.llm.support import counting
from tests.llm.kneser_ney import END_TOKEN, ReferenceKneserNey, ngrams
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support.frames import fail_first_task_attempt, get_query_plan

_random = Random(0)
_VOCABULARY = words(_random, 150)
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, 151)]
TEXTS = [
    " ".join(_random.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n % 50)) for n in range(130)
]
TRAIN_TEXTS = [*TEXTS[:100], *TEXTS[:3], *EDGE_CASE_TEXTS[:6]]
EVAL_TEXTS = [
    *TEXTS[90:],
    *EDGE_CASE_TEXTS,
    TEXTS[40].upper(),
    TEXTS[40],
    "unseen words only",
]


def _tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def test_reference_model_probabilities_sum_to_one_in_each_context():
    model = ReferenceKneserNey(map(_tokens, TRAIN_TEXTS), 3)
    vocab = [*model.followers[()], "unknown"]
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, _VOCABULARY[0]),
        tuple(_VOCABULARY[:2]),
        ("no", "such"),
    ]:
        assert sum(
            model.probability((*context, token), len(vocab)) for token in vocab
        ) == approx(1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_sharded_model_scores_match_reference(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(counting, "ENTRIES_PER_SHARD", 100 if order == 1 else 1000)
    docs_df = create_documents_df(spark, TRAIN_TEXTS)
    train_word_model(
        fail_first_task_attempt(docs_df.coalesce(2)) if order == 3 else docs_df,
        str(tmp_path),
        order,
    )
    model = load_word_model(spark, str(tmp_path))
    scored_df = model.score(
        with_conflicting_columns(create_documents_df(spark, EVAL_TEXTS), "score")
    )
    assert "Exchange" not in get_query_plan(scored_df)

    reference_model = ReferenceKneserNey(map(_tokens, TRAIN_TEXTS), order)
    counts = Counter(
        token for text in TRAIN_TEXTS for token in [*_tokens(text), END_TOKEN]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    for row, text in zip(collect_sorted_by_id(scored_df), EVAL_TEXTS, strict=True):
        token_counts = [counts[token] for token in [*_tokens(text), END_TOKEN]]
        ngram_probs = [
            reference_model.probability(ngram, len(counts) + 1)
            for ngram in ngrams(_tokens(text), order)
        ]
        laplace_probs = [
            (count + 1) / (counts.total() + len(counts) + 1) for count in token_counts
        ]
        assert (row.n_tokens, row.n_known, row.words) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            "kept",
        )
        assert row.score == approx(sum(map(math.log10, ngram_probs)), rel=1e-10)
        assert row.unigram_score == approx(
            sum(map(math.log10, laplace_probs)), rel=1e-10
        )
        assert row.perplexity == approx(10 ** (-row.score / row.n_tokens))


def test_long_text_is_counted_and_scored_without_truncation(spark, tmp_path):
    docs_df = create_documents_df(spark, ["round and " * 600_000 + "stop"])
    (row,) = (
        train_word_model(docs_df, str(tmp_path)).score(docs_df).drop("text").collect()
    )
    assert row.n_tokens == row.n_known == 1_200_002 and row.perplexity < 1.01


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, tmp_path):
    model = train_word_model(create_documents_df(spark, []), str(tmp_path))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert model.score(create_documents_df(spark, ["a b"])).collect() == [
        (0, "a b", 3, 0, 0.0, 0.0, 1.0)
    ]
