from collections import Counter
from random import Random

import numpy as np
import pytest
from pytest import approx

from sigsieve.errors import InvalidOptionError
from sigsieve.llm import quality
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import get_query_plan


def _reference_quality_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def test_quality_counts_match_reference(spark):
    random = Random(0)
    fragments = ["a", "a", "b", "B", "#<", "\n", "\r\n", "é🙂"]
    texts = [" ".join(random.choices(fragments[: 3 + n % 6], k=n)) for n in range(90)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "x\n\n \nx\nx ",
        generate_prose(random, 4000) * 2,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "n_words", "kept", "votes"
    )
    assert "Python" not in get_query_plan(quality.compute_signals(docs))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for row, text in zip(
        collect_sorted_by_id(quality.score_quality(docs)), texts, strict=True
    ):
        assert tuple(row[column] for column in columns) == _reference_quality_counts(
            text or ""
        )
        assert row.kept == (row.quality >= 0.5 and not row.base_failed)


def test_label_model_recovers_accuracies_without_labels(spark):
    random = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(random.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(random.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= random.random(votes.shape) < 0.6
    votes_df = create_small_dataframe(
        spark, [(row,) for row in votes.tolist()], "votes array<bigint>"
    )
    model = quality.fit_label_model(votes_df, 5)
    assert [model.good_share, *model.accuracies] == approx([0.7, *accuracies], abs=0.02)
    posteriors_df = votes_df.distinct().selectExpr("*", model.posterior_sql("votes"))
    for pattern, posterior in posteriors_df.collect():
        assert posterior == approx(model.posterior(pattern))
    with pytest.raises(InvalidOptionError):
        quality.fit_label_model(votes_df, quality.MAX_RULES + 1)


def test_drops_low_quality_text_but_keeps_prose_failing_one_rule(spark):
    random = Random(1)
    good_texts = [generate_prose(random) for _ in range(60)] + [
        generate_prose(random).replace(".", "")
    ]
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
        lambda text: " | ".join(word for word in text.split() if len(word) > 4),
        lambda text: "\n".join(text.splitlines()[:2] * 6),
        lambda text: text[:60],
    ]
    bad_texts = [corrupt(generate_prose(random)) for corrupt in corruptions * 3]
    rows = [
        *enumerate([*good_texts, *bad_texts]),
        (0, good_texts[0]),
        (0, bad_texts[0]),
        (None, good_texts[1]),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOC_SCHEMA), "kept"
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        r for r in rows if r[1] in good_texts
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_low_quality(create_documents_df(spark, [])).collect() == []
