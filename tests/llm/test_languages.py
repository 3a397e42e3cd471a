import math
import re
from random import Random

import pytest
from pytest import approx

from sigsieve.llm.languages import load_language_identifier, train_language_identifier
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.kneser_ney import ReferenceKneserNey, ngrams
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
    words,
)

LANGUAGES = {"aa": SYLLABLES, "bb": "sch ung kei ä ver zu ach ge".split()}
SCHEMA = "lang string, text string"


def _generate_texts(seed: int, n_texts: int, syllables: list[str]) -> list[str]:
    rng = Random(seed)
    return [" ".join(words(rng, 60, syllables)) for _ in range(n_texts)]


@pytest.fixture(scope="module")
def identifier(spark, tmp_path_factory):
    rows = [
        (lang, text)
        for lang, syllables in LANGUAGES.items()
        for text in _generate_texts(0, 600, syllables)
    ]
    rows += [(None, "zzz zzz"), ("aa", None), ("rare", "один два три")]
    model_dir = str(tmp_path_factory.mktemp("languages"))
    train_language_identifier(create_small_dataframe(spark, rows, SCHEMA), model_dir)
    return load_language_identifier(spark, model_dir)


def test_cross_entropy_matches_reference_model(spark, tmp_path):
    train_texts = {"x": "Abra cadabra, abra-bar 42 bar", "y": "Été cèdre; barbe à papa"}
    texts = ["ABRA barbe!", "d'été 7cab", "qq", "a" * 1_100_000 + "b"]
    train_df = create_small_dataframe(spark, list(train_texts.items()), SCHEMA)
    identifier = train_language_identifier(train_df, str(tmp_path), order=3)
    rows = collect_sorted_by_id(identifier.identify(create_documents_df(spark, texts)))

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d]+", text.lower())

    models = {
        lang: ReferenceKneserNey(tokenize(text), 3)
        for lang, text in train_texts.items()
    }
    vocab_size = 1 + sum(len(model.followers[()]) for model in models.values())
    for row in rows:
        trigrams = [ngram for token in tokenize(row.text) for ngram in ngrams(token, 3)]
        entropies = {}
        for lang, model in models.items():
            surprisals = {
                ngram: -math.log2(model.probability(ngram, vocab_size))
                for ngram in set(trigrams)
            }
            entropies[lang] = sum(map(surprisals.get, trigrams)) / len(trigrams)
        assert row.lang_pred == min(entropies, key=entropies.get)
        assert row.cross_entropy == approx(min(entropies.values()))


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    rows = [
        (lang, text)
        for lang, syllables in LANGUAGES.items()
        for text in _generate_texts(1, 100, syllables)
    ]
    predictions = identifier.identify(
        create_small_dataframe(spark, [*rows, ("rare", "три")], SCHEMA)
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in predictions)
    assert sum(row.rejected for row in predictions) < 20


def test_rejects_unseen_language(spark, identifier):
    unseen_lang_df = create_documents_df(
        spark, _generate_texts(2, 20, "ta sch wy zu mo jo".split())
    )
    assert all(row.rejected for row in identifier.identify(unseen_lang_df).collect())


def test_texts_without_letters_are_undetermined(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\u0301"]
    rows = collect_sorted_by_id(
        identifier.identify(
            with_conflicting_columns(create_documents_df(spark, texts), "score", "lang")
        )
    )
    for row, text in zip(rows, texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row.lang_pred in identifier.languages)
            == has_letter
            == (0 < row.score <= 1)
        )
        assert has_letter or (row.lang_pred, row.cross_entropy, row.rejected) == (
            "und",
            None,
            True,
        )


def test_empty_training_set_yields_undetermined_predictions(spark, tmp_path):
    identifier = train_language_identifier(
        create_small_dataframe(spark, [], SCHEMA), str(tmp_path), order=2
    )
    assert identifier.identify(create_documents_df(spark, [])).collect() == []
    assert identifier.identify(create_documents_df(spark, ["word"])).first()[2:] == (
        "und",
        0.0,
        None,
        True,
    )
