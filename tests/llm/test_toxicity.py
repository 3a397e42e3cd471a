from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from sigsieve.llm.toxicity.classifier import fit_toxicity, load_toxicity
from sigsieve.llm.toxicity.features import FEATURES, build_feature_matrix
from sigsieve.llm.toxicity.lexicon import Lexicon
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import get_query_plan

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Test vocabulary: built-in insults, plus inflections of a synthetic insult that can only be learned from labels.
TOXIC_WORDS = [["idiot", "moron", "loser"], [f"grumzo{ending}" for ending in SYLLABLES]]


def _generate_corpus(seed: int, n_texts: int) -> list[str]:
    """Generate a corpus in which every fourth text is toxic."""
    random, texts = Random(seed), []
    for doc_id in range(n_texts):
        toxic_words = (
            random.sample(random.choice(TOXIC_WORDS), 2) if doc_id % 4 == 0 else []
        )
        texts.append(
            " ".join(
                [generate_prose(random, 3), *toxic_words, generate_prose(random, 2)]
            )
        )
    return texts


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (None, 1), (400, None), (401, 0), (402, 7), (999, 1)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*_generate_corpus(0, 400), *EDGE_CASE_TEXTS]),
        "label",
        "toxic",
        "fold",
    )
    return fit_toxicity(
        docs.union(docs), create_small_dataframe(spark, labels, LABEL_SCHEMA), n_trees=5
    )


def test_features_match_expected_values():
    lexicon = Lexicon(pa.array(["grum ", "zork"]), np.array([[[0, 1], [12, 5]]]))
    texts = ["You utter 1d10t!! GO away, grumzo Grumzo zork", "idiot", "", "you"]
    rows = [
        dict(zip(FEATURES, row))
        for row in build_feature_matrix(pa.array(texts), lexicon)
    ]
    assert rows[0] == approx(
        {
            "insult_density": 1 / 8,
            "swearing_density": 0,
            "threat_density": 0,
            "learned_density": (0.75 + 0.75 + 0.5) / 8,
            "second_person_density": 1 / 8,
            "capitals_rate": 1 / 8,
            "punctuation_rate": 2 / 8,
            "obfuscation_rate": 1 / 8,
            "second_person_proximity": 1 / 2,
            "log_words": np.log(9),
            "strongest_word": 0.75,
            "two_strongest_words": 1.25,
            "three_strongest_words": 1.25,
        }
    )
    assert rows[1]["second_person_proximity"] == 0 and not any(rows[2].values())


def test_classifies_unseen_texts_using_builtin_and_learned_words(spark, model):
    scored_df = model.score(create_documents_df(spark, _generate_corpus(1, 200)))
    assert "Exchange" not in get_query_plan(scored_df)
    is_correct = [
        (row.toxicity >= 0.5) == (row.doc_id % 4 == 0) for row in scored_df.collect()
    ]
    assert len(is_correct) == 200 and sum(is_correct) >= 196


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs = create_documents_df(spark, _generate_corpus(2, 12))
    assert collect_sorted_by_id(
        load_toxicity(spark, str(tmp_path)).score(docs)
    ) == collect_sorted_by_id(model.score(docs))


def test_calibration_is_monotonic_from_zero_to_one(model):
    probabilities = list(model.calibration.predictions)
    assert probabilities == sorted(probabilities) and (
        probabilities[0],
        probabilities[-1],
    ) == (0, 1)


def test_edge_case_documents_are_scored_by_text_only_and_preserved(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(2), 20_000)]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts * 2),
        "toxicity",
        "probability",
        "prediction",
        "doc",
    )
    scores = [row.toxicity for row in collect_sorted_by_id(model.score(docs))]
    assert scores[: len(texts)] == scores[len(texts) :] and all(
        0 <= s <= 1 for s in scores
    )
    assert collect_sorted_by_id(
        model.drop_toxic(docs.where("doc_id < 9"))
    ) == collect_sorted_by_id(docs.where("doc_id < 9"))
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_toxicity_is_zero_when_a_class_is_missing(spark, labels):
    docs = create_documents_df(spark, _generate_corpus(0, 2))
    model = fit_toxicity(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    assert [row.toxicity for row in model.score(docs).collect()] == [0, 0]


def test_fits_on_two_labelled_documents(spark):
    docs = create_documents_df(spark, ["idiot", None])
    model = fit_toxicity(
        docs, create_small_dataframe(spark, [(0, 1), (1, 0)], LABEL_SCHEMA), n_trees=2
    )
    assert model.drop_toxic(docs).collect() == [(1, None)]
