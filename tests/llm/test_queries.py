"""Test the built-in queries and the corpus pipeline against the tables in a data directory."""

import hashlib
from contextlib import closing
from random import Random

import duckdb
import pandas as pd
import pytest
import sentencepiece

import corpus_pipeline
from sigsieve.llm import queries
from sigsieve.models.training import map_concurrently
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources.tables import table_path
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.brute_force import pairwise_auc
from tests.support.compare import assert_same_rows

QUERIES = [
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.perplexity_scores,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.archive_round_trip,
    queries.unigram_token_counts,
    queries.url_verdicts,
    queries.piece_round_trip,
]


@pytest.fixture(scope="module")
def results(spark, small_dir):
    tables = map_concurrently(
        spark, lambda query: query(spark, small_dir).toArrow(), QUERIES
    )
    return dict(zip(QUERIES, tables))


@pytest.fixture(scope="module")
def per_document(results, small_dir):
    """Return a function that joins a query's results to their documents and labels."""
    docs, labels = (
        pd.read_parquet(table_path(small_dir, name)) for name in ("documents", "labels")
    )

    def join_results(query) -> pd.DataFrame:
        result_df = results[query].to_pandas()
        assert sorted(result_df.doc_id) == sorted(docs.doc_id)
        return result_df.merge(docs).merge(
            labels, "left", "doc_id", suffixes=("_found", "")
        )

    return join_results


@pytest.fixture(scope="module")
def tokenizer():
    return sentencepiece.SentencePieceProcessor(model_file=queries.piece_model_path())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries.QUALITY_SIGNALS_SQL),
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["quality", "archives", "urls", "near duplicates"],
)
def test_query_matches_reference_sql(results, small_dir, query, sql):
    with closing(duckdb.connect()) as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(small_dir, name)).create_view(name)
        expected = connection.sql(sql)
        actual = results[query].select(expected.columns).to_pylist()
        assert_same_rows([row.values() for row in actual], expected.fetchall())


def test_flags_documents_containing_benchmark_items(per_document, small_dir):
    df = per_document(queries.benchmark_contamination)
    items = [
        " ".join(t.split())
        for t in pd.read_parquet(table_path(small_dir, "benchmark")).text
    ]
    has_exact_match = (
        df.text.str.split()
        .str.join(" ")
        .map(lambda t: any(item in t for item in items))
    )
    assert has_exact_match.any() and df.contaminated[has_exact_match].all()
    assert df.contaminated[~has_exact_match].mean() < 0.01


def test_smoothing_outperforms_add_one_unigrams_on_held_out_documents(per_document):
    df = per_document(queries.perplexity_scores)
    held_out_df = df[df.held_out]
    train_df = df[~df.held_out]
    assert set(df.train_tokens) == {train_df.n_tokens.sum()}
    assert (
        train_df.n_known.equals(train_df.n_tokens)
        and (held_out_df.score > held_out_df.base_score).mean() > 0.9
    )


def test_quality_verdicts_match_labels(per_document):
    df = per_document(queries.quality_verdicts)
    assert df.kept[(df.quality == 1) & ~df.base_failed].mean() > 0.99
    assert df.kept[df.quality == 0].mean() < 0.15


def test_detects_toxicity_in_held_out_documents(per_document):
    held_out_df = (
        per_document(queries.toxicity_scores).query("held_out").dropna(subset="toxic")
    )
    assert (held_out_df.predicted == held_out_df.toxic).mean() > 0.95
    assert pairwise_auc(held_out_df.toxic, held_out_df.score) > 0.85


def test_detects_language_of_held_out_documents(per_document):
    held_out_df = per_document(queries.language_predictions).query("held_out")
    assert (
        held_out_df.lang_pred == held_out_df.lang
    ).mean() > 0.98 and held_out_df.rejected.mean() < 0.1


def test_token_ids_and_decoded_texts_match_sentencepiece(per_document, tokenizer):
    for row in per_document(queries.piece_round_trip).itertuples():
        ids = tokenizer.encode(row.text)
        texts = ",".join(map(str, ids)), tokenizer.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_unigram_token_counts_approximate_bpe_counts(per_document):
    unigram_df, bpe_df = map(
        per_document, (queries.unigram_token_counts, queries.piece_round_trip)
    )
    assert 0.9 < unigram_df.n_tokens.sum() / bpe_df.n_tokens.sum() < 1.05


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path, tokenizer):
    encoded_df = (
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
    )
    input_df = pd.read_parquet(table_path(small_dir, "documents")).set_index("doc_id")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = pd.read_parquet(tmp_path / name).set_index("doc_id")
        assert output_df.equals(input_df.loc[output_df.index]) and 0.75 * len(
            input_df
        ) < len(output_df) < len(input_df)
        input_df = output_df
    assert input_df.text.is_unique and encoded_df.lossless.all()
    assert (
        encoded_df.ids.map(list).to_dict()
        == input_df.text.map(tokenizer.encode).to_dict()
    )


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    input_counts = []

    def halve_rows(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    n = input_counts[0]
    assert (
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path), resume=True).count()
        == n // 4
    )
    assert input_counts == [n, n // 2, n // 2]
    counts_df = corpus_pipeline.stage_counts(spark, tiny_dir, str(tmp_path))
    assert counts_df.collect() == [("first", n, n // 2), ("second", n // 2, n // 4)]
    corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    assert input_counts[3:] == [n, n // 2]


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, monkeypatch
):
    first_text, second_text, leaked_text, long_text = (
        generate_prose(Random(seed), size) for seed, size in enumerate([8, 8, 8, 9000])
    )
    rows = [
        (20, first_text),
        (20, first_text),
        (21, first_text),
        (None, second_text),
        (22, leaked_text),
        (23, long_text),
    ]
    docs = create_small_dataframe(
        spark, [*enumerate(EDGE_CASE_TEXTS), *rows, (None, None)], DOC_SCHEMA
    )
    tables = {
        "documents": with_conflicting_columns(
            docs, "toxicity", "kept", "n_tokens", "ids"
        ),
        "labels": create_small_dataframe(
            spark, [(20, 0), (None, 1), (21, None)], "doc_id long, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(None, leaked_text), (1, None)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(table_path(str(tmp_path), name))
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", str(tmp_path), str(tmp_path / "out")]
    )
    corpus_pipeline.main()
    encoded_df = spark.read.parquet(str(tmp_path / "out" / "sentencepiece"))
    actual_df = encoded_df.selectExpr(
        "doc_id", "toxicity", "lossless AND n_tokens = size(ids)"
    )
    assert_same_rows(actual_df, [(doc_id, "kept", True) for doc_id in (None, 20, 23)])


def test_every_stage_handles_empty_input(spark, tiny_dir):
    empty_df = with_conflicting_columns(
        queries.read_corpus_table(spark, tiny_dir, "documents").where("false")
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    outputs = map_concurrently(
        spark, lambda stage: stage(spark, empty_df, tiny_dir), stages
    )
    assert [df.collect() for df in outputs] == [[]] * 5
    assert [df.dtypes for df in outputs[:-1]] == [empty_df.dtypes] * 4
