"""Predefined queries that run the corpus operators on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). The DuckDB SQL next to a query defines its
expected result, or the part of it that does not depend on a fitted model.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, expr, struct

from sigsieve.errors import InvalidOptionError
from sigsieve.llm import piece_codec
from sigsieve.llm.archives.reader import read_packages, resolve_revisits
from sigsieve.llm.archives.writer import write_packages
from sigsieve.llm.decontamination import find_contamination
from sigsieve.llm.languages import train_language_identifier
from sigsieve.llm.near_duplicates.grouping import group_near_duplicates
from sigsieve.llm.near_duplicates.sketches import Similarity
from sigsieve.llm.perplexity import train_word_model
from sigsieve.llm.quality import score_quality
from sigsieve.llm.support.tables import reliable_checkpoint, scratch_tables
from sigsieve.llm.token_counts import count_tokens
from sigsieve.llm.toxicity.classifier import fit_toxicity
from sigsieve.llm.url_rules import apply_url_rules
from sigsieve.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"

# URL filtering rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise InvalidOptionError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}"
        )
    return os.path.join(model_dir, PIECE_MODEL)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_documents(spark: SparkSession, data_dir: str, held_out: Column) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its most similar benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best = F.max(struct("similarity", "item_id", "start_word", "end_word")).alias(
        "best"
    )
    stats = matches.groupBy(col("doc_id").alias("id")).agg(
        count("*").alias("n_items"), best
    )
    joined = docs.select("doc_id").join(stats, expr("doc_id <=> id"), "left")
    joined = joined.fillna({"n_items": 0})
    return joined.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability with a trigram model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir, _in_fold(2, 7))
    with scratch_tables(spark, "word-model") as scratch:
        model = train_word_model(docs.where("NOT held_out"), scratch.path("model"))
        scored = model.score(docs).selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{model.n_tokens}L AS train_tokens",
            "unigram_score AS base_score",
            "score",
            "perplexity",
        )
        return reliable_checkpoint(scored)


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

QUALITY_SIGNALS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL("text")} AS words,
            list_filter(string_split(coalesce(text, ''), chr(10)),
                lambda line: len({_WORDS_SQL("line")}) > 0) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
            unnest(list_transform(range(1, len(words) - 6), lambda i: words[i:i + 7])) AS passage
        FROM texts),
    repeated AS (
        SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, ``kept`` flag and probability of being high quality."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


ARCHIVE_ROUND_TRIP_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
        ]), '') AS payload_digest,
        if(page_id = first_id, 'response', 'revisit') AS record_type,
        nullif(first_id, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS sha,
            min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages)"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged archives and read them back. Duplicates become revisits."""
    with scratch_tables(spark, "archives") as scratch:
        pages = read_corpus_table(spark, data_dir, "pages")
        packages = write_packages(pages, scratch.path("packages"))
        records = reliable_checkpoint(read_packages(packages, with_payload=False))
    return resolve_revisits(records).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation into the model's pieces."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), piece_model_path()
    )
    return counts.select("doc_id", "n_tokens", "n_pre_tokens", "log_probability")


_RULE_ROWS_SQL = f"VALUES {', '.join(map(str, URL_RULES))}"

URL_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS ({_RULE_ROWS_SQL}),
    parsed AS (
        SELECT page_id,
            {_LOWER_SQL("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed p LEFT JOIN rules r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    rules = spark.sql(f"SELECT * FROM {_RULE_ROWS_SQL} AS rules(verdict, host, path)")
    result = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules, bare_hosts=False
    )
    return result.select("page_id", "host", "path", "rule", "verdict")


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, {_WORDS_SQL(_LOWER_SQL("text"))} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    followed AS (
        SELECT *, lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS follower FROM placed),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, follower) AS shingle FROM followed
        WHERE follower IS NOT NULL OR place = 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
    reached(doc_id, target) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
    SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-bigram Jaccard similarity >= 80%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, Similarity(shingle_words=2, min_percent=80))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 4/5 of the labels."""
    docs = _read_documents(spark, data_dir, _in_fold(0, 5))
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    scored = fit_toxicity(docs, labels).score(docs, output="score")
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the corpus."""
    docs = _read_documents(spark, data_dir, _in_fold(0, 5))
    with scratch_tables(spark, "character-models") as scratch:
        model = train_language_identifier(
            docs.where("NOT held_out"), scratch.path("models")
        )
        output_cols = "lang_pred", "score", "cross_entropy", "rejected"
        return reliable_checkpoint(
            model.identify(docs).select("doc_id", "held_out", *output_cols)
        )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_codec.encode(docs, piece_model_path(), with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
