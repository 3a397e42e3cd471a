"""Synthetic text generators and edge-case rows that every operator must handle."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from sigsieve.operators.frames import create_small_dataframe

DOC_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ta ne ri mo sul ken dor vi pa lu ster on ble qui fa ex".split()
STOP_WORDS = "the of and to in that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 + 34 = 46",
    "ÉCOLE École\u00a0école ǅ İ ß \x00 \x1c \u2028 \x85",
    "日本語の文章です 🙂🙂 ▁already▁marked <s> <0x41> \ufffd",
    "  two  spaces   and " + " " * 40 + "more ",
    "a" * 5000,
]


def words(
    random: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(random.choices(syllables, k=random.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_prose(random: Random, n_sentences: int = 8) -> str:
    """Generate one 12-word sentence per line, each containing four stop words."""
    sentences = []
    for _ in range(n_sentences):
        sentence = words(random, 12)
        sentence[1::3] = random.sample(STOP_WORDS, 4)
        sentences.append(" ".join(sentence).capitalize() + ".")
    return "\n".join(sentences)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its doc_id."""
    return create_small_dataframe(spark, list(enumerate(texts)), DOC_SCHEMA)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with the given output columns or internal ones, plus a dotted name."""
    conflicting_names = [
        *output_columns,
        "annotations",
        "row_key",
        "features",
        "words",
        "id",
        "a.b",
    ]
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in conflicting_names))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
