"""Filter out toxic, low-quality, near-duplicate and contaminated documents, then tokenize the rest.

Every stage takes the session, the previous stage's output, and the data directory. The filters
return rows unchanged, including extra columns. In all stages, null text is treated as empty, rows
with null ids are processed normally, and empty input produces empty output.
"""

import argparse
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from sigsieve.jobs.stages import Stage, run_stages
from sigsieve.llm import piece_codec
from sigsieve.llm.decontamination import drop_contaminated
from sigsieve.llm.near_duplicates.grouping import drop_near_duplicates
from sigsieve.llm.quality import drop_low_quality
from sigsieve.llm.queries import piece_model_path, read_corpus_table
from sigsieve.llm.toxicity.classifier import fit_toxicity
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources.files import count_files_and_bytes, join
from sigsieve.sources.stores import read_store, write_store
from sigsieve.sources.tables import table_path
from sigsieve.sources.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on ``labels``; no-op if a class is missing."""
    return fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including empty and very short ones."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and whether the round trip is lossless."""
    encoded_df = piece_codec.encode(docs, piece_model_path(), with_decoded=True)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    new_columns = {"n_tokens": size("ids").cast("bigint"), "lossless": is_lossless}
    return encoded_df.withColumns(new_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def _store_paths(sf_dir: str, output: str) -> list[str]:
    """Return the path of ``documents``, followed by each stage's output path."""
    return [
        table_path(sf_dir, "documents"),
        *(join(output, name) for name, _ in STAGES),
    ]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's result under its name in ``output``.

    ``output`` defaults to a new directory in the shared workspace. With ``resume``, stages
    completed by an earlier run are skipped, unless an input table has changed in size.
    """
    output = output or new_scratch_path(spark, "corpus")
    store_paths = _store_paths(sf_dir, output)
    input_paths = (
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    )
    input_stats = tuple(
        (path, count_files_and_bytes(spark, path)) for path in input_paths
    )

    def run_stage(transform: Callable, source: str, target: str) -> None:
        write_store(transform(spark, read_store(spark, source), sf_dir), target)

    stages = [
        Stage(
            name,
            target,
            functools.partial(run_stage, transform, source, target),
            input_stats,
        )
        for (name, transform), source, target in zip(
            STAGES, store_paths, store_paths[1:]
        )
    ]
    run_stages(spark, stages, output, start_at=None if resume else stages[0].name)
    return read_store(spark, store_paths[-1])


def stage_counts(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Return the input and output document counts for each stage of a completed run."""
    row_counts = [
        read_store(spark, path).count() for path in _store_paths(sf_dir, output)
    ]
    rows = list(zip((name for name, _ in STAGES), row_counts, row_counts[1:]))
    return create_small_dataframe(
        spark, rows, "stage string, n_read bigint, n_kept bigint"
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter and encode the documents of a folder."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the store of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the finished stages"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus_pipeline").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    run(spark, args.data_dir, args.output, args.resume)
    stage_counts(spark, args.data_dir, args.output).show()


if __name__ == "__main__":
    main()
