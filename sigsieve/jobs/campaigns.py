"""End-to-end pipelines from input CSV files to a scored export, as stages for ``run_stages``.

Each stage reads the previous stage's output and writes to a directory named after itself.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.jobs.export import score_export
from sigsieve.jobs.features import SCALING, TEST, TRAIN, build_features
from sigsieve.jobs.ingest import BY_LABEL, ingest
from sigsieve.jobs.stages import Stage
from sigsieve.jobs.train import train
from sigsieve.models.saving import load_saved_model
from sigsieve.operators.features import filter_valid_records
from sigsieve.operators.parsing import parse_records
from sigsieve.operators.scaling import fit_sample_scaling
from sigsieve.sources.csv_files import read_lines
from sigsieve.sources.files import count_files_and_bytes, join
from sigsieve.sources.scalings import read_scaling
from sigsieve.sources.stores import read_store, write_store


def _ingest_settings(
    spark: SparkSession, source: str, features: Sequence[str], with_ids: bool
) -> tuple:
    """Fingerprint the ingest stage's inputs. New or larger source files trigger a full rerun."""
    return (str(source), count_files_and_bytes(spark, source), with_ids, *features)


def training_stages(
    spark: SparkSession,
    source: str,
    output_dir: str,
    features: Sequence[str] = FEATURES,
    with_ids: bool = False,
) -> list[Stage]:
    """Build stages to ingest, split and scale, train and save, and export GBT-scored test rows."""
    ingest_dir, features_dir, model_dir, export_dir = (
        join(output_dir, name) for name in ("ingest", "features", "train", "export")
    )
    label_store = join(ingest_dir, BY_LABEL)
    train_store = join(features_dir, TRAIN)
    test_store = join(features_dir, TEST)
    run_ingest = partial(
        ingest, spark, source, ingest_dir, features, with_ids, flat=False
    )
    run_features = partial(
        build_features, spark, label_store, features_dir, features=features, full=False
    )
    run_export = partial(
        score_export, spark, test_store, model_dir, export_dir, features=features
    )

    def run_train() -> DataFrame:
        scaling = read_scaling(spark, join(features_dir, SCALING))
        return train(
            spark,
            train_store,
            test_store,
            model_dir,
            width=len(features),
            scaling=scaling,
        )

    return [
        Stage(
            "ingest",
            ingest_dir,
            run_ingest,
            settings=_ingest_settings(spark, source, features, with_ids),
        ),
        Stage("features", features_dir, run_features),
        Stage("train", model_dir, run_train),
        Stage("export", export_dir, run_export),
    ]


def scoring_stages(
    spark: SparkSession,
    source: str,
    output_dir: str,
    model_dir: str,
    model_name: str = "lr_model",
    features: Sequence[str] = FEATURES,
    with_ids: bool = False,
    own_moments: bool = False,
) -> list[Stage]:
    """Build stages to ingest, apply the model's saved scaling to all records, and export scores.

    With ``own_moments``, only labelled records are kept, and the scaling is refitted on them. This
    is only appropriate if the input has the same event distribution as the training data.
    """
    saved_scaling = None
    if not own_moments:
        saved_scaling = load_saved_model(spark, model_dir, model_name).require_scaling()
    ingest_dir, features_dir, export_dir = (
        join(output_dir, name) for name in ("ingest", "features", "export")
    )

    def run_ingest() -> None:
        write_store(
            parse_records(read_lines(spark, source, with_ids), [LABEL, *features]),
            ingest_dir,
        )

    def run_features() -> None:
        df = read_store(spark, ingest_dir)
        if own_moments:
            df = filter_valid_records(df, features)
        scaled_df = (saved_scaling or fit_sample_scaling(df, features)).scale_records(
            df, features
        )
        write_store(scaled_df.select("line_id", LABEL, VECTOR), features_dir)

    run_export = partial(
        score_export, spark, features_dir, model_dir, export_dir, model_name, features
    )
    return [
        Stage(
            "ingest",
            ingest_dir,
            run_ingest,
            settings=_ingest_settings(spark, source, features, with_ids),
        ),
        Stage("features", features_dir, run_features, settings=(saved_scaling,)),
        Stage("export", export_dir, run_export, settings=(str(model_dir), model_name)),
    ]
