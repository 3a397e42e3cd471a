"""Command-line interface with one subcommand per job. Cluster settings are left to spark-submit."""

import argparse
import inspect
import json
import logging
import tempfile
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, L2_PENALTY, SEED, TRAIN_PERCENT, feature_names
from sigsieve.errors import InvalidOptionError, SigsieveError
from sigsieve.jobs.baseline import baseline
from sigsieve.jobs.campaigns import scoring_stages, training_stages
from sigsieve.jobs.export import export_columns, score_export
from sigsieve.jobs.features import build_features
from sigsieve.jobs.ingest import ingest
from sigsieve.jobs.publish import publish
from sigsieve.jobs.retrain import retrain
from sigsieve.jobs.scoring import score_csv_files, score_events
from sigsieve.jobs.split import split
from sigsieve.jobs.stages import run_stages
from sigsieve.jobs.train import train
from sigsieve.jobs.tune import SAMPLE_FRACTIONS, train_tuned, tune
from sigsieve.jobs.validate import VERDICTS, validate
from sigsieve.models.catalog import Catalog
from sigsieve.models.estimators import ESTIMATORS, DEFAULT_FAMILIES, build_estimators
from sigsieve.models.training import PARALLEL_FITS
from sigsieve.models.tuning import Grid
from sigsieve.plans.index import REPORTS
from sigsieve.reporting import log_preview, log_table
from sigsieve.sources.csv_files import read_lines, stream_lines
from sigsieve.sources.files import join
from sigsieve.sources.scalings import read_scaling
from sigsieve.sources.stores import read_store, materialize, write_store
from sigsieve.sources.tables import stream_table
from sigsieve.sources.workspace import set_local_workspace
from sigsieve.streaming.ingest import LineIngest
from sigsieve.streaming.latest import LatestPredictions
from sigsieve.streaming.learning import IncrementalLogisticRegression
from sigsieve.streaming.monitors import DailyFeatureProfile, DailyMetrics, RunningAuc
from sigsieve.streaming.scoring import EventScoring

logger = logging.getLogger(__name__)

Options = argparse.Namespace
Handler = Callable[[SparkSession, Options], None]

# Streaming jobs that need only an output directory, each paired with its source table.
WATCHERS = {
    "feature-profile": (DailyFeatureProfile, "collisions"),
    "daily-metrics": (DailyMetrics, "model_scores"),
    "running-auc": (RunningAuc, "model_scores"),
    "latest-predictions": (LatestPredictions, "model_scores"),
    "logistic-updates": (IncrementalLogisticRegression, "train_vectors"),
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, which much wider tables would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_FLAG = {"action": "store_true"}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``. The value is parsed as JSON, falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _grid_arguments(grid: Grid, fraction: float) -> dict[str, dict]:
    int_list = {"type": int, "nargs": "+"}
    options = {
        "fraction": {"type": float, "default": fraction, "help": "the sampled share"},
        "trees": {
            **int_list,
            "default": grid.num_trees,
            "help": "the numbers of trees to try",
        },
        "depths": {**int_list, "default": grid.max_depths, "help": "the depths to try"},
        "folds": {"type": int, "default": grid.n_folds, "help": "the number of folds"},
    }
    return {f"--{grid.family}-{name}": option for name, option in options.items()}


_GRID_ARGUMENTS = {
    name: option
    for grid, fraction in SAMPLE_FRACTIONS.items()
    for name, option in _grid_arguments(grid, fraction).items()
}
_SEARCH_ARGUMENTS = (
    "--width",
    "--key",
    *_GRID_ARGUMENTS,
    "--seed",
    "--parallelism",
    "--output",
)

ARGUMENTS = {
    "source": {"help": "a headerless CSV file, or a folder of them"},
    "inbox": {"help": "the folder in which new files arrive"},
    "store": {"help": "the Parquet store to read"},
    "train_store": {"help": "the Parquet store of training vectors"},
    "test_store": {"help": "the Parquet store of test vectors"},
    "models": {"help": "the folder of saved models"},
    "data_dir": {"help": "the folder that holds the tables"},
    "output": {"help": "the folder to write to"},
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": sorted(WATCHERS)},
    "job_folder": {"help": "the output folder of the watching job"},
    "--width": {
        "type": int,
        "default": len(FEATURES),
        "help": "the number of features",
    },
    "--with-ids": {**_FLAG, "help": "every line starts with a field that holds its id"},
    "--key": {
        "type": lambda name: name or None,
        "default": "line_id",
        "help": "the column that identifies a row; empty for none",
    },
    "--train-percent": {
        "type": int,
        "default": TRAIN_PERCENT,
        "help": "the train side's share",
    },
    "--random-split": {**_FLAG, "help": "draw the sides at random, not from the key"},
    "--scale-on-all": {**_FLAG, "help": "take the moments from both sides"},
    "--families": {
        "nargs": "+",
        "choices": ESTIMATORS,
        "default": DEFAULT_FAMILIES,
        "help": "the kinds of model to fit",
    },
    "--models": {"help": "a folder in which to save the winners"},
    "--scaling": {
        "help": "the scaling.json of the training vectors, needed to score raw events"
    },
    **_GRID_ARGUMENTS,
    "--set": {
        "type": _parse_setting,
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "MLlib parameters: maxIter=50 for every family that has it, gbt.maxDepth=4 for one",
    },
    "--seed": {"type": int, "default": SEED, "help": "the seed of all random draws"},
    "--parallelism": {
        "type": int,
        "default": PARALLEL_FITS,
        "help": "the fits to run at a time",
    },
    "--penalty": {
        "type": float,
        "default": L2_PENALTY,
        "help": "the weight of the L2 penalty",
    },
    "--mllib-column": {
        "help": "store MLlib vectors under this name, such as 'features'"
    },
    "--own-moments": {
        **_FLAG,
        "help": "scale by the delivery's moments, not by the saved ones",
    },
    "--files": {"help": "the folder for the stores and models that the report writes"},
    "--fraction": {"type": float, "default": 0.02, "help": "the sampled share"},
    "--model": {"default": "gbt_model", "help": "the name of the saved model"},
    "--prefix": {
        "default": "f",
        "help": "what the names of the exported columns start with",
    },
    "--without": {
        "nargs": "*",
        "default": ["file_name"],
        "help": "columns never to export",
    },
    "--leading": {
        "nargs": "+",
        "default": ["label"],
        "help": "the columns to export first",
    },
    "--single-file": {**_FLAG, "help": "export one file rather than one per task"},
    "--part-files": {
        **_FLAG,
        "help": "export one file per task rather than a single one",
    },
    "--start-at": {"help": "the stage to start at; if None, the first unfinished one"},
    "--every": {
        "help": "the time between batches, such as '1 minute'; if None, catch up and stop"
    },
    "--output": {"help": "a Parquet store for the whole result"},
}

COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand with the given ``ARGUMENTS``, using the handler's docstring as help."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("validate", "source", "output", "--width", "--with-ids")
def _validate(spark: SparkSession, args: Options) -> None:
    """Store the clean records of CSV files and quarantine the other lines."""
    lines_df = read_lines(spark, args.source, args.with_ids)
    verdicts_df = validate(lines_df, args.output, feature_names(args.width))
    sorted_df = verdicts_df.orderBy("file_name", "verdict")
    log_preview(logger, "Verdicts", sorted_df, join(args.output, VERDICTS))


@command("ingest", "source", "output", "--width", "--with-ids")
def _ingest(spark: SparkSession, args: Options) -> None:
    """Load CSV files into a flat and a label-partitioned store, and profile them."""
    ingest(spark, args.source, args.output, feature_names(args.width), args.with_ids)


@command(
    "features",
    "store",
    "output",
    "--width",
    "--key",
    "--train-percent",
    "--random-split",
    "--scale-on-all",
    "--mllib-column",
    "--seed",
)
def _features(spark: SparkSession, args: Options) -> None:
    """Standardise the label-partitioned store into full, train and test stores."""
    build_features(
        spark,
        args.store,
        args.output,
        key=args.key,
        features=feature_names(args.width),
        train_percent=args.train_percent,
        random_split=args.random_split,
        scale_on_all=args.scale_on_all,
        mllib_column=args.mllib_column,
        seed=args.seed,
    )


@command("split", "store", "output", "--key", "--train-percent")
def _split(spark: SparkSession, args: Options) -> None:
    """Split a store, as it is, into a train and a test store."""
    split(spark, args.store, args.output, args.key, args.train_percent)


@command(
    "train",
    "train_store",
    "test_store",
    "models",
    "--width",
    "--families",
    "--set",
    "--scaling",
    "--parallelism",
)
def _train(spark: SparkSession, args: Options) -> None:
    """Fit, save, test and rank models."""
    estimators = build_estimators(args.families, dict(args.set))
    paths = args.train_store, args.test_store, args.models
    scaling = args.scaling and read_scaling(spark, args.scaling)
    train(spark, *paths, estimators, args.width, scaling, args.parallelism)


def _parse_grid_fractions(args: Options) -> dict[Grid, float]:
    """Build the parameter grids from the CLI options and map each to its sample fraction."""
    fractions = {}
    for grid in SAMPLE_FRACTIONS:
        names = "trees", "depths", "folds", "fraction"
        trees, depths, folds, fraction = (
            getattr(args, f"{grid.family}_{name}") for name in names
        )
        tree_params = {"num_trees": tuple(trees), "max_depths": tuple(depths)}
        fractions[replace(grid, **tree_params, n_folds=folds, seed=args.seed)] = (
            fraction
        )
    return fractions


def _show_parameters(params_df: DataFrame, output_path: str | None) -> None:
    log_table(logger, "Parameters of the winners", params_df)
    if output_path:
        write_store(params_df, output_path)


@command("tune", "train_store", "test_store", "--models", *_SEARCH_ARGUMENTS)
def _tune(spark: SparkSession, args: Options) -> None:
    """Search the forest and boosting grids on samples."""
    paths = (args.train_store, args.test_store)
    search_args = (_parse_grid_fractions(args), args.key, args.width)
    report = tune(spark, *paths, *search_args, args.models, args.parallelism)
    _show_parameters(report.parameters, args.output)


@command("train-tuned", "train_store", "test_store", "models", *_SEARCH_ARGUMENTS)
def _train_tuned(spark: SparkSession, args: Options) -> None:
    """Search the grids on samples, then fit the winners on all training rows and save them."""
    paths = args.train_store, args.test_store, args.models
    report = train_tuned(
        spark,
        *paths,
        _parse_grid_fractions(args),
        args.key,
        args.width,
        args.parallelism,
    )
    _show_parameters(report.parameters, args.output)


@command(
    "retrain",
    "store",
    "data_dir",
    "output",
    "models",
    "--width",
    "--key",
    "--set",
    "--parallelism",
)
def _retrain(spark: SparkSession, args: Options) -> None:
    """Rebuild a data folder's models on a store of raw events, from their recorded settings."""
    paths = args.store, args.data_dir, args.output, args.models
    retrain(
        spark,
        *paths,
        dict(args.set),
        args.key,
        feature_names(args.width),
        args.parallelism,
    )


@command(
    "baseline",
    "train_store",
    "test_store",
    "--width",
    "--key",
    "--fraction",
    "--penalty",
)
def _baseline(spark: SparkSession, args: Options) -> None:
    """Fit and test the linear baseline on samples."""
    paths = args.train_store, args.test_store
    baseline(spark, *paths, args.fraction, args.key, args.width, args.penalty)


@command("score", "store", "models", "output", "--width", "--model", "--single-file")
def _score(spark: SparkSession, args: Options) -> None:
    """Score stored vectors with a saved model and export them as CSV."""
    features = feature_names(args.width)
    score_export(
        spark,
        args.store,
        args.models,
        args.output,
        args.model,
        features,
        args.single_file,
    )


@command("publish", "models", "data_dir", "--scaling")
def _publish(spark: SparkSession, args: Options) -> None:
    """Replace the catalog of a data folder by the models that were saved in training."""
    publish(
        spark,
        args.models,
        args.data_dir,
        args.scaling and read_scaling(spark, args.scaling),
    )


@command("score-events", "store", "data_dir", "output", "--width", "--model")
def _score_events(spark: SparkSession, args: Options) -> None:
    """Score a store of raw events with a published model and its scaling."""
    features = feature_names(args.width)
    score_events(spark, args.store, args.data_dir, args.output, args.model, features)


@command(
    "score-delivery",
    "source",
    "models",
    "output",
    "--width",
    "--with-ids",
    "--model",
    "--part-files",
)
def _score_csv_files(spark: SparkSession, args: Options) -> None:
    """Score CSV files, labelled or not, and export them with their scores as one CSV file."""
    features = feature_names(args.width)
    paths = args.source, args.models, args.output
    score_csv_files(
        spark, *paths, args.model, features, args.with_ids, not args.part_files
    )


@command(
    "export", "store", "output", "--leading", "--prefix", "--without", "--single-file"
)
def _export(spark: SparkSession, args: Options) -> None:
    """Export columns of a store as CSV."""
    df = read_store(spark, args.store, spread=True).drop(*args.without)
    export_columns(df, args.output, args.leading, args.prefix, args.single_file)


@command("run", "source", "output", "--width", "--with-ids", "--start-at")
def _run(spark: SparkSession, args: Options) -> None:
    """Go from CSV files to an export, in the stages ingest, features, train and export."""
    features = feature_names(args.width)
    stages = training_stages(spark, args.source, args.output, features, args.with_ids)
    run_stages(spark, stages, args.output, args.start_at)


@command(
    "rescore",
    "source",
    "models",
    "output",
    "--width",
    "--with-ids",
    "--model",
    "--own-moments",
    "--start-at",
)
def _rescore(spark: SparkSession, args: Options) -> None:
    """Score CSV files with a saved model, in the stages ingest, features and export."""
    paths = (args.source, args.output, args.models)
    features = feature_names(args.width)
    stages = scoring_stages(
        spark, *paths, args.model, features, args.with_ids, args.own_moments
    )
    run_stages(spark, stages, args.output, args.start_at)


@command("watch-lines", "inbox", "output", "--width", "--with-ids", "--every")
def _watch_lines(spark: SparkSession, args: Options) -> None:
    """Ingest CSV files as they arrive."""
    job = LineIngest(spark, args.output, feature_names(args.width))
    job.start(
        stream_lines(spark, args.inbox, args.with_ids), args.every
    ).awaitTermination()


@command("watch-events", "inbox", "data_dir", "output", "--model", "--every")
def _watch_events(spark: SparkSession, args: Options) -> None:
    """Score raw events as they arrive, with a model of the data folder's catalog."""
    job = EventScoring(
        spark, args.output, Catalog.open(spark, args.data_dir).load(args.model)
    )
    job.start(
        stream_table(spark, args.inbox, "collisions"), args.every
    ).awaitTermination()


@command("watch", "job", "inbox", "output", "--every")
def _watch(spark: SparkSession, args: Options) -> None:
    """Keep a summary, the latest predictions or a linear model current as Parquet files arrive."""
    job_class, table_name = WATCHERS[args.job]
    job = job_class(spark, args.output)
    job.start(
        stream_table(spark, args.inbox, table_name), args.every
    ).awaitTermination()


def _show_result(title: str, result_df: DataFrame, output_path: str | None) -> None:
    preview_df = materialize(result_df, output_path) if output_path else result_df
    log_preview(logger, title, preview_df, output_path or "the option --output")


@command("table", "job", "job_folder", "--output")
def _show_table(spark: SparkSession, args: Options) -> None:
    """Show the table that a watching job keeps, as it stands after the last finished batch."""
    job_class, _ = WATCHERS[args.job]
    _show_result(args.job, job_class(spark, args.job_folder).table(), args.output)


@command("report", "report", "data_dir", "--output", "--files")
def _report(spark: SparkSession, args: Options) -> None:
    """Run a ready-made report on the tables of a data folder."""
    report = REPORTS[args.report]
    if args.files and "output" not in inspect.signature(report).parameters:
        raise InvalidOptionError(f"The report {args.report} writes no files")
    paths = [args.data_dir, args.files] if args.files else [args.data_dir]
    _show_result(args.report, report(spark, *paths), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sigsieve")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subcommand.set_defaults(handler=handler)
        for argument in arguments:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sigsieve").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("sigsieve")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        with tempfile.TemporaryDirectory(prefix="sigsieve-") as temp_dir:
            set_local_workspace(temp_dir)
            args.handler(spark, args)
    except (SigsieveError, AnalysisException) as error:
        # Keep only the first line: Spark appends the full plan to missing path or column errors.
        raise SystemExit(f"sigsieve: {str(error).splitlines()[0]}") from error
    finally:
        set_local_workspace(None)
