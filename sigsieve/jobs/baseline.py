"""Train a quick linear baseline on small samples and measure the effect of sample size."""

import logging
import time
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, L2_PENALTY, LABEL, VECTOR
from sigsieve.errors import InvalidOptionError
from sigsieve.functions.confusion import CELLS
from sigsieve.models.baseline import Baseline, prepare_baseline_rows, fit_baseline
from sigsieve.models.scoring import score_with_models
from sigsieve.models.training import map_concurrently
from sigsieve.operators.frames import cached, create_small_dataframe
from sigsieve.operators.metrics import evaluate
from sigsieve.operators.sampling import ensure_key, sample_by_key
from sigsieve.reporting import log_table
from sigsieve.sources.stores import read_vectors

logger = logging.getLogger(__name__)

_METRIC_COLUMNS = (*CELLS, "roc_auc", "accuracy", "binary_f1")
_SCHEMA = """
    sample_percent double, n_train bigint, n_test bigint,
    tn bigint, fp bigint, fn bigint, tp bigint,
    roc_auc double, accuracy double, binary_f1 double, training_seconds double"""


def compare_sample_sizes(
    train_df: DataFrame,
    test_df: DataFrame,
    key: str,
    percents: Sequence[float],
    width: int = len(FEATURES),
    l2_penalty: float = L2_PENALTY,
) -> DataFrame:
    """Fit the baseline on a hash-based training sample per ``sample_percent``, and evaluate each.

    All models are evaluated in one pass over the same test set. Metrics are null if the sample or
    the test set is missing a class.
    """
    spark = train_df.sparkSession
    training_times = {}

    def fit_on_sample(percent: float) -> Baseline:
        start_time = time.perf_counter()
        sample_df = prepare_baseline_rows(
            sample_by_key(train_df, key, percent), width
        ).select(LABEL, VECTOR)
        # Cache the sample: fitting takes several passes, and each would resample the full input.
        with cached(sample_df) if percent < 100 else nullcontext():
            fit = fit_baseline(sample_df, l2_penalty)
        elapsed = training_times[percent] = time.perf_counter() - start_time
        logger.info(
            "Trained the baseline on %d rows in %.2f seconds", fit.n_train, elapsed
        )
        return fit

    fits = dict(zip(percents, map_concurrently(spark, fit_on_sample, percents)))
    models = {str(percent): fit.model for percent, fit in fits.items() if fit.model}
    clean_test_df = prepare_baseline_rows(test_df, width).select(LABEL, VECTOR)
    results = evaluate(
        score_with_models(clean_test_df, models), ["model_name"], "margin"
    ).collect()
    n_test = results[0].n_rows if results else clean_test_df.count()
    metrics_by_model = {
        row.model_name: row.asDict() for row in results if row.roc_auc is not None
    }
    rows = []
    for percent, fit in fits.items():
        metrics = map(metrics_by_model.get(str(percent), {}).get, _METRIC_COLUMNS)
        rows.append(
            (float(percent), fit.n_train, n_test, *metrics, training_times[percent])
        )
    return create_small_dataframe(spark, rows, _SCHEMA)


def baseline(
    spark: SparkSession,
    train_store: str,
    test_store: str,
    fraction: float = 0.02,
    key: str | None = None,
    width: int = len(FEATURES),
    l2_penalty: float = L2_PENALTY,
) -> DataFrame:
    """Fit the baseline on a training sample and return one row of metrics on a test sample.

    Rows are sampled by hashing the key, or the row's content if there is no key.
    """
    if not 0 < fraction <= 1:
        raise InvalidOptionError(
            f"The fraction must be above 0 and at most 1, not {fraction}"
        )
    percent = round(fraction * 100, 12)
    train_df, train_key = ensure_key(read_vectors(spark, train_store), key)
    test_df = sample_by_key(*ensure_key(read_vectors(spark, test_store), key), percent)
    summary_df = compare_sample_sizes(
        train_df, test_df, train_key, [percent], width, l2_penalty
    )
    summary_df = summary_df.drop("sample_percent")
    log_table(logger, "Baseline on the test sample", summary_df)
    return summary_df
