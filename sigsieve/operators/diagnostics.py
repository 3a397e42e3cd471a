"""Diagnostics for feature separability, model error analysis and sampling effects on AUC."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import CLIP_LIMIT, FEATURES, LABEL
from sigsieve.functions.confusion import class_counts, confusion_counts
from sigsieve.functions.numeric import clip, is_finite
from sigsieve.functions.sql import array, over, quote, quote_all
from sigsieve.operators.features import filter_binary_labels
from sigsieve.operators.frames import (
    aggregate,
    name_at_position,
    sum_expressions,
    union_all,
    unpivot,
    fill_missing_positions,
    with_expressions,
    with_rank,
)
from sigsieve.operators.metrics import AUC_DECIMALS, filter_binary_predictions
from sigsieve.operators.roc import (
    exact_auc,
    exact_auc_by_subset,
    fits_one_task,
    repartition_for_scores,
)
from sigsieve.operators.sampling import sample_bucket


def _compute_feature_aucs(
    df: DataFrame, columns: Mapping[int, str], label: str, n_scores: int | None
) -> DataFrame:
    """Compute the exact AUC per column ``position``, repartitioning if ``n_scores`` is given."""
    df = df.selectExpr(quote(label), f"{array(columns.values())} AS _values")
    if n_scores is not None:
        df = repartition_for_scores(df, ["_values"], n_scores)
    values = unpivot(df, "_values", df.drop("_values").columns)
    aucs = exact_auc(values, ["position"], "value", label, n_scores)
    return with_expressions(aucs, {"position": f"{array(map(str, columns))}[position]"})


def rank_features(
    records: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Compute the exact AUC of each ``feature`` and its rank (``place``) by distance from 0.5.

    Every record yields one score per feature, which can be too many for a scan task to aggregate.
    A first pass finds the low-cardinality features, whose distinct values together fit in one task.
    These are aggregated map-side; only the others are repartitioned. Both paths are exact.
    """
    valid_df = filter_binary_labels(records, label)
    columns = quote_all(features)
    cardinality_exprs = (f"approx_count_distinct({column}, 0.1)" for column in columns)
    n_rows, *n_distinct = valid_df.selectExpr("count(*)", *cardinality_exprs).first()
    discrete, continuous = {}, {}
    for position, n_values in enumerate(n_distinct):
        is_discrete = n_values < n_rows / 2 and fits_one_task(n_values * len(features))
        (discrete if is_discrete else continuous)[position] = columns[position]
    aucs = union_all(
        _compute_feature_aucs(valid_df, column_group, label, n_scores)
        for column_group, n_scores in [
            (discrete, None),
            (continuous, n_rows * len(features)),
        ]
        if column_group
    )
    feature_aucs = fill_missing_positions(
        aucs, features, ["n_positive", "n_negative"], "feature"
    )
    order_by = f"round(abs(roc_auc - 0.5D), {AUC_DECIMALS}) DESC NULLS LAST, position"
    return with_rank(feature_aucs, order_by).drop("position")


def errors_by_range(
    scored: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = ("model_name",),
    event_key: str = "event_id",
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Count false positives and negatives per group, ``feature`` and value ``bin`` of width 0.5.

    Values are clipped first. The bin is null for non-finite values and unmatched events. Rows of
    ``events`` that share an id must be exact duplicates. Both sides are reduced to one row per
    event (and group) before the join, so heavily duplicated events cause no skew, and each
    feature is shuffled as a single byte.
    """
    confusion_exprs = confusion_counts(label, prediction)
    outcomes = aggregate(
        filter_binary_predictions(scored, label, prediction),
        [*keys, event_key],
        n_rows="count(*)",
        fp=confusion_exprs["fp"],
        fn=confusion_exprs["fn"],
    )
    bin_expr = (
        f"if({is_finite('x')}, tinyint(floor(2 * {clip('x', CLIP_LIMIT)})), NULL)"
    )
    binned = events.selectExpr(
        quote(event_key),
        f"transform({array(quote_all(features))}, x -> {bin_expr}) AS bins",
    )
    joined = outcomes.join(
        aggregate(binned, [event_key], bins="any_value(bins)"), event_key, "left"
    )
    count_columns = ["n_rows", "fp", "fn"]
    bins = f"coalesce(bins, array_repeat(tinyint(NULL), {len(features)}))"
    totals = aggregate(
        unpivot(joined, bins, [*keys, *count_columns]),
        [*keys, "position", "value"],
        **sum_expressions(count_columns),
    )
    return totals.selectExpr(
        *quote_all(keys),
        f"{name_at_position(features)} AS feature",
        "int(value) AS bin",
        *count_columns,
        "(fp + fn) / n_rows AS error_rate",
    )


def auc_by_sample_percent(
    scored: DataFrame,
    keys: Sequence[str],
    sample_key: str,
    percents: Sequence[int],
    score: str = "raw_score",
    label: str = LABEL,
) -> DataFrame:
    """Compute the exact AUC per group and hash-based ``sample_percent``, alongside ``full_auc``.

    The 100% sample and empty samples are always included. All samples are computed in one pass.
    """
    percents = sorted({*percents, 100})
    bucketed = scored.selectExpr("*", f"{sample_bucket(sample_key)} AS _bucket")
    samples = [
        class_counts(label, among=f"_bucket < {percent}") for percent in percents
    ]
    aucs = exact_auc_by_subset(bucketed, keys, samples, score, label)
    return aucs.selectExpr(
        *quote_all(keys),
        f"{array(map(str, percents))}[subset] AS sample_percent",
        "n_positive + n_negative AS n_rows",
        "roc_auc AS sample_auc",
        f"max_by(roc_auc, subset) {over(keys)} AS full_auc",
    )
