"""Operators for prediction logs, in which a model may have scored an event more than once.

The log has the columns score_id, model_name, event_id, scored_at, label, raw_score and prediction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sigsieve.functions.confusion import class_counts
from sigsieve.functions.numeric import is_finite
from sigsieve.functions.sql import array, over, string, struct
from sigsieve.operators.frames import (
    aggregate,
    collect_bounded,
    first_row_per_group,
    create_small_dataframe,
    top_n_per_group,
)
from sigsieve.operators.metrics import filter_binary_predictions
from sigsieve.operators.roc import exact_auc_by_subset

PREDICTION_KEY = ("model_name", "event_id")
NEWEST_FIRST = "scored_at DESC, score_id DESC"

# Each prediction is compared against this many models at once, with separate columns per model.
MODELS_PER_BLOCK = 8

# Model ids are assigned through a broadcast join. This many models could yield five billion pairs.
MAX_COMPARED_MODELS = 100_000


def get_latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest row per model and event, breaking ties by the highest score_id."""
    return first_row_per_group(log, PREDICTION_KEY, NEWEST_FIRST)


def get_top_scored_events(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` events per model, ranked by each event's highest finite score."""
    finite_scores = log.where(is_finite("raw_score"))
    deduplicated = first_row_per_group(
        finite_scores, PREDICTION_KEY, "raw_score DESC, score_id"
    )
    return top_n_per_group(
        deduplicated, ["model_name"], "raw_score DESC, event_id", limit
    )


def _with_model_bitmasks(predictions: DataFrame) -> DataFrame:
    """Explode each prediction by model ``block``, adding ``scored`` and ``were_right`` bitmasks.

    Each has one bit per model in the block, set if that model scored the event or predicted it
    correctly, respectively.
    """
    # Spark normalises a window key of type double, and would shuffle again for each window.
    keyed = predictions.withColumn("label", expr("int(label = 1)"))
    partitioned = keyed.repartition("event_id", "label").selectExpr(
        "*",
        f"model DIV {MODELS_PER_BLOCK} AS block",
        f"shiftleft(1, model % {MODELS_PER_BLOCK}) AS bit",
    )
    block_window = over(["event_id", "label", "block"])
    masks = {
        "block": "block",
        "scored": f"bit_or(bit) {block_window}",
        "were_right": f"bit_or(if(is_right, bit, 0)) {block_window}",
    }
    return (
        partitioned.selectExpr("*", f"{struct(masks)} AS masks")
        .selectExpr("*", f"collect_set(masks) {over(['event_id', 'label'])} AS blocks")
        .selectExpr("model", "label", "raw_score", "is_right", "inline(blocks)")
    )


def _pairwise_count_expressions(bit: int) -> dict[str, str]:
    scored_by_both = f"(scored & {bit} > 0)"
    other_is_correct = f"(were_right & {bit} > 0)"
    return class_counts(among=scored_by_both) | {
        "n_right": f"count_if(is_right AND {scored_by_both})",
        "both_right": f"count_if(is_right AND {other_is_correct})",
    }


def compare_models(log: DataFrame) -> DataFrame:
    """Compare each pair of models on shared events whose latest predictions have the same label.

    Models are paired only after aggregation, never per event. The log is first deduplicated to one
    prediction per model and event, so frequently rescored events cause no skew. The events a model
    shares with each other model form overlapping subsets of its predictions, evaluated together.
    """
    distinct_models = collect_bounded(
        log.select("model_name").distinct(), MAX_COMPARED_MODELS, "models"
    )
    names = sorted(distinct_models["model_name"].to_pylist())
    model_ids = create_small_dataframe(
        log.sparkSession, list(enumerate(names)), "model int, model_name string"
    )
    predictions = (
        filter_binary_predictions(get_latest_predictions(log))
        .where("raw_score IS NOT NULL")
        .join(broadcast(model_ids), "model_name")
        .selectExpr(
            "model", "event_id", "label", "raw_score", "prediction = label AS is_right"
        )
    )
    subsets = [
        _pairwise_count_expressions(1 << position)
        for position in range(MODELS_PER_BLOCK)
    ]
    name_lookup = f"CAST({array(map(string, names))} AS ARRAY<STRING>)"
    ordered_pair_metrics = (
        exact_auc_by_subset(
            _with_model_bitmasks(predictions), ["model", "block"], subsets
        )
        .selectExpr(
            "*",
            f"block * {MODELS_PER_BLOCK} + subset AS rival",
            f"{name_lookup}[least(model, rival)] AS model_a",
            f"{name_lookup}[greatest(model, rival)] AS model_b",
        )
        .where("rival <> model AND n_positive + n_negative > 0")
    )
    return aggregate(
        ordered_pair_metrics,
        ["model_a", "model_b"],
        n_events="max(n_positive + n_negative)",
        both_right="max(both_right)",
        only_a_right="min_by(n_right - both_right, model)",
        only_b_right="max_by(n_right - both_right, model)",
        auc_a="min_by(roc_auc, model)",
        auc_b="max_by(roc_auc, model)",
    )
