from math import nan
from random import Random

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.predictions import MODELS_PER_BLOCK, compare_models
from sigsieve.plans.diagnostics import MODEL_PAIR_COMPARISON_SQL, model_pair_comparison
from tests.support import odd_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import get_shuffle_columns


def test_model_comparison_matches_sql_across_multiple_blocks(spark, tmp_path):
    rng = Random(0)
    model_names = [f"model {i}" for i in range(2 * MODELS_PER_BLOCK + 3)]

    def make_score_row(score_id: int) -> tuple:
        label, prediction = rng.choices([0.0, 1.0], k=2)
        event = (rng.randrange(40), None, odd_tables.START_TIME, label)
        return (
            score_id,
            rng.choice(model_names),
            *event,
            rng.random(),
            None,
            prediction,
        )

    data_dir = odd_tables.write(
        tmp_path, {"model_scores": list(map(make_score_row, range(500)))}
    )
    assert_matches_sql(
        model_pair_comparison(spark, data_dir), MODEL_PAIR_COMPARISON_SQL, data_dir
    )


def test_model_comparison_shuffles_correctness_flags_once(spark, tiny_dir):
    shuffles = get_shuffle_columns(model_pair_comparison(spark, tiny_dir))
    assert sum("is_right" in columns for columns in shuffles) == 1


def test_model_comparison_handles_invalid_labels_null_event_ids_and_duplicates(spark):
    rows = [
        # -0.0 and 0.0 are the same label.
        (1, "a", 1, 0, -0.0, 0.1, 0.0),
        (2, "b", 1, 0, 0.0, 0.9, 1.0),
        # Rows with a null event_id are treated as one event, and duplicates count once.
        *[(3, "a", None, 0, 1.0, 0.8, 1.0)] * 2,
        (4, "b", None, 0, 1.0, nan, 1.0),
        (5, "a", 2, 0, 1.0, 0.1, 0.0),
        (6, "b", 2, 0, 1.0, 1.0, 1.0),
        # Excluded from the comparison: invalid latest row, invalid labels, conflicting labels, null score.
        (7, "a", 3, 0, 1.0, 0.7, 1.0),
        (8, "a", 3, 1, nan, 0.7, 1.0),
        (9, "b", 3, 0, 1.0, 0.7, 1.0),
        (10, "a", 4, 0, 3e9, 0.7, 0.0),
        (11, "b", 4, 0, 3e9, 0.7, 0.0),
        (12, "a", 5, 0, 1.0, 0.7, 1.0),
        (13, "b", 5, 0, 0.0, 0.7, 1.0),
        (14, "a", 6, 0, 1.0, None, 1.0),
        (15, "b", 6, 0, 1.0, 0.7, 1.0),
        (16, "c", 1, 0, None, 0.7, 0.0),
    ]
    schema = """
        score_id bigint, model_name string, event_id bigint, scored_at bigint,
        label double, raw_score double, prediction double"""
    scores_df = create_small_dataframe(spark, rows, schema)
    assert_same_rows(compare_models(scores_df), [("a", "b", 3, 1, 1, 1, 0.75, 0.5)])
    assert_same_rows(compare_models(scores_df.where("model_name = 'a'")), [])
    assert_same_rows(compare_models(scores_df.limit(0)), [])
