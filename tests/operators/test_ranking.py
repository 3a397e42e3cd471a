import numpy as np
import pytest

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.ranking import (
    with_average_ranks,
    with_running_totals,
    with_score_cells,
)
from tests.support.frames import get_partition_sizes

N_ROWS = 30_000


def _create_skewed_scores_df(spark):
    """Create a DataFrame in which half the rows have the same score and a null group key."""
    return spark.range(N_ROWS, numPartitions=32).selectExpr(
        "if(id % 4 = 1, 'other', NULL) AS model",
        "if(id % 2 = 0, 0.5D, sin(id % 9001)) AS value",
    )


@pytest.fixture
def as_on_large_data(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_score_buckets_preserve_order_and_have_bounded_width(spark):
    base_bits = np.random.default_rng(0).integers(1, 0x7FE0 << 48, 3000)
    offsets = [0, 1, 2**23 + 2**12]
    scores = np.add.outer([1, *base_bits], offsets).view(float).ravel()
    df = create_small_dataframe(
        spark, [(score,) for score in (*scores, *-scores, 0.0)], "score double"
    )
    buckets = with_score_cells(df).toPandas()
    ordered = buckets.sort_values("score")
    assert (
        ordered["_fine"].is_monotonic_increasing
        and ordered["_coarse"].is_monotonic_increasing
    )
    base_buckets, _, offset_buckets = buckets["_fine"].to_numpy()[:-1].reshape(-1, 3).T
    assert (base_buckets != offset_buckets).all()


def test_average_ranks_match_pandas_on_skewed_scores(spark):
    ranked = with_average_ranks(
        _create_skewed_scores_df(spark), ["model"], "value"
    ).toPandas()
    assert len(ranked) == N_ROWS
    assert list(ranked.avg_rank) == list(
        ranked.groupby("model", dropna=False).value.rank()
    )


def test_hot_key_does_not_skew_partitions(as_on_large_data):
    ranked_df = with_average_ranks(
        _create_skewed_scores_df(as_on_large_data), ["model"], "value"
    )
    assert get_partition_sizes(ranked_df)[0] < N_ROWS / 4


def test_distinct_scores_in_narrow_range_do_not_skew_partitions(as_on_large_data):
    saturated_df = as_on_large_data.range(N_ROWS).selectExpr(
        "1 - id * 1e-11 AS score", "1L AS n"
    )
    assert (
        get_partition_sizes(with_running_totals(saturated_df, [], ["n"]))[0]
        < N_ROWS / 4
    )
