"""Compute approximate quantiles in a single pass, with bounded rank error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import FEATURES
from sigsieve.functions.numeric import is_finite
from sigsieve.functions.sql import array, double, over, quote, quote_all
from sigsieve.operators.frames import aggregate, name_at_position, unpivot

# Every input task emits a sketch per group. Merging them in this many shards, instead of in one
# task per group, keeps the merge fast when there are hundreds of thousands of input tasks.
N_SHARDS = 32


def quantile_points(
    df: DataFrame, keys: Sequence[str], value: str, n_points: int, accuracy: int
) -> DataFrame:
    """Approximate each group's distribution with at most ``N_SHARDS * n_points`` weighted points.

    Each shard of a group is split into ``n_points`` equal-frequency bins, each represented by its
    median. ``weight`` is in units of ``1 / n_points`` rows, so weights are integers and sum
    exactly. The weighted CDF of the points differs from the true CDF by at most
    ``0.5 / n_points + 1 / accuracy``.
    """
    midpoints = array(double((index + 0.5) / n_points) for index in range(n_points))
    shards = aggregate(
        df.selectExpr(
            *quote_all(keys),
            quote(value),
            f"spark_partition_id() % {N_SHARDS} AS _shard",
        ),
        [*keys, "_shard"],
        weight=f"count({quote(value)})",
        _points=f"percentile_approx({quote(value)}, {midpoints}, {accuracy})",
    )
    return shards.selectExpr(
        *quote_all(keys), f"explode(_points) AS {quote(value)}", "weight"
    )


def quantile_cuts(
    df: DataFrame, features: Sequence[str] = FEATURES, n_bins: int = 32
) -> DataFrame:
    """Compute the ``n_bins - 1`` equal-frequency cut points of each feature's finite values.

    Each cut point is an observed value with a rank error of at most 0.001. Frequently repeated
    values can produce duplicate cut points.
    """
    n_points = 1250
    values = unpivot(df, array(quote_all(features))).where(is_finite("value"))
    points = quantile_points(
        values, ["position"], "value", n_points, accuracy=2000
    ).selectExpr(
        "*",
        f"sum(weight) {over(['position'], 'value', running=True)} AS reached",
        f"sum(weight) {over(['position'])} AS total",
    )
    # A point yields one cut for each multiple of total / n_bins that its cumulative weight crosses.
    cut_ranges = points.selectExpr(
        "*",
        f"(reached - weight) * {n_bins} DIV total + 1 AS first_cut",
        f"least(reached * {n_bins} DIV total, {n_bins - 1}) AS last_cut",
    )
    return cut_ranges.where("first_cut <= last_cut").selectExpr(
        f"{name_at_position(features)} AS feature",
        "explode(sequence(int(first_cut), int(last_cut))) AS cut_no",
        f"total DIV {n_points} AS n_values",
        "value AS cut_value",
    )
