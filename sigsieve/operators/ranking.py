"""Exact running totals and ranks by score, without sorting a whole group in one task.

Rows are first counted per distinct score, which removes skew from ties before any shuffle. The
scores are then bucketed into two nested levels of order-preserving, log-scale cells. A window
partition only spans the scores of one fine cell, the fine cells of one coarse cell, or the coarse
cells of one group. Doubles have finite precision, so each partition has at most about eight million
rows, regardless of group size or score distribution. Cells depend only on the score, so they need
no extra pass over the data and are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from sigsieve.functions.numeric import zero_non_finite
from sigsieve.functions.sql import over, quote, quote_all
from sigsieve.operators.frames import aggregate, sum_expressions

# Bucketing levels from finest to coarsest. Each level is ordered within the levels after it.
LEVELS = ("score", "_fine", "_coarse")

# The logarithm of every positive double is above -746. A fine cell spans a factor of
# 1 + 2 ** -30, which is at most 2 ** 23 doubles; a coarse cell spans 2 ** 20 fine cells.
_FINE_CELL = (
    f"if(score = 0, 0, bigint(signum(score)) * floor((ln(abs(score)) + 746) * {2**30}))"
)
_COARSE_CELL = "shiftright(_fine, 20)"

# SQL expressions that derive each cell ID from the next finer level.
CELL_SQL = {"_fine": _FINE_CELL, "_coarse": _COARSE_CELL}

# In the rank join, a score gets one extra salt bucket per SKEW_THRESHOLD_ROWS rows, up to a limit.
SKEW_THRESHOLD_ROWS = 1000
MAX_SALT_BUCKETS = 100_000

# Only the most frequent scores are salted. Any other score holds at most 1/100,000 of the rows.
MAX_BROADCAST_SCORES = 100_000


def with_normalized_score(df: DataFrame, score: str) -> DataFrame:
    """Drop rows with a null score and put the normalized value in the ``score`` column.

    NaN and infinities are treated as 0. Adding zero normalizes -0 to 0.
    """
    score_expr = f"{zero_non_finite(f'CAST({quote(score)} AS DOUBLE)')} + 0D AS score"
    other_cols = quote_all(name for name in df.columns if name != "score")
    return df.where(f"{quote(score)} IS NOT NULL").selectExpr(*other_cols, score_expr)


def with_score_cells(
    counts_df: DataFrame, cells: Sequence[str] = LEVELS[1:]
) -> DataFrame:
    """Add the given cell columns (both by default). Requires a finite ``score`` or a fine cell."""
    return counts_df.selectExpr("*", *(f"{CELL_SQL[cell]} AS {cell}" for cell in cells))


def with_running_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``<measure>_reached`` and ``<measure>_total`` to rows that are unique by keys and score.

    ``<measure>_reached`` is the cumulative sum within the group, up to and including the current
    row's score. ``<measure>_total`` is the sum over the whole group.
    """
    direction = "DESC" if descending else "ASC"
    totals_df = _accumulate(
        with_score_cells(counts_df), keys, LEVELS, measures, direction
    )
    return totals_df.drop("_coarse", "_fine")


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    measures: Sequence[str],
    direction: str,
) -> DataFrame:
    """Compute running totals over the first level, offset by the totals of the outer levels."""
    current_level, *outer_levels = levels
    partition_cols = [*outer_levels, *keys]
    window = over(
        partition_cols, f"{current_level} {direction} NULLS FIRST", running=True
    )
    if not outer_levels:
        return df.selectExpr(
            "*",
            *(f"sum({name}) {window} AS {name}_reached" for name in measures),
            *(
                f"sum({name}) {over(partition_cols)} AS {name}_total"
                for name in measures
            ),
        )
    # Union in one offset row per cell with the total of all preceding cells. It sorts first, as
    # it is null at this level. Unlike a join, this also works for groups with a null key.
    cell_totals_df = aggregate(df, partition_cols, **sum_expressions(measures))
    offsets_df = _accumulate(
        cell_totals_df, keys, outer_levels, measures, direction
    ).selectExpr(
        *quote_all(partition_cols),
        *(f"{name}_reached - {name} AS {name}" for name in measures),
        *(f"{name}_total" for name in measures),
    )
    cumulative_df = df.unionByName(offsets_df, allowMissingColumns=True).selectExpr(
        *quote_all(df.columns),
        *(f"sum({name}) {window} AS {name}_reached" for name in measures),
        *(f"first({name}_total) {window} AS {name}_total" for name in measures),
    )
    return cumulative_df.where(f"{current_level} IS NOT NULL")


def _null_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df`` on the given keys using null-safe equality."""
    aliases = {name: f"_key_{index}" for index, name in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote(name)} <=> {alias}" for name, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), "left"
    )
    return joined_df.drop(*aliases.values())


def with_average_ranks(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Add ``score`` and its 1-based ``avg_rank`` within the group; ties share their mean rank.

    Rows with a null score are dropped. Ranks are computed once per distinct score and joined back.
    Frequent scores would skew that join, so their rows are salted by partition ID and their rank
    is replicated for each salt bucket.
    """
    scored_df = with_normalized_score(df, score)
    join_keys = [*keys, "score"]
    counts_df = aggregate(scored_df, join_keys, n="count(*)")
    n_salts_expr = f"least(1 + n DIV {SKEW_THRESHOLD_ROWS}, {MAX_SALT_BUCKETS})"
    skewed_keys_df = (
        counts_df.where(f"n >= {SKEW_THRESHOLD_ROWS}")
        .orderBy(desc("n"), *quote_all(join_keys))
        .limit(MAX_BROADCAST_SCORES)
        .selectExpr(*quote_all(join_keys), f"{n_salts_expr} AS _n_portions")
    )
    salted_df = _null_safe_lookup(
        scored_df, broadcast(skewed_keys_df), join_keys
    ).selectExpr("*", "coalesce(spark_partition_id() % _n_portions, 0) AS _portion")
    ranks_df = with_running_totals(counts_df, keys, ["n"]).selectExpr(
        *quote_all(join_keys),
        f"explode(sequence(0, {n_salts_expr} - 1)) AS _portion",
        "n_reached - (n - 1) / 2 AS avg_rank",
    )
    return _null_safe_lookup(salted_df, ranks_df, [*join_keys, "_portion"]).drop(
        "_n_portions", "_portion"
    )
