"""ROC curves and AUC for any number of groups of any size.

AUC is the fraction of (label 1, label 0) row pairs in which the label 1 row scores higher (a win),
with ties counting half. Only rows with label 0 or 1 and a non-null score are included; NaN and
infinite scores are treated as 0. Pairs are never materialized: wins are computed from the positives
at each score and the running count of negatives below it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsieve.defaults import LABEL
from sigsieve.errors import MissingClassError
from sigsieve.functions.confusion import class_counts
from sigsieve.functions.sql import array, over, quote, quote_all, struct
from sigsieve.operators.features import filter_binary_labels
from sigsieve.operators.frames import aggregate, sum_expressions
from sigsieve.operators.quantiles import quantile_points
from sigsieve.operators.ranking import (
    CELL_SQL,
    LEVELS,
    with_running_totals,
    with_score_cells,
    with_normalized_score,
)

_CLASS_COUNTS = ("n_positive", "n_negative")

# Spark sizes tasks by compressed bytes, but aggregating and sorting scores takes far more memory.
SCORES_PER_TASK = 500_000

_PORTION = "_portion"


def _n_portions(rows: DataFrame, n_scores: int) -> int:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(n_scores / SCORES_PER_TASK))


def fits_one_task(n_scores: int) -> bool:
    """Return whether a single task can aggregate ``n_scores`` distinct scores."""
    return n_scores <= SCORES_PER_TASK


def repartition_for_scores(
    rows: DataFrame, columns: Sequence[str], n_scores: int
) -> DataFrame:
    """Repartition rows yielding ``n_scores`` scores to about ``SCORES_PER_TASK`` per partition.

    The target partition is a hash of the columns and the source partition ID, so duplicate rows
    do not all land in one partition. Input already repartitioned this way is returned unchanged.
    """
    if _PORTION in rows.columns:
        return rows
    n_partitions = _n_portions(rows, n_scores)
    hash_expr = f"xxhash64(spark_partition_id(), {', '.join(quote_all(columns))})"
    bucketed_df = rows.selectExpr(
        "*", f"int(pmod({hash_expr}, {n_partitions})) AS {_PORTION}"
    )
    return bucketed_df.repartitionById(n_partitions, _PORTION)


def _tied_wins_sql(suffix: str = "") -> str:
    """Build SQL that counts tied pairs as half a win each.

    Uses doubles because pair counts overflow 64-bit integers at a few billion rows.
    """
    return f"0.5D * n_positive{suffix} * n_negative{suffix} AS _wins{suffix}"


def _auc_sql(suffix: str = "") -> str:
    return f"try_divide(_wins{suffix}, double(n_positive{suffix}) * n_negative{suffix})"


def _count_by_score(
    scored: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    counts: Mapping[str, str],
) -> DataFrame:
    return aggregate(
        with_normalized_score(filter_binary_labels(scored, label), score),
        [*keys, "score"],
        **counts,
    )


def _merge_cell(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: str,
    counts: Sequence[str],
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Aggregate each cell's ordered rows into one, adding the pairwise wins between those rows.

    Each suffix identifies the class count and win columns of one subset.
    """
    window = over(partition_cols, quote(order), running=True)
    negatives_below = [
        f"sum(n_negative{s}) {window} - n_negative{s} AS _below{s}" for s in suffixes
    ]
    wins = {
        f"_wins{s}": f"sum(_wins{s} + double(n_positive{s}) * _below{s})"
        for s in suffixes
    }
    return aggregate(
        df.selectExpr("*", *negatives_below),
        partition_cols,
        **sum_expressions(counts),
        **wins,
    )


def exact_auc_by_subset(
    scored: DataFrame,
    keys: Sequence[str],
    subsets: Sequence[Mapping[str, str]],
    score: str = "raw_score",
    label: str = LABEL,
    n_scores: int | None = None,
) -> DataFrame:
    """Compute the counts and exact ``roc_auc`` per group and 0-based ``subset`` index.

    Each subset is defined by named, additive SQL aggregates: its ``class_counts`` plus any others,
    with the same names in all subsets. Subsets may overlap. They share one pass and one sort of
    the scores; see ``sigsieve.operators.ranking`` for how large groups are partitioned.

    If ``n_scores`` (the approximate number of scored rows) is given, the partition count scales
    with it. Otherwise the session config determines the partitioning. The result is the same.
    """
    by_suffix = {f"_{index}": subset for index, subset in enumerate(subsets)}
    counts = {
        name + s: expr
        for s, subset in by_suffix.items()
        for name, expr in subset.items()
    }

    def repartition_by_cell(df: DataFrame, levels: Sequence[str]) -> DataFrame:
        """Colocate each cell in one partition. Cell IDs are cheaper to recompute than shuffle."""
        if n_scores is None or not (levels or keys):
            return df
        partition_exprs = [
            *(F.expr(CELL_SQL[level]) for level in levels[:1]),
            *quote_all(keys),
        ]
        partitioned_df = df.drop(*levels).repartition(
            _n_portions(scored, n_scores), *partition_exprs
        )
        return with_score_cells(partitioned_df, levels)

    if n_scores is None:
        counts_df = with_score_cells(
            _count_by_score(scored, keys, score, label, counts)
        )
    else:
        salted_df = repartition_for_scores(scored, [*keys, score], n_scores)
        partial_counts_df = _count_by_score(
            salted_df, [_PORTION, *keys], score, label, counts
        )
        partitioned_df = repartition_by_cell(partial_counts_df, LEVELS[1:])
        counts_df = aggregate(
            partitioned_df, [*LEVELS, *keys], **sum_expressions(list(counts))
        )
    counts_df = counts_df.selectExpr("*", *map(_tied_wins_sql, by_suffix))
    for n_merged, level in enumerate(LEVELS, 1):
        partition_cols = [*LEVELS[n_merged:], *keys]
        partitioned_df = (
            counts_df
            if level == "score"
            else repartition_by_cell(counts_df, LEVELS[n_merged:])
        )
        counts_df = _merge_cell(
            partitioned_df, partition_cols, level, list(counts), list(by_suffix)
        )
    results_expr = array(
        struct({name: quote(name + s) for name in subset} | {"roc_auc": _auc_sql(s)})
        for s, subset in by_suffix.items()
    )
    exploded_df = counts_df.selectExpr(
        *quote_all(keys), f"posexplode({results_expr}) AS (subset, _result)"
    )
    return exploded_df.select(*quote_all(keys), "subset", "_result.*")


def exact_auc(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "raw_score",
    label: str = LABEL,
    n_scores: int | None = None,
    **counts: str,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``roc_auc`` per group.

    The AUC is null if either class is empty. Extra named counts (additive SQL aggregates) are
    computed over the same rows in the same pass. See ``exact_auc_by_subset`` for ``n_scores``.
    """
    all_counts = class_counts(label) | counts
    return exact_auc_by_subset(scored, keys, [all_counts], score, label, n_scores).drop(
        "subset"
    )


def auc_value(scored: DataFrame, score: str = "raw_score", label: str = LABEL) -> float:
    """Return the exact AUC over all rows as a float. Raises MissingClassError if undefined."""
    auc = exact_auc(scored, score=score, label=label).first().roc_auc
    if auc is None:
        raise MissingClassError("ROC AUC needs scored rows of both classes")
    return auc


def auc_from_bins(bins: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Compute AUC, class totals and ``n_bins`` from per-bin ``n_positive`` and ``n_negative``.

    All bins of a group are processed in one task, so the number of bins must be bounded.
    """
    counts_df = bins.selectExpr("*", _tied_wins_sql(), "1 AS n_bins")
    return _merge_cell(counts_df, keys, order, [*_CLASS_COUNTS, "n_bins"]).selectExpr(
        *quote_all(keys),
        *_CLASS_COUNTS,
        "int(n_bins) AS n_bins",
        f"{_auc_sql()} AS roc_auc",
    )


def binned_auc(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "raw_score",
    label: str = LABEL,
    n_bins: int = 1250,
) -> DataFrame:
    """Estimate ``roc_auc`` from equal-frequency score bins, shuffling only quantile sketches.

    Each class is binned separately, so outliers, ties and class imbalance do not reduce accuracy.
    The error is at most ``1.25 / n_bins``, which is 0.001 by default. The class counts are exact.
    """
    valid_df = with_normalized_score(filter_binary_labels(scored, label), score)
    quantiles_df = quantile_points(
        valid_df, [*keys, label], "score", n_bins, accuracy=8 * n_bins
    )
    bins_df = aggregate(
        quantiles_df,
        [*keys, "score"],
        n_positive=f"sum(if({quote(label)} = 1, weight, 0))",
        n_negative=f"sum(if({quote(label)} = 0, weight, 0))",
    )
    row_counts = [f"{name} DIV {n_bins} AS {name}" for name in _CLASS_COUNTS]
    return auc_from_bins(bins_df, keys, "score").selectExpr(
        *quote_all(keys), *row_counts, "roc_auc"
    )


def roc_points(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "raw_score",
    label: str = LABEL,
) -> DataFrame:
    """Return a ROC point per group and distinct score, counting rows at or above ``threshold``."""
    counts_df = _count_by_score(scored, keys, score, label, class_counts(label))
    return with_running_totals(
        counts_df, keys, _CLASS_COUNTS, descending=True
    ).selectExpr(
        *quote_all(keys),
        "score AS threshold",
        "n_positive_reached AS tp",
        "n_negative_reached AS fp",
        "try_divide(n_positive_reached, n_positive_total) AS tpr",
        "try_divide(n_negative_reached, n_negative_total) AS fpr",
    )
