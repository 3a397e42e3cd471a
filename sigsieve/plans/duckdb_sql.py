"""DuckDB SQL fragments shared by the reports' reference queries."""

from sigsieve.defaults import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_LIST = f"[{FEATURE_COLUMNS}]"
RECORD_LIST = f"[label, {FEATURE_COLUMNS}]"
FEATURE_NAMES = str(list(FEATURES))
RECORD_NAMES = str(["label", *FEATURES])

SCORE = "if(isfinite(raw_score), raw_score, 0) + 0"
IS_RANKABLE = "label IN (0, 1) AND raw_score IS NOT NULL"
HAS_BINARY_OUTCOME = "label IN (0, 1) AND prediction IN (0, 1)"
HAS_PROBABILITY = "label IN (0, 1) AND probability BETWEEN 0 AND 1"

AUC_RANK = "row_number() OVER (ORDER BY round(roc_auc, 12) DESC NULLS LAST, model_name)::INT AS place"
CLASS_COUNTS = """
    count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative"""
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp"""
ACCURACY = "(tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy"
BINARY_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS binary_f1"
WEIGHTED_METRICS = ", ".join(
    f"((tn + fp) * coalesce({background}, 0) + (fn + tp) * coalesce({signal}, 0))"
    f" / (tn + fp + fn + tp) AS weighted_{name}"
    for name, background, signal in [
        ("precision", "tn / nullif(tn + fn, 0)", "tp / nullif(tp + fp, 0)"),
        ("recall", "tn / nullif(tn + fp, 0)", "tp / nullif(tp + fn, 0)"),
        (
            "f1",
            "2 * tn / nullif(2 * tn + fp + fn, 0)",
            "2 * tp / nullif(2 * tp + fp + fn, 0)",
        ),
    ]
)

# Each row of raw_lines, split into string fields and parsed numeric values.
_NUMBER_PATTERN = (
    r"NaN|-?Inf|-?Infinity|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
)
SPLIT_LINES = f"""(
    SELECT *, coalesce(trim(line, ' '), '') = '' AS is_blank,
           len(list_filter(fields, lambda f, i: f <> '' AND numbers[i] IS NULL)) > 0 AS has_junk
    FROM (SELECT *, list_transform(fields, lambda f: if(
                     regexp_full_match(trim(f, ' '), '{_NUMBER_PATTERN}'), try_cast(f AS DOUBLE), NULL
                 )) AS numbers
          FROM (SELECT *, string_split(line, ',') AS fields FROM raw_lines)))"""


def is_complete_vector(vector: str) -> str:
    """Build a predicate checking that the list has exactly one finite value per feature."""
    n_finite = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"(len({vector}) = {len(FEATURES)} AND {n_finite} = {len(FEATURES)})"


def is_valid_row(vector: str) -> str:
    return f"label IN (0, 1) AND {is_complete_vector(vector)}"


def vector_columns_sql(vector: str, first: int = 1) -> str:
    return ", ".join(
        f"{vector}[{index}] AS {name}" for index, name in enumerate(FEATURES, first)
    )


def cleaned(value: str) -> str:
    """Build SQL that clamps finite values to [-10, 10] and replaces all others with 0."""
    return f"if(isfinite({value}), least(greatest({value}, -10), 10), 0)"


def hash_bucket_sql(prefix: str, key: str, n_buckets: int) -> str:
    return (
        f"(('0x' || substr(md5('{prefix}' || {key}), 1, 8))::BIGINT % {n_buckets})::INT"
    )


def average_rank(keys: str, score: str = "score") -> str:
    n_ties = f"count(*) OVER (PARTITION BY {keys}, {score})"
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {score}) + ({n_ties} - 1) / 2"


def rank_sum_auc(rank: str = "avg_rank") -> str:
    """Build the Mann-Whitney AUC aggregate over rows with a label and an average rank."""
    n_positive = "count(*) FILTER (label = 1)"
    n_negative = "count(*) FILTER (label = 0)"
    u_statistic = (
        f"sum({rank}) FILTER (label = 1) - {n_positive} * ({n_positive} + 1) / 2"
    )
    return f"({u_statistic}) / nullif({n_positive} * {n_negative}, 0)"


def ranked_scores_sql(source: str, keys: str) -> str:
    """Build SQL adding ``score`` and per-group ``avg_rank``; ``source`` may end in a WHERE."""
    scored_query = f"SELECT *, {SCORE} AS score FROM {source}"
    return f"(SELECT *, {average_rank(keys)} AS avg_rank FROM ({scored_query}))"


def leaf_values_sql(vectors_query: str) -> str:
    """Build SQL for the leaf ``value`` of each input (id, x) row in each tree of model_trees."""
    return f"""(
        WITH RECURSIVE inputs AS ({vectors_query}),
        nodes AS (
            SELECT model_name, tree_no, weight, generate_subscripts(nodes, 1) - 1 AS node,
                   unnest(nodes, recursive := true)
            FROM model_trees),
        walk AS (
            SELECT id, model_name, tree_no, 0 AS node FROM inputs, model_trees
            UNION ALL
            SELECT id, model_name, tree_no, if(x[feature + 1] <= threshold, left_child, right_child)
            FROM walk JOIN nodes USING (model_name, tree_no, node) JOIN inputs USING (id)
            WHERE feature >= 0)
        SELECT id, model_name, tree_no, weight, value
        FROM walk JOIN nodes USING (model_name, tree_no, node) WHERE feature = -1)"""


def boosted_scores_sql(records: str, key: str) -> str:
    """Build SQL for each raw record's key, label and ``gbt_model`` scores, using saved scaling."""
    scaled_query = f"""
        SELECT DISTINCT {key} AS id, list_transform({FEATURE_LIST}, lambda x, i: coalesce(
                   (x - feature_means[i]) / nullif(feature_stds[i], 0), 0)) AS x
        FROM {records}, saved_models
        WHERE model_name = 'gbt_model' AND {is_complete_vector(FEATURE_LIST)}"""
    return f"""
        SELECT {key}, label, margin, 1 / (1 + exp(-2 * margin)) AS prob_class1,
               (margin > 0)::DOUBLE AS prediction
        FROM {records} LEFT JOIN (
            SELECT id AS {key}, sum(weight * value) AS margin
            FROM {leaf_values_sql(scaled_query)} WHERE model_name = 'gbt_model' GROUP BY id
        ) USING ({key})"""
