"""A small synthetic dataset covering every data quality issue the tables may contain.

A third of the events and a third of the logged scores are duplicates of a single row.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

N_FEATURES = 28
START_TIME = datetime(2024, 3, 1, 23, 59, 30)

EDGE_CASE_VALUES = [
    None,
    nan,
    inf,
    -inf,
    -0.0,
    0.0,
    10.0,
    -10.0,
    10.5,
    -999.0,
    5e-324,
    0.5,
    -0.5,
]
EDGE_CASE_LABELS = [None, nan, inf, -0.0, -1.0, 2.0, 0.5, 3e9]
EDGE_CASE_SCORES = [
    None,
    nan,
    inf,
    -inf,
    -0.0,
    0.0,
    5e-324,
    -5e-324,
    1.7e308,
    -1.7e308,
    1 + 2**-52,
    1.0,
]
EDGE_CASE_PROBABILITIES = [
    None,
    nan,
    0.0,
    -0.0,
    1.0,
    1.2,
    -0.1,
    0.05,
    0.15,
    0.3,
    0.7,
    0.9999,
]
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        " 1.5 ",
        "+.5",
        "5.",
        "1E-3",
        "-0",
        "0.1234567890123456789",
        "1e999",
        "1e-999",
    ],
    *[
        "NaN",
        " Inf",
        "-Inf",
        "Infinity ",
        "-Infinity",
        "nan",
        "inf",
        "+Inf",
        "-NaN",
        "NaNNaN",
    ],
    *[
        "n/a",
        "1f",
        "1d",
        "0x1p3",
        "−1",
        "١",
        "1\t",
        "\t1",
        "1 2",
        "1e",
        "e",
        ".",
        "-",
        "1;2",
    ],
]

_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_COUNT, _NUMBERS = pa.int32(), pa.list_(_NUMBER)
_NODE_FIELDS = {
    "feature": _COUNT,
    "threshold": _NUMBER,
    "left_child": _COUNT,
    "right_child": _COUNT,
    "value": _NUMBER,
}
_VECTOR_COLUMNS = {"row_id": _ID, "label": _NUMBER, "scaled_features": _NUMBERS}

TABLE_COLUMNS = {
    "raw_lines": {
        "line_id": _ID,
        "file_name": _TEXT,
        "written_at": _TIME,
        "line": _TEXT,
    },
    "collisions": {
        **{"event_id": _ID, "run_id": _ID, "recorded_at": _TIME, "loaded_at": _TIME},
        **dict.fromkeys(
            ["label", *(f"f{index + 1}" for index in range(N_FEATURES))], _NUMBER
        ),
    },
    "train_vectors": _VECTOR_COLUMNS,
    "test_vectors": _VECTOR_COLUMNS,
    "model_scores": {
        **{"score_id": _ID, "model_name": _TEXT, "event_id": _ID, "run_id": _ID},
        "scored_at": _TIME,
        **dict.fromkeys(["label", "raw_score", "probability", "prediction"], _NUMBER),
    },
    "fold_scores": {
        **{"row_id": _ID, "family": _TEXT},
        **dict.fromkeys(["num_trees", "max_depth", "fold"], _COUNT),
        **dict.fromkeys(["label", "raw_score"], _NUMBER),
    },
    "saved_models": {
        **dict.fromkeys(["model_name", "family", "metadata"], _TEXT),
        **dict.fromkeys(["feature_means", "feature_stds"], _NUMBERS),
        **{"intercept": _NUMBER, "coefficients": _NUMBERS},
    },
    "model_trees": {
        **{"model_name": _TEXT, "tree_no": _COUNT, "weight": _NUMBER},
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
    },
}


def _maybe_inject_edge_case(
    rng: Random, edge_cases: list, default, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_record(rng: Random, fault_share: float = 0.02) -> list:
    """Generate a label and features. The first three are predictive and the last is constant."""
    label = float(rng.random() < 0.5)
    values = [
        round(rng.gauss(label * (index < 3), 1), 2) for index in range(N_FEATURES - 1)
    ]
    features = [
        _maybe_inject_edge_case(rng, EDGE_CASE_VALUES, value, fault_share)
        for value in values
    ]
    return [_maybe_inject_edge_case(rng, EDGE_CASE_LABELS, label), *features, 0.1]


def _generate_raw_lines(rng: Random) -> list[tuple]:
    def generate_fields() -> list[str]:
        return [str(value) for value in _generate_record(rng, fault_share=0)]

    def generate_line_with_field(text: str, index: int) -> str:
        valid_fields = ["1", *generate_fields()[1:]]
        return ",".join([*valid_fields[:index], text, *valid_fields[index + 1 :]])

    lines = [",".join(generate_fields()) for _ in range(200)]
    lines += [
        generate_line_with_field(text, index)
        for text in EDGE_CASE_FIELDS
        for index in (0, 7, N_FEATURES + 1)
    ]
    lines += [
        None,
        "",
        "   ",
        "\t",
        ",",
        "," * N_FEATURES,
        "1",
        "1,2,x",
        lines[0],
        lines[0] + ",",
    ]
    lines += [
        ",".join(list(TABLE_COLUMNS["collisions"])[4:]),
        ";".join(generate_fields()),
        "".join(lines[:150]),
    ]
    file_names = ["day 1.csv", "Day 1.csv", "größe+50%.csv"]
    return [
        (index - 5, rng.choice(file_names), START_TIME, line)
        for index, line in enumerate(lines)
    ]


def _generate_collisions(rng: Random) -> list[tuple]:
    def generate_event(event_id: int) -> tuple:
        recorded_at = _maybe_inject_edge_case(
            rng, [None], START_TIME + timedelta(hours=rng.randrange(72))
        )
        return (
            event_id,
            rng.choice([None, 1, 1, 2, 3]),
            recorded_at,
            START_TIME,
            *_generate_record(rng),
        )

    events = [
        generate_event(event_id) for event_id in [*range(-5, 300), 2**63 - 1, -(2**63)]
    ]
    events.append((300, 4, None, START_TIME, *[None] * (N_FEATURES + 1)))
    hot_key_event = (
        301,
        5,
        START_TIME,
        START_TIME,
        1.0,
        *[0.25] * (N_FEATURES - 1),
        0.1,
    )
    return events + events[:20] + [hot_key_event] * 160


def _generate_vectors(rng: Random, n_rows: int) -> list[tuple]:
    rows = [
        (label, features)
        for label, *features in (_generate_record(rng) for _ in range(n_rows))
    ]
    malformed_vectors = [
        None,
        [],
        [1.0],
        [1e300, None],
        [0.5] * (N_FEATURES - 1),
        [0.5] * 2 * N_FEATURES,
    ]
    rows += [(1.0, features) for features in malformed_vectors] + rows[:5]
    return [(index - 3, *row) for index, row in enumerate(rows)]


def _generate_model_scores(rng: Random) -> list[tuple]:
    def generate_score(score_id: int) -> tuple:
        model_name = rng.choice(
            ["a", "A", "a ", "ü'`", "\U0001f600", "￮", "constant", "signal"]
        )
        label = 1.0 if model_name == "signal" else float(rng.random() < 0.5)
        raw_score = _maybe_inject_edge_case(
            rng, EDGE_CASE_SCORES, round(rng.gauss(label, 1), 1)
        )
        return (
            score_id,
            model_name,
            rng.randrange(270, 320),
            rng.choice([None, 1, 1, 2]),
            START_TIME + timedelta(seconds=rng.choice([0, 0, 29, 30, 90_000])),
            _maybe_inject_edge_case(rng, [None, nan, 2.0, 0.5], label),
            0.25 if model_name == "constant" else raw_score,
            _maybe_inject_edge_case(
                rng, EDGE_CASE_PROBABILITIES, round(rng.random(), 4), 0.3
            ),
            _maybe_inject_edge_case(
                rng, EDGE_CASE_LABELS, float(rng.random() < 0.3 + 0.4 * label)
            ),
        )

    scores = [generate_score(score_id) for score_id in range(600)]
    scores.append((600, "silent", 1, None, START_TIME, None, None, None, None))
    return (
        scores
        + scores[:30]
        + [(601, "a", 301, 5, START_TIME, 1.0, 0.3, 0.6, 1.0)] * 320
    )


def _generate_fold_scores(rng: Random) -> list[tuple]:
    rows = []
    for row_id in range(90):
        label = _maybe_inject_edge_case(
            rng, EDGE_CASE_LABELS, float(rng.random() < 0.5)
        )
        gbt_score, tied_rf_score = (
            _maybe_inject_edge_case(rng, EDGE_CASE_SCORES, round(rng.random(), 1))
            for _ in range(2)
        )
        rows.append((row_id, "gbt", 15, 3, row_id % 2, label, gbt_score))
        rows += [
            (row_id, "rf", *params, row_id % 3, label, tied_rf_score)
            for params in [(40, 6), (20, 10)]
        ]
    single_class_rows = [(1, "gbt", 15, 3, 2, 1.0, 0.5), (1, "gbt", 15, 5, 0, 1.0, 0.5)]
    return rows + rows[:9] + single_class_rows + [(1, "RF", 1, 1, 0, 0.0, 0.5)]


def generate_random_tree(rng: Random, max_depth: int, low: float = -1.0) -> list[dict]:
    """Generate an unbalanced tree in which every right child is listed before its left sibling."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node = dict(zip(_NODE_FIELDS, (-1, 0.0, -1, -1, rng.uniform(low, 1))))
        node_index = len(nodes)
        nodes.append(node)
        if remaining_depth and (remaining_depth == max_depth or rng.random() < 0.8):
            node.update(
                feature=rng.randrange(N_FEATURES),
                threshold=rng.choice([-0.5, 0.0, 0.1]),
            )
            node.update(
                right_child=build_subtree(remaining_depth - 1),
                left_child=build_subtree(remaining_depth - 1),
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def build_model_catalog() -> dict[str, list[tuple]]:
    rng = Random(2)
    explicit_params = {
        "maxIter": 20,
        "MaxIter": 1.5,
        "leafCol": "",
        "on": False,
        "unset": None,
        "list": [1],
    }
    default_params = {
        "maxIter": 9,
        "tol": 1e-6,
        "seed": 2**62 + 1,
        "text": "7",
        "unset": 3,
        "a.b": True,
    }
    metadata = json.dumps(
        {
            "class": "Model",
            "paramMap": explicit_params,
            "defaultParamMap": default_params,
        }
    )
    scaler_stats = ([0.25] * N_FEATURES, [0.0, *[2.0] * (N_FEATURES - 1)])

    def generate_weights() -> tuple:
        return 0.1, [rng.uniform(-0.1, 0.1) for _ in range(N_FEATURES)]

    null_pair = (None, None)
    models = [
        ("lr_model", "lr", metadata, *scaler_stats, *generate_weights()),
        (
            "LR 'quoted' ${x}\\",
            "lr",
            '{"paramMap": {"only": "é"}}',
            *null_pair,
            *generate_weights(),
        ),
        (
            "svc_model",
            "svc",
            '{"paramMap": 5, "defaultParamMap": {"x": 1}}',
            *scaler_stats,
            *generate_weights(),
        ),
        ("gbt_model", "gbt", metadata, *scaler_stats, *null_pair),
        ("gbt_unscaled", "gbt", metadata + " trailing", *null_pair, *null_pair),
        ("rf_model", "rf", metadata, *scaler_stats, *null_pair),
        ("gbt_unfinished", "gbt", metadata, *null_pair, *null_pair),
        ("lr_unfinished", "lr", metadata[:40], *null_pair, 0.5, None),
        ("not_an_object", "rf", "[1, 2]", *null_pair, *null_pair),
    ]
    trees = [
        (
            "gbt_model",
            tree_no,
            0.1 if tree_no else 1.0,
            generate_random_tree(rng, tree_no % 5),
        )
        for tree_no in range(6)
    ]
    trees += [
        ("gbt_unscaled", tree_no, 0.5, generate_random_tree(rng, 2))
        for tree_no in (0, 3, 10)
    ]
    trees += [
        ("rf_model", tree_no, 7.0, generate_random_tree(rng, 4, low=0.0))
        for tree_no in range(5)
    ]
    trees.append(("orphan", 0, 1.0, generate_random_tree(rng, 1)))
    return {"saved_models": models, "model_trees": trees[::-1]}


def build_tables() -> dict[str, list[tuple]]:
    rng = Random(1)
    tables = {
        "raw_lines": _generate_raw_lines(rng),
        "collisions": _generate_collisions(rng),
        "train_vectors": _generate_vectors(rng, 600),
        "test_vectors": _generate_vectors(rng, 200),
        "model_scores": _generate_model_scores(rng),
        "fold_scores": _generate_fold_scores(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | build_model_catalog()


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_COLUMNS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), path
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)
