from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from sigsieve.models.trees import Tree, sum_leaf_values
from sigsieve.operators.frames import create_small_dataframe
from tests.support.brute_force import leaf_value
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import N_FEATURES, generate_random_tree


def test_leaf_sums_match_reference_tree_traversal(spark):
    random = Random(0)
    forest = [generate_random_tree(random, depth) for depth in (0, 1, 3, 9)]
    vectors = [random.choices([-0.5, 0.0, 0.1, 0.2], k=N_FEATURES) for _ in range(300)]
    vectors[::7] = [None] * len(vectors[::7])
    trees = [Tree.of(pd.DataFrame(nodes), weight=0.5) for nodes in forest]

    def compute_expected_sums(vector) -> tuple:
        if vector is None:
            return None, None
        cumulative_sums = np.cumsum(
            [0.5 * leaf_value(nodes, vector) for nodes in forest]
        ).tolist()
        return cumulative_sums[-1], cumulative_sums

    df = create_small_dataframe(
        spark, list(enumerate(vectors)), "id int, x array<double>"
    )
    scored_df = df.select(
        "id",
        sum_leaf_values(trees, col("x")).alias("total"),
        sum_leaf_values(trees, col("x"), running=True),
    )
    assert_same_rows(
        scored_df,
        [
            (row_id, *compute_expected_sums(vector))
            for row_id, vector in enumerate(vectors)
        ],
    )


def test_rejects_tree_with_cycle():
    cyclic_nodes = {
        "feature": [0],
        "threshold": [0],
        "left_child": [0],
        "right_child": [0],
        "value": [0],
    }
    with pytest.raises(ValueError, match="cycle"):
        Tree.of(cyclic_nodes).levels()
