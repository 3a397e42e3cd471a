from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from sigsieve.llm.near_duplicates import grouping, sketches
from sigsieve.llm.near_duplicates.components import connected_components, with_roots
from sigsieve.llm.near_duplicates.linking import link_groups
from sigsieve.llm.near_duplicates.sketches import Similarity
from sigsieve.llm.support import tables
from sigsieve.llm.support.tables import scratch_tables
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
    words,
)


def _reference_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def _reference_groups(texts: list, width: int) -> list[tuple]:
    sequences = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in sequences
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = _reference_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in range(len(texts))
    ]


def _replace_random_words(rng: Random, original: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(original)), n_edits), words(rng, n_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(original)]


def test_sketch_estimates_are_unbiased_and_lsh_bands_collide_at_threshold():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    similarity = Similarity(shingle_words=1)
    signatures = sketches.min_hashes(*sketches.shingle_sets(pa.array(texts), 1))
    odd_sketches = sketches.odd_sketches(signatures)
    band_keys = similarity.band_keys(signatures)
    estimates = sketches.estimate_similarity(odd_sketches[::2], odd_sketches[1::2])
    assert estimates.mean() == approx(0.8, abs=0.003) and estimates.std() < 0.023
    assert estimates.min() > similarity.min_estimate
    collisions = band_keys[::2] == band_keys[1::2]
    assert collisions.any(axis=1).all() and collisions.mean() == approx(
        0.8**6, abs=0.01
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    nodes = Random(0).sample(range(60), 60)
    edges = [*zip(nodes[:39], nodes[1:40]), *((nodes[40], leaf) for leaf in nodes[40:])]
    with scratch_tables(spark, "test") as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "node long, root long"), scratch
        )
        components_df = with_roots(spark.range(60).toDF("node"), components_df)
        assert sorted(components_df.collect()) == list(
            enumerate(_reference_components(60, edges))
        )


def test_large_group_is_linked_with_about_one_edge_per_node(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node", "0L AS group", "80L AS n_blocks"
    )

    def build_cluster_matcher(rows):
        cluster_ids = np.minimum(rows["node"].to_numpy() // 3, 4)
        return lambda left, right: cluster_ids[left] == cluster_ids[right]

    with scratch_tables(spark, "test") as scratch:
        edges_df = scratch.store(
            link_groups(nodes_df, build_cluster_matcher, scratch), "edges"
        )
        components_df = with_roots(nodes_df, connected_components(edges_df, scratch))
        component_sizes = Counter(row.root for row in components_df.collect())
        assert edges_df.count() < 24_000 and component_sizes == {
            0: 3,
            3: 3,
            6: 3,
            9: 3,
            12: 19_988,
        }


@pytest.mark.parametrize(("width", "block_size"), [(2, 3), (5, 100)])
def test_groups_match_all_pairs_reference(spark, monkeypatch, width, block_size):
    monkeypatch.setattr(grouping, "SKETCHES_PER_BLOCK", 4 * block_size)
    monkeypatch.setattr(grouping, "SETS_PER_BLOCK", block_size)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", block_size**2)
    rng = Random(width)
    base_doc = words(rng, 200)
    long_doc = words(rng, 60_000)
    variants = [
        _replace_random_words(rng, base_doc, rng.randint(0, 30 // width))
        for _ in range(50)
    ]
    chain = [words(rng, 200)]
    for _ in range(400):
        chain.append(
            _replace_random_words(rng, chain[-1], rng.choice([20, 20, 20, 26]) // width)
        )
    boundary_cases = [
        [f"w{n}" for n in range(size + width - 1)] for size in (100, 80, 63)
    ]
    sequences = [
        *variants,
        *variants[:5],
        *chain,
        *boundary_cases,
        long_doc,
        _replace_random_words(rng, long_doc, 300),
        long_doc[:9000],
    ]
    texts = [
        *map(" ".join, sequences),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one\n\ntwo",
    ]
    rng.shuffle(texts)

    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "kept", "node"
    )
    grouped_df = grouping.group_near_duplicates(docs_df, Similarity(width))
    assert [row[:4] for row in collect_sorted_by_id(grouped_df)] == _reference_groups(
        texts, width
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (" ".join(words(Random(seed), 100)) for seed in range(4))
    rows = [
        (None, a),
        (5, a + " more"),
        (7, a),
        (1, b),
        (1, b),
        (1, c),
        (None, d),
        (None, d),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, [*rows, (8, None), (9, None)], DOC_SCHEMA),
        "leader",
    )
    deduplicated_df = grouping.drop_near_duplicates(docs_df)
    expected = [(5, a + " more"), (1, b), (1, c), (None, d), (8, None), (9, None)]
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)
