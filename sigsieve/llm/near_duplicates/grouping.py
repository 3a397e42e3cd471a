"""Give every document the group of near duplicates that it belongs to.

1. One pass fingerprints the texts. Of those with equal shingle sets, one goes on as a node.
2. Nodes that share a MinHash band are compared by their odd sketches, which yields clusters of
   likely near duplicates.
3. Only the texts in such clusters are read again, and linked by their full shingle sets.
4. The connected components of these exact links are the groups.
"""

import functools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    inline,
    struct,
)

from sigsieve.llm.near_duplicates.components import connected_components, with_roots
from sigsieve.llm.near_duplicates.linking import link_groups
from sigsieve.llm.near_duplicates.sketches import (
    Similarity,
    min_hashes,
    odd_sketches,
    shingle_sets,
)
from sigsieve.llm.support.arrays import as_lists, matrix_as_lists
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    map_batches,
    text_column,
    text_slices,
    unique_column_name,
)
from sigsieve.llm.support.tables import (
    ROW_KEY_TYPE,
    ScratchTables,
    reliable_checkpoint,
    join_row_keys,
    row_key,
    scratch_tables,
)
from sigsieve.operators.frames import aggregate

# Target block sizes. The shingle budget reduces the number of sets per block when sets are large.
SKETCHES_PER_BLOCK = 256
SETS_PER_BLOCK = 100
SHINGLES_PER_BLOCK = 1_000_000

# This many documents produce about a million rows in the largest intermediate table.
_DOCUMENTS_PER_FILE = 20_000

# Selects the representative row of a group: the one with the smallest id, nulls last.
_LEADER = "min(struct(row_key.id IS NULL, row_key)).row_key"


def _fingerprint(similarity: Similarity, batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches, MEGABYTE):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        set_keys = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        samples = min_hashes(shingles, offsets)
        bands = similarity.band_keys(samples)
        sketches = odd_sketches(samples)
        yield batch["row_key"], np.diff(offsets), set_keys, *map(
            matrix_as_lists, (bands, sketches)
        )


def _compute_shingle_sets(
    similarity: Similarity, batches: Batches
) -> Iterator[Columns]:
    for batch in text_slices(batches, MEGABYTE):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        yield batch["row_key"], as_lists(shingles.view(np.int64), offsets)


def _distinct_sets(fingerprints: DataFrame) -> DataFrame:
    """Return one numbered node per shingle set. ``weight`` is the block capacity it uses."""
    by_set = fingerprints.where("n_shingles > 0").groupBy("set_key")
    shared_cols = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    min_weight = SHINGLES_PER_BLOCK // SETS_PER_BLOCK
    weight_expr = (
        f"least(greatest({min_weight}, n_shingles), {SHINGLES_PER_BLOCK}) AS weight"
    )
    deduplicated = by_set.agg(expr(_LEADER).alias("row_key"), *shared_cols)
    return deduplicated.selectExpr(
        "*", weight_expr, "monotonically_increasing_id() AS node"
    )


def _shared_buckets(nodes: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes, plus its size and total weight."""
    entries = nodes.select("node", "weight", explode("bands").alias("group"))
    bucket_sizes = aggregate(entries, ["group"], size="count(*)", load="sum(weight)")
    return entries.join(
        scratch.lookup(bucket_sizes.where("size > 1"), "sizes"), "group"
    )


def _groups_to_verify(
    buckets: DataFrame, clusters: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Choose the groups for exact comparison: either a whole cluster or each of its buckets.

    Both strategies find every edge among the candidates. Each cluster uses the one with the lower
    worst-case replication of its sets, which favours buckets for long chains over dense clusters.
    """
    entries = with_roots(buckets, clusters)
    entries = entries.withColumn("n_blocks", ceil(col("load") / SHINGLES_PER_BLOCK))
    nodes = entries.groupBy("node", "root", "weight").agg(
        collect_list(struct("group", "n_blocks")).alias("buckets"),
        F.sum("n_blocks").alias("copies"),
    )
    nodes = scratch.store(nodes, "clustered")
    costs = nodes.groupBy("root").agg(
        count("*").alias("size"),
        ceil(F.sum("weight") / SHINGLES_PER_BLOCK).alias("n_blocks"),
        avg("copies").alias("by_bucket"),
    )
    groups = "if(n_blocks <= by_bucket, array(struct(root AS group, n_blocks)), buckets) AS groups"
    costs = scratch.lookup(costs.where("size > 1"), "costs")
    return nodes.join(costs, "root").selectExpr("node", groups)


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Return the connected components of the edges verified by exact Jaccard similarity."""
    buckets = scratch.store(_shared_buckets(nodes, scratch), "buckets")
    members = buckets.selectExpr(
        "node", "group", f"ceil(size / {SKETCHES_PER_BLOCK}) AS n_blocks"
    )
    members = members.join(nodes.select("node", "sketch"), "node")
    clusters = connected_components(
        link_groups(members, similarity.sketch_test, scratch), scratch
    )

    to_verify = _groups_to_verify(buckets, clusters, scratch).join(nodes, "node")
    to_verify = scratch.store(
        to_verify.select("node", "row_key", "sketch", "groups"), "candidates"
    )
    candidates = join_row_keys(
        texts.selectExpr("*", "row_key.id"), to_verify, "id", "text", "semi"
    )
    schema = f"row_key {ROW_KEY_TYPE}, shingles array<bigint>"
    sets = map_batches(
        candidates, functools.partial(_compute_shingle_sets, similarity), schema
    )
    members = sets.dropDuplicates(["row_key"]).join(to_verify, "row_key")
    members = members.select("node", "sketch", "shingles", inline("groups"))
    return connected_components(
        link_groups(members, similarity.exact_test, scratch), scratch
    )


def _assign_leaders(components: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each ``set_key`` to the ``leader`` of its component."""
    leaders = aggregate(components, ["root"], leader=_LEADER, size="count(*)")
    joined = components.join(
        scratch.lookup(leaders.where("size > 1"), "leaders"), "root", "left"
    )
    return joined.selectExpr("set_key", "coalesce(leader, row_key) AS leader")


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the component, with nulls sorted last, and ``kept`` flags
    the rows with that id. Null or empty texts match nothing. The output also includes ``row_key``
    and ``leader`` (the row key of the group's representative), which distinguish different texts
    that share an id. Other input columns are ignored.
    """
    texts = docs.select(
        row_key(key, text).alias("row_key"), text_column(text).alias("text")
    )
    schema = f"""row_key {ROW_KEY_TYPE}, n_shingles bigint, set_key binary,
        bands array<bigint>, sketch array<bigint>"""
    with scratch_tables(docs.sparkSession, "near-duplicates") as scratch:
        fingerprints = map_batches(
            texts, functools.partial(_fingerprint, similarity), schema
        )
        fingerprints = scratch.store(fingerprints, "fingerprints")
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        scratch.max_files = max(n_cores, fingerprints.count() // _DOCUMENTS_PER_FILE)
        nodes = scratch.store(_distinct_sets(fingerprints), "nodes")

        components = with_roots(
            nodes, _find_components(texts, nodes, similarity, scratch)
        )
        with_leaders = fingerprints.join(
            _assign_leaders(components, scratch), "set_key", "left"
        )
        with_leaders = with_leaders.withColumn("leader", coalesce("leader", "row_key"))
        grouped = with_leaders.select(
            col("row_key.id").alias(key),
            "n_shingles",
            col("leader.id").alias("component_id"),
            expr("row_key.id <=> leader.id AS kept"),
            "row_key",
            "leader",
        )
        return reliable_checkpoint(grouped)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group, with the smallest id, even if that id repeats."""
    grouped = group_near_duplicates(docs, similarity, key, text)
    key_counts = grouped.groupBy("row_key", "leader").count()
    duplicate_keys = reliable_checkpoint(
        key_counts.where("row_key != leader OR count > 1")
    )
    unique_docs = join_row_keys(docs, duplicate_keys, key, text, "anti")
    repeated_leaders = duplicate_keys.where("row_key = leader")
    if repeated_leaders.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "row_key")
    leader_docs = join_row_keys(docs, repeated_leaders, key, text, "semi").withColumn(
        key_col, row_key(key, text)
    )
    return unique_docs.union(leader_docs.dropDuplicates([key_col]).drop(key_col))
