"""Link similar members within groups of any size without materialising all pairs.

Each task processes bounded-size tiles, compares only pairs that are not yet connected, and emits at
most one edge per tile member. A group that fits in one block is a single tile. Larger groups are
split into blocks that share a few anchor nodes, which connects a dense cluster of near duplicates
in linear time. Members outside the largest component (the core) are then tiled against every block
so that no link is missed.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from sigsieve.llm.support.execution import Batches, Columns, map_batches
from sigsieve.llm.support.tables import ScratchTables
from sigsieve.operators.frames import with_expressions

# Takes a batch and returns a function that flags which pairs of row indices are similar.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Approximate ratio of a block's own members to anchor nodes.
_MEMBERS_PER_ANCHOR = 8


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's root, the lowest row index in its component."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _link_tiles(test: PairPredicate, batches: Batches) -> Iterator[Columns]:
    for batch in _rebatch_by_tile(batches):
        is_similar = test(batch)
        tiles, sides, in_core = (
            np.asarray(batch[name]) for name in ("tile", "side", "in_core")
        )
        tile_ends = np.searchsorted(tiles, tiles, "right")
        active = np.arange(len(batch))
        roots = np.where(in_core, np.searchsorted(tiles, tiles), active)
        for offset in range(1, int((tile_ends - active).max())):
            active = active[active + offset < tile_ends[active]]
            disconnected = roots[active] != roots[active + offset]
            left = active[disconnected & (sides[active] != sides[active + offset])]
            if len(left):
                left = left[is_similar(left, left + offset)]
                roots = _merge_components(roots, left, left + offset)
        linked = np.flatnonzero((roots != np.arange(len(batch))) & ~in_core)
        endpoints = batch["node"].take(linked), batch["node"].take(roots[linked])
        yield batch["group"].take(linked), batch["n_blocks"].take(linked), *endpoints


def _link(tiles: DataFrame, test: PairPredicate) -> DataFrame:
    """Return edges to each component's first member per tile. Same-``side`` pairs are skipped."""
    n_tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartition(n_tasks, "tile").sortWithinPartitions(
        "tile", desc("leads"), "node"
    )
    schema = "group bigint, n_blocks bigint, node bigint, root bigint"
    return map_batches(partitioned, functools.partial(_link_tiles, test), schema)


def _blocks_with_anchors(members: DataFrame) -> DataFrame:
    is_anchor = f"n_blocks > 1 AND pmod(xxhash64(node, 1), {_MEMBERS_PER_ANCHOR} * n_blocks) = 0"
    block_ids = (
        "if(leads, sequence(0, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    )
    tiled = members.selectExpr(
        "*", f"{is_anchor} AS leads", "node AS side", "false AS in_core"
    )
    tiled = tiled.selectExpr("*", f"explode({block_ids}) AS tile")
    return with_expressions(tiled, {"tile": "xxhash64(group, tile)"})


def _tiles_outside_core(
    members: DataFrame, edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Build tiles covering all pairs in a group except those within its largest known component."""
    sizes = edges.groupBy("group", "root").count()
    core_roots = sizes.groupBy("group").agg(
        expr("max(struct(count, root)).root AS root")
    )
    core = edges.join(scratch.lookup(core_roots, "cores"), ["group", "root"])
    core = core.selectExpr(
        "group", "explode(array(node, root)) AS node", "true AS in_core"
    )
    flagged = members.join(core.distinct(), ["group", "node"], "left").fillna(
        {"in_core": False}
    )
    flagged = scratch.store(flagged, "crowded")

    # Non-core blocks are numbered from 0, followed by the core blocks.
    block_counts = flagged.groupBy("group").agg(
        expr("ceil(max(n_blocks) * avg(int(NOT in_core))) AS n_rest"),
        expr("ceil(max(n_blocks) * avg(int(in_core))) AS n_core"),
    )
    own_block = "if(in_core, n_rest + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_rest))"
    other_blocks = "sequence(0, n_rest - 1 + if(in_core, 0, n_core))"
    paired = flagged.join(
        scratch.lookup(block_counts.where("n_rest > 0"), "blocks"), "group"
    )
    paired = paired.selectExpr(
        "*", f"{own_block} AS own", f"explode({other_blocks}) AS other"
    )
    return paired.selectExpr(
        *flagged.columns,
        "in_core AS leads",
        "if(own = other, node, own) AS side",
        "xxhash64(group, least(own, other), greatest(own, other)) AS tile",
    )


def link_groups(
    members: DataFrame, test: PairPredicate, scratch: ScratchTables
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as each group's similar pairs.

    ``members`` must have ``group``, ``node``, the group's ``n_blocks``, and any columns that
    ``test`` reads.
    """
    members = scratch.store(members, "members")
    edges = scratch.store(_link(_blocks_with_anchors(members), test), "links")
    multi_block_members = members.where("n_blocks > 1")
    if multi_block_members.count():
        tiles = _tiles_outside_core(
            multi_block_members, edges.where("n_blocks > 1"), scratch
        )
        edges = edges.union(_link(tiles, test))
    return edges.select("node", "root")
