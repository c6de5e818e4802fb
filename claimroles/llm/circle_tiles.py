"""Find the edges between connected components within candidate groups of any size.

Each candidate group (the rows sharing a ``pivot``) is hash-partitioned into blocks of bounded
weight, and a *tile* is a pair of blocks. Only tiles with a member outside the group's largest
component are needed, so a huge cluster of near-duplicates with a few outliers takes linear work.
Pairs are only materialized in arrays within a task: a tile outputs its candidate members in the
first pass, and a spanning forest of verified edges in the second.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimroles.llm.odd_sketches import Similarity
from claimroles.llm.workers import sizes_to_offsets
from claimroles.operators.joins import salted_lookup, spread_join
from claimroles.sources.scratch import Scratch

BLOCK_MEMBERS = 256

_SHINGLES_PER_MEMBER = 2048


def links_across_components(
    members: DataFrame,
    sketches: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    scratch: Scratch,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges connecting components that match in a candidate group.

    ``members`` must be materialized, with ``pivot``, ``node``, ``n_shingles`` and ``component``.
    Each node has ``parity`` in ``sketches``, and ``shingles`` in ``sets``.
    """
    assignments = _assign_to_tiles(members, scratch.keep(_plan_tile_layouts(members)))
    with_sketches = spread_join(assignments, sketches.select("node", "parity"), "node")
    candidates = _collect_tile_members(with_sketches).mapInArrow(
        partial(_find_candidate_members, similarity), with_sketches.schema
    )
    label_type = members.schema["component"].dataType
    edge_schema = StructType().add("node", label_type).add("neighbour", label_type)
    tiles = _collect_tile_members(spread_join(scratch.keep(candidates), sets, "node"))
    return scratch.keep(
        tiles.mapInArrow(partial(_build_verified_forest, similarity), edge_schema)
    )


def _plan_tile_layouts(members: DataFrame) -> DataFrame:
    """Return the largest component and the block counts of each multi-component group.

    Inner blocks hold the largest component, and outer blocks hold all the others.
    """
    weight = greatest("n_shingles", lit(_SHINGLES_PER_MEMBER))
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum(weight).alias("weight")
    )
    inner_weight = F.max("weight")
    outer_weight = F.sum("weight") - F.max("weight")
    max_block_weight = BLOCK_MEMBERS * _SHINGLES_PER_MEMBER
    # A small outer side is cheap to replicate, so use smaller inner blocks to balance the load.
    inner_block_weight = least(
        greatest(outer_weight, lit(max_block_weight / 16)), lit(max_block_weight)
    )
    layouts = component_weights.groupBy("pivot").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(inner_weight / inner_block_weight).cast("int").alias("inner_blocks"),
        ceil(outer_weight / max_block_weight).cast("int").alias("outer_blocks"),
    )
    return layouts.where(col("outer_blocks") > 0)


def _assign_to_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Hash each member to a block and replicate it for each partner block.

    Outer blocks are numbered first and pair with every block; inner blocks pair only with outer ones.
    """
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    node_hash = F.hash("node")
    is_inner = col("component") == col("largest")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    partners = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return salted_lookup(members, layouts, "pivot").select(
        "pivot",
        "node",
        "component",
        block.alias("block"),
        explode(partners).alias("partner"),
    )


def _collect_tile_members(dealt: DataFrame) -> DataFrame:
    tiles = dealt.groupBy(
        "pivot", least("block", "partner"), greatest("block", "partner")
    )
    return tiles.agg(collect_list(struct(*dealt.columns)).alias("members")).select(
        "members"
    )


class _TileBatch:
    """A batch of tiles, with their members flattened into one array per field."""

    def __init__(self, batch: pa.RecordBatch, similarity: Similarity):
        self.members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        self.components = self.members["component"].dictionary_encode()
        self._bounds = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        self._most_odd_bits = similarity.most_odd_bits

    def promising_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tile, the indices of cross-component pairs whose odd sketches are close."""
        sides = self.members["block"].to_numpy() - self.members["partner"].to_numpy()
        labels = self.components.indices.to_numpy()
        # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
        parity = (
            self.members["parity"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(sides), -1)
        )
        for start, end in zip(self._bounds, self._bounds[1:]):
            tile_sides = sides[start:end]
            left = start + np.flatnonzero(tile_sides <= 0)
            right = start + np.flatnonzero(tile_sides >= 0)
            hamming_distances = np.bitwise_count(
                parity[left, None] ^ parity[right]
            ).sum(axis=2)
            is_cross_component = (np.not_equal if tile_sides[0] else np.less)(
                labels[left, None], labels[right]
            )
            rows, columns = np.nonzero(
                is_cross_component & (hamming_distances <= self._most_odd_bits)
            )
            if len(rows):
                yield left[rows], right[columns]


def _find_candidate_members(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that belong to a candidate pair in that tile."""
    for batch in batches:
        tiles = _TileBatch(batch, similarity)
        is_candidate = np.zeros(len(tiles.members), bool)
        for left, right in tiles.promising_pairs():
            is_candidate[left] = is_candidate[right] = True
        yield tiles.members.filter(is_candidate)


def _build_verified_forest(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on their full shingle sets, skipping pairs a tile already connects."""
    for batch in batches:
        tiles, edges = _TileBatch(batch, similarity), []
        sizes = tiles.members["shingles"].value_lengths().to_numpy().astype(np.int64)
        sets = np.split(
            tiles.members["shingles"].flatten().to_numpy(), np.cumsum(sizes)
        )
        labels = tiles.components.indices.to_numpy().copy()
        for left, right in tiles.promising_pairs():
            paired_members = np.union1d(left, right)
            sources, group_starts = np.unique(left, return_index=True)
            for source, targets in zip(sources, np.split(right, group_starts[1:])):
                targets = targets[labels[targets] != labels[source]]
                if len(targets):
                    overlaps = _count_overlaps(
                        sets[source], [sets[target] for target in targets]
                    )
                    matches = targets[
                        similarity.links(overlaps, sizes[source], sizes[targets])
                    ]
                    matched_labels = np.unique(labels[matches])
                    edges += [(labels[source], label) for label in matched_labels]
                    labels[
                        paired_members[np.isin(labels[paired_members], matched_labels)]
                    ] = labels[source]
        endpoints = map(
            tiles.components.dictionary.take, np.array(edges, np.int64).reshape(-1, 2).T
        )
        yield pa.record_batch(list(endpoints), ["node", "neighbour"])


def _count_overlaps(sorted_set: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of ``sorted_set`` with each other set. No set may be empty."""
    values = np.concatenate(others)
    is_shared = (
        sorted_set.take(np.searchsorted(sorted_set, values), mode="clip") == values
    )
    return np.add.reduceat(
        is_shared, sizes_to_offsets(list(map(len, others)))[:-1], dtype=np.int64
    )
