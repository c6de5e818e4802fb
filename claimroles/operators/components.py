"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each step every node merges into its leader: the lowest-ranked of itself and its neighbours.
Ranking by hash shrinks the graph by a constant factor in expectation, whatever its shape, so even
a long chain takes a logarithmic number of steps. Every other step ranks by node ID, which collapses
a star centred on its lowest node at once. Fully contracted components incur no further cost.

A step is one aggregation, with partial aggregation before its shuffle, and two lookup joins that
salt high-degree nodes, so no task holds all neighbours of such a node or a whole component. Once
the graph is small enough to broadcast, a step is a single write with no shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from claimroles.operators.joins import fits_broadcast, salted_lookup
from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the connected components of undirected ``(node, neighbour)`` edges.

    Returns ``node``, ``component`` (its lowest node) and ``size`` for every node that has an
    edge to another node. Edges with a null endpoint are ignored.
    """
    edges = scratch.keep(_deduplicate_edges(edges))
    leader_mappings = []
    while not leader_mappings or row_count(edges):
        is_small = fits_broadcast(edges)
        edges = edges.coalesce(1) if is_small else edges
        leaders = _choose_leaders(edges, step=len(leader_mappings))
        leader_mappings.append(leaders if is_small else scratch.keep(leaders))
        edges = scratch.keep(_contract_edges(edges, leader_mappings[-1]))

    small_mappings = []
    while len(leader_mappings) > 1 and fits_broadcast(leader_mappings[-1]):
        small_mappings.insert(0, leader_mappings.pop())
    leaders = (
        scratch.keep(reduce(_follow, small_mappings, leader_mappings.pop()))
        if small_mappings
        else leader_mappings.pop()
    )
    while leader_mappings:
        leaders = scratch.keep(_follow(leader_mappings.pop(), leaders))

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_lookup(leaders, components, "leader").select(
        "node", "component", "size"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, then deduplicate."""
    node_mapped = salted_lookup(edges, leaders.toDF("node", "near"), "node")
    both_mapped = salted_lookup(
        node_mapped, leaders.toDF("neighbour", "far"), "neighbour", sampled=edges
    )
    return _deduplicate_edges(
        both_mapped.select(col("near").alias("node"), col("far").alias("neighbour"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, ignoring direction."""
    return (
        edges.where(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    members = explode(array("node", "neighbour")).alias("member")
    if step % 2:
        ranked_endpoints = [
            struct(
                xxhash64(lit(step), endpoint).alias("draw"), col(endpoint).alias("id")
            )
            for endpoint in ("node", "neighbour")
        ]
        candidate = least(*ranked_endpoints)
        leader = F.min("offer")["id"]
    else:
        candidate = least("node", "neighbour")
        leader = F.min("offer")
    candidates = edges.select(members, candidate.alias("offer"))
    return candidates.groupBy(col("member").alias("node")).agg(leader.alias("leader"))


def _follow(leaders: DataFrame, later_leaders: DataFrame) -> DataFrame:
    """Compose two leader mappings, so that each node maps to its leader's later leader, if any."""
    return salted_lookup(
        leaders, later_leaders.toDF("leader", "final"), "leader", "left"
    ).select("node", coalesce("final", "leader").alias("leader"))
