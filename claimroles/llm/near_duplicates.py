"""Near-duplicate document detection with MinHash LSH and odd sketches.

1. Documents with identical shingle sets are collapsed into one *node* before any comparison.
2. Nodes that match on a full band of MinHash samples share a bucket. Each bucket's most central
   node is its *pivot*. Buckets with the same pivot overlap heavily and are merged into a *block*.
3. Candidate pairs are filtered with odd sketches, then verified against the full shingle sets.
   Each node is first compared with its nearest pivot only, which resolves most blocks, regardless
   of size, with one comparison per node.
4. Blocks that still contain many unmatched nodes, such as pages sharing a template, are regrouped
   by their rarest shingles, and their nodes are compared with the new pivots.
5. Blocks that still span multiple components are searched exhaustively in bounded-size tiles.

Bucket sizes are not capped, so the only false negatives come from MinHash itself: about 1 in
100,000 matching pairs at the threshold, and far fewer above it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    explode,
    isnotnull,
    min_by,
    size,
    struct,
)

from claimroles.llm.circle_tiles import links_across_components
from claimroles.llm.columns import unpack_struct
from claimroles.llm.odd_sketches import SKETCH_SCHEMA, Similarity
from claimroles.llm.prefix_filter import build_prefix_blocks, find_oversized_blocks
from claimroles.llm.workers import apply_text_udf
from claimroles.operators.components import connected_components
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import join_wide_rows, lookup_join, salted_lookup
from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import Scratch, keep


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group rows by similar ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest ID in the connected component, and that document is marked as
    kept. Texts are compared without truncation. Rows with no words or a null ID match nothing and
    are kept. Rows sharing an ID are treated as one document that can match on any of its texts,
    and each produces an output row. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    with Scratch(spark) as scratch:
        sketch = apply_text_udf(spark, similarity.sketches, SKETCH_SCHEMA).alias(
            "sketch"
        )
        sketched = scratch.keep(unpack_struct(texts.select("doc_id", sketch), "sketch"))
        eligible = sketched.where(isnotnull("doc_id") & (col("n_shingles") > 0))
        sketch_aggs = [
            any_value(name).alias(name) for name in ("n_shingles", "bands", "parity")
        ]
        nodes = scratch.keep(
            eligible.groupBy("digest").agg(F.min("doc_id").alias("node"), *sketch_aggs)
        )

        exact_matches = salted_lookup(
            eligible.select("digest", col("doc_id").alias("neighbour")),
            nodes.select("digest", "node"),
            "digest",
        )
        edges = union_by_name(
            [
                exact_matches.drop("digest"),
                _find_similarity_edges(texts, nodes, similarity, scratch),
            ]
        )
        groups = connected_components(edges, scratch).selectExpr(
            "node AS doc_id", "component"
        )
        component = coalesce("component", "doc_id")
        labelled = salted_lookup(
            sketched.select("doc_id", "n_shingles"), groups, "doc_id", "left"
        )
        is_kept = component.eqNullSafe(col("doc_id")).alias("kept")
        return keep(
            labelled.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    If the kept ID appears on multiple rows, one whose text sorts first is retained. All rows with
    a null ID are retained.
    """
    groups = find_near_duplicate_groups(docs, similarity).where(isnotnull("doc_id"))
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = keep(id_counts.where(~col("kept") | (col("count") > 1)))

    unique_docs = join_wide_rows(docs, col("doc_id"), duplicate_ids, "left_anti")
    if (repeated_ids := duplicate_ids.where("kept")).isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), struct("text")).alias("row")
    repeated_docs = join_wide_rows(docs, col("doc_id"), repeated_ids, "left_semi")
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return edges that yield the same connected components as the full similarity graph."""
    banded = nodes.select(explode("bands").alias("bucket"), "node", "n_shingles")
    shared_buckets = scratch.keep(
        banded.groupBy("bucket").count().where(col("count") > 1)
    )
    members = scratch.keep(
        _assign_pivots(scratch.keep(salted_lookup(banded, shared_buckets, "bucket")))
    )

    candidates = scratch.keep(members.select("node").distinct())
    shingles = apply_text_udf(
        texts.sparkSession, similarity.shingle_sets, "array<bigint>"
    )
    candidate_texts = join_wide_rows(texts, col("doc_id"), candidates, "left_semi")
    shingle_sets, nearest = scratch.keep_all(
        candidate_texts.select(col("doc_id").alias("node"), shingles.alias("shingles")),
        _find_nearest_pivots(members, nodes, similarity),
    )

    star_edges, labelled = _resolve_components(
        _verify_pairs(nearest, shingle_sets, similarity), members, scratch
    )
    if row_count(oversized := scratch.keep(find_oversized_blocks(labelled))):
        template = F.max(struct("strangers", "pivot"))["pivot"].alias("template")
        regroup_nodes = (
            salted_lookup(labelled, oversized, "pivot")
            .groupBy("node", "component")
            .agg(template)
        )
        regroup_sets = lookup_join(
            shingle_sets, scratch.keep(regroup_nodes), "node"
        ).distinct()
        regrouped = scratch.keep(
            build_prefix_blocks(scratch.keep(regroup_sets), similarity, scratch)
        )
        nearest = scratch.keep(_find_nearest_pivots(regrouped, nodes, similarity))
        members = union_by_name(
            [salted_lookup(members, oversized, "pivot", "left_anti"), regrouped]
        )
        edges = union_by_name(
            [star_edges, _verify_pairs(nearest, shingle_sets, similarity)]
        )
        star_edges, labelled = _resolve_components(edges, members.distinct(), scratch)
    return union_by_name(
        [
            star_edges,
            links_across_components(labelled, nodes, shingle_sets, similarity, scratch),
        ]
    )


def _resolve_components(
    edges: DataFrame, members: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return star edges to each component's lowest node, and members labelled by ``component``."""
    components = scratch.keep(
        connected_components(edges, scratch).select("node", "component")
    )
    labelled = salted_lookup(members, components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    return components.toDF("node", "neighbour"), scratch.keep(labelled)


def _assign_pivots(in_buckets: DataFrame) -> DataFrame:
    """Pair each node with the distinct pivots of its buckets.

    A bucket's ``pivot`` is the member whose buckets have the largest total size. Among edited
    copies of a document, this is the original or a lightly edited copy.
    """
    centrality = in_buckets.groupBy("node").agg(F.sum("count").alias("reach"))
    most_central = F.max(struct("reach", "node"))["node"].alias("pivot")
    pivots = in_buckets.join(centrality, "node").groupBy("bucket").agg(most_central)
    return (
        salted_lookup(in_buckets.drop("count"), pivots, "bucket")
        .drop("bucket")
        .distinct()
    )


def _find_nearest_pivots(
    members: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    candidates = members.where(col("node") != col("pivot")).select("node", "pivot")
    pairs = _join_pair_values(candidates, nodes.select("node", "parity"))
    distances = pairs.withColumn(
        "odd_bits", similarity.odd_bits(col("own"), col("other"))
    )
    close_pairs = distances.where(col("odd_bits") <= similarity.most_odd_bits)
    return close_pairs.groupBy("node").agg(
        F.min(struct("odd_bits", "pivot"))["pivot"].alias("pivot")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    set_columns = (array_intersect("own", "other"), "own", "other")
    is_match = similarity.links(
        *(size(column).cast("bigint") for column in set_columns)
    )
    return (
        _join_pair_values(pairs, shingle_sets)
        .where(is_match)
        .selectExpr("node", "pivot AS neighbour")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the node's value as ``own`` and the pivot's as ``other``. Pivots may be hot keys."""
    with_node_value = salted_lookup(pairs, values.toDF("node", "own"), "node")
    return salted_lookup(
        with_node_value, values.toDF("pivot", "other"), "pivot", sampled=pairs
    )
