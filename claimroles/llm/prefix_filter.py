"""Re-block oversized candidate blocks by prefix filtering (PPJoin; Xiao et al., WWW 2008).

Pages from one template collide on many MinHash bands without meeting the similarity threshold,
which would lead to an all-pairs comparison. With every set sorted from its rarest shingle to its
most frequent, the overlap of two sets is bounded by the suffixes starting at their first shared
shingle. For a match, that shingle must therefore be in a short prefix of both sets, which template
shingles are not. The filter introduces no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimroles.llm.odd_sketches import Similarity
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import salted_lookup
from claimroles.sources.scratch import Scratch

MOST_STRANGERS = 32

_NODE_COLUMNS = ("node", "component", "n_shingles")


def find_oversized_blocks(members: DataFrame) -> DataFrame:
    """Return pivots of blocks with over ``MOST_STRANGERS`` nodes outside the largest component."""
    component_sizes = members.groupBy("pivot", "component").count()
    n_outside_largest = (F.sum("count") - F.max("count")).alias("strangers")
    return (
        component_sizes.groupBy("pivot")
        .agg(n_outside_largest)
        .where(col("strangers") > MOST_STRANGERS)
    )


def build_prefix_blocks(
    shingle_sets: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return ``(pivot, node, n_shingles)`` blocks covering all matching pairs across components.

    ``shingle_sets`` must be materialised, with distinct rows of ``node``, ``component``,
    ``shingles`` and a similar node as ``template``, whose choice affects only performance. A
    bucket's pivot is the member with the highest ``largest_partner``, which is the most likely to
    match the others.
    """
    prefixes = scratch.keep(_shared_prefixes(shingle_sets, similarity.percent, scratch))
    buckets = prefixes.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"),
        F.max(struct("largest_partner", "node")).alias("centre"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    candidates = salted_lookup(prefixes, buckets.where("is_open"), "shingle")
    size_filter = (col("smallest") <= col("largest_partner")) & (
        col("n_shingles") <= col("centre.largest_partner")
    )
    return (
        candidates.where(size_filter)
        .selectExpr("centre.node AS pivot", "node", "n_shingles")
        .distinct()
    )


def _shared_prefixes(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return each set's prefix: the shingles that can be the first it shares with a matching set.

    ``largest_partner`` is the maximum size of a set that can match starting from that shingle.
    """
    scaled_min_overlap = percent * col("n_shingles")
    prefix_length = greatest(
        size("shared") - ceil(scaled_min_overlap / 100) + 1, lit(0)
    ).cast("int")
    prefixes = _shared_shingles(shingle_sets, scratch).select(
        *_NODE_COLUMNS,
        size("shared").cast("bigint").alias("n_shared"),
        posexplode(F.slice(sort_array("shared"), 1, prefix_length)).alias(
            "place", "shingle"
        ),
    )
    max_overlap = col("n_shared") - col("place")
    max_match_size = floor(
        ((100 + percent) * max_overlap - scaled_min_overlap) / percent
    )
    return prefixes.select(
        "shingle", *_NODE_COLUMNS, max_match_size.alias("largest_partner")
    )


def _shared_shingles(shingle_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each set's ``shared`` shingles, encoded as keys that sort by ascending frequency.

    Shingles unique to one set are omitted, as they would sort first and match nothing. Each set is
    represented as a diff against its template, so template shingles are counted and joined once
    per template rather than once per set.
    """
    shingle_sets = shingle_sets.withColumns(
        {"version": xxhash64("shingles"), "n_shingles": size("shingles").cast("bigint")}
    )
    template_shingles, diffs = _split_templates_and_diffs(shingle_sets, scratch)
    counts = (
        union_by_name([template_shingles, diffs])
        .groupBy("shingle")
        .agg(F.sum("holders").alias("n_sets"))
    )
    sort_key = format_string("%016x%016x", "n_sets", "shingle").alias("name")
    sort_keys = scratch.keep(
        counts.where(col("n_sets") > 1).select("shingle", sort_key)
    )

    by_template = salted_lookup(template_shingles, sort_keys, "shingle").groupBy(
        "template"
    )
    template_keys = scratch.keep(
        by_template.agg(collect_list("name").alias("inherited"))
    )
    sets_and_diffs = union_by_name(
        [shingle_sets.drop("shingles"), salted_lookup(diffs, sort_keys, "shingle")]
    )
    set_diffs = sets_and_diffs.groupBy("node", "version").agg(
        *(
            F.max(column).alias(column)
            for column in ("component", "n_shingles", "template")
        ),
        collect_list(when(col("holders") > 0, col("name"))).alias("added"),
        collect_list(when(col("holders") < 0, col("name"))).alias("removed"),
    )
    shared = concat(array_except(coalesce("inherited", array()), "removed"), "added")
    with_template = salted_lookup(
        set_diffs, template_keys, "template", "left", sampled=shingle_sets
    )
    return with_template.select(*_NODE_COLUMNS, shared.alias("shared"))


def _split_templates_and_diffs(
    shingle_sets: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return template shingles and per-set diffs, whose ``holders`` sum to shingle frequencies."""
    template_first = struct(col("node") != col("template"), "node", "version")
    templates = shingle_sets.groupBy("template").agg(
        min_by("shingles", template_first).alias("base"), count("*").alias("holders")
    )
    templates = scratch.keep(templates)

    def with_sign(shingles: Column, sign: int) -> Column:
        delta = lit(sign).cast("bigint").alias("holders")
        return transform(
            shingles, lambda shingle: struct(shingle.alias("shingle"), delta)
        )

    added = array_except("shingles", "base")
    removed = array_except("base", "shingles")
    diffs = salted_lookup(shingle_sets, templates.drop("holders"), "template").select(
        "node", "version", inline(concat(with_sign(added, 1), with_sign(removed, -1)))
    )
    template_shingles = templates.select(
        "template", "holders", explode("base").alias("shingle")
    )
    return template_shingles, scratch.keep(diffs)
