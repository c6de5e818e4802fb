"""Tests that the generic operators match their plain Spark equivalents while avoiding skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from claimroles.functions.evidence import ListColumn, build_id_list
from claimroles.operators.components import connected_components
from claimroles.operators.joins import left_join_skewed_right, lookup_join, spread_join
from claimroles.operators.lists import aggregate_with_lists, with_list_column
from claimroles.operators.skew import (
    HOT_KEY_ROWS_KEY,
    HotKeys,
    count_duplicates_if_skewed,
    find_hot_keys,
    sample_hot_keys,
    deduplicate_if_skewed,
)
from claimroles.sources.scratch import Scratch
from tests.helpers import (
    FIXED_PARTITIONS,
    NO_BROADCAST,
    bag,
    largest_task_share,
    physical_plan,
    settings,
)

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third null and the rest unique."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows for each key from 1 to 999 and two null-key rows."""
    return spark.range(2000).selectExpr("nullif(id div 2, 0) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [None, HotKeys("key", (7, 10, -1), slices=5)])
def test_spread_join_matches_plain_join(skewed, lookup, how, hot):
    salted_df = spread_join(skewed, lookup, "key", how, hot)

    assert bag(salted_df) == bag(
        skewed.join(lookup, "key", how).select(*salted_df.columns)
    )


def test_hot_and_null_keys_are_spread_across_tasks(spark, skewed, lookup):
    with settings(spark, FIXED_PARTITIONS):
        hot_keys = find_hot_keys(skewed, "key")

        assert hot_keys.values == (7,)
        assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.5
        assert (
            largest_task_share(spread_join(skewed, lookup, "key", "left", hot_keys))
            < 0.2
        )


def test_right_side_hot_key_is_spread_across_tasks(spark, skewed, lookup):
    with settings(spark, FIXED_PARTITIONS):
        unsalted_df = lookup.join(skewed, "key", "left")
        salted_df = left_join_skewed_right(lookup, skewed, "key")

        assert bag(salted_df) == bag(unsalted_df)
        assert largest_task_share(unsalted_df) > 0.9
        assert largest_task_share(salted_df) < 0.3


def test_aqe_can_split_undetected_hot_key(spark, skewed, lookup):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    hot_df = skewed.where("key < 1000")
    aggregated_df = lookup.groupBy("key").agg(F.min("value").alias("value"))

    with settings(spark, NO_BROADCAST | small_partition_conf):
        unsalted_df = hot_df.join(aggregated_df, "key")
        salted_df = spread_join(hot_df, aggregated_df, "key")
        assert len(unsalted_df.collect()) == len(salted_df.collect())

    assert "skew=true" not in physical_plan(unsalted_df)
    assert "skew=true" in physical_plan(salted_df)


def test_deduplicates_only_when_skewed(spark, skewed, lookup):
    with settings(spark, {HOT_KEY_ROWS_KEY: "100"}):
        assert (
            deduplicate_if_skewed(skewed.select("key"), ["key"]).count()
            == ROWS // 3 + 1
        )
        assert (
            deduplicate_if_skewed(lookup.select("key"), ["key"]).count()
            == lookup.count()
        )


def test_duplicate_counts_sum_to_row_counts(spark, skewed, lookup):
    with settings(spark, {HOT_KEY_ROWS_KEY: "100"}):
        for keys_df in (skewed.select("key"), lookup.select("key")):
            counts_df = count_duplicates_if_skewed(keys_df, ["key"], "copies")

            assert bag(counts_df.groupBy("key").sum("copies")) == bag(
                keys_df.groupBy("key").count()
            )


def test_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        spread_join(skewed, skewed.selectExpr("int(key) AS key"), "key")


def test_lookup_join_broadcasts_only_small_tables(spark, skewed):
    def get_join_plan(num_rows):
        return physical_plan(
            lookup_join(skewed, spark.range(num_rows).distinct(), "id")
        )

    with settings(spark, NO_BROADCAST):
        assert "Broadcast" in get_join_plan(100)
        assert "Broadcast" not in get_join_plan(10**9)


def test_spread_join_deduplicates_without_extra_shuffle(spark, skewed, lookup):
    duplicated_df = lookup.union(lookup)

    with settings(spark, FIXED_PARTITIONS):
        joined_df = spread_join(
            skewed, duplicated_df, "key", "left", find_hot_keys(skewed, "key"), True
        )

        assert bag(joined_df) == bag(
            skewed.join(lookup, "key", "left").select(*joined_df.columns)
        )
        assert physical_plan(joined_df).count("Exchange") == 2


def test_single_sample_finds_hot_keys_for_multiple_expressions(spark, skewed):
    with settings(spark, FIXED_PARTITIONS):
        hot_keys, hot_ids, hot_parities = sample_hot_keys(
            skewed, ["key", "id", "string(id % 2)"]
        )

    assert (hot_keys.values, hot_ids, set(hot_parities.values)) == (
        (7,),
        None,
        {"0", "1"},
    )


@pytest.mark.parametrize("hot_rows", ["100", "100000"], ids=["in ranges", "at once"])
def test_list_aggregation_strategies_give_same_result(spark, hot_rows):
    groups = {
        "few": ["b", "a", "b", None],
        "many": [f"é{number}{end}" for number in range(1000) for end in ("", " ", ",")]
        + [""],
        "empty": [None] * 1000,
        None: ["copy"] * 1000,
    }
    entries = [(key, entry) for key in groups for entry in groups[key]]
    df = spark.createDataFrame(entries, "key string, entry string")

    with settings(spark, {HOT_KEY_ROWS_KEY: hot_rows}):
        result_df = aggregate_with_lists(
            df, ["key"], [count("*").alias("rows")], build_id_list("entry")
        )

    assert ("Union" in physical_plan(result_df)) == (hot_rows == "100")
    assert bag(result_df) == {
        (
            key,
            len(values),
            ", ".join(sorted(e for e in values if e is not None)) or None,
        ): 1
        for key, values in groups.items()
    }


def test_list_column_aggregates_only_matching_keys_and_salts_hot_key(
    spark, skewed, lookup
):
    df = skewed.where("key IS NULL OR key < 20")
    entry_expr = when(col("value") < 40, col("value")).otherwise(
        raise_error("listed in vain")
    )

    with settings(spark, FIXED_PARTITIONS):
        result_df = with_list_column(
            df, lookup, "key", ListColumn("values", entry_expr.cast("string"), ", ")
        )

        assert bag(result_df.drop("id")) == {
            (None, None): ROWS // 3,
            (7, "14, 15"): ROWS // 3 + 1,
            **{(key, f"{2 * key}, {2 * key + 1}"): 1 for key in (1, 4, 10, 13, 16, 19)},
        }
        assert largest_task_share(result_df) < 0.25


def test_connected_components_match_in_memory_reference(spark):
    rng = random.Random(3)
    chain_edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    star_edges = [(f"spoke{n}", "the hub") for n in range(500)]
    random_edges = [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)
    ]
    degenerate_edges = [
        ("alone", "alone"),
        ("half", None),
        ("", "é"),
        ("é", ""),
        ("é", ""),
    ]
    edges = chain_edges + star_edges + random_edges + degenerate_edges

    component_by_node = {}
    for edge in edges:
        if None not in edge and edge[0] != edge[1]:
            merged = frozenset().union(
                *(component_by_node.get(node, {node}) for node in edge)
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    with Scratch(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "node string, neighbour string")
        actual = bag(connected_components(edges_df, scratch))

    assert actual == Counter(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )
