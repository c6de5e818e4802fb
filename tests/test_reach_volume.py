"""Joining a few rows to a large table does not shuffle the whole table."""

from claimroles.operators.joins import spread_join, prefilter_for_join
from claimroles.sources.scratch import keep
from tests.helpers import FIXED_PARTITIONS, bag, settings, get_shuffle_row_counts


def test_large_table_is_prefiltered_before_shuffle(spark):
    large_df = keep(spark.range(40_000).selectExpr("nullif(id div 2, 0) AS key", "id"))
    small_df = keep(spark.range(100).selectExpr("nullif(id * 300, 0) AS key"))

    with settings(spark, FIXED_PARTITIONS):
        joined = spread_join(
            *prefilter_for_join(small_df, large_df, "key"), "key", "left"
        )

        assert max(get_shuffle_row_counts(joined)) < 2000
        assert bag(joined) == bag(small_df.join(large_df, "key", "left"))
