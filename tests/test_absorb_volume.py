"""Upserting a batch into a large table aggregates only the keys present in both."""

from pyspark.sql import functions as F

from claimroles.sources.keyed import KeyedTable
from claimroles.sources.scratch import keep
from tests.helpers import FIXED_PARTITIONS, bag, settings


def test_upsert_aggregates_only_rows_with_existing_keys(spark, tmp_path):
    batches = [
        keep(
            spark.range(start, start + 10_010).selectExpr(
                "nullif(id, 20000) AS id", "1L AS n"
            )
        )
        for start in (0, 10_000, 20_000)
    ]
    table = KeyedTable(spark, str(tmp_path), "counts", batches[0].schema, ["id"])
    input_counts = []

    def sum_by_id(df):
        input_counts.append(df.count())
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    with settings(spark, FIXED_PARTITIONS):
        for batch in batches:
            table.absorb(batch, sum_by_id)

    assert input_counts == [20, 20]
    assert bag(table.read()) == bag(
        sum_by_id(batches[0].union(batches[1]).union(batches[2]))
    )
