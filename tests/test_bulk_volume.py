"""A bulk load is deduplicated and bucketed in a single shuffle."""

from datetime import datetime

from pyspark.sql import functions as F

from claimroles.plans.delta import load_as_of
from claimroles.roles.target import read_roles
from claimroles.sources.keyed import KeyedTable
from claimroles.sources.staging import read_staging
from tests.helpers import bag, largest_task_share


def test_bulk_load_needs_no_extra_shuffle_for_bucketing(
    spark, example, tmp_path, monkeypatch
):
    dataframe_cls, hints = type(spark.range(0)), []
    original_hint = dataframe_cls.hint
    monkeypatch.setattr(
        dataframe_cls,
        "hint",
        lambda df, *args: hints.append(args[0]) or original_hint(df, *args),
    )

    load_as_of(read_staging(spark, example.folder), str(tmp_path), datetime(2100, 1, 1))

    assert "rebalance" not in hints
    assert bag(read_roles(spark, str(tmp_path))) == bag(
        read_roles(spark, example.target)
    )


def test_aggregated_rows_are_bucketed_without_null_key_skew(spark, tmp_path):
    source_df = spark.range(4000).selectExpr(
        "if(id < 400, id div 2, NULL) AS a", "id div 2 AS b", "id"
    )
    table = KeyedTable(spark, str(tmp_path), "sums", source_df.schema, ["a", "b"])
    max_task_shares = []

    def sum_by_key(df, within=()):
        max_task_shares.append(largest_task_share(df))
        return df.groupBy(*within, "a", "b").agg(F.sum("id").alias("id"))

    table.replace_combined(source_df, sum_by_key)

    assert max_task_shares[0] < 0.25
    assert bag(table.read()) == bag(sum_by_key(source_df))
    assert (
        table.read(near=source_df.where("a IS NULL")).where("a IS NULL").count() == 1800
    )
    assert table.read(near=source_df.where("a = 7")).where("a = 7").count() == 1
