"""Size checks on highly compressed tables, where file size is no guide to row count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimroles.operators.joins import (
    BROADCAST_ROWS_KEY,
    fits_broadcast,
    semi_join_stored,
    spread_join,
)
from claimroles.operators.sizing import max_input_bytes, row_count
from claimroles.operators.skew import HOT_KEY_ROWS_KEY, find_hot_keys
from claimroles.plans.delta import load_as_of, merge_delta
from claimroles.queries.jobs import DEFAULT_CUT_OFF
from claimroles.roles import increments
from claimroles.roles.target import read_roles
from claimroles.sources import writing
from claimroles.sources.scratch import Scratch, keep
from claimroles.sources.staging import read_staging
from claimroles.streaming.arrivals import read_landing_stream
from claimroles.streaming.contact_roles import maintain_contact_roles
from tests.helpers import bag, get_broadcast_row_counts, counting_jobs, settings

DUPLICATE_COUNT = 3_000_000


@pytest.fixture(scope="module")
def repeats(spark, tmp_path_factory):
    """Three million rows with four distinct keys, in a few KB of externally written Parquet."""
    location = str(tmp_path_factory.mktemp("repeats") / "keys")
    spark.range(DUPLICATE_COUNT).selectExpr(
        f"id div {DUPLICATE_COUNT // 4} AS id"
    ).write.parquet(location)
    df = spark.read.parquet(location)
    assert max_input_bytes(df) < 100_000
    return df


def test_highly_compressed_table_is_not_broadcast_and_hot_keys_are_found(repeats):
    assert not fits_broadcast(repeats)
    assert sorted(find_hot_keys(repeats, "id").values) == [0, 1, 2, 3]


@pytest.mark.parametrize("n_rows", [1000, DUPLICATE_COUNT])
def test_semi_join_deduplicates_keys_before_broadcast(spark, repeats, n_rows):
    keys = keep(repeats.sample(n_rows / DUPLICATE_COUNT, seed=0))

    filtered = semi_join_stored(spark.range(100), keys, "id")

    assert bag(filtered) == {(key,): 1 for key in range(4)}
    assert get_broadcast_row_counts(filtered) == [4]


def test_spread_join_prevents_auto_broadcast_of_highly_compressed_table(spark, repeats):
    keys = spark.range(3, 5_000_000)

    for joined in (spread_join(keys, repeats, "id"), spread_join(repeats, keys, "id")):
        counts = joined.groupBy("id").count()
        assert bag(counts) == {(3, DUPLICATE_COUNT // 4): 1}
        assert get_broadcast_row_counts(counts) == []


def test_overwritten_table_is_recounted(spark, tmp_path):
    for n_rows in (10, DUPLICATE_COUNT):
        spark.range(n_rows).selectExpr("1 AS id").write.parquet(
            str(tmp_path), mode="overwrite"
        )

        assert fits_broadcast(spark.read.parquet(str(tmp_path))) == (n_rows == 10)


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_materialized_table_is_counted_during_write(spark, n_rows):
    materialized = keep(spark.range(1000).where(col("id") < n_rows).orderBy(-col("id")))

    with counting_jobs(spark) as job_count:
        assert row_count(materialized) == n_rows and fits_broadcast(materialized)

    assert job_count() == 0


def test_row_count_falls_back_to_files_on_metric_timeout(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writing, "_PATIENCE_SECONDS", 0)

    assert writing.write_with_count(spark.range(7), str(tmp_path / "rows")) == 7


@pytest.fixture
def repetitive(spark, example, tmp_path, monkeypatch):
    """The worked example with 20,000 late-arriving duplicates of each contact and motor exposure.

    Also asserts that no intermediate result broadcasts more rows than the limit.
    """
    staging, original_keep = read_staging(spark, example.folder), Scratch.keep

    def write_duplicates(table):
        duplicates = staging.table(table).withColumn(
            "copy", expr("explode(sequence(1, 20000))")
        )
        late_df = duplicates.withColumn(
            "created_at", expr("TIMESTAMP_NTZ '2024-12-01'")
        )
        late_df.drop("copy").write.parquet(str(tmp_path / table))
        return spark.read.parquet(str(tmp_path / table))

    def check_and_materialize(scratch, df):
        assert (
            max(get_broadcast_row_counts(df.select(F.max(F.hash("*")))), default=0)
            <= 1000
        )
        return original_keep(scratch, df)

    staging = staging.replace(
        **{table: write_duplicates(table) for table in ("contacts", "exposures_motor")}
    )
    monkeypatch.setattr(Scratch, "keep", check_and_materialize)
    monkeypatch.setattr(increments, "SMALL_SHARE", float("inf"))
    with settings(spark, {BROADCAST_ROWS_KEY: "1000", HOT_KEY_ROWS_KEY: "5000"}):
        yield staging


def test_delta_merge_handles_many_duplicates(
    spark, example, repetitive, tmp_path, monkeypatch
):
    target = str(tmp_path / "roles")
    original_keep = Scratch.keep
    row_counts = []
    load_as_of(repetitive, target, DEFAULT_CUT_OFF)

    def materialize_and_count(scratch, df):
        row_counts.append(row_count(materialized := original_keep(scratch, df)))
        return materialized

    monkeypatch.setattr(Scratch, "keep", materialize_and_count)
    merge_delta(repetitive, target, DEFAULT_CUT_OFF)

    assert max(row_counts) < 1000
    assert bag(read_roles(spark, target)) == bag(read_roles(spark, example.target))


def test_micro_batch_handles_many_duplicates(spark, example, repetitive, tmp_path):
    target = str(tmp_path / "roles")
    stream_df = read_landing_stream(spark, "contacts", str(tmp_path / "contacts"))

    maintain_contact_roles(stream_df, repetitive, target).awaitTermination()

    assert bag(read_roles(spark, target)) == bag(read_roles(spark, example.target))
