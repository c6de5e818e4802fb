"""Bloom filters keep every match, reject most other rows, and do not change join results."""

import pytest
from pyspark.sql.functions import col

from claimroles.operators.joins import (
    BROADCAST_BYTES_KEY,
    join_wide_rows,
    semi_join_stored,
)
from claimroles.operators.sieves import BLOOM_FILTER_BYTES_KEY, Sieve
from claimroles.sources.files import Folder
from claimroles.sources.scratch import keep, get_checkpoint_dir
from claimroles.sources.staging import read_staging
from claimroles.streaming.arrivals import read_landing_stream
from claimroles.streaming.case_links import case_link_table, maintain_case_links
from tests.helpers import (
    NO_BROADCAST,
    bag,
    get_reference_rows,
    settings,
    get_downstream_operators,
)

PREFILTER_CONF = {**NO_BROADCAST, BROADCAST_BYTES_KEY: "0"}
JOIN_STRATEGIES = {
    "broadcast": {},
    "sieved": PREFILTER_CONF,
    "shuffled": {**PREFILTER_CONF, BLOOM_FILTER_BYTES_KEY: "0"},
}


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [("1000000", 0.01), ("4000", 0.35)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, limit, most_strangers
):
    with settings(spark, {BLOOM_FILTER_BYTES_KEY: limit}):
        bloom_filter = Sieve.of(spark.range(10_000))

    passed, rejected = bloom_filter.split(spark.range(110_000), "id")

    assert bloom_filter.blocks.count() * 32 <= int(limit)
    assert passed.where("id < 10000").count() == 10_000
    assert (
        passed.count() - 10_000 == 100_000 - rejected.count() < most_strangers * 100_000
    )


def test_bloom_filter_is_not_built_for_too_many_keys(spark):
    with settings(spark, {BLOOM_FILTER_BYTES_KEY: "1000"}):
        assert Sieve.of(spark.range(10_000)) is None


def test_empty_bloom_filter_rejects_all_rows(spark):
    passed, rejected = Sieve.of(spark.range(0)).split(spark.range(5), "id")

    assert (passed.count(), rejected.count()) == (0, 5)


def test_mismatched_key_type_raises(spark):
    with pytest.raises(TypeError):
        Sieve.of(spark.range(3)).split(spark.range(3), col("id").cast("int"))


@pytest.mark.parametrize("route", JOIN_STRATEGIES)
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_every_join_strategy_matches_plain_join(spark, route, how):
    keys = [None, None, 1, 1, *range(2, 200)]
    left = spark.createDataFrame(
        [(key, "x", 0) for key in keys], "k int, `a.b` string, draw int"
    )
    right = keep(
        spark.createDataFrame([(None, 0), (1, 1), (2, 2), (2, 3)], "k int, v int")
    )

    with settings(spark, JOIN_STRATEGIES[route]):
        joined = join_wide_rows(left, col("k"), right, how)

        assert joined.columns == left.join(right, "k", how).columns
        assert bag(joined) == bag(left.join(right, "k", how))


def test_bloom_filter_is_applied_before_shuffle(spark, tmp_path):
    location = str(tmp_path / "rows.parquet")
    spark.range(1000).selectExpr("id", "string(id % 7) AS kind").write.parquet(location)
    keys_df = keep(
        spark.createDataFrame([(8, "1"), (9, "0")], "id bigint, kind string")
    )

    with settings(spark, PREFILTER_CONF):
        filtered = semi_join_stored(
            spark.read.parquet(location), keys_df, ["id", "kind"]
        )
        [operators] = get_downstream_operators("rows", filtered)

        assert bag(filtered) == {(8, "1"): 1}
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_bloom_filtered_micro_batches_leave_no_scratch_files(spark, messy, tmp_path):
    landing = str(tmp_path / "landing")
    target = str(tmp_path / "links")
    read_staging(spark, messy.folder).exposures_motor.repartition(2).write.parquet(
        landing
    )
    stream_df = read_landing_stream(
        spark, "exposures_motor", landing, files_per_batch=1
    )
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    names_before = set(checkpoint_dir.names())

    with settings(spark, PREFILTER_CONF):
        maintain_case_links(stream_df, target).awaitTermination()

    links = case_link_table(spark, target).read()
    assert bag(links) == get_reference_rows(messy.folder, "pick_motor_case_links")
    assert set(checkpoint_dir.names()) == names_before
