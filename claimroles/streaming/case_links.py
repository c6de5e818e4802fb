"""Incrementally update each motor case's exposure and incident links from an exposure stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from claimroles.operators.joins import semi_join_stored
from claimroles.roles.picks import (
    CANDIDATE_EXPOSURES,
    CANDIDATE_KEY,
    choose_motor_links,
    merge_motor_candidates,
    build_motor_candidates,
)
from claimroles.sources.keyed import KeyedTable
from claimroles.sources.schemas import BIGINT, TEXT, build_schema
from claimroles.sources.scratch import scratch_scope
from claimroles.sources.views import ViewSyncedTable
from claimroles.streaming.arrivals import start_upserts

CASE_LINKS = build_schema(
    case_id=BIGINT,
    tp_exposure_id=TEXT,
    tp_incident_id=TEXT,
    vehicle_exposure_id=TEXT,
    vehicle_incident_id=TEXT,
    ad_exposure_id=TEXT,
    pa_exposure_id=TEXT,
)
_CANDIDATES = build_schema(
    case_id=BIGINT,
    incident_id=TEXT,
    is_vehicle=BooleanType(),
    **dict.fromkeys(CANDIDATE_EXPOSURES, TEXT),
)


def case_link_table(spark: SparkSession, target: str) -> ViewSyncedTable:
    """Return the table of currently selected links, with one row per case."""
    return ViewSyncedTable(spark, target, "motor case links", CASE_LINKS, ["case_id"])


def maintain_case_links(
    exposures: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into ``case_link_table`` from a stream of motor exposures.

    The selected links alone are not enough state: a late-arriving row can mark an incident as a
    vehicle incident and so promote an exposure that was not selected before. A second table
    therefore stores the best candidates per case and incident, and each micro-batch recomputes
    the links for the cases it affects.
    """
    spark = exposures.sparkSession
    link_table = case_link_table(spark, target)
    link_table.file_in_buckets()
    link_table.update_views()
    candidate_table = KeyedTable(
        spark,
        f"{link_table.location}/_candidates",
        "motor link candidates",
        _CANDIDATES,
        CANDIDATE_KEY,
    )

    def upsert(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark) as scratch:
            new_df = scratch.keep(
                merge_motor_candidates(build_motor_candidates(batch_df))
            )
            version = candidate_table.version_to_change()
            existing_df = semi_join_stored(
                candidate_table.read(version, near=new_df), new_df, "case_id"
            )
            merged_df = scratch.keep(
                merge_motor_candidates(new_df.unionByName(existing_df))
            )
            candidate_table.upsert(merged_df, version)
            link_table.upsert(choose_motor_links(merged_df))

    return start_upserts(exposures, upsert, link_table.location, every)
