"""Reports on motor exposures and the incidents they reference. None requires loaded roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimroles.audits.references import (
    get_case_records_by_kind,
    count_incident_references,
    filter_by_case,
)
from claimroles.domain import MOTOR_THIRD_PARTY_CASE, MOTOR_THIRD_PARTY_FLOW
from claimroles.functions.classify import (
    is_motor_third_party_exposure,
    is_on_vehicle_incident,
)
from claimroles.functions.codes import is_blank, is_code
from claimroles.functions.evidence import (
    ListColumn,
    describe_exposure,
    describe_incident,
    evidence,
)
from claimroles.operators.groups import min_struct, union_by_name
from claimroles.operators.joins import semi_join, anti_join, left_join_skewed_right
from claimroles.operators.lists import aggregate_with_lists
from claimroles.operators.skew import join_with_collapsed_duplicates
from claimroles.sources.staging import Staging

_DETAIL_COLUMNS = ("case_id", "exposure_id", "origin", "incident_id", "incident_type")


def filter_third_party_exposures(exposures: DataFrame) -> DataFrame:
    """Return the exposures with a third-party origin, with their case and incident columns."""
    return exposures.where(is_motor_third_party_exposure()).select(*_DETAIL_COLUMNS)


def profile_incident_types(exposures: DataFrame) -> DataFrame:
    """Count all exposures, and those with no incident ID, by raw origin and incident type."""
    return exposures.groupBy("origin", "incident_type").agg(
        count("*").alias("exposures"),
        count_if(isnull("incident_id")).alias("without_incident"),
    )


def untyped_incidents(exposures: DataFrame) -> DataFrame:
    """Count the exposures whose incident has a null or blank type, by origin.

    These incidents can never be classified as vehicle incidents.
    """
    is_untyped = isnull("incident_type") | is_blank("incident_type")
    return (
        exposures.where(isnotnull("incident_id") & is_untyped)
        .groupBy("origin")
        .agg(count("*").alias("exposures"))
    )


def build_case_count_aggs() -> dict[str, Column]:
    """Build a case's exposure counts: total, with an incident, and with a vehicle incident."""
    return {
        "exposures": count("exposure_id"),
        "with_incident": count("incident_id"),
        "on_vehicle_incident": count_if(is_on_vehicle_incident()),
    }


def build_case_evidence() -> ListColumn:
    """Build the evidence list describing each of a case's exposure rows and its incident."""
    return evidence(describe_exposure(), describe_incident("incident_type"))


def case_profile(exposures: DataFrame) -> DataFrame:
    """Return the ``build_case_count_aggs`` counts and evidence list for each third-party case."""
    count_aggs = [agg.alias(name) for name, agg in build_case_count_aggs().items()]
    return aggregate_with_lists(
        filter_third_party_exposures(exposures),
        ["case_id"],
        count_aggs,
        build_case_evidence(),
    )


def get_case_details(staging: Staging, case_id: int | None = None) -> DataFrame:
    """Return the third-party exposures of one case, or of all registered third-party cases.

    The ``gap`` column flags a missing incident or incident type. A case with no exposures gets a
    single ``no_exposure`` row.
    """
    exposures = filter_by_case(
        filter_third_party_exposures(staging.exposures_motor), case_id
    )
    if case_id is None:
        registered_cases = get_case_records_by_kind(staging, MOTOR_THIRD_PARTY_CASE)
        cases = filter_by_case(registered_cases, None).select("case_id").distinct()
    else:
        cases = staging.spark.range(1).select(
            lit(case_id).cast("bigint").alias("case_id")
        )

    gap = when(isnull("incident_id"), "no_incident").when(
        isnull("incident_type"), "no_type"
    )
    hot_keys = staging.hot_keys("exposures_motor", "case_id")
    matched_exposures = join_with_collapsed_duplicates(
        staging.has_many_copies("exposures_motor"),
        exposures,
        lambda df, *_: semi_join(df, cases, "case_id", hot_keys).withColumn("gap", gap),
    )
    unmatched_cases = anti_join(cases, exposures, "case_id").withColumn(
        "gap", lit("no_exposure")
    )
    return union_by_name([matched_exposures, unmatched_cases])


def summarize_orphan_incidents(staging: Staging) -> DataFrame:
    """Count all incident references, and those missing from the incidents table, by origin."""
    return count_incident_references(staging, "exposures_motor", "origin").drop("found")


def case_incident_check(staging: Staging, case_id: int | None = None) -> DataFrame:
    """Label the third-party exposures of one or all cases by whether their incident exists."""
    exposures = filter_by_case(
        filter_third_party_exposures(staging.exposures_motor), case_id
    )
    incidents = staging.incidents.select("incident_id", lit("found").alias("status"))
    incidents = staging.counted("incidents", incidents)
    hot_keys = staging.hot_keys("exposures_motor", "incident_id")
    unmatched_status = when(isnull("incident_id"), "no_incident").otherwise("not_found")
    joined = join_with_collapsed_duplicates(
        staging.has_many_copies("exposures_motor"),
        exposures,
        lambda df, *_: left_join_skewed_right(df, incidents, "incident_id", hot_keys),
    )
    return joined.select(
        *_DETAIL_COLUMNS, coalesce("status", unmatched_status).alias("status")
    )


def list_exposure_rules(code_lists: DataFrame) -> DataFrame:
    """List the incident type assigned by each exposure rule in the third-party flow."""
    condition = is_code("list_name", "exposure_rule") & is_code(
        "case_flow", MOTOR_THIRD_PARTY_FLOW
    )
    return code_lists.where(condition).select("rule_key", "case_flow", "incident_type")


def find_incident_pick_conflicts(exposures: DataFrame) -> DataFrame:
    """Find cases whose lowest incident ID differs from the incident of their lowest exposure ID.

    For these cases, the earlier linking policies pair an exposure with a sibling's incident.
    """
    min_by_exposure = min_struct("exposure_id", "incident_id")
    min_by_incident = min_struct("incident_id", "exposure_id")
    return (
        filter_by_case(filter_third_party_exposures(exposures), None)
        .groupBy("case_id")
        .agg(
            min_by_exposure["exposure_id"].alias("exposure_id"),
            min_by_exposure["incident_id"].alias("own_incident_id"),
            min_by_incident["incident_id"].alias("independent_incident_id"),
            min_by_incident["exposure_id"].alias("sibling_exposure_id"),
        )
        .where(~col("independent_incident_id").eqNullSafe(col("own_incident_id")))
    )
