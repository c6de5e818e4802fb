"""Audits of motor roles that require a vehicle incident: gaps, root causes and link checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from claimroles.audits.motor.expectations import (
    filter_motor_rules,
    join_motor_claims,
    join_reduced_contacts_to_rules,
)
from claimroles.audits.motor.exposures import (
    build_case_count_aggs,
    build_case_evidence,
    filter_third_party_exposures,
)
from claimroles.audits.references import get_case_records_by_kind, filter_by_case
from claimroles.audits.tracing import CLAIM_KEYS
from claimroles.domain import (
    HAS_VEHICLE_INCIDENT,
    MOTOR,
    MOTOR_THIRD_PARTY_CASE,
    NO_EXPOSURE,
    NO_VEHICLE_INCIDENT,
    VEHICLE_PROBLEMS,
)
from claimroles.functions.classify import (
    is_on_vehicle_incident,
    classify_vehicle_status,
)
from claimroles.functions.codes import is_code, is_code_if_given, is_yes, validate_code
from claimroles.functions.evidence import build_id_list
from claimroles.operators.groups import distinct_if, union_by_name
from claimroles.operators.joins import (
    with_match_flag,
    semi_join,
    lookup_join,
    spread_join,
    prefilter_for_join,
)
from claimroles.operators.lists import aggregate_with_lists, with_list_column
from claimroles.roles.contacts import (
    TYPE_CODES,
    hot_cases,
    find_hot_headers,
    with_own_case,
)
from claimroles.sources.staging import Staging

DROP_OFF_STAGES = {
    2: "the case's root has no motor claim",
    3: "the case has no summary",
    4: "the summary's third-party type is unknown",
    5: "the case is not in the case register",
    6: "the case has no current status",
    7: "nothing upstream is missing",
}

_EXPECTED_ROLE_COLUMNS = (
    "claim_id",
    *CLAIM_KEYS,
    "case_id",
    "header_id",
    *TYPE_CODES,
    "role",
)


def expected_roles(staging: Staging) -> DataFrame:
    """Return the distinct contacts whose rule assigns a vehicle role and requires an incident."""
    contacts = with_own_case(_get_vehicle_contacts(staging), staging)
    return (
        join_motor_claims(contacts, staging).select(*_EXPECTED_ROLE_COLUMNS).distinct()
    )


def gaps(staging: Staging) -> DataFrame:
    """Return the ``expected_roles`` on third-party cases with no vehicle incident, with the cause.

    Few cases have a problem, so contacts are filtered to those cases before the claim joins.
    """
    headers = staging.headers.select("header_id", "case_id")
    problem_cases, headers = prefilter_for_join(
        _find_problem_cases(staging), headers, "case_id"
    )
    headers = spread_join(headers, problem_cases, "case_id", hot=hot_cases(staging))
    contacts = _get_vehicle_contacts(staging)
    contacts = spread_join(
        contacts, headers, "header_id", hot=find_hot_headers(staging)
    )
    return (
        join_motor_claims(contacts, staging)
        .select(*_EXPECTED_ROLE_COLUMNS, "problem")
        .distinct()
    )


def summarize_gaps(role_gaps: DataFrame) -> DataFrame:
    """Count the affected rows, claims and cases by role and problem."""
    return role_gaps.groupBy("role", "problem").agg(
        count("*").alias("role_rows"),
        count_distinct("claim_ref").alias("claims"),
        count_distinct("case_id").alias("cases"),
    )


def list_gaps(
    role_gaps: DataFrame,
    staging: Staging,
    problem: str = NO_VEHICLE_INCIDENT,
    role: str | None = None,
) -> DataFrame:
    """List each claim, case and role with ``problem``, with its contacts and case exposures."""
    problem = validate_code("the problem", problem, VEHICLE_PROBLEMS)
    role_gaps = role_gaps.where(
        (col("problem") == problem) & is_code_if_given("role", role)
    )
    groups = aggregate_with_lists(
        role_gaps,
        [*CLAIM_KEYS, "case_id", "role"],
        [count("*").alias("contacts")],
        build_id_list("header_id"),
    ).withColumn("problem", lit(problem))
    exposures = filter_third_party_exposures(staging.exposures_motor)
    hot_keys = staging.hot_keys("exposures_motor", "case_id")
    report = with_list_column(
        groups, exposures, "case_id", build_case_evidence(), hot_keys
    )
    return report.fillna({"evidence": "the case has no exposure"})


def build_lost_case_funnel(role_gaps: DataFrame, staging: Staging) -> DataFrame:
    """Count cases with no exposure by their first missing upstream row (``DROP_OFF_STAGES``).

    A case with multiple roots or summaries can drop off at more than one stage. Its records are
    aggregated into boolean flags, which avoids materializing every combination.
    """
    exposure_gaps = role_gaps.where(col("problem") == NO_EXPOSURE)
    exposure_gaps, records = prefilter_for_join(
        exposure_gaps, staging.case_records, "case_id"
    )
    records = distinct_if(staging.has_many_copies("case_records"), records)
    records = semi_join(filter_by_case(records, None), exposure_gaps, "case_id")
    motor_claims = staging.claims.where(is_code("ltrim(product)", MOTOR.name))
    hot_root_cases = staging.hot_keys("case_records", "root_case_id")
    known_types = (
        staging.code_lists.where(is_code("list_name", "tp_type"))
        .select(col("type_code").alias("tp_type_code"), lit(True).alias("known_type"))
        .distinct()
    )
    is_registration = is_code("record_kind", MOTOR_THIRD_PARTY_CASE)
    is_summary = is_code("record_kind", "summary")
    flag_conditions = {
        "off_claim": is_registration & ~col("has_claim"),
        "on_claim": is_registration & col("has_claim"),
        "untyped": is_summary & isnull("known_type"),
        "typed": is_summary & isnotnull("known_type"),
        "in_register": is_code("record_kind", "case"),
        "has_status": is_code("record_kind", "status") & is_code("current_flag", "X"),
    }
    records = with_match_flag(
        records, motor_claims, "root_case_id", "has_claim", hot_root_cases
    )
    case_flags = (
        lookup_join(records, known_types, "tp_type_code", "left")
        .groupBy("case_id")
        .agg(
            *(
                (count_if(condition) > 0).alias(name)
                for name, condition in flag_conditions.items()
            )
        )
    )

    (
        missing_claim,
        has_claim,
        has_unknown_type,
        has_known_type,
        in_register,
        has_status,
    ) = map(col, flag_conditions)
    stages = array(
        when(missing_claim, 2),
        when(has_claim & ~has_unknown_type & ~has_known_type, 3),
        when(has_claim & has_unknown_type, 4),
        when(
            has_claim & has_known_type,
            when(~in_register, 5).when(~has_status, 6).otherwise(7),
        ),
    )
    return (
        case_flags.select(explode(array_compact(stages)).alias("stage"))
        .groupBy("stage")
        .agg(count("*").alias("cases"))
    )


def build_drop_off_stage_legend(spark: SparkSession) -> DataFrame:
    """Build a lookup table describing each ``stage`` of ``build_lost_case_funnel``."""
    descriptions = map_from_arrays(
        lit(list(DROP_OFF_STAGES)), lit(list(DROP_OFF_STAGES.values()))
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(descriptions))
        .toDF("stage", "meaning")
    )


def verify_vehicle_links(roles: DataFrame, staging: Staging) -> DataFrame:
    """Count traced vehicle roles with a missing or wrong link to their case's vehicle incident.

    Counts are per role. Roles on cases without third-party exposures are excluded.
    """
    exposures = filter_third_party_exposures(staging.exposures_motor)
    case_flags = exposures.groupBy("case_id").agg(
        bool_or(is_on_vehicle_incident()).alias("case_has_one")
    )
    vehicle_roles = roles.where(is_code("role", *MOTOR.vehicle_roles)).select(
        "claim_contact_id", "role", "case_id", "incident_id"
    )
    flagged_roles = with_match_flag(
        spread_join(vehicle_roles, case_flags, "case_id", hot=hot_cases(staging)),
        exposures.where(is_on_vehicle_incident()),
        ["case_id", "incident_id"],
        "is_right",
        hot_cases(staging),
    )
    return flagged_roles.groupBy("role").agg(
        count_if(isnull("incident_id") & col("case_has_one")).alias("missing_incident"),
        count_if(isnotnull("incident_id") & ~col("is_right")).alias("wrong_incident"),
    )


def _get_vehicle_contacts(staging: Staging) -> DataFrame:
    rules = filter_motor_rules(
        staging, is_yes("link_incident") & is_code("role", *MOTOR.vehicle_roles)
    )
    return join_reduced_contacts_to_rules(staging, rules.select(*TYPE_CODES, "role"))


def _find_problem_cases(staging: Staging) -> DataFrame:
    """Find registered third-party cases with no vehicle incident and classify the ``problem``."""
    registered_cases = get_case_records_by_kind(staging, MOTOR_THIRD_PARTY_CASE).select(
        "case_id", lit(True).alias("registered")
    )
    count_aggs = build_case_count_aggs()
    return (
        filter_by_case(
            union_by_name(
                [
                    filter_third_party_exposures(staging.exposures_motor),
                    registered_cases,
                ]
            ),
            None,
        )
        .groupBy("case_id")
        .agg(
            bool_or("registered").alias("registered"),
            *(agg.alias(name) for name, agg in count_aggs.items()),
        )
        .withColumn("problem", classify_vehicle_status(*count_aggs))
        .where(col("registered") & (col("problem") != HAS_VEHICLE_INCIDENT))
        .select("case_id", "problem")
    )
