"""Sort order definitions for each report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from claimroles.operators.ordering import sort_globally
from claimroles.sources.scratch import keep

ENTRIES_SUFFIX = "_entries"

_BY_LIST = ("list_id", "entry")
_BY_CLAIM = ("claim_ref",)
_BY_ROLE_AND_CLAIM = ("role", "claim_ref")
_BY_CASE = ("case_id", "exposure_id")

# Sort keys for the list reports that analysts review claim by claim.
LIST_ORDER = {
    "motor_shared_role_list": _BY_CLAIM,
    "motor_hire_role_mislinked": _BY_CLAIM,
    "motor_hire_without_contact": _BY_CLAIM,
    "motor_hire_contact_without_exposure": _BY_CLAIM,
    "motor_first_party_ambiguous_list": _BY_CLAIM,
    "motor_vehicle_gap_list": _BY_ROLE_AND_CLAIM,
    "motor_shared_incident_roles": _BY_ROLE_AND_CLAIM,
    "motor_non_hire_on_hire_list": _BY_ROLE_AND_CLAIM,
    "motor_vehicle_role_on_hire_incident": _BY_ROLE_AND_CLAIM,
    "motor_first_party_missing_list": _BY_ROLE_AND_CLAIM,
    "hh_orphan_role_list": _BY_ROLE_AND_CLAIM,
    "hh_shared_role_list": _BY_ROLE_AND_CLAIM,
    "hh_orphan_exposure_list": ("loss_party", "claim_ref"),
    "hh_cases_without_exposure": ("case_type", "claim_ref"),
    "hh_vehicle_situation_list": ("role", "situation", "claim_ref"),
}
# A "-" prefix sorts the column in descending order.
REPORT_ORDER = LIST_ORDER | {
    "motor_incident_type_profile": ("origin", "incident_type"),
    "motor_untyped_incidents": ("origin",),
    "motor_vehicle_gap_summary": ("problem", "-role_rows"),
    "motor_case_detail": _BY_CASE,
    "motor_shared_role_summary": ("-shared_groups",),
    "motor_non_hire_on_hire_summary": ("-role_rows",),
    "motor_lost_case_funnel": ("-cases",),
    "motor_orphan_incident_summary": ("-not_found",),
    "motor_case_incident_check": _BY_CASE,
    "motor_exposure_rule_listing": ("rule_key",),
    "motor_first_party_missing_summary": ("kind", "-role_rows"),
    "motor_first_party_ambiguous_summary": ("kind",),
    "motor_first_party_link_proof": ("kind", "role"),
    "motor_first_party_incident_rules": ("exposure_hint", "role"),
    "motor_first_party_shared_roles": ("-shared_groups",),
    "motor_vehicle_link_proof": ("role",),
    "hh_incident_shape_profile": ("-exposures",),
    "hh_orphan_exposure_summary": ("-not_found",),
    "hh_orphan_prefix_profile": ("-exposures",),
    "hh_incident_sample": ("incident_id", "subtype"),
    "hh_orphan_role_summary": ("-role_rows",),
    "hh_vehicle_situation_summary": ("role", "situation"),
    "hh_case_detail": _BY_CASE,
    "hh_shared_role_summary": ("-shared_groups",),
    "sign_off": ("check_name",),
    "blocking_keys": ("check_name", "key_value"),
}


def sort_keys(report_name: str) -> list[Column]:
    """Return a report's sort expressions, or an empty list if it has no defined order."""
    keys = (
        _BY_LIST
        if report_name.endswith(ENTRIES_SUFFIX)
        else REPORT_ORDER.get(report_name, ())
    )
    return [desc(key[1:]) if key.startswith("-") else asc(key) for key in keys]


def sort_report(report_name: str, df: DataFrame) -> DataFrame:
    """Sort a report globally by its sort keys, if any, into partitions of roughly equal size.

    The input is materialised first so that sampling for range partitioning does not recompute it.
    """
    return sort_globally(keep(df), *keys) if (keys := sort_keys(report_name)) else df
