"""Report the cause of every link that a rule requests but the own-case load leaves null.

The audits check only vehicle and first-party roles, using looser criteria than the load. This
report covers all roles and reuses the load's routing and link targets, so it is always consistent
with the loaded rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimroles.domain import MOTOR
from claimroles.functions.codes import is_yes
from claimroles.roles.assembly import LOAD_TABLES, place, build_role_lookups
from claimroles.roles.linking import LinkField, with_case_links
from claimroles.roles.policies import OWN_CASE
from claimroles.roles.rule_roles import build_rule_link_targets
from claimroles.roles.rules import with_matching_rules
from claimroles.sources.staging import Staging

NO_ROUTE = "no_route"
NO_CASE = "no_case"
NO_EXPOSURE = "no_exposure"
NO_VEHICLE_INCIDENT = "no_vehicle_incident"
NO_INCIDENT = "no_incident"

_FIRST_PARTY_PICKS = (LinkField.AD_EXPOSURE, LinkField.PA_EXPOSURE)
_VEHICLE_PICKS = (LinkField.VEHICLE_EXPOSURE, LinkField.VEHICLE_INCIDENT)
_ROLE_HOLDER_COLUMNS = (
    "product",
    "claim_id",
    "claim_contact_id",
    "header_id",
    "case_id",
)


def find_unfilled_links(staging: Staging) -> DataFrame:
    """Return each distinct role with a null exposure or incident ``link``, and the first ``cause``.

    ``no_route``: the rule's hint can never produce that link, so the rule must be fixed.
    ``no_case``: the contact has no own case. ``no_exposure``: that case has no exposure of the
    hinted kind. ``no_vehicle_incident``: the role requires a vehicle incident and the case has
    none. ``no_incident``: the selected exposure references no incident. Duplicate keys do not
    cause the report to fail.
    """
    staging.open(*LOAD_TABLES)
    lookups = build_role_lookups(staging, OWN_CASE)
    link_targets = build_rule_link_targets(staging, OWN_CASE.motor, OWN_CASE.household)
    rules = lookups.rules.withColumn("requests", _build_link_requests())
    parties = with_matching_rules(
        place(staging.contacts, lookups), rules, "requests", distinct=True
    )
    requests = parties.select(*_ROLE_HOLDER_COLUMNS, inline(flatten("matches")))

    link_field = col("pick")
    exposure_field = when(link_field.isin(*_FIRST_PARTY_PICKS), link_field).otherwise(
        LinkField.EXPOSURE
    )
    cause = (
        when(link_field.isNull(), NO_ROUTE)
        .when(isnull("case_id"), NO_CASE)
        .when(get("offer", exposure_field).isNull(), NO_EXPOSURE)
        .when(link_field.isin(*_VEHICLE_PICKS), NO_VEHICLE_INCIDENT)
        .otherwise(NO_INCIDENT)
    )
    unfilled = with_case_links(requests, link_targets).where(
        get("offer", link_field).isNull()
    )
    return unfilled.select(
        *_ROLE_HOLDER_COLUMNS, "role", "link", cause.alias("cause")
    ).distinct()


def _build_link_requests() -> Column:
    """Build the array of links a rule requests, each with its source ``LinkField``, if any."""

    def build_request(link: str) -> Column:
        link_field = col("grant")[f"{link}_pick"]
        is_supported = (col("product") == MOTOR.name) | ~link_field.isin(
            *_FIRST_PARTY_PICKS
        )
        request = struct(
            "role",
            lit(link).alias("link"),
            when(is_supported, link_field).alias("pick"),
        )
        return when(is_yes(f"link_{link}") & isnotnull("role"), request)

    return array_compact(array(build_request("exposure"), build_request("incident")))
