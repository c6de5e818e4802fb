"""The four linking policies. ``own_case`` is current; the others reproduce legacy loads.

own_case
    The rule's hint determines the link, which always points to the contact's own case.
claim_fallback
    Household links fall back from the contact's own case to the claim, regardless of role.
vehicle_fallback
    Household vehicle roles require a vehicle incident; other roles' exposures still fall back.
no_fallback
    Same as ``vehicle_fallback``, but without any fallback.

In all three legacy policies, a motor role takes precedence over the hint, and motor first-party
exposures are selected per claim.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from claimroles.domain import (
    HOUSEHOLD,
    MOTOR,
    OWN_DAMAGE_HINT,
    OWN_INJURY_HINT,
    THIRD_PARTY_HINT,
    Product,
)
from claimroles.functions.codes import is_code, contains_keyword
from claimroles.roles import picks
from claimroles.roles.linking import LinkField
from claimroles.sources.staging import Staging

_THIRD_PARTY_COLUMN_RENAMES = {
    "tp_exposure_id": "exposure_id",
    "tp_incident_id": "incident_id",
}


@dataclass(frozen=True)
class LinkingStrategy:
    """Defines how links are resolved for the rule-derived roles of one product."""

    product: Product
    route: Callable[[Product], tuple[Column, Column]]
    """Returns the ``LinkField`` for a rule's exposure and incident links; null means no link."""
    by_case: Callable[[Staging], DataFrame]
    by_claim: Callable[[Staging], DataFrame] | None = None
    """Returns claim-level fallback links, used when the contact's own case has none."""


@dataclass(frozen=True)
class LinkingPolicy:
    """A named pair of linking strategies, one for each product."""

    name: str
    motor: LinkingStrategy
    household: LinkingStrategy
    tells_household_cases_apart: bool = False
    """Whether a third party is claimant only on exposures of third-party cases with its case ID."""
    needs_one_exposure_per_case: bool = False
    """Whether the load fails if a single-exposure case has more than one exposure row."""


def _select_by_hint_then_role(product: Product) -> tuple[Column, Column]:
    exposure_field, incident_field = _select_by_role(product)
    return _select_exposure_by_hint(exposure_field), when(
        _has_hint(THIRD_PARTY_HINT), incident_field
    )


def _select_by_role_then_hint(product: Product) -> tuple[Column, Column]:
    return _select_by_role(
        product, other_exposure=_select_exposure_by_hint(lit(LinkField.EXPOSURE))
    )


def _select_by_role(
    product: Product, other_exposure: Column | LinkField = LinkField.EXPOSURE
) -> tuple[Column, Column]:
    is_vehicle_role = is_code("role", *product.vehicle_roles)
    return (
        when(is_vehicle_role, LinkField.VEHICLE_EXPOSURE).otherwise(other_exposure),
        when(is_vehicle_role, LinkField.VEHICLE_INCIDENT).otherwise(LinkField.INCIDENT),
    )


def _select_default_fields(_: Product) -> tuple[Column, Column]:
    return lit(LinkField.EXPOSURE), lit(LinkField.INCIDENT)


def _select_exposure_by_hint(third_party_field: Column) -> Column:
    return (
        when(_has_hint(THIRD_PARTY_HINT), third_party_field)
        .when(_has_hint(OWN_INJURY_HINT), LinkField.PA_EXPOSURE)
        .when(_has_hint(OWN_DAMAGE_HINT), LinkField.AD_EXPOSURE)
    )


def _has_hint(keyword: str) -> Column:
    return contains_keyword("exposure_hint", keyword)


def _get_motor_own_case_links(staging: Staging) -> DataFrame:
    links = picks.build_motor_case_links(staging.exposures_motor)
    return links.withColumnsRenamed(_THIRD_PARTY_COLUMN_RENAMES)


def _get_motor_independent_links(staging: Staging) -> DataFrame:
    links = picks.build_motor_independent_links(staging.exposures_motor)
    return links.withColumnsRenamed(_THIRD_PARTY_COLUMN_RENAMES)


def _get_motor_claim_links(staging: Staging) -> DataFrame:
    return picks.build_motor_claim_links(staging.exposures_motor)


def _get_household_claim_links(staging: Staging) -> DataFrame:
    return picks.build_household_claim_links(staging.exposures_household)


def _get_household_claim_exposure(staging: Staging) -> DataFrame:
    return _get_household_claim_links(staging).drop("incident_id")


MOTOR_ROLE_FIRST = LinkingStrategy(
    MOTOR,
    _select_by_role_then_hint,
    _get_motor_independent_links,
    _get_motor_claim_links,
)

OWN_CASE = LinkingPolicy(
    "own_case",
    motor=LinkingStrategy(MOTOR, _select_by_hint_then_role, _get_motor_own_case_links),
    household=LinkingStrategy(
        HOUSEHOLD, _select_by_hint_then_role, picks.household_third_party_links
    ),
    tells_household_cases_apart=True,
    needs_one_exposure_per_case=True,
)
CLAIM_FALLBACK = LinkingPolicy(
    "claim_fallback",
    motor=MOTOR_ROLE_FIRST,
    household=LinkingStrategy(
        HOUSEHOLD,
        _select_default_fields,
        picks.household_case_links,
        _get_household_claim_links,
    ),
)
VEHICLE_FALLBACK = LinkingPolicy(
    "vehicle_fallback",
    motor=MOTOR_ROLE_FIRST,
    household=LinkingStrategy(
        HOUSEHOLD,
        _select_by_role,
        picks.household_case_links,
        _get_household_claim_exposure,
    ),
)
NO_FALLBACK = LinkingPolicy(
    "no_fallback",
    motor=MOTOR_ROLE_FIRST,
    household=LinkingStrategy(HOUSEHOLD, _select_by_role, picks.household_case_links),
)
LEGACY_POLICIES = (CLAIM_FALLBACK, VEHICLE_FALLBACK, NO_FALLBACK)
POLICIES = {policy.name: policy for policy in (OWN_CASE, *LEGACY_POLICIES)}
