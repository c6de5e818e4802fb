"""Business classifications of contact, exposure and incident rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from claimroles import domain
from claimroles.domain import HOUSEHOLD, MOTOR, Product
from claimroles.functions.codes import is_code


def map_by_product(get_value: Callable[[Product], Column | str | int]) -> Column:
    """Map each row's canonical ``product`` column to ``get_value`` of that product."""
    product = col("product")
    return when(product == MOTOR.name, get_value(MOTOR)).when(
        product == HOUSEHOLD.name, get_value(HOUSEHOLD)
    )


def is_policyholder() -> Column:
    """Return whether a contact is the policyholder."""
    return _has_header_type(lambda product: product.policyholder_type)


def is_third_party() -> Column:
    """Return whether a contact is the other party in a third-party case."""
    return _has_header_type(lambda product: product.third_party_type)


def _has_header_type(get_type_code: Callable[[Product], int]) -> Column:
    code = col("header_type_code")
    # The first predicate is implied by the second, but only the first supports predicate pushdown.
    return code.isin([get_type_code(p) for p in domain.PRODUCTS]) & (
        code == map_by_product(get_type_code)
    )


def is_motor_third_party_exposure() -> Column:
    """Return whether a motor exposure belongs to a third-party case."""
    return is_code("origin", *domain.THIRD_PARTY_ORIGINS)


def is_household_third_party_exposure() -> Column:
    """Return whether a household exposure belongs to a third-party case."""
    return col("exposure_id").startswith(domain.HOUSEHOLD_THIRD_PARTY_PREFIX)


def is_on_vehicle_incident() -> Column:
    """Return whether a motor exposure has an incident ID and a vehicle damage incident type."""
    return col("incident_id").isNotNull() & is_code(
        "incident_type", domain.VEHICLE_INCIDENT_TYPE
    )


def has_vehicle_subtype() -> Column:
    """Return whether a row of the incident table is a vehicle incident."""
    return is_code("subtype", domain.VEHICLE_INCIDENT_SUBTYPE)


def classify_first_party_kind() -> Column:
    """Classify a motor exposure as ``AD`` (own damage), ``PA`` (own injury) or null."""
    origins_by_kind = domain.ORIGINS_OF_FIRST_PARTY_KIND.items()
    return coalesce(
        *(when(is_code("origin", *origins), kind) for kind, origins in origins_by_kind)
    )


def has_claim_scope(exposures: DataFrame) -> Column:
    """Return whether a motor or household exposure can affect contacts outside its own case."""
    is_first_party = is_code("loss_party", domain.FIRST_PARTY_LOSS)
    is_motor = "origin" in exposures.columns
    return (
        is_first_party | classify_first_party_kind().isNotNull()
        if is_motor
        else is_first_party
    )


def classify_vehicle_status(
    exposure_count_col: str, incident_count_col: str, vehicle_count_col: str
) -> Column:
    """Classify a case by the first zero among its exposure, incident and vehicle incident counts."""
    return (
        when(col(exposure_count_col) == 0, domain.NO_EXPOSURE)
        .when(col(incident_count_col) == 0, domain.NO_INCIDENT)
        .when(col(vehicle_count_col) == 0, domain.NO_VEHICLE_INCIDENT)
        .otherwise(domain.HAS_VEHICLE_INCIDENT)
    )
