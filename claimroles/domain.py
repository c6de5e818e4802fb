"""Domain constants for the migration: products, origins, roles and ID prefixes.

These values are fixed by the legacy and target systems. Anything a business analyst can
configure lives in the ``role_rules`` table instead.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Product:
    """Settings specific to a line of business."""

    name: str
    policyholder_type: int
    third_party_type: int
    role_id_prefix: str
    vehicle_roles: tuple[str, ...]
    """Roles that the target system accepts only on a vehicle incident."""
    exposure_abbreviations: tuple[tuple[str, str], ...]
    """Replacements that shorten an exposure ID inside a claimant's role ID."""


MOTOR = Product(
    name="motor",
    policyholder_type=44,
    third_party_type=55,
    role_id_prefix="mig:motorccr",
    vehicle_roles=(
        "repairshop",
        "hirecompany_adm",
        "thirdparty_adm",
        "tpinsurer_Adm",
        "recoveryagent",
    ),
    exposure_abbreviations=(("mig:motor_", ""),),
)
HOUSEHOLD = Product(
    name="household",
    policyholder_type=113,
    third_party_type=127,
    role_id_prefix="mig:hhccr",
    vehicle_roles=("thirdparty_adm", "tpinsurer_Adm", "recoveryagent"),
    exposure_abbreviations=(("mig:hhb", "b"), ("mig:hhc", "c"), ("mig:hhtp", "tp")),
)
PRODUCTS = (MOTOR, HOUSEHOLD)

# Roles that the target system requires regardless of the role rules.
INSURED = "insured"
REPORTER = "reporter"
CLAIMANT = "claimant"

HIRE_COMPANY = "hirecompany_adm"
ONCE_PER_INCIDENT_ROLES = ("recoveryagent", "tpinsurer_Adm")
ROLE_ID_LENGTH = 64

# Values of an exposure's loss party.
FIRST_PARTY_LOSS = "insured"
THIRD_PARTY_LOSS = "third_party"

# Origins of motor exposures.
THIRD_PARTY_VEHICLE = "TP_VEH"
THIRD_PARTY_HIRE = "TP_HIRE"
THIRD_PARTY_ORIGINS = (THIRD_PARTY_VEHICLE, "TP_INJ", "TP_PRO", THIRD_PARTY_HIRE)
OWN_DAMAGE = "AD"
OWN_INJURY = "PA"
ORIGINS_OF_FIRST_PARTY_KIND = {
    OWN_DAMAGE: (OWN_DAMAGE,),
    OWN_INJURY: (OWN_INJURY, "PA_PLUS"),
}

# Keywords in a rule's free-text exposure hint, highest priority first.
THIRD_PARTY_HINT = "THIRDPARTY"
OWN_INJURY_HINT = "ANCILLARY"
OWN_DAMAGE_HINT = "MOTOR AD"

# Vehicle incidents are identified by the exposure's incident type (motor) or the incident's subtype (household).
VEHICLE_INCIDENT_TYPE = "VehicleDamage"
VEHICLE_INCIDENT_SUBTYPE = "VehicleIncident"

# Household case numbers are not unique across case types; only ID prefixes distinguish the types.
HOUSEHOLD_THIRD_PARTY_PREFIX = "mig:hhtp"
HOUSEHOLD_INCIDENT_PREFIX = "mig:HH"
HOUSEHOLD_VEHICLE_INCIDENT_PREFIX = "mig:HH_veh"

# Case record types that register a third-party case, and the flow that creates the motor ones.
MOTOR_THIRD_PARTY_CASE = "motor_tp"
HOUSEHOLD_THIRD_PARTY_CASE = "household_tp"
MOTOR_THIRD_PARTY_FLOW = "GW MOTOR TP"

# Status codes for whether a case has an incident that a vehicle role can link to, and if not, why.
NO_EXPOSURE = "P1"
NO_INCIDENT = "P2"
NO_VEHICLE_INCIDENT = "P3"
HAS_VEHICLE_INCIDENT = "OK"
VEHICLE_PROBLEMS = (NO_EXPOSURE, NO_INCIDENT, NO_VEHICLE_INCIDENT)
