"""Schema definitions and validation for the staging tables and the loaded roles."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from claimroles.errors import SchemaError

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STAGING_SCHEMAS = {
    "claims": build_schema(
        claim_id=TEXT, claim_ref=TEXT, root_case_id=BIGINT, product=TEXT
    ),
    "contacts": build_schema(
        contact_id=TEXT,
        product=TEXT,
        header_id=BIGINT,
        root_case_id=BIGINT,
        claim_ref=TEXT,
        header_type_code=INT,
        link_id=BIGINT,
        link_type_code=INT,
        created_at=TIMESTAMP,
    ),
    "claim_contacts": build_schema(
        claim_contact_id=TEXT, contact_id=TEXT, claim_id=TEXT
    ),
    "headers": build_schema(header_id=BIGINT, case_id=BIGINT, header_type_code=INT),
    "exposures_motor": build_schema(
        exposure_id=TEXT,
        claim_id=TEXT,
        claim_ref=TEXT,
        case_id=BIGINT,
        origin=TEXT,
        loss_party=TEXT,
        incident_id=TEXT,
        incident_type=TEXT,
        created_at=TIMESTAMP,
    ),
    "exposures_household": build_schema(
        exposure_id=TEXT,
        claim_id=TEXT,
        case_id=BIGINT,
        loss_party=TEXT,
        incident_id=TEXT,
        created_at=TIMESTAMP,
    ),
    "incidents": build_schema(incident_id=TEXT, subtype=TEXT),
    "selected_risks": build_schema(
        root_case_id=BIGINT, policy_key=BIGINT, risk_id=TEXT
    ),
    "risk_units": build_schema(policy_key=BIGINT, risk_id=TEXT, coverable_type=TEXT),
    "case_records": build_schema(
        case_id=BIGINT,
        record_kind=TEXT,
        root_case_id=BIGINT,
        case_type=TEXT,
        tp_type_code=INT,
        current_flag=TEXT,
    ),
    "role_rules": build_schema(
        product=TEXT,
        header_type_code=INT,
        link_type_code=INT,
        coverable_type=TEXT,
        role=TEXT,
        link_policy=TEXT,
        link_exposure=TEXT,
        link_incident=TEXT,
        exposure_hint=TEXT,
    ),
    "code_lists": build_schema(
        list_name=TEXT,
        type_code=INT,
        label=TEXT,
        rule_key=TEXT,
        case_flow=TEXT,
        incident_type=TEXT,
    ),
}

CONTACT_ROLES = build_schema(
    role_id=TEXT,
    claim_ref=TEXT,
    active=INT,
    claim_contact_id=TEXT,
    exposure_id=TEXT,
    incident_id=TEXT,
    policy_id=TEXT,
    role=TEXT,
)
# Stored roles also record their source contact row, to resolve conflicts with late-arriving rows.
STORED_ROLES = StructType(
    [*CONTACT_ROLES, *build_schema(header_id=BIGINT, product=TEXT)]
)


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type.

    Extra columns are allowed. UTC-adjusted timestamps are also accepted, because some extract
    tools cannot write any other kind.
    """
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif field.dataType != (
            TIMESTAMP if actual_type == TimestampType() else actual_type
        ):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
