"""The skew-prone keys of each staging table, listed together so one sample can profile them all."""

from dataclasses import replace

from pyspark.sql import DataFrame

from claimroles.domain import FIRST_PARTY_LOSS, THIRD_PARTY_LOSS
from claimroles.operators.skew import HotKeys, sample_hot_keys

DUPLICATE_KEY = "copies"
FIRST_PARTY_CLAIM = "first_party_claim"
THIRD_PARTY_CASE = "third_party_case"


def _build_key_exprs(*columns: str, **named_exprs: str) -> dict[str, str]:
    return {column: column for column in columns} | named_exprs


_EXPOSURE_KEY_EXPRS = _build_key_exprs("case_id", "claim_id", "incident_id") | {
    DUPLICATE_KEY: "exposure_id",
    FIRST_PARTY_CLAIM: f"if(lower(rtrim(loss_party)) = '{FIRST_PARTY_LOSS}', claim_id, NULL)",
    THIRD_PARTY_CASE: f"if(lower(rtrim(loss_party)) = '{THIRD_PARTY_LOSS}', case_id, NULL)",
}
# A contact with a null in either key never joins to a claim contact, so it is not counted as a
# duplicate.
_CONTACT_KEY_EXPR = "string(root_case_id) || ':' || contact_id"
_KEY_EXPRS_BY_TABLE = {
    "contacts": _build_key_exprs("root_case_id", "header_id", copies=_CONTACT_KEY_EXPR),
    "claims": _build_key_exprs(copies="xxhash64(claim_ref, root_case_id)"),
    "claim_contacts": _build_key_exprs("claim_id", copies="claim_contact_id"),
    "headers": _build_key_exprs("case_id"),
    "exposures_motor": _EXPOSURE_KEY_EXPRS,
    "exposures_household": _EXPOSURE_KEY_EXPRS,
    "incidents": _build_key_exprs(copies="incident_id"),
    "selected_risks": _build_key_exprs(
        copies="xxhash64(root_case_id, policy_key, risk_id)"
    ),
    "risk_units": _build_key_exprs(copies="xxhash64(policy_key, risk_id)"),
    "case_records": _build_key_exprs("root_case_id", copies="case_id"),
}


def profile_key_skew(table_name: str, df: DataFrame) -> dict[str, HotKeys | None]:
    """Sample a staging table and return its hot keys by column or expression name."""
    sampled_hot_keys = sample_hot_keys(
        df, list(_KEY_EXPRS_BY_TABLE[table_name].values())
    )
    return {
        name: hot_keys and replace(hot_keys, column=name)
        for name, hot_keys in zip(_KEY_EXPRS_BY_TABLE[table_name], sampled_hot_keys)
    }
