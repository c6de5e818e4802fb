"""Check whether loaded roles and their claims are ready to be sent downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from claimroles.domain import CLAIMANT, INSURED, REPORTER, ROLE_ID_LENGTH
from claimroles.functions.codes import is_code
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import (
    with_match_flag,
    anti_join,
    salted_join,
    spread_join,
)
from claimroles.operators.skew import find_hot_keys
from claimroles.roles.contacts import select_product_claims
from claimroles.sources.staging import Staging

# The only role columns that ``claim_readiness`` reads.
VALIDATED_COLUMNS = ("claim_contact_id", "role", "exposure_id", "incident_id")


def find_invalid_role_ids(loaded: DataFrame) -> DataFrame:
    """Return the loaded roles whose ID is null, duplicated or possibly truncated."""
    suspect_ids = (
        loaded.where(isnotnull("role_id"))
        .groupBy("role_id")
        .agg(count("*").alias("rows_with_id"))
        .where((col("rows_with_id") > 1) | (length("role_id") == ROLE_ID_LENGTH))
        .withColumn(
            "defect", when(col("rows_with_id") > 1, "shared").otherwise("at_limit")
        )
    )
    roles = loaded.select(
        "role_id", "claim_contact_id", "role", "policy_id", "exposure_id", "incident_id"
    )
    roles_without_id = roles.where(isnull("role_id")).withColumn(
        "defect", lit("missing")
    )
    return union_by_name([roles_without_id, salted_join(roles, suspect_ids, "role_id")])


def claim_readiness(loaded: DataFrame, staging: Staging) -> DataFrame:
    """Check that each claim has its mandatory roles and that its roles' incidents exist.

    Role and exposure statistics are unioned and summed by claim rather than joined on it, so a
    block claim is reduced map-side instead of skewing a join.
    """
    claim_lookup = staging.claim_contacts.select(
        "claim_contact_id", "claim_id"
    ).distinct()
    stats = union_by_name(
        [
            select_product_claims(staging).select(
                "claim_id", lit(1).alias("claim_rows")
            ),
            spread_join(
                _aggregate_claim_contact_stats(loaded, staging),
                claim_lookup,
                "claim_contact_id",
            ),
            _build_exposure_stats(loaded, staging),
        ]
    ).drop("claim_contact_id")
    count_columns = [column for column in stats.columns if column != "claim_id"]
    has_insured = col("insured_rows") > 0
    has_reporter = col("reporter_rows") > 0
    links_resolved = (col("orphan_roles") == 0) & (col("without_claimant") == 0)
    return (
        stats.fillna(0, count_columns)
        .groupBy("claim_id")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .where(col("claim_rows") > 0)
        .select(
            "claim_id",
            "role_rows",
            has_insured.alias("has_insured"),
            has_reporter.alias("has_reporter"),
            "orphan_roles",
            "exposures",
            "without_claimant",
            (has_insured & has_reporter & links_resolved).alias("ready"),
        )
    )


def _aggregate_claim_contact_stats(loaded: DataFrame, staging: Staging) -> DataFrame:
    orphans = anti_join(
        loaded.where(isnotnull("incident_id")).select(
            "claim_contact_id", "incident_id"
        ),
        staging.incidents,
        "incident_id",
        find_hot_keys(loaded, "incident_id"),
    )
    return (
        union_by_name([loaded.select("claim_contact_id", "role"), orphans])
        .groupBy("claim_contact_id")
        .agg(
            count("role").alias("role_rows"),
            count_if(is_code("role", INSURED)).alias("insured_rows"),
            count_if(is_code("role", REPORTER)).alias("reporter_rows"),
            count("incident_id").alias("orphan_roles"),
        )
    )


def _build_exposure_stats(loaded: DataFrame, staging: Staging) -> DataFrame:
    exposures = staging.all_exposures("claim_id", "exposure_id").distinct()
    claimants = loaded.where(is_code("role", CLAIMANT))
    return with_match_flag(exposures, claimants, "exposure_id", "claimed").select(
        "claim_id",
        lit(1).alias("exposures"),
        (~col("claimed")).cast("int").alias("without_claimant"),
    )
