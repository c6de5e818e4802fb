"""Find household incident references that the target system would reject, and trace their source.

An *orphan* is an exposure or role whose non-null incident is not in the incident table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    rtrim,
)

from claimroles.audits.references import count_incident_references
from claimroles.audits.tracing import (
    CLAIM_KEYS,
    ROLE_DETAIL_COLUMNS,
    add_claim_keys_by_contact,
)
from claimroles.domain import HOUSEHOLD_INCIDENT_PREFIX
from claimroles.functions.ids import extract_id_prefix
from claimroles.operators.joins import (
    with_match_flag,
    anti_join,
    left_join_skewed_right,
    bloom_prefilter,
    spread_join,
    prepare_skew_join,
    prefilter_for_join,
)
from claimroles.operators.skew import (
    HotKeys,
    count_duplicates_if,
    expand_duplicates,
    join_with_collapsed_duplicates,
)
from claimroles.sources.staging import Staging

SAMPLE_ROWS = 20

_EXPOSURE_COLUMNS = ("case_id", "exposure_id", "loss_party", "incident_id")


def prefilter_referenced_incidents(staging: Staging) -> Staging:
    """Use a Bloom filter to drop most incidents that no household exposure references."""
    filtered_incidents = bloom_prefilter(
        staging.incidents, staging.exposures_household, "incident_id"
    )
    return (
        staging
        if filtered_incidents is staging.incidents
        else staging.replace(incidents=filtered_incidents)
    )


def profile_incident_id_patterns(staging: Staging) -> DataFrame:
    """Count exposures and incidents per ID prefix and subtype (null if untyped or not found)."""
    reference_counts = (
        staging.exposures_household.where(isnotnull("incident_id"))
        .groupBy("incident_id")
        .agg(count("*").alias("references"))
    )
    incident_counts = staging.incidents.groupBy("incident_id", "subtype").agg(
        count("*").alias("copies")
    )
    return (
        spread_join(reference_counts, incident_counts, "incident_id", "left")
        .groupBy(extract_id_prefix("incident_id").alias("id_shape"), "subtype")
        .agg(
            F.sum(col("references") * coalesce("copies", lit(1))).alias("exposures"),
            count("*").alias("incidents"),
        )
    )


def summarize_exposure_completeness(exposures: DataFrame) -> DataFrame:
    """Return one row counting all exposures and those with no incident for a role to link to."""
    return exposures.agg(
        count("*").alias("exposures"),
        F.sum(isnull("incident_id").cast("int")).alias("without_incident"),
    )


def sample(incidents: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first household incidents by ID, with an upper- or lower-case prefix."""
    incident_id = col("incident_id")
    is_household = incident_id.startswith(
        HOUSEHOLD_INCIDENT_PREFIX
    ) | incident_id.startswith(HOUSEHOLD_INCIDENT_PREFIX.lower())
    return (
        incidents.where(is_household).orderBy("incident_id", "subtype").limit(num_rows)
    )


def summarize_orphan_exposures(staging: Staging) -> DataFrame:
    """Count matched and unmatched incident references per loss party."""
    return count_incident_references(staging, "exposures_household", "loss_party")


def list_orphan_exposures(staging: Staging) -> DataFrame:
    """List the orphan exposures, with their claim where it is known."""
    claims = staging.counted("claims", staging.claims.select("claim_id", *CLAIM_KEYS))

    def join_orphans_to_claims(references: DataFrame, *_: str) -> DataFrame:
        orphans = _filter_orphans(references, staging)
        return left_join_skewed_right(
            orphans, claims, "claim_id", _get_hot_claim_keys(staging)
        )

    report = join_with_collapsed_duplicates(
        _has_many_duplicates(staging),
        _get_incident_references(staging),
        join_orphans_to_claims,
    )
    return report.select(*CLAIM_KEYS, *_EXPOSURE_COLUMNS)


def profile_orphan_prefixes(staging: Staging) -> DataFrame:
    """Count the rows of ``list_orphan_exposures`` per incident ID prefix and loss party."""
    claim_counts = staging.claims.groupBy("claim_id").agg(count("*").alias("copies"))
    references = count_duplicates_if(
        _has_many_duplicates(staging), _get_incident_references(staging), "uses"
    )
    orphans = _filter_orphans(references, staging)
    return (
        spread_join(
            orphans, claim_counts, "claim_id", "left", _get_hot_claim_keys(staging)
        )
        .groupBy(
            extract_id_prefix(rtrim("incident_id")).alias("id_prefix"), "loss_party"
        )
        .agg(F.sum(col("uses") * coalesce("copies", lit(1))).alias("exposures"))
    )


def find_orphan_roles(roles: DataFrame, staging: Staging) -> DataFrame:
    """Return the loaded roles whose incident is not in the incident table."""
    # All roles on a large case link to the same incident, so it can be a hot key here even if it
    # is rare among the exposures.
    linked_roles, hot_keys = prepare_skew_join(
        roles.where(isnotnull("incident_id")), "incident_id"
    )
    linked_roles, incidents = prefilter_for_join(
        linked_roles, staging.incidents, "incident_id"
    )
    return anti_join(linked_roles, incidents, "incident_id", hot_keys)


def summarize_orphan_roles(orphans: DataFrame) -> DataFrame:
    """Count ``find_orphan_roles`` rows and distinct missing incidents per role."""
    return orphans.groupBy("role").agg(
        count("*").alias("role_rows"), count_distinct("incident_id").alias("incidents")
    )


def count_inherited_orphans(orphans: DataFrame, staging: Staging) -> DataFrame:
    """Return one row counting orphan roles whose incident comes from an exposure, and the total."""
    orphan_counts = orphans.groupBy("incident_id").agg(count("*").alias("roles"))
    return with_match_flag(
        orphan_counts, staging.exposures_household, "incident_id", "explained"
    ).agg(
        expr("sum(if(explained, roles, 0)) AS explained_rows"),
        expr("ifnull(sum(roles), 0) AS orphan_rows"),
    )


def list_orphan_roles(orphans: DataFrame, staging: Staging) -> DataFrame:
    """List the traced ``find_orphan_roles`` rows with their claim."""
    report = add_claim_keys_by_contact(orphans.select(*ROLE_DETAIL_COLUMNS), staging)
    return expand_duplicates(report).select(*CLAIM_KEYS, *ROLE_DETAIL_COLUMNS)


def _get_incident_references(staging: Staging) -> DataFrame:
    exposures = staging.exposures_household.select("claim_id", *_EXPOSURE_COLUMNS)
    return exposures.where(isnotnull("incident_id"))


def _filter_orphans(references: DataFrame, staging: Staging) -> DataFrame:
    hot_keys = staging.hot_keys("exposures_household", "incident_id")
    return anti_join(references, staging.incidents, "incident_id", hot_keys)


def _has_many_duplicates(staging: Staging) -> bool:
    return staging.has_many_copies("exposures_household")


def _get_hot_claim_keys(staging: Staging) -> HotKeys | None:
    return staging.hot_keys("exposures_household", "claim_id")
