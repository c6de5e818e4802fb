"""Distinguish misspelt incident IDs from incidents that were never staged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from claimroles.functions.ids import normalize_id
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import salted_join
from claimroles.sources.staging import Staging


def match_misspelt_incidents(loaded: DataFrame, staging: Staging) -> DataFrame:
    """Return each exposure incident ID missing from the incident table, with its likely match.

    A staged incident is a candidate if ``normalize_id`` gives the same value for both IDs.
    References are unioned and aggregated rather than joined, so a placeholder ID on a third of
    all rows is reduced map-side instead of skewing a join.
    """
    references = union_by_name(
        [
            staging.all_exposures("incident_id").withColumn("exposure", lit(True)),
            loaded.select("incident_id", lit(True).alias("role")),
            staging.incidents.select("incident_id", lit(True).alias("staged")),
        ]
    )
    missing_ids = (
        references.where(isnotnull("incident_id"))
        .groupBy("incident_id")
        .agg(
            *(
                count(source).alias(f"{source}_rows")
                for source in ("exposure", "role", "staged")
            )
        )
        .where((col("exposure_rows") > 0) & (col("staged_rows") == 0))
    )
    normalized_id = normalize_id("incident_id").alias("plain")
    candidates = staging.incidents.groupBy(normalized_id).agg(
        count_distinct("incident_id").alias("candidates"),
        F.min("incident_id").alias("lowest"),
    )
    matched = salted_join(
        missing_ids.select("*", normalized_id), candidates, "plain", "left"
    )
    candidate_count = coalesce("candidates", lit(0))
    status = when(candidate_count == 0, "not_staged").when(
        candidate_count == 1, "misspelt"
    )
    return matched.select(
        "incident_id",
        status.otherwise("ambiguous").alias("status"),
        candidate_count.alias("candidates"),
        when(candidate_count == 1, col("lowest")).alias("matched_incident_id"),
        "exposure_rows",
        "role_rows",
    )
