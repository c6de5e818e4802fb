"""Helpers for exposure-to-incident references and case register lookups, for both products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from claimroles.functions.codes import is_code
from claimroles.operators.joins import spread_join
from claimroles.operators.skew import count_duplicates_if_skewed
from claimroles.sources.staging import Staging


def count_incident_references(
    staging: Staging, exposure_table: str, group_column: str
) -> DataFrame:
    """Count ``not_found``, ``found`` and total incident references by ``group_column``.

    A reference is counted once per matching incident row, which reveals duplicate incidents.
    """
    exposures = staging.table(exposure_table).select(
        "exposure_id", group_column, "incident_id"
    )
    references = count_duplicates_if_skewed(
        exposures.where(isnotnull("incident_id")), ["exposure_id"], "uses"
    )
    incident_counts = staging.incidents.groupBy("incident_id").agg(
        count("*").alias("copies")
    )
    hot_keys = staging.hot_keys(exposure_table, "incident_id")
    return (
        spread_join(references, incident_counts, "incident_id", "left", hot_keys)
        .groupBy(group_column)
        .agg(
            expr("sum(uses * ifnull(copies, 1)) AS with_incident"),
            expr("sum(if(copies IS NULL, uses, 0)) AS not_found"),
            expr("sum(uses * ifnull(copies, 0)) AS found"),
        )
    )


def get_case_records_by_kind(staging: Staging, kind: str) -> DataFrame:
    """Return the rows of one of the legacy tables unioned into ``case_records``."""
    return staging.case_records.where(is_code("record_kind", kind))


def filter_by_case(df: DataFrame, case_id: int | None) -> DataFrame:
    """Filter to one case, or to all rows with a non-null case ID if ``case_id`` is ``None``."""
    return df.where(
        isnotnull("case_id") if case_id is None else col("case_id") == case_id
    )
