"""Export both audits for analysts, with each report globally sorted across its files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from claimroles.audits.motor.vehicles import build_drop_off_stage_legend
from claimroles.operators.groups import union_by_name
from claimroles.operators.ordering import with_file_positions, with_global_positions
from claimroles.plans.household_audit import (
    HouseholdParameters,
    build_household_reports,
)
from claimroles.plans.motor_audit import MotorParameters, build_motor_reports
from claimroles.plans.packs import Report, SavedPack, save_pack
from claimroles.plans.report_order import ENTRIES_SUFFIX, LIST_ORDER
from claimroles.session import run_concurrently
from claimroles.sources.publishing import Publication
from claimroles.sources.scratch import scratch_scope
from claimroles.sources.staging import Staging

FUNNEL_LEGEND = "motor_lost_case_funnel_legend"

_OUTPUT_KIND = "ordered reports"


def export_reports(
    staging: Staging,
    loaded: DataFrame,
    output: str,
    motor: MotorParameters = MotorParameters(),
    household: HouseholdParameters = HouseholdParameters(),
    cell_chars: int | None = None,
) -> SavedPack:
    """Save all 41 reports so that reading their files in name order gives the declared sort order.

    Internal reports, including the funnel legend, are stored separately from the analyst reports.
    A rerun replaces the entire export. The staging tables and loaded roles are not modified.

    If ``cell_chars`` is set, longer lists move to overflow tables, so group size is unlimited.
    """
    spark = staging.spark
    Publication(spark, output).version_to_replace(_OUTPUT_KIND)
    with scratch_scope(spark) as scratch:
        motor_reports, household_reports = run_concurrently(
            spark,
            [
                lambda: build_motor_reports(staging, loaded, motor, scratch),
                lambda: build_household_reports(staging, loaded, household, scratch),
            ],
        )
        legend = {
            FUNNEL_LEGEND: Report(
                lambda: build_drop_off_stage_legend(spark), internal=True
            )
        }
        reports = motor_reports | legend | household_reports
        return save_pack(
            spark,
            _OUTPUT_KIND,
            reports,
            output,
            across_files=True,
            cell_chars=cell_chars,
        )


def read_overflow_entries(export: SavedPack) -> DataFrame:
    """Return ``report``, ``list_id`` and ``entry`` from all overflow tables of an export."""
    report_names = [row.report for row in export.contents().collect()]
    overflow_dfs = [
        export.report(name).withColumn("report", lit(name.removesuffix(ENTRIES_SUFFIX)))
        for name in report_names
        if name.endswith(ENTRIES_SUFFIX)
    ]
    empty_df = export.spark.createDataFrame(
        [], "report string, list_id string, entry string"
    )
    return union_by_name([empty_df.limit(0), *overflow_dfs])


def build_sort_index(export: SavedPack) -> DataFrame:
    """Return the 1-based ``position`` and sort key values of each row in the exported lists."""
    index_df = with_global_positions(
        union_by_name(_select_sort_values(export, report) for report in LIST_ORDER),
        "report",
    )
    position = (col("position") + 1).alias("position")
    return index_df.select("report", position, "section", "situation", "claim_ref")


def _select_sort_values(export: SavedPack, report_name: str) -> DataFrame:
    section, situation, *_ = (*LIST_ORDER[report_name][:-1], "NULL", "NULL")
    return with_file_positions(
        export.report(report_name),
        lit(report_name).alias("report"),
        expr(f"string({section}) AS section"),
        expr(f"string({situation}) AS situation"),
        "claim_ref",
    )
