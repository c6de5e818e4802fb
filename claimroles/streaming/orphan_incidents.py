"""Monitor streamed exposures for null and dangling incident references, by creation date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from claimroles.domain import HOUSEHOLD, MOTOR
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import with_match_flag, semi_join_stored
from claimroles.sources.schemas import BIGINT, TEXT, build_schema
from claimroles.sources.views import ViewSyncedTable
from claimroles.streaming.arrivals import SOURCE_FILE, start_upserts

DAILY_COUNTS = build_schema(
    product=TEXT,
    created_on=DateType(),
    exposures=BIGINT,
    without_incident=BIGINT,
    not_found=BIGINT,
)
_DAILY_KEY = ("product", "created_on")


def daily_count_table(spark: SparkSession, target: str) -> ViewSyncedTable:
    """Return the table of counts per product and day, which is small enough for one bucket."""
    return ViewSyncedTable(
        spark, target, "daily incident counts", DAILY_COUNTS, _DAILY_KEY, buckets=1
    )


def maintain_daily_counts(
    motor: DataFrame,
    household: DataFrame,
    incidents: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``daily_count_table`` from the two exposure streams.

    Each micro-batch is added to the running totals, and the table (one row per product and day)
    is overwritten. The batch ID is recorded in the same commit, so replays are idempotent.
    """
    spark = incidents.sparkSession
    table = daily_count_table(spark, target)
    table.version_to_change()
    table.update_views()
    exposures = union_by_name(
        df.withColumn("product", lit(product.name))
        for product, df in ((MOTOR, motor), (HOUSEHOLD, household))
    )
    input_columns = ("product", "incident_id", "created_at", SOURCE_FILE)
    exposures = exposures.select(
        *(column for column in input_columns if column in exposures.columns)
    )

    def upsert(reference_counts: DataFrame, batch_id: int) -> None:
        version = table.version_to_change()
        run_id = f"batch {batch_id}"
        if version.run != run_id:
            counts = table.read(version).unionByName(
                count_batch(reference_counts, incidents)
            )
            table.replace(_sum_daily_counts(counts), run_id, after=version)

    sources = [motor, household]
    return start_upserts(
        exposures, upsert, table.location, every, sources, references_in
    )


def references_in(exposures: DataFrame, *more_keys: str) -> DataFrame:
    """Count the references to each incident per product and day.

    This collapses a heavily repeated placeholder ID to one row per product and day.
    """
    dated_df = exposures.withColumn("created_on", col("created_at").cast("date"))
    return dated_df.groupBy(*_DAILY_KEY, "incident_id", *more_keys).agg(
        count("*").alias("uses")
    )


def count_batch(reference_counts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute daily count increments from a batch's materialized ``references_in`` result.

    Incidents are filtered first, so only the referenced ones are shuffled or broadcast.
    """
    referenced_df = semi_join_stored(
        incidents.select("incident_id"), reference_counts, "incident_id"
    )
    return with_match_flag(
        reference_counts, referenced_df, "incident_id", "found"
    ).selectExpr(
        *_DAILY_KEY,
        "uses AS exposures",
        "if(incident_id IS NULL, uses, 0) AS without_incident",
        "if(incident_id IS NULL OR found, 0, uses) AS not_found",
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    totals = [
        F.sum(column).alias(column)
        for column in counts.columns
        if column not in _DAILY_KEY
    ]
    return counts.groupBy(*_DAILY_KEY).agg(*totals)
