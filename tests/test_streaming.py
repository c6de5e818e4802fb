"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimroles.errors import SchemaError
from claimroles.plans.load import load_roles
from claimroles.roles.target import read_roles
from claimroles.sources.publishing import Publication
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging
from claimroles.streaming.arrivals import read_landing_stream
from claimroles.streaming.case_links import case_link_table, maintain_case_links
from claimroles.streaming.contact_roles import maintain_contact_roles
from claimroles.streaming.orphan_incidents import (
    count_batch,
    daily_count_table,
    maintain_daily_counts,
    references_in,
)
from tests.extracts import Extract, make_messy_extract, worked_example, write_table
from tests.helpers import (
    NO_BROADCAST,
    Stopped,
    bag,
    get_reference_rows,
    settings,
    get_downstream_operators,
)


def land_files(spark, folder: Path, table: str, *files: list[dict]):
    """Write files to a table's landing folder and return a stream reading one file per batch."""
    landing = folder / table
    for rows in files:
        write_table(landing / f"{len(list(landing.glob('*')))}.parquet", table, rows)
    return read_landing_stream(spark, table, str(landing), files_per_batch=1)


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a stream, fail it right after its nth publish, then restart it and run to completion.

    Spark has not committed the batch at that point, so it is replayed against a table that
    already contains it.
    """

    def run(start_query, fail_after: int) -> None:
        original_publish = Publication.publish
        published = []

        def publish_then_fail(*args):
            published.append(original_publish(*args))
            if len(published) == fail_after:
                raise Stopped
            return published[-1]

        with monkeypatch.context() as patch:
            patch.setattr(Publication, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.usefixtures("with_and_without_narrowing")
def test_stream_continues_from_full_load(spark, example, tmp_path):
    staging = read_staging(spark, example.folder)
    target = str(tmp_path / "roles")
    loaded = bag(load_roles(staging, target))
    by_header = {row["header_id"]: row for row in worked_example().rows["contacts"]}
    winner = by_header[151] | {"header_id": 7}
    loser = by_header[244] | {"header_id": 999}
    contacts = land_files(spark, tmp_path, "contacts", [winner, loser, by_header[100]])

    maintain_contact_roles(contacts, staging, target).awaitTermination()

    current = bag(read_roles(spark, target))
    assert [row[0] for row in loaded - current] == ["mig:motorccr151_thirdparty_adm"]
    assert [row[0] for row in current - loaded] == ["mig:motorccr7_thirdparty_adm"]


def test_streaming_case_links_match_batch_result(
    spark, messy, tmp_path, run_with_a_stop
):
    rows = make_messy_extract().rows["exposures_motor"]
    exposures = land_files(spark, tmp_path, "exposures_motor", *split_into_thirds(rows))
    target = f"{tmp_path}/links"

    run_with_a_stop(lambda: maintain_case_links(exposures, target), fail_after=3)

    expected = get_reference_rows(messy.folder, "pick_motor_case_links")
    assert bag(case_link_table(spark, target).read()) == expected


def test_late_row_promotes_previously_unselected_exposure(spark, tmp_path):
    extract = Extract().claim(1, "motor").exposure("tp_a", 5, "TP_INJ", "inj")
    extract.exposure("tp_veh", 5, "TP_VEH", "veh").exposure(
        "tp_hm", 5, "TP_HIRE", "veh", True
    )
    *early_rows, late_row = extract.rows["exposures_motor"]

    def ingest_and_get_vehicle_exposure(rows):
        exposures = land_files(spark, tmp_path, "exposures_motor", rows)
        maintain_case_links(exposures, f"{tmp_path}/links").awaitTermination()
        [links] = case_link_table(spark, f"{tmp_path}/links").read().collect()
        return links.vehicle_exposure_id

    assert ingest_and_get_vehicle_exposure(early_rows) is None
    assert ingest_and_get_vehicle_exposure([late_row]) == "mig:motor_tp_veh"


def test_daily_counts_include_each_row_exactly_once_by_event_date(
    spark, messy, tmp_path, run_with_a_stop
):
    rows = make_messy_extract().rows
    rows["exposures_motor"].append(
        {"exposure_id": "late", "created_at": datetime(2001, 1, 1, 23)}
    )
    motor, household = (
        land_files(spark, tmp_path, table, *split_into_thirds(rows[table]))
        for table in ("exposures_motor", "exposures_household")
    )
    incidents = read_staging(spark, messy.folder).incidents
    target = f"{tmp_path}/counts"

    run_with_a_stop(
        lambda: maintain_daily_counts(motor, household, incidents, target), 2
    )

    known_ids = {row["incident_id"] for row in rows["incidents"]} | {None}
    ids_by_product_day = {}
    for product in ("motor", "household"):
        for row in rows[f"exposures_{product}"]:
            day = row["created_at"] and row["created_at"].date()
            ids_by_product_day.setdefault((product, day), []).append(
                row.get("incident_id")
            )
    expected = Counter(
        (
            *key,
            len(ids),
            ids.count(None),
            sum(incident_id not in known_ids for incident_id in ids),
        )
        for key, ids in ids_by_product_day.items()
    )
    assert ("motor", date(2001, 1, 1), 1, 1, 0) in expected
    assert bag(daily_count_table(spark, target).read()) == expected


def test_files_from_another_table_are_rejected(spark, tmp_path):
    write_table(tmp_path / "0.parquet", "claims", [])

    with pytest.raises(
        SchemaError, match="table contacts: column contact_id is missing"
    ):
        read_landing_stream(spark, "contacts", str(tmp_path))


@pytest.mark.parametrize(
    ("column", "fault"),
    [("unknown", "incident_id is missing"), ("case_id", "case_id is string")],
)
def test_invalid_late_file_fails_each_stream_before_it_is_processed(
    spark, example, tmp_path, column, fault
):
    rows = worked_example().rows
    staging = read_staging(spark, example.folder)
    motor, household = (
        land_files(spark, tmp_path / "landing zone", table, rows[table])
        for table in ("exposures_motor", "exposures_household")
    )
    streams = {
        f"{tmp_path}/links": partial(maintain_case_links, motor),
        f"{tmp_path}/counts": partial(
            maintain_daily_counts, motor, household, staging.incidents
        ),
    }
    # Deliberately break the late file's schema by writing incident_id under another column name.
    landing = tmp_path / "landing zone" / "exposures_motor"
    table = pq.read_table(landing / "0.parquet")
    invalid_table = table.drop({"incident_id", column} & {*table.column_names})
    pq.write_table(
        invalid_table.append_column(column, table["incident_id"]), landing / "1.parquet"
    )

    for target, start_query in streams.items():
        with pytest.raises(
            StreamingQueryException, match=f"table exposures_motor: column {fault}"
        ):
            start_query(target).awaitTermination()
        assert Publication(spark, target).current().number == 1


def test_micro_batch_filters_incidents_before_any_shuffle(spark, sample):
    staging = read_staging(spark, sample.folder)
    batch = staging.exposures_motor.where("case_id % 100 = 0").selectExpr(
        "*", "'motor' AS product"
    )

    with settings(spark, NO_BROADCAST):
        counts = count_batch(keep(references_in(batch)), staging.incidents)
        [operators] = get_downstream_operators("incidents", counts)

    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
