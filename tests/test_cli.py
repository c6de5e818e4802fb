"""End-to-end CLI tests on the worked example."""

import csv
from pathlib import Path

import pyarrow.parquet as pq

from claimroles.cli import REPORTS
from claimroles.plans.packs import Report, save_pack
from claimroles.roles.target import read_roles
from tests.extracts import worked_example, write_table
from tests.helpers import FIXED_PARTITIONS, bag, settings


def test_every_report_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()

    assert [name for name in REPORTS if f"| `{name}` |" not in query_docs] == []


def test_blocked_load_fails_and_prints_duplicate_keys(run, tmp_path):
    folder = worked_example().exposure("tp23", 23).write(tmp_path)

    exit_code, output = run(f"load --input {folder} --target {tmp_path}/roles")

    assert exit_code == 1
    assert "hh_tp_case 23: 2 rows" in output
    assert not (tmp_path / "roles").exists()


def test_blocked_load_suggests_full_key_report_and_as_of_load_warns(
    spark, run, tmp_path
):
    extract = worked_example()
    for case_id in [*range(100, 130)] * 2:
        extract.exposure(f"tp{case_id}", case_id)
    command = f"load --input {extract.write(tmp_path)} --target {tmp_path}/roles"

    suggested_command = run(command)[1].rpartition("see: claimroles ")[2]

    assert run(f"{suggested_command} --save-to {tmp_path}/keys")[0] == 0
    saved_rows = spark.read.parquet(f"{tmp_path}/keys").collect()
    assert [row.key_value for row in saved_rows] == [
        str(case_id) for case_id in range(100, 130)
    ]
    exit_code, output = run(f"{command} --as-of 2100-01-01")
    assert (
        exit_code == 0
        and "warning: the lowest exposure was taken, but 30 case(s)" in output
    )


def test_reports_keep_declared_sort_order_across_part_files(
    spark, run, sample, tmp_path
):
    def read_sort_keys(folder):
        part_files = sorted(Path(tmp_path, folder).glob("*.parquet"))
        assert len(part_files) > 1
        rows = [
            row
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]
        return [(row["loss_party"] or "", row["claim_ref"] or "") for row in rows]

    report_name = "hh_orphan_exposure_list"
    shuffled_report = Report(
        lambda: REPORTS[report_name](spark, sample.folder).repartition(4)
    )
    save_pack(spark, "reports", {report_name: shuffled_report}, f"{tmp_path}/pack")
    with settings(spark, FIXED_PARTITIONS):
        run(f"report {report_name} --input {sample.folder} --save-to {tmp_path}/run")
        run(
            f"export-report {report_name} --output {tmp_path}/pack --save-to {tmp_path}/saved"
        )

    assert (
        read_sort_keys("run")
        == read_sort_keys("saved")
        == sorted(read_sort_keys("run"))
    )


def test_funnel_report_is_printed_with_legend(run, troubled):
    output = run(f"report motor_lost_case_funnel --input {troubled.folder}")[1]

    assert output.splitlines()[3] == "|5    |2    |"
    assert "stage 5: the case is not in the case register" in output


def test_bulk_load_merge_and_compact(spark, run, sample, tmp_path):
    path_args = f"--input {sample.folder} --target {tmp_path}"

    assert run(f"load {path_args} --as-of 2024-12-28")[0] == 0
    exit_code, output = run(f"merge {path_args} --since 2024-12-28")
    assert exit_code == 0 and "insert" in output
    compacted_dir = run(f"compact --target {tmp_path}")[1].strip()

    full_load_df = read_roles(spark, sample.target)
    assert bag(spark.read.parquet(compacted_dir).select(*full_load_df.columns)) == bag(
        full_load_df
    )


def test_audit_with_parameters(run, example, tmp_path):
    path_args = (
        f"--input {example.folder} --target {example.target} --output {tmp_path}"
    )

    exit_code, output = run(f"audit-household {path_args} --sample-rows 1 --show-ok")
    assert exit_code == 0 and "hh_incident_sample" in output
    output = run(f"export-report hh_incident_sample --output {tmp_path}")[1]
    assert "mig:HH_dw21" in output and "mig:HH_inj_tp23" not in output

    exit_code, output = run(f"audit-motor {path_args} --problem P9")
    assert exit_code == 1 and "the problem must be one of P1, P2, P3" in output


def test_report_is_saved_as_sorted_csv(run, example, tmp_path):
    command = f"report motor_case_detail --input {example.folder} --case-id 14"

    assert (
        run(f"{command} --save-to {tmp_path}/out --format csv --order-by origin")[0]
        == 0
    )

    [part_file] = Path(tmp_path, "out").glob("*.csv")
    origins = [
        row["origin"] for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert origins == ["TP_HIRE", "TP_INJ", "TP_VEH"]
    assert run(f"{command} --kind AD") == (
        1,
        "error: motor_case_detail does not take --kind\n",
    )


def test_streaming_commands_write_roles_links_and_orphan_counts(
    spark, run, example, tmp_path
):
    for table, rows in worked_example().rows.items():
        write_table(tmp_path / table / "0.parquet", table, rows)
    input_arg = f"--input {example.folder}"
    motor_dir = tmp_path / "exposures_motor"
    commands = [
        f"stream-roles {input_arg} --arrivals {tmp_path}/contacts --target {tmp_path}/roles",
        f"stream-links --arrivals {motor_dir} --target {tmp_path}/links --files-per-batch 1",
        f"stream-orphans {input_arg} --motor-arrivals {motor_dir} --target {tmp_path}/counts "
        f"--household-arrivals {tmp_path}/exposures_household",
    ]

    assert [run(command)[0] for command in commands] == [0, 0, 0]

    assert bag(read_roles(spark, f"{tmp_path}/roles")) == bag(
        read_roles(spark, example.target)
    )
    assert (
        "mig:motor_tp_hm14"
        in run(f"export --table case-links --target {tmp_path}/links")[1]
    )
    assert (
        "household" in run(f"export --table daily-counts --target {tmp_path}/counts")[1]
    )
