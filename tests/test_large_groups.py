"""Tests for very large groups: lists stay complete and hot keys do not skew a single task."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimroles.assessment import readiness
from claimroles.assessment.acceptance import add_fault_column, add_acceptance_status
from claimroles.assessment.misspellings import match_misspelt_incidents
from claimroles.audits.household import cases, incidents
from claimroles.audits.household import shared as household_shared
from claimroles.audits.motor import exposures, first_party, hire, shared, vehicles
from claimroles.audits.sharing import join_shared_groups
from claimroles.audits.tracing import decode_roles, trace_roles, add_claim_ids
from claimroles.domain import HOUSEHOLD, MOTOR
from claimroles.functions.evidence import build_id_list
from claimroles.operators import components
from claimroles.operators.joins import BROADCAST_BYTES_KEY
from claimroles.operators.lists import aggregate_with_lists
from claimroles.operators.long_lists import long_lists_aside
from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.plans.packs import Report, save_pack
from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.contacts import contact_base
from claimroles.roles.increments import find_claim_contacts
from claimroles.roles.mandatory import third_party_claimants
from claimroles.roles.policies import OWN_CASE
from claimroles.roles.rule_roles import linked_rule_roles
from claimroles.sources.schemas import CONTACT_ROLES, STAGING_SCHEMAS
from claimroles.sources.scratch import Scratch, keep
from claimroles.sources.staging import read_staging
from tests.extracts import make_extract_with_default_rules
from tests.helpers import FIXED_PARTITIONS, bag, largest_task_share, settings

GROUP_SIZE = 4000
ROWS = 40_000
NOTHING_BROADCAST = FIXED_PARTITIONS | {BROADCAST_BYTES_KEY: "0"}
UNSALTED = NOTHING_BROADCAST | {HOT_KEY_ROWS_KEY: str(10 * ROWS)}


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return staging data with one ``GROUP_SIZE`` group per list, and its traced roles."""
    extract = make_extract_with_default_rules()
    header_ids = iter(range(1000, 10**6))

    def add_contact_group(header_type, case):
        for _ in range(GROUP_SIZE):
            extract.contact(next(header_ids), header_type, case)

    extract.claim(1, "motor").contact(10, 61, case=11).contact(11, 55, case=12).contact(
        12, 70, 1
    )
    extract.exposure("tp_veh", 11, "TP_VEH", "a", True).exposure(
        "tp_hm", 12, "TP_HIRE", "b", True
    )
    extract.exposure("tp_one", 13, "TP_VEH", "c", vehicle=True)
    for i in range(GROUP_SIZE):
        extract.exposure(f"tp_hm{i}", 11, "TP_HIRE").exposure(f"ad{i}", None, "AD")
        extract.exposure(f"tp_veh{i}", 12, "TP_VEH", f"veh{i}", vehicle=True)
        extract.exposure(f"tp_inj{i}", 14, "TP_INJ", "inj", staged=False)
    for header_type, case in ((60, 13), (61, 13), (60, 14)):
        add_contact_group(header_type, case)
    extract.add("case_records", case_id=14, record_kind="motor_tp").claim(2, "motor")
    add_contact_group(70, 2)
    for i in range(GROUP_SIZE):
        extract.exposure(f"pa{i}", None, "PA")
    extract.claim(3, "household").exposure("tp31", 31).contact(30, 130, case=32)
    add_contact_group(131, 31)
    for i in range(GROUP_SIZE):
        extract.exposure(f"b{i}", 32)

    staging = read_staging(spark, extract.write(tmp_path_factory.mktemp("crowded")))
    return staging, keep(trace_roles(build_contact_roles(staging), staging))


def situation_list(staging, roles):
    details_df = cases.get_case_details(staging)
    statuses_df = cases.classify_vehicle_roles(roles, details_df, staging)
    return cases.list_vehicle_statuses(
        statuses_df, details_df, staging.replace(contacts=None)
    )


# Each case is (builder of the large group's report row, number of trailing list columns).
MOTOR_LIST_CASES = {
    "case": (
        lambda s, _: exposures.case_profile(s.exposures_motor).where("case_id = 14"),
        1,
    ),
    "claim": (
        lambda s, _: first_party.profile_first_party_exposures(s.exposures_motor).where(
            "kind = 'AD'"
        ),
        1,
    ),
    "vehicle gaps": (
        lambda s, _: vehicles.list_gaps(vehicles.gaps(s), s).drop("problem"),
        2,
    ),
    "missing": (
        lambda s, _: first_party.list_missing_exposures(
            first_party.get_expected_roles(s), s
        ),
        2,
    ),
    "ambiguous": (
        lambda s, _: first_party.list_ambiguous_exposures(
            first_party.get_expected_roles(s), s
        ),
        1,
    ),
    "shared role": (lambda s, roles: shared.role_list(roles, s), 2),
    "shared incident": (lambda s, roles: shared.list_shared_incidents(roles, s), 1),
    "mislinked": (lambda s, roles: hire.find_mislinked_roles(roles, s), 1),
    "on hire incident": (
        lambda s, roles: hire.find_vehicle_roles_on_hire_incident(roles, s),
        1,
    ),
}
HOUSEHOLD_LIST_CASES = {
    "household profile": (
        lambda s, _: cases.profile_cases(cases.get_case_details(s, 32)),
        1,
    ),
    "household shared role": (
        lambda s, roles: household_shared.list_shared_roles(roles, s),
        2,
    ),
    "household situations": (situation_list, 1),
}


@pytest.mark.parametrize("name", MOTOR_LIST_CASES | HOUSEHOLD_LIST_CASES)
def test_large_group_yields_one_row_with_complete_sorted_lists(spark, crowded, name):
    (staging, roles), (report, num_list_columns) = (
        crowded,
        (MOTOR_LIST_CASES | HOUSEHOLD_LIST_CASES)[name],
    )
    product = MOTOR if name in MOTOR_LIST_CASES else HOUSEHOLD

    with settings(spark, FIXED_PARTITIONS):
        [row] = report(staging, roles.where(col("product") == product.name)).collect()

    for cell in row[-num_list_columns:]:
        entries = cell.replace(" | ", ", ").split(", ")
        assert len(entries) == GROUP_SIZE and entries == sorted(entries)


def test_list_over_cell_limit_is_written_in_order_across_files(
    spark, crowded, tmp_path
):
    staging, _ = crowded
    reports = {
        "profile": Report(lambda: exposures.case_profile(staging.exposures_motor))
    }

    with settings(spark, NOTHING_BROADCAST):
        pack = save_pack(
            spark, "lists", reports, str(tmp_path), across_files=True, cell_chars=999
        )

    part_files = sorted(
        Path(pack.location, "reports", "profile_entries").glob("*.parquet")
    )
    rows_by_file = [pq.read_table(path).to_pylist() for path in part_files]
    assert max(map(len, rows_by_file)) < GROUP_SIZE / 2

    def resolve_list(cell):
        list_ref = re.fullmatch(r"\[(\d+) entries in list (.+)]", cell)
        if not list_ref:
            return cell
        entries = [
            row["entry"]
            for rows in rows_by_file
            for row in rows
            if row["list_id"] == list_ref[2]
        ]
        assert len(entries) == int(list_ref[1])
        return " | ".join(entries)

    saved_rows = pack.report("profile").collect()
    assert max(len(row.evidence) for row in saved_rows) < 100
    assert {(*row[:-1], resolve_list(row.evidence)): 1 for row in saved_rows} == bag(
        reports["profile"].build()
    )


def test_list_at_cell_limit_stays_inline(spark):
    entries = [
        ("fits", "ab"),
        ("fits", "cd"),
        (None, "ab"),
        (None, "cde"),
        (None, None),
    ]
    df = spark.createDataFrame(entries, "key string, id string")
    df = df.withColumn("other", lit(None).cast("string"))

    with long_lists_aside(len("ab, cd")) as overflow:
        list_columns = build_id_list("id"), build_id_list("other")
        summary_df = aggregate_with_lists(
            df, ["key"], [F.count("*").alias("n")], *list_columns
        )

    [(list_id,)] = bag(overflow.entries().select("list_id"))
    assert bag(overflow.entries()) == {(list_id, "ab"): 1, (list_id, "cde"): 1}
    assert bag(summary_df) == {
        ("fits", 2, "ab, cd", None): 1,
        (None, 3, f"[2 entries in list {list_id}]", None): 1,
    }


def make_stored_roles(spark, **columns):
    """Build ``ROWS`` materialized roles, overriding the default expressions with ``columns``."""
    defaults = {
        "role_id": "'mig:motorccr' || id || '_x'",
        "claim_contact_id": "'cc' || id",
        "exposure_id": "'e' || id",
        "role": "'attorney'",
    }
    return make_stored_rows(spark, CONTACT_ROLES, **defaults | columns)


def make_stored_rows(spark, schema, **columns):
    """Materialize ``ROWS`` rows from SQL expressions over ``id``; other columns are null."""
    select_exprs = [f"{expr} AS {name}" for name, expr in columns.items()]
    return keep(spark.range(ROWS).selectExpr(*select_exprs).to(schema))


@pytest.fixture
def worst_join(spark, monkeypatch):
    """Return a function giving the largest task input share in a report's large shuffle joins."""
    df_class = type(spark.range(0))
    original_join, task_shares = df_class.join, []

    def join_spy(left, right, on, how="inner"):
        right_plan = right._jdf.queryExecution().analyzed().simpleString(1)
        if "broadcast" not in right_plan and left.count() >= ROWS / 2:
            task_shares.append(largest_task_share(left.repartition(*on)))
        return original_join(left, right, on, how)

    def measure_skew(report, hot_rows=1000):
        task_shares.clear()
        conf = FIXED_PARTITIONS | {HOT_KEY_ROWS_KEY: str(hot_rows)}
        with settings(spark, conf), monkeypatch.context() as patch:
            patch.setattr(df_class, "join", join_spy)
            report()
        return max(task_shares)

    return measure_skew


# Each case is (columns that are constant across all roles, report that joins on one of them).
SINGLE_KEY_CASES = {
    "shared ID": (
        {"role_id": "'mig:motorccr1_x'"},
        lambda r, _: readiness.find_invalid_role_ids(r),
    ),
    "readiness": ({"incident_id": "'pending'"}, readiness.claim_readiness),
    "orphans": (
        {"incident_id": "'pending'"},
        lambda r, s: incidents.count_inherited_orphans(
            incidents.find_orphan_roles(r, s), s
        ),
    ),
    "first party": (
        {"role_id": "'mig:motorccr1_x'", "exposure_id": "'e'"},
        lambda r, s: first_party.verify_exposure_links(
            decode_roles(r), first_party.get_expected_roles(s), s
        ),
    ),
}


@pytest.mark.parametrize("name", SINGLE_KEY_CASES)
def test_salts_key_that_is_hot_in_roles_but_rare_in_staging(
    spark, example, worst_join, name
):
    columns, report = SINGLE_KEY_CASES[name]
    report = partial(
        report, make_stored_roles(spark, **columns), read_staging(spark, example.folder)
    )

    assert worst_join(report) < 0.3
    assert worst_join(report, hot_rows=10 * ROWS) == 1


@pytest.mark.parametrize(
    "report", [contact_base, vehicles.expected_roles, vehicles.gaps]
)
def test_salts_placeholder_header_shared_by_many_contacts(
    spark, example, worst_join, report
):
    columns = {
        "root_case_id": "id",
        "product": "'motor'",
        "header_type_code": 55,
        "link_type_code": 1,
    }
    columns |= dict.fromkeys(
        ("claim_id", "contact_id", "claim_contact_id"), "string(id)"
    )
    tables = {
        name: make_stored_rows(spark, STAGING_SCHEMAS[name], header_id="0L", **columns)
        for name in ("contacts", "claims", "claim_contacts")
    }

    def build_with_fresh_sample():
        return report(read_staging(spark, example.folder).replace(**tables))

    assert worst_join(build_with_fresh_sample) < 0.3
    assert worst_join(build_with_fresh_sample, hot_rows=10 * ROWS) == 1


@pytest.mark.parametrize(
    ("table", "row", "report"),
    [
        (
            "contacts",
            "header_id = 141",
            partial(linked_rule_roles, linking=OWN_CASE.motor),
        ),
        (
            "exposures_motor",
            "exposure_id = 'mig:motor_tp_hm14'",
            exposures.case_incident_check,
        ),
        ("exposures_household", "exposure_id = 'mig:hhtp23'", third_party_claimants),
        ("case_records", "case_id = 47", cases.cases_without_exposure),
    ],
)
def test_heavily_duplicated_rows_are_preserved_and_spread_across_tasks(
    spark, example, troubled, table, row, report
):
    staging = read_staging(
        spark, (troubled if table == "case_records" else example).folder
    )
    copy_index = F.expr(f"explode(sequence(1, if({row}, {4 * ROWS + 1}, 1)))")
    duplicated = staging.table(table).withColumn("copy", copy_index).drop("copy")
    duplicated = {table: keep(duplicated)}

    with settings(spark, FIXED_PARTITIONS):
        salted_df = keep(report(staging.replace(**duplicated)))
    with settings(spark, FIXED_PARTITIONS | {HOT_KEY_ROWS_KEY: str(10 * ROWS)}):
        unsalted_df = keep(report(staging.replace(**duplicated)))

    def count_by(df, *columns):
        return {
            tuple(key): count for *key, count in df.groupBy(*columns).count().collect()
        }

    assert count_by(salted_df, *unsalted_df.columns) == count_by(
        unsalted_df, *unsalted_df.columns
    )
    max_file_rows = [
        max(count_by(df, "_metadata.file_name").values())
        for df in (salted_df, unsalted_df)
    ]
    assert max_file_rows[0] < 0.3 * max_file_rows[1]


def test_salts_incident_id_with_many_spellings(spark, example, worst_join):
    spelling_expr = "'no' || translate(bin(id), '01', '_-') || 'incident'"
    misspelt_df = make_stored_rows(
        spark, STAGING_SCHEMAS["exposures_motor"], incident_id=spelling_expr
    )
    staging = read_staging(spark, example.folder).replace(exposures_motor=misspelt_df)
    report = partial(match_misspelt_incidents, make_stored_roles(spark), staging)

    assert worst_join(report) < 0.3
    assert worst_join(report, hot_rows=10 * ROWS) > 0.99


def test_tracing_salts_claimant_with_many_losses(spark, example):
    staging = read_staging(spark, example.folder)
    loaded_df = make_stored_roles(
        spark, role_id="'mig:motorccr141_' || id", claim_contact_id="'cc141'"
    )

    with settings(spark, NOTHING_BROADCAST):
        traced_df = trace_roles(loaded_df, staging)
        for df in (traced_df, add_claim_ids(traced_df, staging)):
            assert df.count() == ROWS and largest_task_share(df) < 0.3
    with settings(spark, UNSALTED):
        assert largest_task_share(trace_roles(loaded_df, staging)) == 1


def test_salts_shared_exposure_of_hot_case(spark, example):
    staging = read_staging(spark, example.folder)
    links = {
        "exposure_id": "'mig:motor_tp_hm14'",
        "incident_id": "'mig:motor_veh_HM14'",
    }
    loaded_df = make_stored_roles(spark, claim_ref="'block'", **links)
    roles_df = decode_roles(loaded_df)

    with settings(spark, NOTHING_BROADCAST):
        with_fault_df = add_fault_column(loaded_df, staging.incidents)
        for df in (
            join_shared_groups(roles_df),
            with_fault_df,
            add_acceptance_status(keep(with_fault_df)),
        ):
            assert df.count() == ROWS and largest_task_share(df) < 0.3
    with settings(spark, UNSALTED):
        assert largest_task_share(join_shared_groups(roles_df)) == 1


def test_panel_supplier_on_many_claims_does_not_cause_skew(spark):
    claims_df = spark.range(ROWS).selectExpr(
        "id AS root_case_id", "string(id) AS claim_id"
    )
    df = keep(
        claims_df.selectExpr(
            "*", "'supplier' AS contact_id", "claim_id AS claim_contact_id"
        )
    )

    with settings(spark, NOTHING_BROADCAST), Scratch(spark) as scratch:
        result_df = find_claim_contacts(df, df, df.drop("root_case_id"), scratch)

        assert result_df.count() == ROWS and largest_task_share(result_df) < 0.2


@pytest.mark.parametrize(
    "neighbour",
    ["-1L", "1000000L", "id div 100"],
    ids=["low hub", "high hub", "many hubs"],
)
def test_giant_component_does_not_skew_any_join(spark, monkeypatch, neighbour):
    original_lookup = components.salted_lookup
    task_shares = []

    def lookup_spy(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        if joined_df.count() > ROWS / 2:
            task_shares.append(largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(components, "salted_lookup", lookup_spy)
    edges_df = spark.range(1, ROWS + 1).selectExpr(
        "id AS node", f"{neighbour} AS neighbour"
    )

    with settings(spark, NOTHING_BROADCAST), Scratch(spark) as scratch:
        sizes = bag(components.connected_components(edges_df, scratch).select("size"))

    assert sizes == {(ROWS + 1,): ROWS + 1}
    assert max(task_shares) < 0.3
