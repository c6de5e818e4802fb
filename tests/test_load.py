"""Tests for the full load: hand-computed results, business rules and atomic replacement."""

import random

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from claimroles.errors import SchemaError
from claimroles.plans.load import load_roles
from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.policies import NO_FALLBACK, POLICIES
from claimroles.roles.target import read_roles
from claimroles.sources.publishing import Publication
from claimroles.sources.staging import read_staging
from tests.extracts import make_messy_extract, make_extract_with_default_rules
from tests.helpers import Stopped, bag, stop

DEFINITION_BY_POLICY = {
    "own_case": "load_contact_roles",
    "claim_fallback": "load_claim_fallback",
    "vehicle_fallback": "load_vehicle_fallback",
    "no_fallback": "load_no_fallback",
}

# Maps role_id to the expected (exposure_id, incident_id, policy_id).
OWN_CASE_LINKS = {
    "mig:motorccr100_driver": (None, None, None),
    "mig:motorccr100_owner": (None, None, "clm10"),
    "mig:motorccr100_insured": (None, None, "clm10"),
    "mig:motorccr100_reporter": (None, None, None),
    "mig:motorccr100_claimant_ad11": ("mig:motor_ad11", None, None),
    "mig:motorccr111_repairshop": ("mig:motor_ad11", None, None),
    "mig:motorccr141_thirdparty_adm": ("mig:motor_tp_hm14", "mig:motor_veh_HM14", None),
    "mig:motorccr141_claimant_tp_hm14": ("mig:motor_tp_hm14", None, None),
    "mig:motorccr141_claimant_tp_inj14": ("mig:motor_tp_inj14", None, None),
    "mig:motorccr141_claimant_tp_veh14": ("mig:motor_tp_veh14", None, None),
    "mig:motorccr148_attorney": ("mig:motor_tp_hm14", "mig:motor_veh_HM14", None),
    "mig:motorccr151_thirdparty_adm": (None, None, None),
    "mig:hhccr200_coveredparty": (None, None, "clm20"),
    "mig:hhccr200_insured": (None, None, "clm20"),
    "mig:hhccr200_reporter": (None, None, None),
    "mig:hhccr200_claimant_b21": ("mig:hhb21", None, None),
    "mig:hhccr231_thirdparty_adm": (None, None, None),
    "mig:hhccr231_claimant_tp23": ("mig:hhtp23", None, None),
    "mig:hhccr244_contractor_adm": (None, None, None),
}
LEGACY_MOTOR_LINKS = {
    "mig:motorccr111_repairshop": (None, None, None),
    "mig:motorccr148_attorney": ("mig:motor_tp_hm14", "mig:motor_inj_tp14", None),
}
LINK_OVERRIDES_BY_POLICY = {
    "own_case": {},
    "claim_fallback": {
        **LEGACY_MOTOR_LINKS,
        "mig:hhccr231_thirdparty_adm": ("mig:hhtp23", "mig:HH_inj_tp23", None),
        "mig:hhccr244_contractor_adm": ("mig:hhb21", "mig:HH_dw21", None),
    },
    "vehicle_fallback": {
        **LEGACY_MOTOR_LINKS,
        "mig:hhccr244_contractor_adm": ("mig:hhb21", None, None),
    },
    "no_fallback": LEGACY_MOTOR_LINKS,
}


@pytest.mark.parametrize("policy", POLICIES)
def test_worked_example(spark, example, policy):
    rows = build_contact_roles(
        read_staging(spark, example.folder), POLICIES[policy]
    ).collect()

    links = {
        row.role_id: (row.exposure_id, row.incident_id, row.policy_id) for row in rows
    }
    assert links == OWN_CASE_LINKS | LINK_OVERRIDES_BY_POLICY[policy]
    assert len(rows) == len(links)
    assert {row.active for row in rows} == {1}


def test_input_order_and_duplicates_do_not_affect_result(spark, messy, tmp_path):
    extract = make_messy_extract()
    for table, rows in extract.rows.items():
        rows *= 1 if table == "headers" else 3
        random.Random(table).shuffle(rows)

    reloaded_df = build_contact_roles(read_staging(spark, extract.write(tmp_path)))

    assert bag(reloaded_df) == bag(read_roles(spark, messy.target))


@pytest.fixture(scope="module")
def corner_cases(spark, tmp_path_factory):
    """Return the role rows built from an extract with one claim per business rule."""
    extract = make_extract_with_default_rules()
    extract.rule("motor", 66, "expert", "exposure", "Ancillary report on a thirdparty")
    extract.rule("motor", 67, "representative_" * 5).rule(
        "motor", 68, "Claimant ", "exposure"
    )

    extract.claim(1, "motor", "Car", "Van").contact(10, 44, case=1)
    extract.claim(2, "motor", "Trailer").contact(20, 44, case=2)
    extract.claim(3, "motor").contact(30, 44, case=3, link_type_code=None)

    extract.claim(4, "motor").exposure("tp_veh41", 41, "TP_VEH", "veh41", vehicle=True)
    extract.contact(40, 55, case=None).contact(41, 55, case=41, attached=False)

    extract.claim(5, "motor").contact(50, 66, case=51).contact(51, 64, case=51)
    extract.exposure("pa51", 51, "PA").exposure("tp_9", 51, "TP_INJ", "inj51")
    extract.exposure("tp_10", 51, "TP_PRO")

    extract.claim(6, "motor").contact(60, 60, case=61)
    extract.exposure("tp_hm61", 61, "TP_HIRE", "veh61", vehicle=True, staged=False)
    extract.exposure("tp_veh61", 61, "tp_veh ", "veh61", staged=False)

    extract.claim(7, "motor").contact(70, 71, case=71).exposure("pap71", 71, "PA_PLUS")
    extract.contact(72, 67, case=71).contact(73, 68, case=71)
    extract.contact(700, 64, case=None).contact(
        79, 64, None, attached=False, contact_id="con700"
    )

    extract.claim(8, "household").contact(80, 130, case=81).contact(82, 127, case=82)
    extract.exposure("tp81", 81, incident="veh81", vehicle=True, staged=False)
    extract.exposure(
        "c82", 82, incident="veh82", vehicle=True, loss_party="third_party"
    )

    extract.claim(9, "motor").contact(90, 64, case=91)
    extract.contact(92, 64, case=92, attached=False, contact_id="con90")
    extract.exposure("tp_x", 91, "TP_INJ", incident_id="").exposure(
        "tp_x", 92, "TP_INJ"
    )

    staging_dir = extract.write(tmp_path_factory.mktemp("corner_cases"))
    return build_contact_roles(read_staging(spark, staging_dir)).collect()


def unlinked(*roles):
    return [(role, None, None) for role in roles]


# Maps each rule to a claim contact number and its expected (role, exposure_id, incident_id) rows.
BUSINESS_RULES = {
    "each risk takes its own rules": (
        10,
        unlinked("coveredparty", "driver", "insured", "owner", "reporter"),
    ),
    "a specific rule without a role suppresses the default": (
        20,
        unlinked("insured", "reporter"),
    ),
    "a policyholder needs no rule": (30, unlinked("insured", "reporter")),
    "a contact without a header keeps its role": (40, unlinked("thirdparty_adm")),
    "a contact without a claim contact gets none": (41, []),
    "the third-party keyword outranks the others": (
        50,
        [("expert", "mig:motor_tp_10", None)],
    ),
    "IDs order as text and a sibling lends no incident": (
        51,
        [("attorney", "mig:motor_tp_10", None)],
    ),
    "the vehicle beats hire on a shared incident, staged or not": (
        60,
        [("tpinsurer_Adm", "mig:motor_tp_veh61", "mig:motor_veh61")],
    ),
    "extended injury cover is not linked": (70, unlinked("doctor")),
    "a household vehicle incident must be staged": (80, unlinked("tpinsurer_Adm")),
    "a contents case with the same number is another case": (
        82,
        unlinked("thirdparty_adm"),
    ),
    "an empty and a null link are one assignment": (
        90,
        [("attorney", "mig:motor_tp_x", "")],
    ),
}


@pytest.mark.parametrize("rule", BUSINESS_RULES)
def test_business_rule(corner_cases, rule):
    contact_number, expected = BUSINESS_RULES[rule]
    role_rows = [
        row for row in corner_cases if row.claim_contact_id == f"cc{contact_number}"
    ]

    assert (
        sorted((row.role, row.exposure_id, row.incident_id) for row in role_rows)
        == expected
    )


@pytest.mark.parametrize(
    ("claim_contact_id", "role_id"),
    [
        pytest.param("cc700", "mig:motorccr79_attorney", id="the lowest header wins"),
        pytest.param(
            "cc72", ("mig:motorccr72_" + "representative_" * 5)[:64], id="cut to fit"
        ),
        pytest.param("cc73", None, id="a claimant without an exposure has none"),
    ],
)
def test_role_id(corner_cases, claim_contact_id, role_id):
    assert [
        r.role_id for r in corner_cases if r.claim_contact_id == claim_contact_id
    ] == [role_id]


def test_rerun_replaces_target_and_failed_run_leaves_it_unchanged(
    spark, example, tmp_path
):
    staging = read_staging(spark, example.folder)
    target = str(tmp_path)
    load_roles(staging, target)
    motor_staging = staging.replace(
        contacts=staging.contacts.where("product = 'motor'")
    )
    rerun_rows = bag(load_roles(motor_staging, target))
    assert rerun_rows.total() == 12

    error_expr = when(col("header_id") == 244, raise_error(lit("disk failure")))
    failing_df = staging.contacts.withColumn(
        "claim_ref", error_expr.otherwise(col("claim_ref"))
    )
    with pytest.raises(Exception, match="disk failure"):
        load_roles(staging.replace(contacts=failing_df), target)
    assert bag(read_roles(spark, target)) == rerun_rows

    assert load_roles(staging, target).count() == len(OWN_CASE_LINKS)


def test_interrupted_first_load_publishes_no_data(
    spark, example, tmp_path, monkeypatch
):
    monkeypatch.setattr(Publication, "publish", stop)
    with pytest.raises(Stopped):
        load_roles(read_staging(spark, example.folder), str(tmp_path))

    with pytest.raises(SchemaError, match="no data found"):
        read_roles(spark, str(tmp_path))
