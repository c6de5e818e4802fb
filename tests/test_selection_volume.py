"""Reports compute only the roles they need, and those roles match the full load."""

from claimroles.audits.motor import first_party
from claimroles.audits.tracing import decode_roles
from claimroles.domain import MOTOR
from claimroles.operators import lookups
from claimroles.operators.skew import HOT_KEY_ROWS_KEY
from claimroles.queries.inputs import get_audited_roles
from claimroles.roles.assembly import build_contact_roles
from claimroles.roles.selections import prune_staging_for_decoding
from claimroles.sources.scratch import keep
from claimroles.sources.staging import read_staging
from tests.extracts import THIRD_PARTY, make_extract_with_default_rules
from tests.helpers import (
    FIXED_PARTITIONS,
    NO_BROADCAST,
    bag,
    settings,
    get_shuffle_row_counts,
)

WITNESS_COUNT = 50
MIN_HOT_KEY_THRESHOLD = {HOT_KEY_ROWS_KEY: "1"}


def make_extract_with_witnesses():
    """Build a motor claim with a third party and many witnesses, whose role has no links."""
    extract = (
        make_extract_with_default_rules().rule("motor", 80, "witness").claim(1, "motor")
    )
    extract.contact(1, 44, case=1).contact(2, 55, case=11)
    extract.exposure("tp_veh11", 11, "TP_VEH", "veh11", vehicle=True)
    for offset in range(WITNESS_COUNT):
        extract.contact(100 + offset, 80, case=11)
    return extract


def test_audits_exclude_roles_that_never_link(spark, tmp_path):
    extract = (
        make_extract_with_witnesses()
        .rule("motor", 81, "attorney")
        .rule("motor", 82, "recoveryagent")
    )
    extract.rule("motor", 83, "ATTORNEY ", "exposure", THIRD_PARTY)
    extract.contact(3, 81, case=11).contact(4, 82, case=11).contact(5, 83, case=11)
    staging = read_staging(spark, extract.write(tmp_path))
    audited_filter = "role NOT IN ('witness', 'insured', 'reporter', 'coveredparty')"

    with settings(spark, NO_BROADCAST):
        roles = get_audited_roles(staging, None)

        # One shuffle each for claim contacts and headers.
        assert (
            sum(count >= WITNESS_COUNT for count in get_shuffle_row_counts(roles)) == 2
        )
    assert bag(roles) == bag(build_contact_roles(staging).where(audited_filter))


def test_pushdown_filter_keeps_all_rows_above_value_limit(spark, monkeypatch):
    df = spark.range(5).selectExpr("nullif(id, 0) AS key")
    lookup_df = df.where("key IS NULL OR key > 2")

    assert df.where(~lookups.build_pushdown_filter(df["key"], lookup_df)).count() == 3
    monkeypatch.setattr(lookups, "_MOST_LISTED_VALUES", 1)
    assert df.where(lookups.build_pushdown_filter(df["key"], lookup_df)).count() == 5


def test_claim_refs_are_kept_only_where_they_can_affect_role_id(spark, tmp_path):
    extract = make_extract_with_witnesses().claim(2, "household")
    extract.contact(1, 113, case=None, attached=False)
    extract.add(
        "claim_contacts", claim_contact_id="cc1", contact_id="con1", claim_id="clm2"
    )
    staging = read_staging(spark, extract.write(tmp_path))

    with settings(spark, MIN_HOT_KEY_THRESHOLD):
        pruned = prune_staging_for_decoding(staging)
    roles = bag(decode_roles(build_contact_roles(pruned)))

    assert pruned.contacts.where("claim_ref IS NOT NULL").count() == 2
    # The motor row has the lower claim_ref; without that tie-breaker the household row would win.
    assert "mig:motorccr1_reporter" in {role[1] for role in roles}
    assert roles == bag(decode_roles(build_contact_roles(staging)))


def test_claim_refs_are_kept_where_a_link_can_be_empty(spark, tmp_path):
    extract = make_extract_with_witnesses().exposure(
        "tp_inj11", 11, "TP_INJ", incident_id=""
    )
    staging = read_staging(spark, extract.write(tmp_path))

    with settings(spark, MIN_HOT_KEY_THRESHOLD):
        cleared = prune_staging_for_decoding(staging).contacts.where(
            "claim_ref IS NULL"
        )

    assert [row.header_id for row in cleared.collect()] == [1]


def test_first_party_verification_shuffles_only_linked_exposures(spark, tmp_path):
    extract = (
        make_extract_with_default_rules()
        .claim(1, "motor")
        .contact(1, 70, case=1)
        .exposure("ad1", 1, "AD")
    )
    for case in range(100, 100 + WITNESS_COUNT):
        extract.exposure(f"tp_veh{case}", case, "TP_VEH")
    staging = read_staging(spark, extract.write(tmp_path))
    roles = keep(decode_roles(get_audited_roles(staging, None, MOTOR), MOTOR))
    expected = keep(first_party.get_expected_roles(staging))

    with settings(spark, FIXED_PARTITIONS | MIN_HOT_KEY_THRESHOLD):
        report = first_party.verify_exposure_links(roles, expected, staging)

        assert max(get_shuffle_row_counts(report)) < WITNESS_COUNT
    assert [tuple(row)[1:] for row in report.collect()] == [("repairshop", 1, 0, 0)]
