"""Check each cause of an unfilled link against hand-computed expected results."""

from claimroles.queries.checks import unfilled_role_links
from tests.extracts import (
    OWN_DAMAGE,
    OWN_INJURY,
    THIRD_PARTY,
    make_extract_with_default_rules,
)
from tests.helpers import bag


def test_each_unfilled_link_is_reported_once_with_its_first_cause(spark, tmp_path):
    extract = make_extract_with_default_rules().rule(
        "motor", 72, "engineer", "exposure incident", OWN_DAMAGE
    )
    extract.rule("motor", 73, "witness", "exposure").rule("motor", 74, None, "exposure")
    extract.rule("household", 140, "doctor", "exposure", OWN_INJURY)
    extract.rule("motor", 64, "attorney", "policy", THIRD_PARTY, risk="Van")

    extract.claim(1, "motor").exposure("ad11", 11, "AD", "veh11", vehicle=True)
    extract.contact(1, 72, case=11).contact(2, 72, case=None).contact(3, 73, case=11)
    extract.contact(4, 74, case=11).contact(5, 64, case=11)
    extract.exposure("pap12", 12, "PA_PLUS").contact(6, 71, case=12)
    extract.exposure("tp_a13", 13, "TP_PRO").exposure("tp_b13", 13, "TP_INJ", "inj13")
    extract.contact(7, 64, case=13).contact(7, 64, case=None).contact(8, 60, case=13)
    extract.exposure("tp_a14", 14, "TP_PRO", incident_id="").contact(9, 64, case=14)
    extract.claim(2, "motor", "Van").contact(10, 64, case=21)
    extract.claim(3, "household").exposure("b31", 31).contact(11, 140, 31).contact(
        12, 131, 31
    )

    actual = unfilled_role_links(spark, extract.write(tmp_path)).select(
        "header_id", "link", "cause"
    )

    assert sorted(bag(actual).elements()) == [
        (1, "incident", "no_route"),
        (2, "exposure", "no_case"),
        (2, "incident", "no_route"),
        (3, "exposure", "no_route"),
        (5, "exposure", "no_exposure"),
        (5, "incident", "no_exposure"),
        (6, "exposure", "no_exposure"),
        (7, "incident", "no_incident"),
        (8, "exposure", "no_vehicle_incident"),
        (8, "incident", "no_vehicle_incident"),
        (11, "exposure", "no_route"),
        (12, "exposure", "no_exposure"),
        (12, "incident", "no_exposure"),
    ]
