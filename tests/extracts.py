"""Builders for small test extracts. All claims, people and rules are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimroles.sources.schemas import STAGING_SCHEMAS

THIRD_PARTY = "the ThirdParty case"
OWN_DAMAGE = "the Motor AD case"
OWN_INJURY = "the Ancillary case"


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with a staging table's schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(STAGING_SCHEMAS[table])), path
    )


class Extract:
    """Builder for consistent staging rows. Contacts and exposures belong to the last claim added.

    Claim ``n`` has root case ``n``; a contact's IDs all end in its header number.
    """

    def __init__(self):
        self.rows = {table: [] for table in STAGING_SCHEMAS}

    def add(self, table: str, **row) -> "Extract":
        self.rows[table].append(row)
        return self

    def claim(self, number: int, product: str, *risks: str) -> "Extract":
        self._claim = {
            "claim_id": f"clm{number}",
            "claim_ref": f"ref{number}",
            "root_case_id": number,
            "product": product,
        }
        for risk in risks:
            self.add(
                "selected_risks", root_case_id=number, policy_key=number, risk_id=risk
            )
            self.add("risk_units", policy_key=number, risk_id=risk, coverable_type=risk)
        return self.add("claims", **self._claim | {"product": product.upper()})

    def contact(
        self,
        header: int,
        header_type: int,
        case: int | None,
        attached: bool = True,
        **overrides,
    ) -> "Extract":
        """Add a contact with a header on ``case``; if ``case`` is None, omit the header row."""
        contact = {
            "contact_id": f"con{header}",
            "header_id": header,
            "link_type_code": 1,
        }
        self.add(
            "contacts",
            header_type_code=header_type,
            **self._claim | contact | overrides,
        )
        if case is not None:
            self.add(
                "headers", header_id=header, case_id=case, header_type_code=header_type
            )
        if attached:
            self.add(
                "claim_contacts",
                claim_contact_id=f"cc{header}",
                **self._claim | contact,
            )
        return self

    def exposure(
        self,
        name: str,
        case: int | None,
        origin: str | None = None,
        incident: str | None = None,
        vehicle: bool = False,
        staged: bool = True,
        **overrides,
    ) -> "Extract":
        """Add an exposure and, if ``staged``, its incident. Both get the product's ID prefix."""
        is_motor = self._claim["product"] == "motor"
        incident_id = incident and ("mig:motor_" if is_motor else "mig:HH_") + incident
        exposure = {
            "exposure_id": ("mig:motor_" if is_motor else "mig:hh") + name,
            "case_id": case,
            "origin": origin,
            "loss_party": "third_party" if name.startswith("tp") else "insured",
            "incident_id": incident_id,
            "incident_type": "VehicleDamage" if vehicle else "BodilyInjuryDamage",
        }
        if incident_id and staged:
            subtype = "VehicleIncident" if vehicle else "InjuryIncident"
            self.add("incidents", incident_id=incident_id, subtype=subtype)
        return self.add(
            f"exposures_{self._claim['product']}", **self._claim | exposure | overrides
        )

    def rule(
        self,
        product: str,
        header_type: int,
        role: str | None,
        links: str = "",
        hint: str | None = None,
        risk: str | None = None,
    ) -> "Extract":
        """Add a role rule for link type 1; ``links`` lists the link flags to enable."""
        flags = {
            f"link_{link}": "YES" if link in links else "NO"
            for link in ("policy", "exposure", "incident")
        }
        return self.add(
            "role_rules",
            product=product.title(),
            header_type_code=header_type,
            link_type_code=1,
            coverable_type=risk,
            role=role,
            exposure_hint=hint,
            **flags,
        )

    def write(self, folder: Path) -> str:
        for table, rows in self.rows.items():
            write_table(folder / f"{table}.parquet", table, rows)
        return str(folder)


def make_extract_with_default_rules() -> Extract:
    """Build an extract that contains only a small rule table."""
    return (
        Extract()
        .rule("motor", 44, "driver", risk="Car")
        .rule("motor", 44, "owner", "policy", risk="Car")
        .rule("motor", 44, None, risk="Trailer")
        .rule("motor", 44, "coveredparty", "policy")
        .rule("motor", 55, "thirdparty_adm", "exposure incident", THIRD_PARTY)
        .rule("motor", 60, "tpinsurer_Adm", "exposure incident", THIRD_PARTY)
        .rule("motor", 61, "hirecompany_adm", "exposure incident", THIRD_PARTY)
        .rule("motor", 64, "attorney", "exposure incident", THIRD_PARTY)
        .rule("motor", 70, "repairshop", "exposure", OWN_DAMAGE)
        .rule("motor", 71, "doctor", "exposure", OWN_INJURY)
        .rule("household", 113, "coveredparty", "policy")
        .rule("household", 127, "thirdparty_adm", "exposure incident", THIRD_PARTY)
        .rule("household", 130, "tpinsurer_Adm", "exposure incident", THIRD_PARTY)
        .rule("household", 131, "contractor_adm", "exposure incident", THIRD_PARTY)
    )


def worked_example() -> Extract:
    """Build one motor and one household claim on which all four linking policies differ."""
    return (
        make_extract_with_default_rules()
        .claim(10, "motor", "Car")
        .contact(100, 44, case=10)
        .contact(111, 70, case=11)
        .contact(141, 55, case=14)
        .contact(148, 64, case=14)
        .contact(151, 55, case=15)
        .exposure("ad11", 11, "AD", "veh_ad11", vehicle=True)
        .exposure("tp_hm14", 14, "TP_HIRE", "veh_HM14", vehicle=True)
        .exposure("tp_inj14", 14, "TP_INJ", "inj_tp14")
        .exposure("tp_veh14", 14, "TP_VEH", "veh_tp14", vehicle=True)
        .claim(20, "household")
        .contact(200, 113, case=20)
        .contact(231, 127, case=23)
        .contact(244, 131, case=24)
        .exposure("b21", 21, incident="dw21")
        .exposure("tp23", 23, incident="inj_tp23")
    )


def troubled_example() -> Extract:
    """Build four hand-checkable claims covering each data quality issue the reports detect."""
    extract = make_extract_with_default_rules().rule(
        "motor", 72, "engineer", "incident", OWN_DAMAGE
    )

    def add_contacts(case: int, header_type: int, *headers: int) -> None:
        for header in headers:
            extract.contact(header, header_type, case)

    def add_case_records(kind: str, *cases: int, **columns) -> None:
        for case in cases:
            extract.add("case_records", case_id=case, record_kind=kind, **columns)

    # The hire exposure is selected as the vehicle link on case 11 but not on case 12.
    # Cases 13 and 14 have no vehicle incident.
    extract.claim(1, "motor", "Car").contact(10, 44, case=1)
    extract.exposure("tp_hm11", 11, "TP_HIRE", "veh_HM11", vehicle=True)
    extract.exposure("tp_veh11", 11, "TP_VEH", "veh_tp11", vehicle=True).contact(
        110, 55, case=11
    )
    add_contacts(11, 60, 111, 99)
    add_contacts(11, 61, 112, 113)
    extract.exposure("tp_hm12", 12, "TP_HIRE", "veh_z12", vehicle=True, staged=False)
    extract.exposure("tp_veh12", 12, "TP_VEH", "veh_a12", vehicle=True).contact(
        120, 61, case=12
    )
    extract.exposure("tp_hm13", 13, "TP_HIRE").contact(130, 55, case=13)
    extract.exposure("tp_inj14", 14, "TP_INJ", "inj14", incident_type=None)
    add_contacts(14, 61, 140, 98)
    extract.exposure("ad15", 15, "AD").exposure("ad16", 16, "AD").contact(
        170, 71, case=17
    )
    add_contacts(15, 70, 150, 151)
    add_case_records("motor_tp", 11, 12, 13, 14, root_case_id=1)

    # Repair shops with no own-damage exposure, and an attorney who is attached to the claim twice
    # and whose case belongs to claim 1.
    extract.claim(2, "motor", "Trailer").contact(20, 44, case=2)
    extract.exposure("pap21", 21, "PA_PLUS").contact(210, 71, case=21).contact(
        230, 64, case=14
    )
    extract.add(
        "claim_contacts",
        claim_contact_id="cc230b",
        contact_id="con230",
        claim_id="clm2",
    )
    add_contacts(22, 70, 220, 97)

    # Case 3n drops out at stage n of the funnel; case 34 also drops out at stage 5.
    extract.claim(3, "motor").contact(300, 99, case=3).contact(
        301, 55, None, attached=False
    )
    extract.contact(302, 55, None, attached=False, root_case_id=404)
    extract.contact(303, 55, None, attached=False, product="travel")
    for case in range(32, 38):
        extract.contact(10 * case, 55, case)
    add_case_records("motor_tp", 32, root_case_id=999)
    add_case_records("motor_tp", 33, 34, 35, 36, 37, root_case_id=3)
    add_case_records("summary", 34, tp_type_code=9)
    add_case_records("summary", 34, 35, 36, 37, tp_type_code=1)
    add_case_records("case", 36, 37)
    add_case_records("status", 36, 37)
    add_case_records("status", 37, current_flag="X")

    # Case 42 is valid, 43 has no incident, 44 has a malformed incident ID, and 45 and 47 have no
    # exposure.
    extract.claim(4, "household").contact(40, 113, case=4)
    extract.exposure("b41", 41, incident="dw41").exposure("c46", 46)
    extract.exposure("tp42", 42, incident="veh42", vehicle=True).contact(
        420, 127, case=42
    )
    add_contacts(42, 130, 421, 96)
    extract.exposure("tp43", 43).contact(430, 127, case=43).contact(450, 130, case=45)
    extract.exposure("tp44", 44, incident="inj44", incident_id="mig:hh-inj44")
    extract.contact(440, 127, case=44).contact(441, 131, case=44)
    add_case_records("household_tp", 42, 43, 44, 46, 47, root_case_id=4, case_type="TP")
    add_case_records("household_tp", 45, root_case_id=4, case_type="REC")

    extract.add("incidents", incident_id="mig:HH_dw41", subtype="InjuryIncident")
    extract.add("code_lists", list_name="tp_type", type_code=1)
    for rule_key, case_flow in (("TP_HIRE", "GW MOTOR TP"), ("AD", "OWN DAMAGE")):
        extract.add(
            "code_lists",
            list_name="exposure_rule",
            rule_key=rule_key,
            case_flow=case_flow,
        )
    return extract


def make_messy_extract(seed: int = 3) -> Extract:
    """Generate deliberately dirty, low-cardinality random data so that edge cases overlap.

    Keys are duplicated and collide across claims and products, codes vary in case and whitespace,
    IDs can be empty or non-ASCII, and every nullable column contains some nulls. With the default
    seed, every report is non-empty.
    """
    rng = random.Random(seed)
    extract = make_extract_with_default_rules()

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def choice_or_null(*values):
        return maybe_null(rng.choice(values))

    def random_variant(*codes):
        code = rng.choice(codes)
        return rng.choice(
            [code] * 12 + [code.upper(), code.lower(), f"{code}  ", f" {code}"]
        )

    def random_code(*codes):
        return maybe_null(random_variant(*codes))

    def random_int(upper_bound):
        return maybe_null(rng.randrange(upper_bound))

    def random_case_id():
        return maybe_null(rng.choice([0, 2**40, *range(60)]))

    def random_claim_id():
        return f"clm{rng.randrange(22)}"

    def random_claim_ref():
        return choice_or_null(
            "ref1", "ref10", "ref9", "Ref9", "", "réf ✓", "ref\U0001f697", "ref～"
        )

    def random_incident_id(*prefixes):
        if rng.random() < 0.12:
            return rng.choice(["", "pending", "pending  "])
        return f"{rng.choice(prefixes)}{rng.randrange(12)}"

    def random_timestamp():
        return maybe_null(
            datetime(2024, 10, 1) + timedelta(hours=rng.randrange(-40, 5))
        )

    def add_with_duplicates(table, **row):
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            extract.add(table, **row)

    motor_prefixes = ("mig:motor_veh_tp", "mig:motor_veh_HM", "mig:motor_inj_tp")
    household_prefixes = ("mig:HH_veh_tp", "mig:HH_dw", "mig:hh_veh")
    types_by_product = {
        "motor": (44, 55, 60, 61, 62, 70, 71),
        "household": (113, 127, 130, 131, 44),
    }
    roles = (
        "repairshop",
        "hirecompany_adm",
        "thirdparty_adm",
        "tpinsurer_Adm",
        "recoveryagent",
    )
    roles += ("attorney", "claimant", "insured", "doctor", "x_" * 40)
    hints = (
        THIRD_PARTY,
        THIRD_PARTY,
        OWN_DAMAGE,
        OWN_INJURY,
        "ancillary or thirdparty",
    )
    hints += ("MOTOR AD, ANCILLARY", "third party", "")

    def random_product(root_id):
        default_product = "household" if root_id % 3 == 0 else "motor"
        return random_variant(*[default_product] * 14, "motor", "household", "travel")

    for root_id in [*range(20), *rng.sample(range(20), 6)]:
        add_with_duplicates(
            "claims",
            claim_id=f"clm{root_id}" if rng.random() < 0.9 else random_claim_id(),
            claim_ref=random_claim_ref(),
            root_case_id=maybe_null(root_id),
            product=maybe_null(random_product(root_id)),
        )
    for header in range(-3, 400):
        if rng.random() < 0.95:
            header_type = choice_or_null(44, 55, 60, 999)
            extract.add(
                "headers",
                header_id=header,
                case_id=random_case_id(),
                header_type_code=header_type,
            )
    for _ in range(1200):
        root_id, contact_id = rng.randrange(21), f"con{rng.randrange(25)}"
        product = random_product(root_id)
        add_with_duplicates(
            "contacts",
            contact_id=maybe_null(contact_id),
            product=product,
            header_id=maybe_null(rng.randrange(-3, 400)),
            root_case_id=maybe_null(root_id),
            claim_ref=random_claim_ref(),
            header_type_code=choice_or_null(
                *types_by_product.get(product.strip().lower(), (44,)), 99
            ),
            link_type_code=choice_or_null(1, 1, 2, 3),
            created_at=random_timestamp(),
        )
        if rng.random() < 0.8:
            default_id = f"cc{root_id}_{contact_id}"
            random_id = f"cc{rng.randrange(40)}"
            add_with_duplicates(
                "claim_contacts",
                claim_contact_id=default_id if rng.random() < 0.9 else random_id,
                contact_id=maybe_null(contact_id),
                claim_id=maybe_null(f"clm{root_id}"),
            )
    for _ in range(130):
        add_with_duplicates(
            "exposures_motor",
            exposure_id=rng.choice(
                ["", *(f"mig:motor_{n}" for n in range(90)), "mig:motor_" * 7]
            ),
            claim_id=maybe_null(random_claim_id()),
            claim_ref=random_claim_ref(),
            case_id=random_case_id(),
            origin=random_code(
                "TP_VEH",
                "TP_INJ",
                "TP_PRO",
                "TP_HIRE",
                "TP_HIRE",
                "AD",
                "PA",
                "PA_PLUS",
            ),
            loss_party=random_code("insured", "third_party", "third_party"),
            incident_id=maybe_null(random_incident_id(*motor_prefixes), null_rate=0.2),
            incident_type=random_code(
                "VehicleDamage", "VehicleDamage", "BodilyInjuryDamage", "", "\t"
            ),
            created_at=random_timestamp(),
        )
    for _ in range(90):
        id_prefix = rng.choice(["hhtp", "hhtp", "hhb", "hhc", "HHtp", "motor_"])
        add_with_duplicates(
            "exposures_household",
            exposure_id=f"mig:{id_prefix}{rng.randrange(30)}",
            claim_id=maybe_null(random_claim_id()),
            case_id=random_case_id(),
            loss_party=random_code("insured", "third_party"),
            incident_id=maybe_null(
                random_incident_id(*household_prefixes), null_rate=0.2
            ),
            created_at=random_timestamp(),
        )
    for _ in range(80):
        add_with_duplicates(
            "incidents",
            incident_id=random_incident_id(*motor_prefixes, *household_prefixes),
            subtype=random_code("VehicleIncident", "VehicleIncident", "InjuryIncident"),
        )
    for _ in range(30):
        add_with_duplicates(
            "selected_risks",
            root_case_id=random_int(20),
            policy_key=random_int(8),
            risk_id=choice_or_null(*"ab"),
        )
    for _ in range(18):
        coverable_type = random_code("Car", "Van", "")
        add_with_duplicates(
            "risk_units",
            policy_key=random_int(8),
            risk_id=choice_or_null(*"ab"),
            coverable_type=coverable_type,
        )
    for _ in range(600):
        add_with_duplicates(
            "case_records",
            case_id=random_case_id(),
            record_kind=random_variant(
                "motor_tp", "household_tp", "case", "summary", "status"
            ),
            root_case_id=random_int(22),
            case_type=random_code("TP", "REC"),
            tp_type_code=random_int(4),
            current_flag=random_code("X", "X", ""),
        )
    for product, header_types in types_by_product.items():
        for _ in range(9 * len(header_types)):
            add_with_duplicates(
                "role_rules",
                product=random_code(product.title()),
                header_type_code=choice_or_null(*header_types),
                link_type_code=choice_or_null(1, 1, 2, 4),
                coverable_type=rng.choice([None, None, None, "Car", "Van", ""]),
                role=random_code(*roles),
                link_policy=random_code("YES", "NO", "NO"),
                link_exposure=random_code("YES", "YES", "YES", "Y"),
                link_incident=random_code("YES", "YES", "NO"),
                exposure_hint=choice_or_null(*hints),
            )
    for _ in range(40):
        add_with_duplicates(
            "code_lists",
            list_name=random_variant(
                "header_type", "link_type", "tp_type", "exposure_rule"
            ),
            type_code=choice_or_null(0, 1, 2, 44, 55),
            label=choice_or_null("Owner", "owner", "Écart"),
            rule_key=choice_or_null("TP_VEH", "AD"),
            case_flow=random_code("GW MOTOR TP", "OWN DAMAGE"),
            incident_type=choice_or_null("VehicleDamage"),
        )

    # Late-arriving rows that supersede earlier ones: lower header IDs, exposures that sort first.
    late_fields = {"created_at": datetime(2024, 11, 5)}
    for contact in rng.sample(extract.rows["contacts"], 25):
        add_with_duplicates("contacts", **contact | late_fields | {"header_id": -4})
    for exposure in rng.sample(extract.rows["exposures_motor"], 10):
        add_with_duplicates(
            "exposures_motor",
            **exposure | late_fields | {"exposure_id": "mig:a", "origin": "TP_INJ"},
        )
    return extract
