"""Test secret scanning and redaction. All credentials are fake, and most are randomly generated."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from claimroles.llm.corpus import scan_repository_secrets
from claimroles.llm.queries import secret_findings
from claimroles.llm.secret_scan import (
    BASE_DETECTORS,
    find_secrets,
    redact,
    group_secrets_by_document,
)
from tests.helpers import bag, settings
from tests.llm.helpers import SHUFFLED_AND_SALTED, with_clashing_columns

SCHEMA = "doc_id bigint, source string, text string"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
RANDOM_KEY = "q7Zx3Kp9Wm2Rt8Vb5Nc1Hd6Jf"


def plain_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_detector_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "toKen",
        "=",
        "=",
        " : ",
        '"',
        "'",
        " ",
    ]
    fragments += [
        "AKIA",
        "Q7" * 4,
        "Q7" * 8,
        "0f" * 6,
        "0f" * 12,
        "x",
        "abc.de",
        "é",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += ["token=token = abcdefgh", "é " + "0123456789abcdef01234567 é " * 20_000]
    docs = spark.createDataFrame(
        [(n, "one", text) for n, text in enumerate(texts)], SCHEMA
    )

    secrets = find_secrets(docs, col("source"), col("source"), detectors=BASE_DETECTORS)

    assert {
        row.doc_id: [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in group_secrets_by_document(docs, secrets).collect()
    } == dict(enumerate(map(plain_spans, texts)))


@pytest.mark.parametrize(
    "plan", [{}, SHUFFLED_AND_SALTED], ids=["broadcast", "shuffled"]
)
def test_owner_count_distinguishes_examples_from_live_credentials(spark, plan):
    sources_by_text = {
        "token = Tut0rial-k3y": [f"owner{n}/app" for n in range(5)],
        "token = Leaked-4-real": ["one/app"] * 20 + ["one/site", "one/tools", None],
        "token = Vendor-g4ve-it": ["one/app", "two/app"],
        "token = aaaaaaaa": ["one/app"],
        "token = YOUR_KEY_GOES_HERE": ["one/app"],
        f"use {RANDOM_KEY} here": ["one/app", "one/site"],
        f"use {RANDOM_KEY[::-1]} here": [f"owner{n}/app" for n in range(5)],
        "use ghp_" + "Made0Up1For2This3Test4" + " here": ["two/app"],
        "see AbstractSingletonProxyFactoryBean2 at org/wiki/2024/01/15/Some_Page": [
            "one/app"
        ],
    }
    rows = [
        (source, text)
        for text, sources in sources_by_text.items()
        for source in sources
    ]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)

    with settings(spark, plan):
        actual = bag(
            scan_repository_secrets(docs).select(
                "kind", "verdict", "n_repositories", "n_owners"
            )
        )

    assert actual == {
        ("assign", "example", 5, 5): 5,
        ("assign", "live", 3, 1): 23,
        ("assign", "shared", 2, 2): 2,
        ("assign", "weak", 1, 1): 2,
        ("random", "live", 2, 1): 2,
        ("random", "live", 1, 1): 1,
        ("vendor", "live", 1, 1): 1,
    }


@pytest.mark.parametrize(
    "plan", [{}, SHUFFLED_AND_SALTED], ids=["broadcast", "shuffled"]
)
def test_redact_handles_edge_case_rows(spark, plan):
    digest = "0123456789abcdef" * 2
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "nothing here", "nothing here"),
        (3, digest, "<SECRET>"),
        (None, f"é token='x{digest}y' 😀 {digest}.", "é token='<SECRET>' 😀 <SECRET>."),
        *[(4, f"AKIA{'Q' * 16}{digest[10:]}abc end", "<SECRET> end")] * 2,
    ]
    docs = spark.createDataFrame(
        [(doc_id, None, text) for doc_id, text, _ in cases], SCHEMA
    )
    docs = with_clashing_columns(
        docs, "text_hash", "value", "kind", "owner", "document", "secrets"
    )

    with settings(spark, plan):
        redacted = redact(docs, scan_repository_secrets(docs))
        rows = bag(redacted.select("doc_id", "text", "kind"))

    assert redacted.dtypes == docs.dtypes
    assert rows == Counter((doc_id, text, "extra") for doc_id, _, text in cases)


def test_redacts_random_keys_of_any_length_but_not_long_identifiers(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = [
        "".join(rng.choices(alphabet, k=length)) for length in (128, 129, 5000, 300_000)
    ]
    identifiers = ["Ab1" + "c" * 500_000, "Some_1/longer_2/pathname_3/" * 20_000]
    rows = [(n, "one", f"see {word}.") for n, word in enumerate(keys + identifiers)]
    docs = spark.createDataFrame(rows, SCHEMA)

    redacted = redact(docs, scan_repository_secrets(docs).where("kind = 'random'"))

    assert [
        row.doc_id for row in redacted.collect() if row.text == "see <SECRET>."
    ] == [0, 1, 2, 3]


def test_verdicts_match_reference_owner_counts(spark):
    rng = random.Random(2)
    sources_by_token = defaultdict(set)
    rows = []
    for doc_id in range(300):
        token = f"ghp_MadeUpForThisTestOnly{rng.randrange(80):02}"
        source = f"owner{rng.randrange(9)}/repository{rng.randrange(2)}"
        sources_by_token[token].add(source)
        rows.append((doc_id, source, token))

    secrets = scan_repository_secrets(spark.createDataFrame(rows, SCHEMA))

    expected = Counter()
    for doc_id, _, token in rows:
        n_owners = len({source.partition("/")[0] for source in sources_by_token[token]})
        verdict = "live" if n_owners == 1 else "shared" if n_owners < 5 else "example"
        expected[doc_id, len(sources_by_token[token]), n_owners, verdict] += 1
    assert (
        bag(secrets.select("doc_id", "n_repositories", "n_owners", "verdict"))
        == expected
    )
    assert len({verdict for *_, verdict in expected}) == 3


def test_findings_span_whole_assignment_but_only_value_is_redacted(spark, tmp_path):
    rows = [
        (1, "one", '😀 Token = "' + "0f" * 12 + '" secret=short'),
        (2, "one", "AKIA" + "Q" * 16 + "TOKEN:abcdef"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = {1: "assign:2:35,hex:11:35", 2: "access:0:25,assign:20:32"}

    findings = secret_findings(spark, str(tmp_path))

    assert bag(findings.select("doc_id", "spans", "base_sha256")) == Counter(
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected.items()
    )
    redacted_text = (
        redact(docs, scan_repository_secrets(docs)).where("doc_id = 1").first().text
    )
    assert redacted_text == '😀 Token = "<SECRET>" secret=short'


def test_handles_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    secrets = scan_repository_secrets(docs)

    assert (
        group_secrets_by_document(docs, secrets).collect()
        == redact(docs, secrets).collect()
        == []
    )
