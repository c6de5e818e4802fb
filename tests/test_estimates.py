"""Validate the estimates against exact counts and the subtype model against held-out labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, when

from claimroles.assessment.subtypes import predict_subtypes
from claimroles.assessment.volumes import (
    QUANTILES_PER_MILLE,
    compute_claim_size_quantiles,
)
from claimroles.queries import checks
from claimroles.sources.staging import read_staging
from tests.extracts import Extract
from tests.helpers import bag, run_sql

EXACT_VOLUMES = """
SELECT r.product, role, count(*), count(DISTINCT root_case_id), count(DISTINCT contact_id),
       count(DISTINCT case_id)
FROM contacts c
JOIN (SELECT DISTINCT lower(rtrim(product, ' ')) AS product, header_type_code, link_type_code, role
      FROM role_rules WHERE role IS NOT NULL) r USING (header_type_code, link_type_code)
LEFT JOIN headers USING (header_id)
WHERE r.product = lower(rtrim(c.product, ' ')) AND r.product IN ('motor', 'household')
GROUP BY ALL
"""
INCIDENT_LABELS = """
SELECT incident_id, min(lower(rtrim(subtype, ' ')))
FROM (SELECT incident_id FROM exposures_motor UNION SELECT incident_id FROM exposures_household)
LEFT JOIN incidents USING (incident_id)
WHERE incident_id IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["large", "messy"])
def folder(request, data_dir, messy):
    return str(data_dir / "sf0.1") if request.param == "large" else messy.folder


def test_role_volumes_are_within_five_percent(spark, folder):
    exact = {row[:2]: row[2:] for row in run_sql(folder, EXACT_VOLUMES).fetchall()}

    estimated = {
        row[:2]: row[2:] for row in checks.approx_role_volumes(spark, folder).collect()
    }

    assert estimated.keys() == exact.keys()
    for role_key, (contact_rows, *distinct_counts) in exact.items():
        assert estimated[role_key][0] == contact_rows
        assert list(estimated[role_key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def assert_quantiles(rows, sizes_by_product):
    assert sorted(row[:2] for row in rows) == [
        (product, per_mille)
        for product in sorted(sizes_by_product)
        for per_mille in QUANTILES_PER_MILLE
    ]
    for row in rows:
        sizes = sorted(sizes_by_product[row.product])
        assert (row.units, row.max_roles) == (len(sizes), sizes[-1])
        min_rank = max(1, math.floor((row.per_mille - 1) * len(sizes) / 1000))
        max_rank = min(len(sizes), math.ceil((row.per_mille + 1) * len(sizes) / 1000))
        assert row.approx_roles in sizes[min_rank - 1 : max_rank]


def test_claim_size_quantiles_are_accurate_beyond_sketch_capacity(spark):
    num_claims = 120_000
    loaded_df = spark.range(1, num_claims + 1).select(
        lit("mig:hhccr1_x").alias("role_id"),
        col("id").cast("string").alias("claim_ref"),
        expr(f"explode(sequence(1, {num_claims} div id))"),
    )

    rows = compute_claim_size_quantiles(loaded_df).collect()

    assert_quantiles(
        rows, {"household": [num_claims // i for i in range(1, num_claims + 1)]}
    )


def test_every_referenced_incident_has_label_split_and_prediction(spark, folder):
    rows = checks.predict_incident_subtype(spark, folder).collect()

    assert Counter(row[:2] for row in rows) == Counter(
        run_sql(folder, INCIDENT_LABELS).fetchall()
    )
    training_labels = {row.label for row in rows if row.split == "train"}
    for row in rows:
        split_if_labelled = "test" if row.incident_id.endswith(("0", "5")) else "train"
        assert row.split == ("unlabelled" if row.label is None else split_if_labelled)
        assert row.predicted_subtype in training_labels


def test_held_out_accuracy_is_no_worse_than_id_prefix_baseline(spark, data_dir):
    rows = checks.predict_incident_subtype(spark, str(data_dir / "sf0.1")).collect()

    def get_id_prefix(row):
        return re.match("[^0-9]*", row.incident_id)[0]

    label_counts = Counter(
        (get_id_prefix(row), row.label) for row in rows if row.split == "train"
    )
    baseline = dict(
        sorted(
            label_counts, key=lambda pair: (-label_counts[pair], pair[1]), reverse=True
        )
    )
    held_out = [row for row in rows if row.split == "test"]
    num_correct = sum(row.predicted_subtype == row.label for row in held_out)
    assert num_correct >= sum(
        baseline.get(get_id_prefix(row)) == row.label for row in held_out
    )
    assert num_correct / len(held_out) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    staging = read_staging(spark, sample.folder)
    relabelled_col = when(col("incident_id").rlike("[05]$"), "Aaa").otherwise(
        col("subtype")
    )
    relabelled_staging = staging.replace(
        incidents=staging.incidents.withColumn("subtype", relabelled_col)
    )

    original_predictions, relabelled_predictions = (
        bag(predict_subtypes(tables).select("incident_id", "predicted_subtype"))
        for tables in (staging, relabelled_staging)
    )

    assert original_predictions == relabelled_predictions


def test_prediction_uses_exposures_when_id_is_misleading_or_unseen(spark, tmp_path):
    extract = Extract().claim(1, "motor")
    for i in range(1, 200, 10):
        extract.exposure(f"tp{i}", 1, "TP_VEH", f"any{i}", vehicle=True)
    for i in range(2, 100, 10):
        extract.exposure(f"tp{i}", 1, "TP_INJ", f"any{i}")
    extract.exposure("tp7", 1, "TP_INJ", "any7", staged=False)
    extract.exposure("tp8", 1, "TP_INJ", "misspelt8", staged=False)
    extract.exposure("pa9", 1, "PA", "unheard_of9", staged=False)

    rows = checks.predict_incident_subtype(spark, extract.write(tmp_path)).collect()

    assert {
        row.incident_id: row.predicted_subtype for row in rows if row.label is None
    } == {
        "mig:motor_any7": "injuryincident",
        "mig:motor_misspelt8": "injuryincident",
        "mig:motor_unheard_of9": "vehicleincident",
    }


def test_prediction_is_null_without_training_rows(spark, tmp_path):
    folder = (
        Extract().claim(1, "motor").exposure("tp", 1, "TP_INJ", "inj5").write(tmp_path)
    )

    assert list(bag(checks.predict_incident_subtype(spark, folder))) == [
        ("mig:motor_inj5", "injuryincident", "test", None)
    ]
