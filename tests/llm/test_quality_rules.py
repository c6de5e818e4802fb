"""Test text statistics, rule learning and quality filtering. Low-quality texts are synthetic."""

import random

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, expr

from claimroles.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from claimroles.llm.quality_rules import (
    apply_quality_rules,
    drop_by_quality_rules,
    learn_quality_rules,
)
from claimroles.llm.sampling import sample_labelled_docs
from tests.helpers import bag
from tests.llm.helpers import generate_text, with_clashing_columns

KEEP_ALL = DecisionList((), default=True)


def test_learner_recovers_true_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_conditions = [examples.c > 0.95, (examples.a > 0.6) & (examples.b <= 0.3)]
    true_labels = np.select(true_conditions, ["spam", "junk"], "fine")
    noisy_labels = np.where(
        rng.random(len(true_labels)) < 0.03, rng.permutation(true_labels), true_labels
    )

    model = learn_decision_list(examples[:4000], noisy_labels[:4000])

    assert [
        (rule.outcome, {c.measure for c in rule.conditions}) for rule in model.rules[:2]
    ] == [
        ("spam", {"c"}),
        ("junk", {"a", "b"}),
    ]
    held_out = spark.createDataFrame(examples.assign(truth=true_labels)[4000:])
    prediction = model.outcome(held_out)
    assert held_out.where(prediction != col("truth")).count() < 0.01 * 2000
    assert held_out.where(prediction != expr(str(model))).isEmpty()


def test_learns_no_rules_from_random_or_constant_labels():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame({"random": rng.random(3000), "constant": 1.0})

    assert learn_decision_list(examples, rng.random(3000) < 0.9) == KEEP_ALL
    assert learn_decision_list(examples, [True] * 3000) == KEEP_ALL


def test_text_counts_handle_edge_case_rows(documents):
    distinct_words = " ".join(f"w{i}" for i in range(50))
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n\x0b \n": (0, 0, 0, 0, 0, True),
        "é\xa0😀 #*$%&|<>!": (2, 12, 8, 0, 0, True),
        "a\n \na\n \na \nb\na": (5, 5, 0, 2, 0, True),
        "a a a a b a a c x y z x y z": (14, 14, 0, 0, 10, True),
        distinct_words: (50, 140, 0, 0, 0, False),
        distinct_words + " a" * 50: (100, 190, 0, 0, 50, False),
        distinct_words + " a" * 51: (101, 191, 0, 0, 51, True),
        "long line\n" * 100_000: (200_000, 800_000, 0, 99_999, 200_000, True),
    }
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    docs = documents([(None, text) for text in expected] * 2)
    docs = with_clashing_columns(docs, "n_words", "KEPT")

    result = apply_quality_rules(docs, KEEP_ALL).select("text", *columns, "kept")

    assert bag(result) == {
        (text, *row, not row[-1]): 2 for text, row in expected.items()
    }


def test_learned_rules_reject_unseen_low_quality_docs_and_report_matching_rule(
    spark, documents
):
    rng = random.Random(2)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = documents(
        [
            transforms[n % 5](generate_text(rng, rng.randint(60, 200)))
            for n in range(400)
        ]
    )
    labels = spark.range(200).selectExpr(
        "id AS doc_id", "if(id > 4, id % 5 < 3, NULL) AS good"
    )

    rules = learn_quality_rules(with_clashing_columns(docs, "good", "label"), labels)

    predictions = apply_quality_rules(docs.where("doc_id >= 200"), rules).collect()
    assert all(
        row.kept == (row.doc_id % 5 < 3) == (row.rule is None) for row in predictions
    )


def test_drop_by_quality_rules_preserves_input_columns(documents):
    rng = random.Random(3)
    docs = with_clashing_columns(
        documents([generate_text(rng, 60), generate_text(rng, 90), None]),
        "kept",
        "rule",
    )
    rules = DecisionList((Rule((Condition("n_words", ">", 70),), False),), True)

    assert (
        drop_by_quality_rules(docs, rules).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark, documents):
    docs = documents([(i % 50, str(i)) for i in range(100)])
    labels = spark.range(1000).selectExpr("id AS doc_id", "true AS good")

    def sample(df):
        return sample_labelled_docs(df, labels, "good", col("text"), most_rows=10)

    assert len(sample(docs)) == 10
    assert sample(docs) == sample(docs.repartition(5))


def test_handles_empty_inputs(spark, documents):
    empty_labels = spark.createDataFrame([], "doc_id bigint, good boolean")

    assert learn_quality_rules(documents(["text"]), empty_labels) == KEEP_ALL
    assert apply_quality_rules(documents([]), KEEP_ALL).collect() == []
