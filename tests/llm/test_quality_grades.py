"""Test the ordinal regression model on known parameters and held-out synthetic documents."""

import random

import numpy as np
import pytest

from claimroles.llm.ordinal_regression import FEATURE_DTYPE, fit_cumulative_link
from claimroles.llm.quality_grades import (
    GradeModel,
    drop_low_grades,
    fit_grade_model,
    predict_grades,
)
from tests.llm.helpers import generate_text, with_clashing_columns

MARKER_PHRASES = ["buy buy buy", "buy", "theorem", "theorem proof lemma"]


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(1, 1, (20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 3]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = [np.array(list(enumerate(row)), FEATURE_DTYPE) for row in features]

    columns, fitted_weights, fitted_thresholds = fit_cumulative_link(
        rows, levels, most_weights=3, penalty=0.001
    )

    assert fitted_weights[np.argsort(columns)] == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


@pytest.fixture(scope="module")
def docs(documents):
    rng = random.Random(1)
    return documents(
        [
            f"{generate_text(rng, rng.randint(40, 80))} {MARKER_PHRASES[n % 4]}"
            for n in range(800)
        ]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    grade_expr = "if(id > 3, 10 * (id % 4), NULL) AS grade"
    ratings = spark.range(400).selectExpr("id AS doc_id", grade_expr)
    return fit_grade_model(with_clashing_columns(docs, "grade", "features"), ratings)


def test_predicts_grades_for_held_out_documents(docs, model):
    predictions = predict_grades(
        docs.where("doc_id >= 400"), model, least_grade=20
    ).collect()

    assert model.grades == (0, 10, 20, 30)
    assert list(model.thresholds) == sorted(model.thresholds)
    assert (
        np.mean(
            [abs(row.expected_grade - 10 * (row.doc_id % 4)) for row in predictions]
        )
        < 1
    )
    assert all(row.kept == (row.doc_id % 4 >= 2) for row in predictions)


def test_tail_probabilities_decrease_and_sum_to_expected_grade(documents, model):
    single_doc = documents(["buy theorem"])

    predictions = [
        predict_grades(single_doc, model, min_grade).first()
        for min_grade in (0, 10, 20, 30, 31)
    ]

    probabilities = [row.tail_probability for row in predictions]
    assert probabilities == sorted(probabilities, reverse=True)
    assert (probabilities[0], probabilities[-1]) == (1, 0)
    assert predictions[0].expected_grade == pytest.approx(10 * sum(probabilities[1:]))


def test_handles_edge_case_rows(documents, model):
    text = f"{generate_text(random.Random(2), 50)} {MARKER_PHRASES[3]} "
    rows = [
        (1, None),
        (2, ""),
        (None, text * 200),
        (3, text * 2000),
        *[(4, "buy " * 9)] * 2,
    ]
    docs = with_clashing_columns(documents(rows), "score", "kept")

    scores = [
        row.score for row in predict_grades(docs, model, least_grade=30).collect()
    ]

    assert scores[:2] == [0, 0] and scores[4] == scores[5]
    assert scores[2] == pytest.approx(scores[3], rel=0.01)
    assert drop_low_grades(docs, model, least_grade=30).collect() == docs.collect()[2:4]


def test_handles_insufficient_ratings_and_empty_input(spark, documents, model):
    docs = documents(["one", "two"])

    def fit_and_predict(ratings):
        fitted_model = fit_grade_model(
            docs, spark.createDataFrame(ratings, "doc_id bigint, grade int")
        )
        return predict_grades(docs, fitted_model, least_grade=2).first()[-3:]

    assert fit_and_predict([]) == (None, 1, True)
    assert fit_and_predict([(0, 1), (1, 1)]) == (1, 0, False)
    assert predict_grades(documents([]), model, 2).collect() == []
    assert predict_grades(documents([None]), GradeModel(), 2).first().kept
