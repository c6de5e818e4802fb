"""Test one-bit quantised nearest-neighbour search against exact all-pairs scores."""

import math

import numpy as np
import pytest

from claimroles.llm import neighbours
from claimroles.llm.neighbours import search
from claimroles.llm.one_bit_codes import Quantiser
from claimroles.llm.vector_index import build_index
from tests.helpers import bag
from tests.llm.helpers import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbours(vectors, query_ids, k):
    results = set()
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        top_k = [row for row in np.argsort(-scores, kind="stable") if row != query_id][
            :k
        ]
        results |= {
            (query_id, rank, row, scores[row]) for rank, row in enumerate(top_k, 1)
        }
    return results


def test_recall_across_cells_with_varying_norms_and_duplicates(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(0.3, 1, (3000, 48)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    monkeypatch.setattr(neighbours, "CELL_BYTES", 40_000)

    actual = set(bag(search(build_index(df), df.where("vec_id % 20 = 0"), k=10)))

    expected = exact_neighbours(vectors, range(0, 3000, 20), 10)
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.99 * len(expected)


def test_error_bounds_hold_and_prune_most_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(0.5, 1, (20_000, 64))
    queries = rng.normal(0, 3, (20, 64))
    quantiser = Quantiser.fit(vectors, clusters=1, least_bits=256, seed=0)
    _, codes = quantiser.encode(vectors)

    tables = quantiser.tables(queries)
    scores = vectors @ queries.T
    estimates, upper_bounds = (
        quantiser.ceilings(tables, 0, codes, std_errors) for std_errors in (0, 3)
    )

    z_scores = 3 * (estimates - scores) / (upper_bounds - estimates)
    assert codes.code.shape == (20_000, 32)
    assert abs(z_scores.mean()) < 0.02 and 0.8 < z_scores.std() < 1.1
    thresholds = np.sort(scores, axis=0)[-20]
    assert (upper_bounds >= thresholds)[scores >= thresholds].all() and (
        upper_bounds >= thresholds
    ).mean() < 0.1


def test_search_prunes_cells_and_candidates_and_shuffles_codes_without_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    calls = []
    stream_past = neighbours._stream_past
    centres = rng.normal(0, 1, (6, 32))[np.maximum(rng.integers(-2, 6, 6000), 0)]
    vectors = centres + rng.normal(0, 0.02, centres.shape)
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)

    def stream_past_spy(build_df, probe_df, n_cells, *args):
        calls.append((build_df, probe_df, n_cells))
        return stream_past(build_df, probe_df, n_cells, *args)

    monkeypatch.setattr(neighbours, "CELL_BYTES", 64_000)
    monkeypatch.setattr(neighbours, "_stream_past", stream_past_spy)
    actual = set(bag(search(build_index(df), df.where("vec_id % 60 = 0"), k=10)))

    assert len(actual & exact_neighbours(vectors, range(0, 6000, 60), 10)) >= 990
    (codes, routed_queries, n_cells), (_, requests, _) = calls[-2:]
    assert not any(dtype.startswith("array") for _, dtype in codes.dtypes)
    assert routed_queries.count() < 100 * n_cells / 2
    assert requests.selectExpr("sum(size(vec_ids))").first()[0] < 100 * 200


def test_oversized_vectors_are_scored_exactly_without_widening_the_quantiser(spark):
    padded = np.zeros((40, 50_000), np.float32)
    padded[:, :8] = np.random.default_rng(3).integers(-3, 4, (40, 8))
    padded[[0, 7], -1], padded[9, 20] = 100, 5
    rows = [(n, np.trim_zeros(vector, "b").tolist()) for n, vector in enumerate(padded)]
    rows = spark.createDataFrame(rows, SCHEMA)

    index = build_index(rows)

    assert (index.quantiser.width, index.quantiser.bits) == (8, 512)
    actual = search(index, rows, k=5, standard_errors=6)
    assert set(bag(actual)) == exact_neighbours(padded, range(40), 5)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "code", "score", "rank"
    )

    actual = search(
        build_index(vectors), vectors.where("vec_id = 1 OR vec_id >= 10"), k=20
    )

    assert sorted(bag(actual).elements()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0])]], ids=["empty", "no other vector"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)

    assert search(build_index(vectors), vectors, k=3).collect() == []


def test_external_queries_can_match_vector_with_same_id(spark):
    index = build_index(spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA))
    queries = spark.createDataFrame([(1, [3.0, 1.0, 7.0])], SCHEMA)

    assert list(bag(search(index, queries, k=3, skip_own_id=False))) == [(1, 1, 1, 5.0)]
