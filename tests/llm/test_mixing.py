"""Test histogram-based sampling thresholds against a reference that sorts each source by hash."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import length

from claimroles.errors import SettingError
from claimroles.llm import mixing
from claimroles.llm.mixing import weight_by_name, plan_mixture, weight_cyclically
from tests.helpers import bag, largest_task_share, physical_plan, settings
from tests.llm.helpers import has_python_operator, with_clashing_columns
from tests.test_large_groups import NOTHING_BROADCAST

SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes, budget=1):
    """Compute exact targets for cyclic weights 1, 2, 3 by iterative water-filling.

    Each source is capped at three times its size, and the excess is redistributed.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((1, 2, 3))))
    targets = {}
    while weights:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def assert_matches_sorted_reference(mixture, budget):
    histograms = defaultdict(Counter)
    for row in mixture.sized.collect():
        histograms[row.pool[1:] if row.pool else None][row.draw] += row.size
    sizes = {source: histogram.total() for source, histogram in histograms.items()}
    targets = reference_targets(sizes, budget)
    sampled = Counter()
    for row in mixture.allocation(budget).collect():
        assert row.source_size == sizes[row.source] and 0 <= row.copies <= 3
        assert row.target == pytest.approx(float(targets[row.source]))
        sampled[row.source] += row.taken
    for source, histogram in histograms.items():
        totals = accumulate(
            [histogram[draw] for draw in sorted(histogram)] * 3, initial=0
        )
        assert sampled[source] == min(
            totals, key=lambda n: (abs(n - targets[source]), -n)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["web"] * 60
        + ["Books"] * 20
        + ["é"] * 9
        + ["code"] * 5
        + [None, "", "～", "😀"]
    )
    return [(n, rng.choice(sources), "word\t" * rng.randrange(40)) for n in range(3000)]


def test_budgets_yield_nested_samples_with_multiple_refinement_passes(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    budgets = (0.125, 1.0, 4.0)

    mixture = plan_mixture(
        spark.createDataFrame(rows, SCHEMA), weight_cyclically(1, 2, 3), budgets
    )

    for budget in budgets:
        assert_matches_sorted_reference(mixture, budget)
    small, medium, large = (
        dict(bag(mixture.allocation(b)["doc_id", "copies"]).keys()) for b in budgets
    )
    assert all(small[key] <= medium[key] <= large[key] == 3 for key in large)


def test_edge_case_rows_in_any_order(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "blank", " \n"),
        (4, None, "long " * 200_000),
    ]
    rows += [(None, "a", "no\xa0id here")] * 3 + [
        (n, "b", "the same text") for n in range(5, 50)
    ]

    def build_mixture(input_rows):
        docs = with_clashing_columns(
            spark.createDataFrame(input_rows, SCHEMA), "size", "pool", "draw"
        )
        return plan_mixture(docs, weight_cyclically(1, 2, 3), [2**-10])

    mixture = build_mixture(rows)

    assert_matches_sorted_reference(mixture, 2**-10)
    assert bag(mixture.sized.select("size")) == {
        (0,): 3,
        (200_000,): 1,
        (2,): 3,
        (3,): 45,
    }
    assert bag(build_mixture(rows[::-1]).allocation(2**-10)) == bag(
        mixture.allocation(2**-10)
    )


def test_select_filters_and_repeats_rows_without_shuffle(spark, rows):
    docs = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "row", "copies", "epoch"
    )
    mixture = plan_mixture(
        docs, weight_by_name({"web": 6, "code": 1}), [0.5], size=length("text")
    )

    mixed = mixture.select(docs, 0.5)

    assert mixed.columns == docs.columns and not has_python_operator(mixed)
    assert "Sort" not in physical_plan(
        mixed
    ) and "hashpartitioning" not in physical_plan(mixed)
    assert set(bag(mixed.select("source", "epoch"))) == {
        ("web", 0),
        ("code", 0),
        ("code", 1),
    }
    planned = mixture.allocation(0.5).where("copies > 0").select("doc_id", "copies")
    assert bag(mixed.groupBy("doc_id").count()) == bag(planned)


def test_many_sources_with_hot_key_avoid_task_skew(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "string(if(id % 3 = 0, 0, id % 2000)) AS source",
        "'a b c' AS text",
    )

    with settings(spark, NOTHING_BROADCAST):
        mixture = plan_mixture(docs, weight_cyclically(1, 2, 3))

        assert largest_task_share(mixture.allocation()) < 0.25
        assert_matches_sorted_reference(mixture, 1.0)


def test_empty_input_and_invalid_budgets(spark):
    docs = spark.createDataFrame([], SCHEMA)
    mixture = plan_mixture(docs, weight_cyclically(1, 2, 3))

    assert mixture.allocation().collect() == mixture.select(docs).collect() == []
    with pytest.raises(SettingError):
        mixture.allocation(0.5)
    for budget in (-1, math.nan, math.inf):
        with pytest.raises(SettingError):
            plan_mixture(docs, weight_by_name({}), [1, budget])


def test_rejects_invalid_weights(spark):
    docs = spark.createDataFrame([(1, "a", "one"), (2, "b", "two")], SCHEMA)

    for weight in (math.nan, math.inf):
        with pytest.raises(SettingError, match="finite"):
            plan_mixture(docs, weight_by_name({"a": weight}, others=1))
    with pytest.raises(SettingError):
        weight_cyclically()


def test_summary_reports_source_that_misses_its_target(spark):
    rows = [(0, "book", "word " * 100), *((n, None, "word") for n in range(1, 101))]
    mixture = plan_mixture(
        spark.createDataFrame(rows, SCHEMA), weight_by_name({"book": 1}, 3)
    )

    assert bag(mixture.by_source()) == {
        ("book", 100, 50.0, 100, 1, 1, 50.0): 1,
        (None, 100, 150.0, 150, 100, 2, 0.0): 1,
    }
