"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimroles.llm import circle_tiles, near_duplicates, prefix_filter
from claimroles.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimroles.llm.odd_sketches import Similarity
from claimroles.sources.scratch import Scratch
from tests.helpers import bag, settings
from tests.llm.helpers import (
    SHUFFLED_AND_SALTED,
    VOCABULARY,
    generate_text,
    with_clashing_columns,
)

BIGRAM_SIMILARITY = Similarity(shingle_words=2)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1))
    return {tuple(words[start : start + width]) for start in starts} if words else set()


def brute_force_groups(rows, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    group_by_id = {doc_id: {doc_id} for doc_id in sets}
    for (id_a, a), (id_b, b) in combinations(sets.items(), 2):
        overlap = (
            len(a & b)
            if 0.8 * len(a) <= len(b) + 1 and 0.8 * len(b) <= len(a) + 1
            else 0
        )
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            merged = group_by_id[id_a] | group_by_id[id_b]
            group_by_id.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(group) for doc_id, group in group_by_id.items()}
    return Counter(
        (key, len(sets[key]), min_ids[key], key == min_ids[key]) for key in sets
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_rows():
    """Document clusters with similarities just above and below the threshold, and shuffled IDs."""
    rng = random.Random(5)
    template = generate_text(rng, 100)
    centre = generate_text(rng, 100)
    texts = [generate_text(rng, 60)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [apply_random_edits(rng, template, rng.randint(2, 5)) for _ in range(150)]
    texts += [
        centre,
        *(apply_random_edits(rng, centre, rng.randint(5, 6)) for _ in range(80)),
    ]
    texts += texts[:20] + [generate_text(rng, rng.randint(1, 80)) for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def test_groups_match_brute_force_for_chains_stars_and_borderline_pairs(
    documents, hard_rows
):
    groups = find_near_duplicate_groups(documents(hard_rows), BIGRAM_SIMILARITY)

    assert bag(groups) == brute_force_groups(hard_rows, 2)


@pytest.mark.parametrize(
    "strangers", [0, 10**6], ids=["all regrouped", "none regrouped"]
)
def test_groups_match_brute_force_with_many_tiles_and_shuffle_joins(
    spark, documents, hard_rows, monkeypatch, strangers
):
    monkeypatch.setattr(prefix_filter, "MOST_STRANGERS", strangers)
    monkeypatch.setattr(circle_tiles, "BLOCK_MEMBERS", 8)

    with settings(spark, SHUFFLED_AND_SALTED):
        groups = bag(
            find_near_duplicate_groups(documents(hard_rows), BIGRAM_SIMILARITY)
        )

    assert groups == brute_force_groups(hard_rows, 2)


def test_large_near_duplicate_cluster_needs_no_tiled_comparison(documents, monkeypatch):
    rng, missing_edge_counts = random.Random(2), []
    original = generate_text(rng, 200)
    find_links = near_duplicates.links_across_components

    def find_links_spy(members, *args):
        missing_edge_counts.append(members.select("component").distinct().count() - 1)
        return find_links(members, *args)

    monkeypatch.setattr(near_duplicates, "links_across_components", find_links_spy)
    docs = documents([apply_random_edits(rng, original, 1) for _ in range(3000)])

    assert bag(find_near_duplicate_groups(docs).select("component_id")) == {(0,): 3000}
    assert missing_edge_counts == [0]


@pytest.mark.parametrize("width", [2, 5])
def test_templated_documents_avoid_pairwise_comparison(documents, monkeypatch, width):
    rng, minority_counts = random.Random(6), []
    template = generate_text(rng, 160)
    find_links = near_duplicates.links_across_components
    rows = list(
        enumerate(
            f"{template} {generate_text(rng, rng.randint(14, 45))}" for _ in range(400)
        )
    )

    def find_links_spy(members, *args):
        by_pivot = members.groupBy("pivot", "component").count().groupBy("pivot")
        minority_counts.extend(
            row[1] for row in by_pivot.agg(F.sum("count") - F.max("count")).collect()
        )
        return find_links(members, *args)

    monkeypatch.setattr(near_duplicates, "links_across_components", find_links_spy)
    groups = bag(
        find_near_duplicate_groups(documents(rows), Similarity(shingle_words=width))
    )

    assert groups == brute_force_groups(rows, width)
    assert (
        200 < sum(is_kept for *_, is_kept in groups) < 300 and sum(minority_counts) < 40
    )


def test_prefixes_match_reference_counts_regardless_of_template(spark):
    rng = random.Random(7)
    sets = [
        (n // 2, rng.sample(range(-9, 30), rng.randint(0, 39)) + [99 + n])
        for n in range(80)
    ]
    counts = Counter(shingle for _, hashes in sets for shingle in hashes)
    expected = Counter()
    for node, hashes in sets:
        ordered = sorted((counts[shingle], shingle % 2**64) for shingle in hashes)
        for suffix_len, (count, shingle) in enumerate(reversed(ordered), 1):
            if count > 1 and 5 * suffix_len >= 4 * len(hashes):
                expected[node, shingle, (9 * suffix_len - 4 * len(hashes)) // 4] += 1
    rows = [(node, node, node % 7 * 9, hashes) for node, hashes in sets]
    rows = spark.createDataFrame(rows, ["node", "component", "template", "shingles"])

    with Scratch(spark) as scratch:
        actual = prefix_filter._shared_prefixes(
            scratch.keep(rows), 80, scratch
        ).collect()

    assert (
        Counter((r.node, int(r.shingle[16:], 16), r.largest_partner) for r in actual)
        == expected
    )


def test_edge_case_rows(documents):
    long_text = generate_text(random.Random(3), 60_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "One"),
        (6, " oNE\x0b"),
        (7, "É"),
    ]
    rows += [
        (8, "é"),
        (9, "a\xa0b"),
        (10, "a b"),
        (11, long_text),
        (12, f"other start {long_text}"),
    ]
    rows += [(13, "a b c d e"), (14, "a b c d e f"), (15, "p q r s"), (16, "p q r s t")]
    docs = documents([*rows, (None, "one"), (6, "one")])

    groups = find_near_duplicate_groups(
        with_clashing_columns(docs, "node", "kept", "digest"), BIGRAM_SIMILARITY
    )

    expected = brute_force_groups(rows, 2)
    assert {(12, 11), (14, 13), (16, 16)} <= {
        (key, group) for key, _, group, _ in expected
    }
    assert bag(groups) == expected + Counter([(None, 1, None, True), (6, 1, 5, False)])


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(documents):
    text = generate_text(random.Random(4), 100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (3, None),
        (None, text),
    ]
    docs = with_clashing_columns(documents(rows), "kept", "count", "row")

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.dtypes == docs.dtypes
    assert bag(deduplicated.select("doc_id", "kept")) == {
        (key, "extra"): 1 for key in (1, 3, None)
    }


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(990, 0.012), (950, 0.025), (890, 0.035)]
)
def test_odd_sketch_error_decreases_with_similarity(spark, shared, tolerance):
    similarity = Similarity(shingle_words=1)
    texts = [
        " ".join(f"w{pair}_{number}" for number in range(start, start + 1000))
        for pair in range(100)
        for start in (0, 1000 - shared)
    ]
    parity = similarity.sketches(pa.array(texts)).field("parity").to_pylist()
    pairs = spark.createDataFrame(
        zip(parity[::2], parity[1::2]), "a array<long>, b array<long>"
    )
    odd_bits = similarity.odd_bits(col("a"), col("b"))

    counts, estimates = np.array(
        pairs.select(odd_bits, similarity.estimate(odd_bits)).collect()
    ).T

    assert np.sqrt(np.mean((estimates - shared / (2000 - shared)) ** 2)) < tolerance
    assert counts.max() <= similarity.most_odd_bits
