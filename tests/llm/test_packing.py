"""Tests that sequence packing keeps every token, fills every window and follows the source mix."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimroles.errors import SettingError
from claimroles.llm import packing
from claimroles.llm.packing import assemble_windows, pack
from claimroles.llm.round_robin import CREDIT_PER_TOKEN, Schedule, Turns, SourcePaths
from tests.helpers import bag, settings
from tests.llm.helpers import (
    SHUFFLED_AND_SALTED,
    generate_text,
    unpack_token_ids,
    with_clashing_columns,
)

END, WINDOW = 2, 100
SCHEMA = "doc_id bigint, source string, text string"


def reference_round_robin(sizes, shares, window):
    """Return the queue index of each token in output order, by sequential deficit round-robin."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    order = []
    while any(remaining):
        weights = np.array(
            [share if backlog else 0 for share, backlog in zip(shares, remaining)]
        )
        weights = weights if weights.any() else np.where(remaining, sizes, 0)
        for queue, weight in enumerate(weights):
            deficits[queue] += int(
                np.ceil(weight / weights.sum() * window * CREDIT_PER_TOKEN)
            )
            n_tokens = min(deficits[queue] // CREDIT_PER_TOKEN, remaining[queue])
            deficits[queue] -= n_tokens * CREDIT_PER_TOKEN
            remaining[queue] -= n_tokens
            order += [queue] * n_tokens
    return order


@pytest.mark.parametrize("seed", range(20))
def test_schedule_matches_sequential_round_robin(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 40, 900]) for _ in range(4)] + [rng.randint(1, 2000)]
    shares = [rng.choice([0, 0.003, rng.random()]) for _ in sizes]
    queues = np.repeat(np.arange(len(sizes)), sizes)
    positions = np.concatenate([np.arange(size) for size in sizes])

    turns = Schedule.plan(sizes, shares, 64).turns(queues, positions)

    output_positions = turns.place + positions - turns.first
    assert sorted(output_positions) == list(range(sum(sizes)))
    assert queues[np.argsort(output_positions)].tolist() == reference_round_robin(
        sizes, shares, 64
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    return [
        (n, sources[n % 10], generate_text(rng, rng.randint(1, 25))) for n in range(600)
    ]


def tokens_by_window(pieces):
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def assert_contiguous(pieces):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, WINDOW) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= WINDOW - piece.offset
        position += piece.length


def test_edge_case_rows_pack_every_token_exactly_once(spark, rows, word_tokenizer):
    rows = [
        *rows,
        (-1, None, None),
        (-2, "web", ""),
        (None, "", "no id"),
        *[(-3, "web", "x")] * 2,
    ]
    rows.append((-4, "code", "very long " * 3000))
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    docs = with_clashing_columns(docs, "queue", "size", "draw", "position", "offset")
    reference = Tokenizer.from_buffer(word_tokenizer.content)

    pieces = pack(docs, word_tokenizer, END, WINDOW).collect()

    encoded = [
        (doc_id, [*reference.encode(text or "").ids, END]) for doc_id, _, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(unpack_token_ids(piece.token_ids), piece.start)
    ) == Counter(
        (key, len(ids), *indexed_token)
        for key, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert_contiguous(pieces)


def test_windows_match_corpus_proportions_regardless_of_partitioning(
    spark, rows, word_tokenizer, monkeypatch
):
    pieces = pack(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), word_tokenizer, END, WINDOW
    )
    *full_windows, _ = windows = tokens_by_window(pieces.collect())
    corpus = sum(windows, Counter())
    for source, tokens in corpus.items():
        assert all(
            abs(window[source] - WINDOW * tokens / corpus.total()) < 3
            for window in full_windows
        )

    monkeypatch.setattr(packing, "_DOCS_PER_BUCKET", 4)
    monkeypatch.setattr(packing, "_BITS_PER_LEVEL", 3)
    shuffled = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    assert bag(pack(shuffled, word_tokenizer, END, WINDOW)) == bag(pieces)


def test_shares_hold_until_source_is_exhausted_and_fractions_carry_over(
    spark, rows, word_tokenizer
):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)

    pieces = pack(
        docs, word_tokenizer, END, WINDOW, {"books": 0.7, "code": 0.0025}
    ).collect()

    windows = tokens_by_window(pieces)
    assert all(abs(window["books"] - 70) <= 1 for window in windows[:40])
    assert sum(window["code"] for window in windows[:40]) == 10
    assert windows[-2] == {"code": WINDOW}
    assert_contiguous(pieces)


@pytest.mark.parametrize(
    ("n_sources", "plan"), [(300, SHUFFLED_AND_SALTED), (5000, {})]
)
def test_share_drift_is_bounded_with_many_sources(
    spark, word_tokenizer, n_sources, plan
):
    docs = spark.range(7500, numPartitions=2).selectExpr(
        "id AS doc_id",
        f"if(id < 5000, string(id % {n_sources}), NULL) AS source",
        "repeat('word ', int(5 + id % 11)) AS text",
    )

    with settings(spark, plan):
        pieces = pack(docs, word_tokenizer, END, WINDOW).drop("token_ids").collect()

    assert_contiguous(pieces)
    token_counts = np.zeros(
        (n_sources + 1, max(piece.sequence_id for piece in pieces) + 1)
    )
    for piece in pieces:
        token_counts[int(piece.source or n_sources), piece.sequence_id] += piece.length
    cumulative = np.cumsum(token_counts, axis=1)
    drift = cumulative - np.outer(
        cumulative[:, -1] / token_counts.sum(), cumulative.sum(axis=0)
    )
    *small_source_drifts, hot_source_drift = np.ptp(drift, axis=1)
    assert max(small_source_drifts) < 4 and hot_source_drift < np.log2(n_sources)


def test_source_paths_are_exact_for_trillions_of_tokens():
    source_tokens = 10**13 + 7
    total_tokens = 3 * 10**13 + 1
    position = 9 * 10**12 + 12_345
    paths = SourcePaths(*np.array([source_tokens, total_tokens, 0]).reshape(3, 1, 1))

    pool_position = paths.in_pool(np.array([position]))

    assert pool_position == -(-(position + 1) * total_tokens // source_tokens) - 1
    assert paths.parts_of(Turns(0, pool_position, pool_position + 1)) == (
        0,
        position,
        position + 1,
    )


@pytest.mark.parametrize(("n_words", "last_length"), [(12, 10), (13, 4)])
def test_last_window_is_padded_unless_length_is_power_of_two(
    spark, word_tokenizer, n_words, last_length
):
    docs = spark.createDataFrame([(1, "web", "a " * n_words)], SCHEMA).coalesce(1)
    ids = [
        *Tokenizer.from_buffer(word_tokenizer.content).encode("a " * n_words).ids,
        END,
    ]

    windows = assemble_windows(pack(docs, word_tokenizer, END, 10), 10, pad_id=7)

    first, last = windows.orderBy("sequence_id").collect()
    assert unpack_token_ids(first.token_ids) == ids[:10]
    assert unpack_token_ids(last.token_ids) == (ids[10:] + [7] * 10)[:last_length]
    assert [tuple(piece) for piece in last.pieces] == [(0, len(ids) - 10, 1, 10)]


def test_empty_input_and_invalid_shares(spark, word_tokenizer):
    docs = spark.createDataFrame([], SCHEMA).coalesce(1)

    pieces = pack(docs, word_tokenizer, END)

    assert pieces.collect() == assemble_windows(pieces).collect() == []
    with pytest.raises(SettingError, match="shares"):
        pack(docs, word_tokenizer, END, shares={"web": 0.7, "books": 0.7})
