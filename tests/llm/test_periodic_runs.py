"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimroles.errors import SettingError
from claimroles.llm import square_catchers
from claimroles.llm.periodic_runs import collapse_runs, find_runs
from claimroles.llm.square_catchers import RunFinder
from tests.helpers import bag, physical_plan
from tests.llm.helpers import generate_text, with_clashing_columns


def reference_runs(words, min_words=12):
    """Return ``(start, period, end)`` for every run by checking each possible period."""
    words = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        repeats = np.concatenate([[False], words[period:] == words[:-period], [False]])
        starts, stops = np.flatnonzero(np.diff(repeats)).reshape(-1, 2).T
        long_enough = stops + period - starts >= max(min_words, 2 * period)
        for start, stop in zip(
            starts[long_enough].tolist(), stops[long_enough].tolist()
        ):
            periods.setdefault((start, stop + period), period)
    return sorted((start, period, end) for (start, end), period in periods.items())


def reference_findings(text):
    """Return the words, the runs as ``(start, length, period)`` and the collapsed text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(words)
    dropped = {
        index for start, period, end in runs for index in range(start + period, end)
    }
    collapsed = " ".join(
        word for index, word in enumerate(words) if index not in dropped
    )
    return (
        words,
        [(start, end - start, period) for start, period, end in runs],
        collapsed,
    )


def detect_runs(words, min_words, batch_size=None):
    finder = RunFinder(min_words)
    batch_size = batch_size or len(words) + 1
    for start in range(0, len(words), batch_size):
        finder.append(np.array(words[start : start + batch_size]))
    return finder.runs()


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def test_matches_reference_on_all_short_binary_sequences():
    for words in product((0, 1), repeat=9):
        assert detect_runs(words, 2) == reference_runs(words, 2)


repeated_patterns = st.tuples(
    st.lists(st.integers(0, 2), max_size=20), st.integers(1, 5)
)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(repeated_patterns, max_size=5), st.integers(2, 14), st.integers(5, 60))
def test_detects_nested_and_overlapping_runs_at_any_batch_size(
    patterns, min_words, batch_size
):
    words = [word for pattern, repeats in patterns for word in pattern * repeats] * 2

    assert detect_runs(words, min_words, batch_size) == reference_runs(words, min_words)


def test_detects_runs_incrementally_after_each_word():
    words = fibonacci_word(150) + [2] * 20
    finder = RunFinder(5)

    for prefix_length, word in enumerate(words, 1):
        finder.append(np.array([word]))
        assert finder.runs() == reference_runs(words[:prefix_length], 5)


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(5000),
        [n.bit_count() % 2 for n in range(1 << 13)],
        ([0] * 700 + [1]) * 5,
    ],
    ids=["fibonacci", "thue-morse", "nested"],
)
def test_matches_reference_on_highly_repetitive_sequences(words):
    assert detect_runs(words, 12, 1000) == reference_runs(words, 12)


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(square_catchers, "scramble", lambda words: words % 2)
    words = random.Random(0).choices(range(3), k=200) * 2 + [0, 2] * 30

    assert detect_runs(words, 3, 17) == reference_runs(words, 3)


def test_find_runs_handles_edge_case_rows(documents):
    rng = random.Random(1)
    phrase = generate_text(rng, 7)
    texts = [
        None,
        "",
        " \t\n",
        "a " * 11,
        "a " * 12,
        "a " * 12,
        "A a " * 6,
        "a\xa0a " * 12,
    ]
    texts += [
        phrase,
        phrase,
        f"start {phrase}\n\x0b{phrase}  {phrase[:20]} end",
        generate_text(rng, 300),
    ]
    texts += [f"{'é ' * 13}b " * 3]
    docs = with_clashing_columns(
        documents([*texts, (None, "x y " * 9)]), "runs", "collapsed"
    )

    runs_df = find_runs(docs)

    assert (
        "Exchange" not in physical_plan(runs_df)
        and len(runs_df.collect()) == len(texts) + 1
    )
    for row in runs_df.collect():
        words, runs, collapsed = reference_findings(row.text)
        assert (row.n_words, row.runs, row.collapsed) == (len(words), runs, collapsed)
        assert row.n_dropped == len(words) - len(
            collapsed.split(" ") if collapsed else []
        )


def test_find_runs_handles_very_long_texts(documents):
    half = "a " * 300_000
    phrase = generate_text(random.Random(2), 100_000)

    rows = find_runs(documents([f"{half}b {half}", f"x {phrase} {phrase} y"])).collect()

    assert [(row.runs, row.collapsed) for row in rows] == [
        ([(0, 300_000, 1), (300_001, 300_000, 1)], "a b a"),
        ([(1, 200_000, 100_000)], f"x {phrase} y"),
    ]


def test_collapse_runs_only_modifies_texts_with_runs(documents):
    docs = with_clashing_columns(
        documents([None, "left  as\nit is", "so " * 20 + "on"]), "runs"
    )

    collapsed = collapse_runs(docs)

    assert collapsed.dtypes == docs.dtypes
    assert bag(collapsed.select("text")) == Counter(
        [(None,), ("left  as\nit is",), ("so on",)]
    )


def test_collapse_runs_preserves_surrounding_whitespace(documents):
    page = "# Title\n\n" + "  - buy now\n" * 9 + "\n\tThe end.\n"

    assert (
        collapse_runs(documents([page])).first().text
        == "# Title\n\n  - buy now\n\n\tThe end.\n"
    )


def test_collapse_runs_matches_word_by_word_reference(documents):
    rng = random.Random(3)
    texts = []
    expected = Counter()
    for doc_id in range(300):
        patterns = (
            rng.choices(["a", "é", "😀\xa0"], k=rng.randrange(4)) for _ in range(3)
        )
        words = [word for pattern in patterns for word in pattern * rng.randrange(5)]
        pieces = [rng.choice([" ", "\r\n", "\t\x0b "]) + word for word in words]
        runs, suffix, strip_chars = (
            reference_runs(words, 4),
            rng.choice(["", "\n"]),
            rng.choice(["", " "]),
        )
        dropped = {
            index for start, period, end in runs for index in range(start + period, end)
        }
        retained = (piece for index, piece in enumerate(pieces) if index not in dropped)
        texts.append("".join(pieces).lstrip(strip_chars) + suffix)
        expected[doc_id, "".join(retained).lstrip(strip_chars) + suffix] += 1

    assert bag(collapse_runs(documents(texts), least_words=4)) == expected


def test_handles_empty_input_and_rejects_invalid_min_length(documents):
    assert (
        find_runs(documents([])).collect()
        == collapse_runs(documents([])).collect()
        == []
    )
    with pytest.raises(SettingError):
        find_runs(documents([]), least_words=1)
