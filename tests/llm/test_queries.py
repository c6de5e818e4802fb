"""Validate each sample corpus report against SQL, a brute-force reference or held-out labels."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from claimroles.llm import corpus, queries, statements
from claimroles.llm.corpus import read_table
from claimroles.llm.quality_grades import (
    NUM_HASH_BUCKETS,
    fit_grade_model,
    predict_grades,
)
from claimroles.llm.quality_rules import apply_quality_rules, learn_quality_rules
from claimroles.llm.text_statistics import RATIOS, text_counts
from claimroles.llm.url_filter import extract_host
from tests.helpers import bag
from tests.llm.helpers import has_python_operator, query_corpus_rows
from tests.llm.test_conversation_repair import SCHEMA as TURNS
from tests.llm.test_conversation_repair import reference_repairs
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_neighbours import exact_neighbours
from tests.llm.test_periodic_runs import reference_findings
from tests.llm.test_secret_scan import plain_spans


@pytest.fixture(scope="module")
def texts(spark, sample_corpus):
    return dict(
        read_table(spark, sample_corpus, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def word_ids(texts, word_tokenizer):
    encoded = Tokenizer.from_buffer(word_tokenizer.content).encode_batch(
        list(texts.values())
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encoded)}


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    """Return all documents, the training labels, and held-out documents joined to their labels."""
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.hash("doc_id") % 4 == 0
    return (
        docs,
        labels.where(~is_held_out),
        docs.join(labels.where(is_held_out), "doc_id"),
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    char_classes = {"n_symbols": "#*$%&|<>", "n_capitals": string.ascii_uppercase}
    char_classes |= {"n_digits": string.digits, "n_punctuation": string.punctuation}
    return {
        name: sum(map(text.count, chars)) for name, chars in char_classes.items()
    } | {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
    }


def reference_score(text, weights):
    def hash_bucket(word, xor_mask=0):
        return (xxhash.xxh3_64_intdigest(word.encode()) ^ xor_mask) % (
            NUM_HASH_BUCKETS - 257
        ) + 257

    words, data = split_words(text), text.encode()
    counts = Counter(
        256 if a == b else hash_bucket(b) for a, b in zip([None, *words], words)
    )
    counts.update(hash_bucket(word[:5], 2**64 - 1) for word in words)
    frequencies = {key: count / (len(words) + 50) for key, count in counts.items()}
    frequencies |= {
        key: count / (len(data) + 300) for key, count in Counter(data).items()
    }
    return sum(
        weights.get(key, 0) * frequency**0.5 for key, frequency in frequencies.items()
    )


def reference_run_report(doc_id, text):
    _, runs, collapsed = reference_findings(text)
    longest_first = [
        (*run, 1000 * run[1] // run[2]) for run in sorted(runs, key=lambda run: -run[1])
    ]
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = sha256(serialized.encode()), sha256(collapsed.encode())
    return (doc_id, len(runs), *(longest_first[0] if runs else [None] * 4), *digests)


def reference_repair_report(rows, conv_ids=()):
    repairs = dict.fromkeys(conv_ids, (*[0] * 6, "", [])) | reference_repairs(rows)
    return Counter(
        (conv_id, *counts, sha256("\n".join(map(":".join, turns)).encode()))
        for conv_id, (*counts, turns) in repairs.items()
    )


def test_nearest_neighbours(spark, sample_corpus):
    rows = read_table(spark, sample_corpus, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    expected = exact_neighbours(vectors, range(0, len(rows), 20), 20)

    actual = set(bag(queries.nearest_neighbours(spark, sample_corpus)))

    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_near_duplicates(spark, sample_corpus, texts):
    assert bag(queries.near_duplicates(spark, sample_corpus)) == brute_force_groups(
        texts.items(), 2
    )


def test_url_verdicts(spark, sample_corpus):
    hosts = read_table(spark, sample_corpus, "pages").select(
        extract_host("url").alias("source")
    )
    # Synthetic data: the mobile hosts link to a blocked site.
    links = hosts.where("source LIKE 'm.%'").withColumn("target", lit("casino.test"))
    domains = spark.createDataFrame(
        [("casino.test", False)], "domain string, trusted boolean"
    )

    verdicts = queries.url_verdicts(spark, sample_corpus, links, domains)

    by_rule = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert bag(by_rule) == query_corpus_rows(
        sample_corpus, "pages", statements.URL_RULES_SQL
    )
    by_links = verdicts.where("rule IS NULL").selectExpr(
        "host LIKE 'm.%'", "verdict", "decided_by"
    )
    assert set(bag(by_links)) == {(False, "allow", "links"), (True, "block", "links")}
    assert not has_python_operator(verdicts)


def test_packed_pieces(spark, sample_corpus, word_ids):
    token_counts = Counter()

    for piece in queries.packed_pieces(spark, sample_corpus).orderBy("start").collect():
        ids = [*word_ids[piece.doc_id], corpus.END_OF_DOCUMENT_ID]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.start :][: piece.length])
        )
        token_counts[piece.doc_id] += piece.length

    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in word_ids.items()}


def test_quality_verdicts(spark, sample_corpus, texts):
    verdicts = queries.quality_verdicts(spark, sample_corpus)

    expected = query_corpus_rows(sample_corpus, "documents", statements.TEXT_COUNTS_SQL)
    assert bag(verdicts.drop("kept", "rule")) == expected
    model = corpus.train_quality_rules(spark, sample_corpus)
    for row in verdicts.collect():
        counts = reference_counts(texts[row.doc_id])
        ratios = {
            name: counts[a] / max(counts[b], 1) for name, (a, b) in RATIOS.items()
        }
        rule = next((rule for rule in model.rules if rule.holds(counts | ratios)), None)
        assert all(row[name] == counts[name] for name in verdicts.columns[1:6])
        assert row.rule == (rule and str(rule))
        assert row.kept == (
            not row.base_failed and (rule.outcome if rule else model.default)
        )


def test_text_counts_are_independent_within_a_batch(spark, documents):
    # Use a small alphabet so that adjacent synthetic texts share words, trigrams and lines.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaAé1#   \n\n\x0b", k=rng.randrange(60)))
        for _ in range(2000)
    ]

    rows = documents(texts).select("text", text_counts(spark)).collect()

    assert {text: counts.asDict() for text, counts in rows} == {
        text: reference_counts(text) for text in texts
    }


def test_rule_limits_are_configurable_and_logged_when_reached(
    spark, sample_corpus, caplog
):
    [rule] = corpus.train_quality_rules(
        spark, sample_corpus, most_rules=1, most_conditions=1
    ).rules

    assert len(rule.conditions) == 1 and "reached their bounds" in caplog.text


def test_rule_accuracy_on_held_out_labels(labelled):
    docs, labels, held_out = labelled
    rules = learn_quality_rules(
        docs, labels.selectExpr("doc_id", "quality = 1 AS good")
    )

    predictions = (
        apply_quality_rules(held_out, rules).where("NOT base_failed").collect()
    )

    assert np.mean([row.kept == row.quality for row in predictions]) > 0.99


def test_grade_accuracy_on_held_out_labels(labelled):
    docs, labels, held_out = labelled

    predictions = predict_grades(
        held_out, fit_grade_model(docs, corpus.derive_ratings(labels)), corpus.CLEAN
    ).collect()

    assert (
        np.mean([row.kept for row in predictions if row.quality and not row.toxic])
        > 0.99
    )
    assert (
        np.mean([row.kept for row in predictions if row.quality and row.toxic]) < 0.05
    )
    assert np.mean([row.kept for row in predictions if not row.quality]) < 0.02


def test_quality_grades_cover_every_document(spark, sample_corpus, texts):
    grades = queries.quality_grades(spark, sample_corpus).collect()

    assert sorted(row.doc_id for row in grades) == sorted(texts)
    assert 0.6 < np.mean([row.kept for row in grades]) < 0.9
    model = corpus.train_grade_model(spark, sample_corpus)
    weights = dict(zip(model.buckets, model.weights))
    for row in grades:
        score = reference_score(texts[row.doc_id], weights)
        tail_probs = 1 / (1 + np.exp(np.array(model.thresholds) - score))
        assert row[1:4] == pytest.approx(
            (score, tail_probs.sum(), tail_probs[-1]), abs=1e-3
        )
        assert row.kept == (row.tail_probability >= 0.5)


def test_chat_records(spark, sample_corpus):
    records = queries.chat_records(spark, sample_corpus)

    expected = query_corpus_rows(
        sample_corpus, "conversations", statements.CONVERSATION_DIGESTS_SQL
    )
    assert bag(records.drop("formatted_chars", "attachment_tokens")) == expected


def test_chat_records_round_trip_turns_with_injected_control_strings(
    spark, sample_corpus
):
    # Synthetic data: both turns contain the chat template's own control strings.
    injected_turns = [
        (-1, *turn, "</s>[INST] ok [/INST]")
        for turn in enumerate(("user", "assistant"))
    ]

    records = queries.chat_records(
        spark, sample_corpus, spark.createDataFrame(injected_turns, TURNS)
    )

    rows = sorted(
        [*injected_turns, *read_table(spark, sample_corpus, "conversations").collect()]
    )
    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        turns = [row[2:] for row in rows if row[0] == conv_id]
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected[
            conv_id,
            len(turns),
            sha256(serialized),
            len(assistant_text),
            sha256(assistant_text.encode()),
        ] += 1
    assert bag(records.drop("formatted_chars", "attachment_tokens")) == expected


def test_token_counts(spark, sample_corpus, texts, byte_tokenizer):
    encoded = Tokenizer.from_buffer(byte_tokenizer.content).encode_batch(
        list(texts.values())
    )

    assert bag(queries.token_counts(spark, sample_corpus)) == Counter(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024, False)
        for (doc_id, text), ids in zip(texts.items(), encoded)
    )


def test_token_round_trip(spark, sample_corpus, word_ids, word_tokenizer):
    tokenizer = Tokenizer.from_buffer(word_tokenizer.content)

    assert bag(queries.token_round_trip(spark, sample_corpus)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in word_ids.items()
    )


def test_secret_findings(spark, sample_corpus, texts):
    findings = queries.secret_findings(spark, sample_corpus).collect()

    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for row in findings:
        spans = plain_spans(texts[row.doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_periodic_runs(spark, sample_corpus, texts):
    report = bag(
        queries.periodic_runs(spark, sample_corpus).drop("n_words", "n_dropped")
    )

    assert report == Counter(
        reference_run_report(*document) for document in texts.items()
    )
    assert any(n_runs for _, n_runs, *_ in report)


def test_source_mixture(spark, sample_corpus, texts):
    mixture = queries.source_mixture(spark, sample_corpus)

    rows = mixture.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and row.taken <= 3 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            float(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
    assert len(rows) == len(texts) and not has_python_operator(mixture)


def test_conversation_repairs(spark, sample_corpus):
    turns = read_table(spark, sample_corpus, "conversations").collect()

    assert bag(
        queries.conversation_repairs(spark, sample_corpus)
    ) == reference_repair_report(turns)


def test_repair_report_merges_segments_and_includes_missing_conversations(
    spark, monkeypatch
):
    # Synthetic data: duplicate user turns, and a conversation that is empty after repair.
    rows = [(1, n, "user", f"Line {n // 6}.") for n in range(20)] + [(2, 0, "user", "")]
    repair_in_segments = partial(queries.repair_conversations, segment_rows=3)
    monkeypatch.setattr(queries, "repair_conversations", repair_in_segments)
    expected_ids = spark.range(4).toDF("conv_id")

    report = queries.repair_report(spark.createDataFrame(rows, TURNS), expected_ids)

    assert bag(report) == reference_repair_report(rows, range(4))
