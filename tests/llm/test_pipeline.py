"""End-to-end corpus pipeline tests. All low-quality text, insults and credentials are synthetic."""

import random

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from claimroles.llm.corpus import read_table
from claimroles.sources.scratch import keep
from tests.llm.helpers import generate_text, unpack_token_ids, with_clashing_columns
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_secret_scan import RANDOM_KEY

SCHEMA = "doc_id bigint, text string, lang string, source string"
TEXT_CORRUPTIONS = {
    0: lambda text: text.replace(" ", "### "),
    1: lambda text: f"nitwit {text} nitwit",
}


def table(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    return docs.withColumn("n_chars", length("text").cast("bigint"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus with 20% low-quality and 20% toxic documents, and return its path."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        TEXT_CORRUPTIONS.get(n % 5, str)(generate_text(rng, rng.randint(60, 160)))
        for n in range(300)
    ]
    docs = table(
        spark, [(n, text, "en", f"site{n % 3}") for n, text in enumerate(texts)]
    )
    labels = docs.selectExpr(
        "doc_id", "int(doc_id % 5 > 0) AS quality", "int(doc_id % 5 = 1) AS toxic"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels.where("doc_id < 200").write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_handles_its_target_rows_and_edge_cases(spark, folder):
    rng = random.Random(1)
    original = generate_text(rng, 150)
    leak_text = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    texts = {
        1: None,
        2: "",
        3: TEXT_CORRUPTIONS[0](generate_text(rng, 100)),
        4: TEXT_CORRUPTIONS[1](generate_text(rng, 100)),
        5: original,
        6: original,
        7: f"{original} and more",
        8: f"{leak_text} password=k3y-f0r-tests",
        9: long_text,
        None: generate_text(rng, 100),
    }
    rows = [
        (doc_id, text, None, None) for doc_id, text in [*texts.items(), (9, long_text)]
    ]
    docs = with_clashing_columns(
        table(spark, rows), "kept", "score", "n_words", "node", "kind"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()

    assert ids_by_stage[:2] == [[None, 4, 5, 6, 7, 8, 9, 9], [None, 5, 6, 7, 8, 9, 9]]
    assert ids_by_stage[2:] == [[None, 5, 8, 9]] * 2
    texts[8] = f"{leak_text} password=<SECRET>"
    for row in docs.collect():
        assert (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
    assert {piece.doc_id for piece in pieces} == {None, 5, 8, 9}


@pytest.mark.parametrize("spare_examples", [False, True])
def test_redacts_credentials_found_in_multiple_sources(spark, folder, spare_examples):
    access_key = "AKIA" + "MADEUP7FOR3TESTS"
    asset_name = RANDOM_KEY[::-1]
    n_sources = {
        "ghp_" + "MadeUpForThisTestOnly": 2,
        RANDOM_KEY: 4,
        access_key: 5,
        asset_name: 5,
    }
    rows = [
        (word, None, f"site{n}")
        for word, count in n_sources.items()
        for n in range(count)
    ]
    docs = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])

    redacted = corpus_pipeline.redact_secrets(
        spark, docs, folder, spare_examples
    ).collect()

    unredacted = {asset_name, access_key} if spare_examples else {asset_name}
    assert {row.text for row in redacted} == unredacted | {"<SECRET>"}


def test_deduplication_matches_brute_force(spark, sample_corpus):
    docs = read_table(spark, sample_corpus, "documents")

    deduplicated = corpus_pipeline.deduplicate(spark, docs, sample_corpus).collect()

    groups = brute_force_groups(docs.select("doc_id", "text").collect(), 5)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        doc_id for doc_id, *_, kept in groups if kept
    )


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).collect() == []


def test_main_writes_clean_documents_as_packed_sequences(
    spark, folder, word_tokenizer, tmp_path
):
    corpus_pipeline.main([folder, f"{tmp_path}/windows"])

    token_ids_by_doc = {}
    for sequence in (
        spark.read.parquet(f"{tmp_path}/windows").orderBy("sequence_id").collect()
    ):
        ids = unpack_token_ids(sequence.token_ids)
        for piece in sequence.pieces:
            token_ids_by_doc.setdefault(piece.doc_id, []).extend(
                ids[piece.offset :][: piece.length]
            )
    tokenizer = Tokenizer.from_buffer(word_tokenizer.content)
    clean_docs = (
        read_table(spark, folder, "documents").where("doc_id % 5 > 1").collect()
    )
    assert token_ids_by_doc == {
        row.doc_id: [*tokenizer.encode(row.text).ids, 2] for row in clean_docs
    }
