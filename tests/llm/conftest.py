"""Fixtures for the sample corpus, small document DataFrames and tokenizers."""

import pytest

from claimroles.llm.tokenizer_files import TokenizerFile


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark):
    """Return a DataFrame factory that takes texts (IDs start at 0) or ``(doc_id, text)`` rows."""

    def make_documents(texts):
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)

    return make_documents


@pytest.fixture(scope="session")
def word_tokenizer() -> TokenizerFile:
    return TokenizerFile.read("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> TokenizerFile:
    return TokenizerFile.read("byte_bpe_50k.json")
