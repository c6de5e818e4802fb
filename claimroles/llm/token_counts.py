"""Token counting with a content-hash cache, so each distinct text is tokenized only once."""

import hashlib
from collections.abc import Callable
from functools import lru_cache
from importlib.metadata import version
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimroles.llm.codec import is_supported, load_codec
from claimroles.llm.columns import sanitize_text
from claimroles.llm.tokenizer_files import TokenizerFile
from claimroles.llm.workers import apply_text_udf
from claimroles.operators.joins import join_wide_rows, semi_join_stored, salted_lookup
from claimroles.operators.sizing import row_count
from claimroles.sources.files import Folder
from claimroles.sources.scratch import Scratch, keep

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row's ``text``.

    Content digests are joined to the counts cached in ``cache_dir`` for this tokenizer version.
    Cache misses are deduplicated, tokenized once and appended to the cache. Byte and token counts
    refer to the text after ``normalise``, without special tokens or truncation.

    Null text is treated as empty, and long texts are counted in full. Each input row produces one
    output row, even if its ``doc_id`` is null or duplicated. Empty input returns no rows and leaves
    the cache unchanged. Other columns are ignored.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(spark, cache_dir, tokenizer)
    text = (
        sanitize_text()
        if normalise is None
        else sanitize_text(normalise(sanitize_text()))
    )
    texts = docs.select(
        "doc_id", text.alias("text"), unhex(sha2(text, 256)).alias("digest")
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests = keep(texts.select("doc_id", n_bytes, "digest"))

    # The cache can be much larger than the batch, and concurrent jobs may have written duplicates.
    hits = keep(
        semi_join_stored(cache.read(), digests, "digest").dropDuplicates(["digest"])
    )
    counts = hits.withColumn("was_cached", lit(True))
    with Scratch(spark) as scratch:
        misses = scratch.keep(
            digests.groupBy("digest").count().join(hits, "digest", "anti")
        )
        if row_count(misses):
            n_tokens = apply_text_udf(
                spark, lambda batch: _make_token_counter(tokenizer)(batch), "bigint"
            )
            uncached_texts = _get_uncached_texts(texts, misses, hits, scratch)
            new_entries = cache.append(
                uncached_texts.select("digest", n_tokens.alias("n_tokens"))
            )
            counts = counts.unionByName(
                new_entries.withColumn("was_cached", lit(False))
            )

    doc_counts = salted_lookup(digests, counts, "digest")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def normalise_line_endings(text: Column) -> Column:
    """Convert line endings to LF so that copies from different platforms share a cache entry."""
    return regexp_replace(text, r"\r\n?", "\n")


def tokenizer_version(tokenizer: TokenizerFile) -> str:
    """Hash the tokenizer file and library version, which with the text determine a token count."""
    fingerprint = f"{tokenizer.library} {version(tokenizer.library)} {tokenizer.digest}"
    return hashlib.sha256(fingerprint.encode()).hexdigest()


class TokenCountCache:
    """The partition of the token count cache for one tokenizer version.

    The cache is append-only, and each run writes to its own directory. Any subset of the entries
    is valid, so interrupted and concurrent runs are safe.
    """

    def __init__(self, spark: SparkSession, location: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._folder = Folder(
            spark, f"{location}/tokenizer={tokenizer_version(tokenizer)}"
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current entries; later appends are not visible in it."""
        if not self._folder.names():
            return self._spark.createDataFrame([], _CACHE_ENTRY_SCHEMA).limit(0)
        reader = self._spark.read.schema(_CACHE_ENTRY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.location)

    def append(self, entries: DataFrame) -> DataFrame:
        """Write entries to the cache and return them read back from storage."""
        location = self._folder / f"run={uuid4().hex}"
        entries.write.parquet(location)
        return self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(location)


def _get_uncached_texts(
    texts: DataFrame, misses: DataFrame, hits: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one text per uncached digest. Only duplicated texts need to be aggregated."""
    digest = col("digest")
    is_unique = col("count") == 1
    duplicate_digests = scratch.keep(misses.where(~is_unique).select("digest"))
    if row_count(hits) + 2 * row_count(duplicate_digests) < row_count(misses):
        excluded_digests = scratch.keep(hits.select("digest").union(duplicate_digests))
        unique_texts = join_wide_rows(texts, digest, excluded_digests, "left_anti")
    else:
        unique_texts = join_wide_rows(
            texts, digest, scratch.keep(misses.where(is_unique)), "left_semi"
        )
    duplicate_groups = join_wide_rows(
        texts, digest, duplicate_digests, "left_semi"
    ).groupBy("digest")
    return unique_texts.select("digest", "text").union(
        duplicate_groups.agg(any_value("text"))
    )


@lru_cache(maxsize=1)
def _make_token_counter(tokenizer: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    """Build a worker's token counter: the fast codec if supported, else the tokenizer's library."""
    if is_supported(tokenizer):
        codec = load_codec(tokenizer)
        return lambda texts: pa.array(np.diff(codec.encode(texts)[1]))
    if tokenizer.library == "sentencepiece":
        encode = SentencePieceProcessor(model_proto=tokenizer.content).encode
    else:
        hf_tokenizer = Tokenizer.from_buffer(tokenizer.content)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()

        def encode(text: str) -> list[int]:
            return hf_tokenizer.encode(text, add_special_tokens=False).ids

    return lambda texts: pa.array(
        [len(encode(text)) for text in texts.to_pylist()], pa.int64()
    )
