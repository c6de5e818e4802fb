"""Vector indexing: assign each distinct vector a cluster and a one-bit quantised code."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    xxhash64,
)

from claimroles.llm.one_bit_codes import QuantizedVectors, Quantiser
from claimroles.llm.workers import to_binary_array, sizes_to_offsets, prepare_workers
from claimroles.operators.joins import join_wide_rows, salted_lookup
from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import Scratch, keep

MAX_ENCODED_DIMENSIONS = 4096

_SCALAR_COLUMNS = (*QuantizedVectors._fields[1:], "tail")
_MAX_CLUSTERS = 1024
_SAMPLED_ROWS_PER_CLUSTER = 32


@dataclass(frozen=True)
class VectorIndex:
    """A quantised vector index. A *tail* is the norm of a vector's unencoded dimensions."""

    rows: DataFrame
    """Each distinct ``embedding`` with its lowest ``vec_id``, cluster, code and tail."""
    copies: DataFrame
    """Each duplicate's ``vec_id``, mapped to the ``first_id`` with the same vector."""
    quantiser: Quantiser
    sizes: np.ndarray
    """Row count per cluster. ``radii`` and ``tails`` hold each cluster's maximum radius and tail."""
    radii: np.ndarray
    tails: np.ndarray


def build_index(
    vectors: DataFrame,
    min_bits: int = 512,
    max_sampled_values: int = 1 << 22,
    seed: int = 0,
) -> VectorIndex:
    """Index the vectors that pass ``filter_valid_vectors``; more bits mean fewer to rerank.

    Centroids are fitted on a sample of at most ``max_sampled_values`` components. The number of
    encoded dimensions is the median dimensionality, capped at ``MAX_ENCODED_DIMENSIONS``, so a very
    long vector adds no cost for the others. It is still scored in full, and its tail only widens
    its own error bound. Searching an empty index returns no results.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    with Scratch(spark) as scratch:
        valid_vectors = scratch.keep(filter_valid_vectors(vectors))
        duplicates = keep(_find_duplicate_vectors(valid_vectors, scratch))
        distinct_vectors = join_wide_rows(
            valid_vectors, col("vec_id"), duplicates, "left_anti"
        )
        n_distinct = row_count(valid_vectors) - row_count(duplicates)

        median_expr = "percentile_disc(0.5) WITHIN GROUP (ORDER BY size(embedding))"
        width = min(
            int(valid_vectors.selectExpr(median_expr).first()[0] or 1),
            MAX_ENCODED_DIMENSIONS,
        )
        n_clusters = min(math.ceil(math.sqrt(n_distinct) / 4), _MAX_CLUSTERS)
        sample_size = min(
            n_clusters * _SAMPLED_ROWS_PER_CLUSTER, max_sampled_values // width
        )
        sample = _sample_vectors(distinct_vectors, n_distinct, sample_size, width)
        quantiser = Quantiser.fit(sample, n_clusters, min_bits, seed)

        scalar_ddl = ", ".join(f"{name} double" for name in _SCALAR_COLUMNS)
        schema = (
            f"{valid_vectors.schema.toDDL()}, cluster bigint, code binary, {scalar_ddl}"
        )
        encoded = keep(distinct_vectors.mapInArrow(partial(_encode, quantiser), schema))

    cluster_stats = np.zeros((3, len(quantiser.centroids)))
    by_cluster = encoded.groupBy("cluster").agg(
        count("*"), F.max("radius"), F.max("tail")
    )
    for cluster, *stats in by_cluster.collect():
        cluster_stats[:, cluster] = stats
    return VectorIndex(
        encoded,
        duplicates,
        quantiser,
        cluster_stats[0].astype(np.int64),
        *cluster_stats[1:],
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return only the ``vec_id`` and ``embedding`` of valid rows, deduplicated by ID.

    A row is dropped if its ID is null, or if its vector is null, zero, or has a null or non-finite
    component. For duplicate IDs, the lexicographically smallest vector is kept.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    projected = vectors.select(col("vec_id").cast("bigint"), "embedding")
    valid_vectors = projected.where(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def split_heads_and_tail_norms(
    embeddings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``width`` components as zero-padded doubles, and the L2 norm of the rest."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    row_idx = np.arange(len(lengths)).repeat(lengths)
    is_tail = np.arange(len(values)) - sizes_to_offsets(lengths)[row_idx] >= width
    heads = np.zeros((len(lengths), width))
    heads[np.arange(width) < lengths[:, None]] = values[~is_tail]
    squared_norms = np.bincount(
        row_idx[is_tail], values[is_tail].astype(np.float64) ** 2, len(lengths)
    )
    return heads, np.sqrt(squared_norms)


def _find_duplicate_vectors(vectors: DataFrame, scratch: Scratch) -> DataFrame:
    hashes = (F.hex(xxhash64(lit(seed), "embedding")) for seed in range(2))
    digests = scratch.keep(
        vectors.select("vec_id", concat_ws(" ", *hashes).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(F.min("vec_id"), count("*"))
    groups = groups.toDF("digest", "first_id", "n")
    duplicates = salted_lookup(digests, groups.where(col("n") > 1), "digest")
    return duplicates.where(col("vec_id") != col("first_id")).select(
        "vec_id", "first_id"
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, width: int
) -> np.ndarray:
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    # Pre-filter to the lowest keys before sorting, or each task would send ``sample_size`` rows.
    candidates = vectors.where(sample_key * n_rows <= 2 * sample_size + 100)
    sample = (
        candidates.orderBy(sample_key)
        .select(F.slice("embedding", 1, width))
        .limit(sample_size)
    )
    return split_heads_and_tail_norms(sample.toArrow()[0].combine_chunks(), width)[0]


def _encode(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads, tails = split_heads_and_tail_norms(batch["embedding"], quantiser.width)
        clusters, (codes, *scalars) = quantiser.encode(heads)
        packed = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        yield pa.record_batch(
            [
                *batch.columns,
                pa.array(clusters),
                packed,
                *map(pa.array, (*scalars, tails)),
            ],
            [*batch.schema.names, "cluster", "code", *_SCALAR_COLUMNS],
        )
