"""Inner-product nearest-neighbour search over one-bit codes, with exact reranking.

The search runs in two passes. The first probes only each query's most promising clusters and scores
the top candidates exactly, giving a lower bound (``bar``) on the k-th best score. The second probes
every cluster that could reach that bound, and computes exact scores only for vectors whose upper
error bound reaches it.

In each pass, the codes are partitioned without their vectors into cells of bounded size, and
queries are streamed through the cells they probe. Cells emit lists of candidate IDs, which are
joined to the full vectors in a separate stage. Index rows are therefore never replicated, and
nothing is broadcast.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    xxhash64,
)

from claimroles.errors import SettingError
from claimroles.llm.vector_cells import QueryRouter, rerank, shortlist
from claimroles.llm.vector_index import VectorIndex, filter_valid_vectors
from claimroles.llm.workers import sizes_to_offsets
from claimroles.operators.joins import lookup_join
from claimroles.sources.scratch import keep

CELL_BYTES = 64 * 1024 * 1024

_MIN_CELL_ROWS = 1024
_SCALAR_BYTES = 64
_PROBE_FRACTION = 1 / 16
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"

BatchProcessor = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    standard_errors: float = 3.0,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each query's top ``k`` matches.

    Queries are filtered with ``filter_valid_vectors`` and may have any dimension; the shorter of
    two vectors is treated as zero-padded. Ties are broken by lowest ID. A query with fewer than
    ``k`` candidates returns all of them, and empty input returns no rows. A true neighbour is missed
    only if its score is underestimated by more than ``standard_errors`` standard errors.
    """
    if k < 1:
        raise SettingError("k must be at least 1")
    queries = keep(filter_valid_vectors(queries).toDF("query_id", "embedding"))
    fetch_k = k + skip_own_id
    run_pass = partial(_search_top_k, index, fetch_k, standard_errors)

    first_pass = keep(run_pass(queries))
    lower_bounds = first_pass.where(col("rank") == fetch_k).select(
        "query_id", col("score").alias("bar")
    )
    bounded_queries = lookup_join(queries, lower_bounds, "query_id", "left").fillna(
        {"bar": -math.inf}
    )

    matches = _with_copies(run_pass(bounded_queries), index.copies, fetch_k)
    return _rank_top_k(
        matches.where(col("vec_id") != col("query_id")) if skip_own_id else matches, k
    )


def _search_top_k(
    index: VectorIndex, k: int, errors: float, queries: DataFrame
) -> DataFrame:
    """Run one pass: shortlist distinct vectors by their codes and return each query's top ``k``."""
    quantiser = index.quantiser
    n_rows = max(int(index.sizes.sum()), 1)
    code_bytes = quantiser.bits // 8 + _SCALAR_BYTES
    vector_bytes = 8 * quantiser.width
    rows_per_core = math.ceil(
        n_rows / queries.sparkSession.sparkContext.defaultParallelism
    )
    cell_rows = min(
        max(rows_per_core, _MIN_CELL_ROWS), math.ceil(CELL_BYTES / code_bytes)
    )
    n_cells = math.ceil(n_rows / cell_rows)
    blocks_per_cell = math.ceil(cell_rows * vector_bytes / CELL_BYTES)
    probed_rows = max(math.ceil(n_rows * _PROBE_FRACTION), 4 * k)
    router = QueryRouter(
        quantiser, index.sizes, index.radii, index.tails, cell_rows, probed_rows
    )

    cell = _assign_cell(index, cell_rows)
    block = cell * blocks_per_cell + pmod(F.hash("vec_id"), lit(blocks_per_cell))
    codes = index.rows.withColumns({"cell": cell, "block": block}).drop("embedding")
    routed = queries.mapInArrow(
        router.route, f"{queries.schema.toDDL()}, cells array<bigint>"
    )
    candidates = _stream_past(
        codes,
        routed.withColumn("cell", explode("cells")).drop("cells"),
        n_cells,
        partial(shortlist, router, errors, 2 * k),
        f"{queries.schema[:2].toDDL()}, cell bigint, vec_ids array<bigint>",
    )
    vectors = index.rows.select(
        block.alias("cell"), "vec_id", col("embedding").alias("vector")
    )
    rerank_fn = partial(rerank, quantiser.width, k)
    return _rank_top_k(
        _stream_past(
            vectors, candidates, n_cells * blocks_per_cell, rerank_fn, _MATCH_SCHEMA
        ),
        k,
    )


def _assign_cell(index: VectorIndex, cell_rows: int) -> Column:
    """Assign rows to cells, packing small clusters together and splitting large ones by hash."""
    cluster_offset = lit(sizes_to_offsets(index.sizes).tolist())[col("cluster")]
    cluster_size = lit(index.sizes.tolist())[col("cluster")]
    return floor((cluster_offset + pmod(xxhash64("vec_id"), cluster_size)) / cell_rows)


def _stream_past(
    held: DataFrame, passing: DataFrame, cells: int, work: BatchProcessor, schema: str
) -> DataFrame:
    """Call ``work`` per ``cell``, buffering its ``held`` rows and streaming its ``passing`` rows."""
    buffered_columns = held.columns
    streamed_columns = passing.columns

    def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            n_buffered = batch["query_id"].null_count
            buffered.append(batch[:n_buffered].select(buffered_columns))
            if n_buffered < len(batch) and any(map(len, buffered)):
                streamed = (
                    chunk.select(streamed_columns)
                    for chunk in chain([batch[n_buffered:]], batches)
                )
                yield from work(pa.concat_batches(buffered), streamed)

    combined = held.unionByName(passing, allowMissingColumns=True)
    partitioned = combined.repartitionById(cells, col("cell").cast("int"))
    return partitioned.sortWithinPartitions("query_id").mapInArrow(process_cell, schema)


def _with_copies(matches: DataFrame, copies: DataFrame, k: int) -> DataFrame:
    """Expand each match to the IDs that share its vector, keeping only the lowest ``k`` IDs."""
    row_number = F.row_number().over(Window.partitionBy("first_id").orderBy("vec_id"))
    lowest_ids = copies.withColumn("place", row_number).where(col("place") < k)
    duplicate_ids = (
        lowest_ids.groupBy("first_id")
        .agg(collect_list("vec_id"))
        .toDF("vec_id", "others")
    )
    expanded_id = explode(array_append(coalesce("others", array()), col("vec_id")))
    joined = lookup_join(matches, duplicate_ids, "vec_id", "left")
    return joined.select("query_id", expanded_id.alias("vec_id"), "score")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
