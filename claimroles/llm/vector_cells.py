"""Task-side vector search: query routing, candidate selection per index cell, and reranking."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimroles.llm.one_bit_codes import QuantizedVectors, Quantiser
from claimroles.llm.vector_index import split_heads_and_tail_norms
from claimroles.llm.workers import sizes_to_offsets, to_byte_buffer, slices_by_size

CODE_BATCH_SIZE = 1024

_QUERY_BATCH_SIZE = 128
_COMPONENT_BATCH_SIZE = 1 << 18
_MAX_BUFFERED_CANDIDATES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries to candidate clusters, which are stored contiguously in equal-sized cells."""

    quantiser: Quantiser
    sizes: np.ndarray
    radii: np.ndarray
    tails: np.ndarray
    cell_rows: int
    probed_rows: int

    def clusters(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-cluster mask of clusters that could meet the score threshold, ``bar``.

        Queries without a threshold probe their highest-scoring clusters, up to ``probed_rows`` rows.
        """
        centroids = self.quantiser.centroids
        heads, tails = split_heads_and_tail_norms(
            queries["embedding"], self.quantiser.width
        )
        scores = heads @ centroids.T
        if "bar" in queries.schema.names:
            padded_radii = self.radii + _ROUNDING_TOLERANCE * (
                self.radii + np.linalg.norm(centroids, axis=1)
            )
            margin = np.outer(
                np.linalg.norm(heads, axis=1), padded_radii
            ) + _tail_upper_bound(tails, self.tails)
            probe_mask = scores + margin >= queries["bar"].to_numpy()[:, None]
        else:
            order = np.argsort(-scores, axis=1)
            probe_mask = np.empty(scores.shape, bool)
            rows_before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
            np.put_along_axis(probe_mask, order, rows_before < self.probed_rows, axis=1)
        return probe_mask & (self.sizes > 0)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``cells`` column listing the cells that overlap each query's ``clusters``."""
        offsets = sizes_to_offsets(self.sizes)
        cell_starts = np.arange(0, offsets[-1], self.cell_rows)
        first_clusters = np.searchsorted(offsets, cell_starts, "right") - 1
        end_clusters = np.searchsorted(
            offsets, np.minimum(cell_starts + self.cell_rows, offsets[-1])
        )
        for queries in _split_batches(batches):
            prefix_sums = np.pad(
                np.cumsum(self.clusters(queries), axis=1), ((0, 0), (1, 0))
            )
            cell_mask = prefix_sums[:, end_clusters] > prefix_sums[:, first_clusters]
            yield queries.append_column(
                "cells", _to_list_array(cell_mask.sum(axis=1), np.nonzero(cell_mask)[1])
            )


def shortlist(
    router: QueryRouter,
    errors: float,
    k: int,
    cell: pa.RecordBatch,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``vec_ids`` whose upper bounds meet each query's threshold, grouped by ``block``.

    A query without a threshold gets the ``k`` vectors with the highest upper bounds.
    """
    cell = cell.sort_by("cluster")
    ids = cell["vec_id"].to_numpy()
    blocks = cell["block"].to_numpy()
    for queries in _split_batches(batches):
        for query_idx, row_idx in _iter_candidates(
            _score_upper_bounds(router, errors, cell, queries), queries, k
        ):
            order = np.lexsort((blocks[row_idx], query_idx))
            query_idx = query_idx[order]
            row_idx = row_idx[order]
            group_starts = np.flatnonzero(
                np.diff([query_idx, blocks[row_idx]], prepend=-1).any(axis=0)
            )
            requests = queries.select(["query_id", "embedding"]).take(
                query_idx[group_starts]
            )
            candidate_ids = _to_list_array(
                np.diff(group_starts, append=len(row_idx)), ids[row_idx]
            )
            requests = requests.append_column(
                "cell", pa.array(blocks[row_idx[group_starts]])
            )
            yield requests.append_column("vec_ids", candidate_ids)


def rerank(
    width: int, k: int, block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute exact scores for each query's candidate ``vec_ids`` and yield the top ``k``."""
    block = block.sort_by("vec_id")
    (vectors, tails), ids = (
        split_heads_and_tail_norms(block["vector"], width),
        block["vec_id"].to_numpy(),
    )
    for batch in batches:
        counts = batch["vec_ids"].value_lengths().to_numpy().astype(np.int64)
        for query_slice in slices_by_size(8 * counts):
            queries = batch[query_slice]
            heads, query_tails = split_heads_and_tail_norms(queries["embedding"], width)
            query_idx = np.arange(len(queries)).repeat(counts[query_slice])
            row_idx = np.searchsorted(ids, queries["vec_ids"].flatten().to_numpy())
            scores, chunk_size = np.empty(len(row_idx)), _COMPONENT_BATCH_SIZE // width
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(row_idx), chunk_size)
            ):
                # Unlike a matrix product, this uses the same summation order for every pair.
                scores[chunk] = (vectors[row_idx[chunk]] * heads[query_idx[chunk]]).sum(
                    axis=1
                )
            for i in np.flatnonzero(
                (tails[row_idx] > 0) & (query_tails[query_idx] > 0)
            ):
                scores[i] = _dot_product(
                    block["vector"][row_idx[i]], queries["embedding"][query_idx[i]]
                )
            top_k = _top_k_indices(query_idx, scores, ids[row_idx], k)
            columns = [
                queries["query_id"].take(query_idx[top_k]),
                ids[row_idx[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _score_upper_bounds(
    router: QueryRouter, errors: float, cell: pa.RecordBatch, queries: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start row, query indices and upper bounds for each chunk of a cluster's codes."""
    quantiser = router.quantiser
    probe_mask = router.clusters(queries)
    heads, query_tails = split_heads_and_tail_norms(
        queries["embedding"], quantiser.width
    )
    tables = quantiser.tables(heads)
    offsets = np.searchsorted(
        cell["cluster"].to_numpy(), np.arange(len(router.sizes) + 1)
    )
    for cluster in np.flatnonzero(probe_mask.any(axis=0) & (np.diff(offsets) > 0)):
        query_idx = np.flatnonzero(probe_mask[:, cluster])
        query_tables = tables.of(query_idx)
        for start in range(offsets[cluster], offsets[cluster + 1], CODE_BATCH_SIZE):
            chunk = cell[start : min(start + CODE_BATCH_SIZE, offsets[cluster + 1])]
            packed = to_byte_buffer(chunk["code"])[0].reshape(len(chunk), -1)
            codes = QuantizedVectors(
                packed,
                *(chunk[name].to_numpy() for name in QuantizedVectors._fields[1:]),
            )
            upper_bounds = quantiser.ceilings(query_tables, cluster, codes, errors)
            if query_tails.any():
                upper_bounds += _tail_upper_bound(
                    chunk["tail"].to_numpy(), query_tails[query_idx]
                )
            yield start, query_idx, upper_bounds


def _iter_candidates(
    chunks: Iterator[tuple[int, np.ndarray, np.ndarray]],
    queries: pa.RecordBatch,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, row) index pairs to rerank, in batches of bounded size."""
    has_thresholds = "bar" in queries.schema.names
    thresholds = (
        queries["bar"].to_numpy() if has_thresholds else np.full(len(queries), -np.inf)
    )
    buffer, n_buffered = [], 0

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        query_idx, row_idx, upper_bounds = map(np.concatenate, zip(*buffer))
        selected = (
            slice(None)
            if has_thresholds
            else _top_k_indices(query_idx, upper_bounds, row_idx, k)
        )
        return query_idx[selected], row_idx[selected]

    for start, query_idx, upper_bounds in chunks:
        if not has_thresholds and len(upper_bounds) > k:
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], np.partition(upper_bounds, -k, axis=0)[-k]
            )
        row_idx, col_idx = np.nonzero(upper_bounds >= thresholds[query_idx])
        buffer.append(
            (query_idx[col_idx], start + row_idx, upper_bounds[row_idx, col_idx])
        )
        if (n_buffered := n_buffered + len(row_idx)) > _MAX_BUFFERED_CANDIDATES:
            yield merge_buffer()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield merge_buffer()


def _top_k_indices(
    query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, breaking ties by lowest ID."""
    order = np.lexsort((ids, -scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return order[ranks < k]


def _tail_upper_bound(tails: np.ndarray, other_tails: np.ndarray) -> np.ndarray:
    return np.outer(tails, other_tails) * (1 + _ROUNDING_TOLERANCE)


def _dot_product(left: pa.ListScalar, right: pa.ListScalar) -> float:
    n_dims = min(len(left), len(right))
    return np.multiply(
        left.values[:n_dims], right.values[:n_dims], dtype=np.float64
    ).sum()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield batch.slice(start, _QUERY_BATCH_SIZE)


def _to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
