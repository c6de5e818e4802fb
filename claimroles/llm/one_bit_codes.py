"""One-bit vector quantisation with random rotation and error bounds (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector is decomposed into its cluster centroid and a residual. Its code stores the signs of the
residual after a random rotation into ``bits`` dimensions. The query-code inner product, multiplied
by the vector's ``scale``, is an unbiased estimate of the query-residual inner product, with a known
per-vector standard error. It is computed from the packed code using one small lookup table per byte.

The estimation error along the centroid is known and stored as ``correction``. Only the query
component orthogonal to the centroid is subject to error, so near-duplicates remain distinguishable.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 2048


class QuantizedVectors(NamedTuple):
    """Packed codes and per-vector scalars for a batch of vectors."""

    code: np.ndarray
    scale: np.ndarray
    correction: np.ndarray
    error: np.ndarray
    """Standard error of the estimate for a unit-length query orthogonal to the centroid."""
    radius: np.ndarray


class Tables(NamedTuple):
    """Queries and their lookup tables, indexed by byte position, byte value and query.

    Each entry is a code byte's contribution to the inner product, in multiples of ``units``.
    """

    queries: np.ndarray
    by_byte: np.ndarray
    units: np.ndarray

    def of(self, indices: np.ndarray) -> "Tables":
        """Select the tables for the given query indices, which must be in ascending order."""
        if len(indices) == len(self.units):
            return self
        return Tables(
            self.queries[indices],
            self.by_byte.take(indices, axis=2),
            self.units[indices],
        )


@dataclass(frozen=True)
class Quantiser:
    """Cluster centroids and a rotation matrix with one orthonormal row per vector dimension."""

    centroids: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, clusters: int, least_bits: int, seed: int
    ) -> "Quantiser":
        """Fit k-means on a shuffled sample. Codes use one bit per dimension, at least ``least_bits``."""
        width = sample.shape[1]
        centroids = sample[:clusters].copy() if len(sample) else np.zeros((1, width))
        for _ in range(_KMEANS_ITERATIONS):
            assignments = _find_nearest_centroids(sample, centroids)
            for cluster in np.unique(assignments):
                centroids[cluster] = sample[assignments == cluster].mean(axis=0)
        bits = -(-max(width, least_bits) // 64) * 64
        gaussian = np.random.default_rng(seed).standard_normal((bits, width))
        return cls(centroids, np.linalg.qr(gaussian)[0].T.astype(np.float32))

    @property
    def width(self) -> int:
        """The number of encoded dimensions."""
        return self.rotation.shape[0]

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, QuantizedVectors]:
        """Return each vector's cluster assignment and quantised residual."""
        clusters = _find_nearest_centroids(vectors, self.centroids)
        centroids = self.centroids[clusters]
        rotated, radii = self._rotate(vectors - centroids)
        l1_norms = np.where(radii > 0, np.abs(rotated).sum(axis=1, dtype=np.float64), 1)
        decoded = (
            np.where(rotated > 0, 1.0, -1.0)
            @ self.rotation.T
            * (radii / l1_norms)[:, None]
        )
        corrections = ((vectors - centroids - decoded) * centroids).sum(axis=1)
        errors = radii * np.sqrt(
            np.maximum(self.bits / l1_norms**2 - 1, 0) / (self.bits - 1)
        )
        packed = np.packbits(rotated > 0, axis=1, bitorder="little")
        return clusters, QuantizedVectors(
            packed, radii / l1_norms, corrections, errors, radii
        )

    def tables(self, queries: np.ndarray) -> Tables:
        """Build lookup tables from rotated queries, quantised so a full code's sum fits in int16."""
        rotated, norms = self._rotate(queries)
        step_sizes = np.maximum(np.abs(rotated).sum(axis=1), 1) / (
            0x7FFF - self.bits // 2
        )
        quantised = np.rint(rotated / step_sizes[:, None]).astype(np.int16)
        by_bit = np.ascontiguousarray(quantised.T).reshape(
            self.bits // 8, 8, 1, len(queries)
        )
        by_byte = np.zeros_like(by_bit[:, 0])
        for bit in range(8):
            by_byte = np.concatenate(
                [by_byte - by_bit[:, bit], by_byte + by_bit[:, bit]], axis=1
            )
        return Tables(queries, by_byte, step_sizes * norms)

    def ceilings(
        self,
        tables: Tables,
        cluster: int,
        codes: QuantizedVectors,
        standard_errors: float,
    ) -> np.ndarray:
        """Return inner-product upper bounds by code and query, ``standard_errors`` above the estimate."""
        sums = np.zeros((len(codes.code), len(tables.units)), np.int16)
        for table, byte in zip(tables.by_byte, codes.code.T):
            sums += table.take(byte, axis=0)

        queries = tables.queries
        centroid = self.centroids[cluster]
        projections = queries @ centroid / (centroid @ centroid or 1)
        orthogonal_norms = np.linalg.norm(
            queries - projections[:, None] * centroid, axis=1
        )
        rounding_margin = _ROUNDING_TOLERANCE * np.linalg.norm(queries, axis=1)
        base = queries @ centroid + rounding_margin * np.linalg.norm(centroid)
        code_factors = np.stack(
            [np.ones(len(sums)), codes.correction, codes.error, codes.radius], 1
        )
        upper_bounds = sums * tables.units
        upper_bounds *= codes.scale[:, None]
        upper_bounds += code_factors @ np.stack(
            [base, projections, standard_errors * orthogonal_norms, rounding_margin]
        )
        return upper_bounds

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / np.where(norms > 0, norms, 1)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, norms


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )
