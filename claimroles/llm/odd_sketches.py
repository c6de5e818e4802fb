"""MinHash signatures of word shingles, as LSH bands and odd sketches (Mitzenmacher et al., 2014).

An odd sketch hashes each MinHash sample to one bit of a bitmap and flips it. Samples shared by two
documents cancel out in the XOR of their bitmaps, so the Hamming distance depends only on the few
samples that differ. This makes a small bitmap accurate for highly similar documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, greatest, lit, log1p

from claimroles.errors import SettingError
from claimroles.llm.words import ngram_hashes, scramble, sorted_unique, word_hashes
from claimroles.llm.workers import sizes_to_offsets

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, parity array<bigint>"
)

_MAX_LSH_MISS_RATE = 1e-5
_SLACK_STDDEVS = 5
_SHINGLE_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle set holds the 64-bit hashes of a text's distinct n-grams of ``shingle_words`` words,
    after ASCII lowercasing. A shorter text has one shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_words: int = 16

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.sketch_words) < 1
        ):
            raise SettingError(
                "percent must be from 1 to 100, and sizes must be positive"
            )

    @property
    def band_samples(self) -> int:
        """The largest band width whose miss rate at the threshold is within ``_MAX_LSH_MISS_RATE``."""
        threshold = self.percent / 100
        widths = range(1, self.samples + 1)
        miss_rates = {
            width: (1 - threshold**width) ** (self.samples // width) for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= _MAX_LSH_MISS_RATE),
            default=1,
        )

    @property
    def most_odd_bits(self) -> int:
        """The Hamming distance above which a pair is rejected without exact verification."""
        bits = 64 * self.sketch_words
        threshold = self.percent / 100
        stddev = math.sqrt(self.samples * threshold * (1 - threshold))
        flips = 2 * (self.samples * (1 - threshold) + _SLACK_STDDEVS * stddev)
        return math.ceil(
            bits / 2 * -math.expm1(-2 * flips / bits) + flips * math.sqrt(2 / bits)
        )

    def odd_bits(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two parity bitmaps."""
        words = range(self.sketch_words)
        return sum(bit_count(left[word].bitwiseXOR(right[word])) for word in words)

    def estimate(self, distance: Column) -> Column:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        bits = 64 * self.sketch_words
        return greatest(
            1 + bits / (4 * self.samples) * log1p(-2 * distance / bits), lit(0.0)
        )

    def links(self, overlap, left_size, right_size):
        """Test the exact Jaccard threshold from intersection and set sizes, as columns or arrays."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the full shingle set of each text, sorted in ascending order."""
        sets = list(self._sets(texts))
        values = np.concatenate([np.empty(0, np.int64), *sets])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, sets))).astype(np.int32), values
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. Identical shingle sets have equal digests."""
        starts = range(0, max(len(texts), 1), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [self._sketches(texts.slice(start, _TEXT_BATCH_SIZE)) for start in starts]
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        sets = list(self._sets(texts))
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = scramble(sample_ids).astype(np.uint32) | 1
        signatures = np.full((len(sets), self.samples), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, sets):
            keys = (shingles.astype(np.uint32) | 1)[:, None]
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(signature, hashed.min(axis=0), out=signature)
        samples = scramble(signatures | sample_ids << 32)

        width = self.band_samples
        n_bands = self.samples // width
        bands = (
            samples[:, : n_bands * width].reshape(len(sets), n_bands, width).sum(axis=2)
        )
        parity = np.zeros((len(sets), self.sketch_words), np.uint64)
        word_indices = (
            np.arange(len(sets))[:, None],
            (samples >> 6) % self.sketch_words,
        )
        np.bitwise_xor.at(parity, word_indices, np.uint64(1) << (samples & 63))
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                _to_list_array(bands),
                _to_list_array(parity),
            ],
            ["n_shingles", "digest", "bands", "parity"],
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for words in word_hashes(pc.ascii_lower(texts)):
            yield sorted_unique(
                ngram_hashes(words, min(self.shingle_words, len(words))).view(np.int64)
            )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
