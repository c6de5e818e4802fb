"""Filter rows, without shuffling them, by a key set that is too large to broadcast.

``Sieve`` is a split-block Bloom filter (Putze et al., 2007) stored as a table. A key's hash selects
a block and one bit in each of its words. There are no false negatives and few false positives, so
an exact join of the rows that pass shuffles little more than its matches.

The table's size is capped regardless of the number of keys, so it can always be broadcast.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import keep

BLOOM_FILTER_BYTES_KEY = "spark.claimroles.sieveBytes"
DEFAULT_BLOOM_FILTER_BYTES = 16 * 1024 * 1024

_WORDS, _WORD_BITS, _BITS_TO_PICK = 4, 64, 6
_BLOCK_BITS = _WORDS * _WORD_BITS
# These give false positive rates of 0.5% and 30% respectively.
_AMPLE_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 3


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of ``n_blocks`` blocks, storing the index and words of each non-empty one."""

    blocks: DataFrame
    n_blocks: int
    key_type: str

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve | None":
        """Build a filter from materialised keys, or return None if it would be too unselective."""
        max_bits = 8 * int(
            keys.sparkSession.conf.get(
                BLOOM_FILTER_BYTES_KEY, str(DEFAULT_BLOOM_FILTER_BYTES)
            )
        )
        n_keys = max(row_count(keys), 1)
        target_blocks = math.ceil(n_keys * _AMPLE_BITS_PER_KEY / _BLOCK_BITS)
        n_blocks = min(target_blocks, max_bits // _BLOCK_BITS)
        if n_blocks * _BLOCK_BITS < n_keys * _FEWEST_BITS_PER_KEY:
            return None

        key_hash = col("draw")
        hashes = keys.select(xxhash64(*keys.columns).alias("draw"))
        words = [
            bit_or(_bit_mask(key_hash, word_index)).alias(f"word_{word_index}")
            for word_index in range(_WORDS)
        ]
        blocks = hashes.groupBy(_block_index(key_hash, n_blocks).alias("block")).agg(
            *words
        )
        return cls(keep(blocks), n_blocks, _key_type_signature(keys))

    def split(self, df: DataFrame, *keys: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose ``keys`` may be in the set and those definitely not in it."""
        probed_df, might_contain, temp_cols = self._tested(df, *keys)
        return probed_df.where(might_contain).drop(*temp_cols), probed_df.where(
            ~might_contain
        ).drop(*temp_cols)

    def flag(self, df: DataFrame, flag_col: str, *keys: Column | str) -> DataFrame:
        """Add a boolean ``flag_col`` for whether each row's ``keys`` may be in the set."""
        probed_df, might_contain, temp_cols = self._tested(df, *keys)
        return probed_df.withColumn(flag_col, might_contain).drop(*temp_cols)

    def _tested(
        self, df: DataFrame, *keys: Column | str
    ) -> tuple[DataFrame, Column, list[str]]:
        """Return ``df`` with temporary columns, the membership test, and those columns' names."""
        if _key_type_signature(df.select(*keys)) != self.key_type:
            raise TypeError(f"the keys must be of type {self.key_type} to hash alike")
        hash_col, block_col, *word_cols = temp_cols = [
            f"_{uuid4().hex}" for _ in range(2 + _WORDS)
        ]
        hashed_df = df.withColumn(hash_col, xxhash64(*keys))
        blocks = broadcast(self.blocks.toDF(block_col, *word_cols))
        # A semi join would be pushed below the hash projection and recompute it for every bit.
        probed_df = hashed_df.join(
            blocks, _block_index(col(hash_col), self.n_blocks) == col(block_col), "left"
        )
        bits = [
            col(name).bitwiseAND(_bit_mask(col(hash_col), word_index))
            for word_index, name in enumerate(word_cols)
        ]
        might_contain = reduce(and_, (coalesce(bit, lit(0)) != 0 for bit in bits))
        return probed_df, might_contain, temp_cols


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return shiftrightunsigned(key_hash, _WORDS * _BITS_TO_PICK) % n_blocks


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = shiftrightunsigned(key_hash, word_index * _BITS_TO_PICK).bitwiseAND(
        _WORD_BITS - 1
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))


def _key_type_signature(keys: DataFrame) -> str:
    return ", ".join(dtype for _, dtype in keys.dtypes)
