"""A distributed Bloom filter, stored as a DataFrame so that it does not have to fit on one machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key sets one bit in every word of a single
block. The filter is built by aggregating by block and probed by joining on block.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from snaplake.operators.snapshots import has_non_null_key

# Under three bytes per key, for a false positive rate of about 0.03%.
BITS_PER_KEY = 20

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter. ``blocks`` is the total block count; ``bits`` has one row per non-empty ``block``."""

    bits: DataFrame
    blocks: int
    keys: Sequence[str]

    @classmethod
    def build(
        cls, df: DataFrame, keys: Sequence[str], max_blocks: int | None = None
    ) -> BloomFilter:
        """Build a filter from the non-null keys of ``df``. Duplicates and row order do not affect the result.

        Capping the size with ``max_blocks`` raises the false positive rate but never causes false negatives.
        """
        keyed_df = df.filter(has_non_null_key(keys))
        distinct_key_count = keyed_df.agg(
            approx_count_distinct(xxhash64(*keys))
        ).first()[0]
        num_blocks = max(
            1,
            math.ceil(
                distinct_key_count * BITS_PER_KEY / (len(_WORD_COLUMNS) * _WORD_BITS)
            ),
        )
        num_blocks = min(num_blocks, max_blocks or num_blocks)
        word_aggs = [
            bit_or(_bit_mask(keys, word)).alias(word) for word in _WORD_COLUMNS
        ]
        return cls(
            keyed_df.groupBy(_block(keys, num_blocks).alias("block")).agg(*word_aggs),
            num_blocks,
            keys,
        )

    def screen(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, which is true if the row's key may be in the filter and false if it definitely is not."""
        bits_df = self.bits.toDF(*(f"_{column}" for column in self.bits.columns))
        all_bits_set = reduce(
            operator.and_,
            (
                col(f"_{word}").bitwiseAND(_bit_mask(self.keys, word)) != 0
                for word in _WORD_COLUMNS
            ),
        )
        probed_df = df.withColumn("_block", _block(self.keys, self.blocks)).join(
            bits_df, "_block", "left"
        )
        return probed_df.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
        )


def _block(keys: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_blocks))


def _bit_mask(keys: Sequence[str], word: str) -> Column:
    position = pmod(xxhash64(lit(word), *keys), lit(_WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
