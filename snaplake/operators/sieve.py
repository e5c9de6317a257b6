"""Bloom filter prefiltering that separates the few rows needing a shuffle from those that can skip it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from snaplake.operators.bloom import BloomFilter
from snaplake.sources.scratch import Materializer

# The filter is broadcast, so it is capped at 16 MB. Its false positive rate climbs beyond about ten million tags.
MAX_BLOCKS = 1 << 18


@dataclass(frozen=True)
class RowPrefilter:
    """Matches rows whose ``tag`` is in the ``wanted`` Bloom filter, including some false positives.

    Rows with the same tag get the same result in any DataFrame. Without a Bloom filter, every row matches.
    """

    tag: Column | None = None
    wanted: BloomFilter | None = None

    @classmethod
    def of(
        cls, tag: Column, target_tags: DataFrame, materializer: Materializer
    ) -> RowPrefilter:
        bloom_filter = BloomFilter.build(
            materializer(target_tags.toDF("_tag")), ["_tag"], MAX_BLOCKS
        )
        return cls(
            tag, replace(bloom_filter, bits=broadcast(materializer(bloom_filter.bits)))
        )

    def caught(self, df: DataFrame) -> DataFrame:
        return self._screened(df).filter("_caught").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        return self._screened(df).filter("NOT _caught").select(*df.columns)

    def _screened(self, df: DataFrame) -> DataFrame:
        if self.wanted is None:
            return df.withColumn("_caught", lit(True))
        return self.wanted.screen(df.withColumn("_tag", self.tag), "_caught")


def digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash as ``high`` and ``low``. Null flags are included because xxhash64 skips nulls."""
    hash_inputs = [
        *(f"`{name}`" for name in columns),
        *(f"`{name}` IS NULL" for name in columns),
    ]
    return [
        expr(f"xxhash64({', '.join(hash_inputs[::step])})").alias(alias)
        for alias, step in (("high", 1), ("low", -1))
    ]
