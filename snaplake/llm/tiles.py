"""A salted join that spreads keys that are skewed on both sides across many tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from snaplake.sources.scratch import Materializer

TILE_ROWS = 256


def tiled_join(
    probes: DataFrame,
    index: DataFrame,
    predicate: Callable[[Column, Column], Column],
    save: Materializer,
) -> DataFrame:
    """Join two ``(key, item)`` DataFrames on ``key`` and return the ``(probe, entry)`` pairs satisfying ``predicate``.

    The predicate is evaluated in the join, so rejected pairs are never materialized. Both sides of a skewed key are
    salted into tiles of about ``TILE_ROWS`` rows, and each pair of tiles gets its own join key.
    """
    tagged_keys = probes.select("key", lit(True).alias("probing")).union(
        index.select("key", lit(False))
    )
    tile_counts = tagged_keys.groupBy("key").agg(
        ceil(count_if("probing") / TILE_ROWS).alias("across"),
        ceil(count_if(~col("probing")) / TILE_ROWS).alias("down"),
    )
    skewed_keys = save(tile_counts.filter(col("across") * col("down") > 1))

    def add_salt(
        df: DataFrame, item_alias: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64("item"), coalesce(salt_col, lit(1)))
        replicas = explode(sequence(lit(0), coalesce(replica_col, lit(1)) - 1))
        columns = [
            "key",
            salt.alias(salt_col),
            replicas.alias(replica_col),
            col("item").alias(item_alias),
        ]
        return df.join(skewed_keys, "key", "left").select(*columns)

    left = add_salt(probes, "probe", "across", "down")
    right = add_salt(index, "entry", "down", "across")
    pairs = left.join(right, ["key", "across", "down"]).filter(
        predicate(col("probe"), col("entry"))
    )
    return pairs.select("probe", "entry")
