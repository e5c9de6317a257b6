"""Skew-aware joins for data where one join key value, or null, accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_PROBED_ROWS = 50


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys in ``frame``.

    Reads only the key columns and counts a small sample. The result affects how a row is routed, never whether it is
    kept. Keys outside the top ``MAX_HOT_KEYS`` hold too small a share of the rows to skew a shuffle.
    """
    sample = frame.select(*keys).sample(min(1.0, _PROBED_ROWS / HOT_KEY_ROWS), seed=0)
    key_counts = sample.groupBy(expr(_key_hash_sql(keys)).alias("key")).count()
    hot_key_counts = key_counts.filter(col("count") >= min(_PROBED_ROWS, HOT_KEY_ROWS))
    return [
        row.key
        for row in hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def build_hot_key_filter(
    frame: DataFrame, keys: Sequence[str], hot_keys: Sequence[int] | None = None
) -> Column | None:
    """Return a predicate matching the hot keys of ``frame`` (detected unless provided), or None if there are none."""
    if hot_keys is None:
        hot_keys = find_hot_keys(frame, keys)
    # A SQL string sends thousands of hashes to Spark in one call, whereas ``isin`` makes several calls per value.
    return (
        expr(f"{_key_hash_sql(keys)} IN ({', '.join(map(str, hot_keys))})")
        if hot_keys
        else None
    )


def skew_aware_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Full outer join ``left`` to ``right``, which must have one row per key. Null keys never match.

    Adaptive query execution (AQE) cannot split skewed partitions in a full outer join, so hot key rows skip the shuffle
    and are broadcast joined to their matches, of which there are at most ``MAX_HOT_KEYS``. Pass the ``hot_keys`` of
    ``left``, if known, to skip the detection scan.
    """
    keys = list(keys)
    is_hot = build_hot_key_filter(left, keys, hot_keys)
    if is_hot is None:
        return left.join(right, keys, "full_outer")
    non_hot_joined = left.filter(~is_hot).join(
        right.filter(~is_hot), keys, "full_outer"
    )
    return non_hot_joined.unionByName(
        left.filter(is_hot).join(broadcast(right.filter(is_hot)), keys, "left")
    )


def lookup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``left`` to ``right``, which must have one row per key.

    ``right`` is usually aggregated by the same keys. A plain join would reuse that aggregate's partitioning, which
    prevents AQE from splitting skewed partitions. Null-safe keys give each side its own shuffle, so Spark broadcasts
    ``right`` if it turns out to be small and otherwise splits the skewed partitions of ``left``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(frame: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is small enough; otherwise leave it to be shuffled.

    AQE would make the same choice, but only after the shuffle write for the other side of the join.
    """
    return broadcast(frame) if row_count <= MAX_BROADCAST_ROWS else frame


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys as strings, so hashes match across DataFrames with different numeric key types."""
    cast_keys = ", ".join(f"CAST(`{key}` AS STRING)" for key in keys)
    return f"xxhash64({cast_keys})"
