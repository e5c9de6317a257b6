"""Filter, delete and update stored rows using key sets of any size.

A key set is a DataFrame containing the key columns. Duplicate keys count once, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_set,
    concat,
    lit,
    when,
)

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import has_non_null_key

# Maps column names to new values. The expressions are evaluated against the row before the update.
ColumnUpdates = Mapping[str, Column]


def build_prefix_update(prefixes: Mapping[str, str]) -> ColumnUpdates:
    """Build an update that prepends a prefix to each given column. Nulls are preserved."""
    return {column: concat(lit(prefix), column) for column, prefix in prefixes.items()}


def build_soft_delete_update(as_of: datetime) -> ColumnUpdates:
    """Build an update that soft-deletes a row at ``as_of``."""
    return {
        "updated_at": timestamp_ntz_lit(as_of),
        "deleted_at": timestamp_ntz_lit(as_of),
    }


def filter_by_request_kind(requests_df: DataFrame, *kinds: str) -> DataFrame:
    return requests_df.filter(col("request_kind").isin(*kinds))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(df, _distinct_keys(keys_df, keys), keys, "left_semi")


def delete_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(df, _distinct_keys(keys_df, keys), keys, "left_anti")


def collect_request_kinds(
    requests_df: DataFrame, keys: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Collect the subset of ``kinds`` requested for each key, preserving the order of ``kinds``."""
    requested_kinds = array_intersect(lit(list(kinds)), collect_set("request_kind"))
    return (
        filter_by_request_kind(requests_df, *kinds)
        .filter(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(requested_kinds.alias("kinds"))
    )


def update_where(df: DataFrame, condition: Column, updates: ColumnUpdates) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def update_by_keys(
    df: DataFrame,
    requests_df: DataFrame,
    keys: Sequence[str],
    updates_by_kind: Mapping[str, ColumnUpdates],
) -> DataFrame:
    """Apply the update for each ``request_kind`` requested for a row's key, once each in ``updates_by_kind`` order."""
    updated_df = lookup(
        df, collect_request_kinds(requests_df, keys, list(updates_by_kind)), keys
    )
    for kind, updates in updates_by_kind.items():
        updated_df = update_where(updated_df, array_contains("kinds", kind), updates)
    return updated_df.drop("kinds")


def _distinct_keys(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return keys_df.filter(has_non_null_key(keys)).select(*keys).distinct()
