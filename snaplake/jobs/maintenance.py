"""Maintenance jobs for the current-state table, run manually between merges."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs.silver import read_current_rows
from snaplake.operators.cleaning import (
    find_discarded_rows,
    select_survivors,
    repaired_rows,
    clean_whitespace,
)
from snaplake.operators.keyed import (
    ColumnUpdates,
    delete_by_keys,
    filter_by_keys,
    update_by_keys,
)
from snaplake.operators.merge import is_live
from snaplake.operators.skew import lookup
from snaplake.sources.lake import Lake
from snaplake.sources.scratch import materialize

TOMBSTONE_ARCHIVE_TABLE = "silver/expired_tombstones"
REPAIR_QUARANTINE_TABLE = "quarantine/repaired_rows"


def purge(lake: Lake, keys_df: DataFrame) -> None:
    """Hard-delete all rows for the given keys by rewriting the affected partitions, leaving no tombstones.

    The rows remain in earlier table versions until retention removes those versions.
    """
    keys = lake.settings.schema.keys
    to_delete_df = filter_by_keys(read_current_rows(lake), keys_df, keys)
    lake.silver.update_partitions(
        to_delete_df, lambda df: delete_by_keys(df, keys_df, keys)
    )


def apply_edit_requests(
    lake: Lake, requests_df: DataFrame, edits: Mapping[str, ColumnUpdates]
) -> None:
    """Update the rows of each requested key with the ``edits`` mapped to its ``request_kind`` values."""
    lake.silver.replace(
        update_by_keys(
            read_current_rows(lake), requests_df, lake.settings.schema.keys, edits
        )
    )


def clean_text(lake: Lake) -> DataFrame:
    """Normalize whitespace in all text fields and return the rows with a per-row count of cleaned fields."""
    cleaned_df = clean_whitespace(
        read_current_rows(lake), lake.settings.widest_schema.text_fields
    )
    lake.silver.replace(cleaned_df.drop("cleaned_fields"))
    return cleaned_df


def repair(lake: Lake) -> DataFrame:
    """Deduplicate by key, fix out-of-order audit timestamps, and return the resulting rows with ``source_rows``.

    Discarded rows are quarantined first, once per table version.
    """
    stored_df = read_current_rows(lake)
    schema = lake.settings.widest_schema
    survivors_df = materialize(select_survivors(stored_df, schema))
    quarantine_table = lake.table(REPAIR_QUARANTINE_TABLE)
    version = lake.silver.version_number()
    if quarantine_table.mark("silver_version") != version:
        quarantine_table.append(
            find_discarded_rows(stored_df, survivors_df, schema), silver_version=version
        )
    repaired_df = repaired_rows(survivors_df, schema)
    lake.silver.replace(repaired_df.drop("source_rows"))
    return repaired_df


def expire_tombstones(lake: Lake, cutoff: datetime) -> DataFrame:
    """Move rows soft-deleted before ``cutoff`` to an archive and return retained and expired counts per partition.

    The archive is written first. Rows already archived by an interrupted run are not appended again.
    """
    stored_df = read_current_rows(lake)
    archive_table = lake.table(TOMBSTONE_ARCHIVE_TABLE)
    is_expired = col("deleted_at") < timestamp_ntz_lit(cutoff)
    expired_df = stored_df.filter(is_expired)
    if not expired_df.isEmpty():
        archived_df = archive_table.read_or_empty(expired_df.schema)
        archive_table.append(
            lookup(expired_df, archived_df.distinct(), archived_df.columns, "left_anti")
        )
        lake.silver.update_partitions(
            expired_df, lambda df: df.filter(is_live() | ~is_expired)
        )
    return stored_df.groupBy(*lake.settings.partition_by).agg(
        count_if(is_live()).alias("live_rows"),
        count_if(~is_expired).alias("kept_tombstones"),
        count_if(is_expired).alias("expired_rows"),
        F.min(when(~is_expired, col("deleted_at"))).alias("oldest_kept_at"),
    )
