"""Apply operators' purge and retire requests to the silver table as they arrive, in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from snaplake.operators.keyed import (
    update_where,
    filter_by_keys,
    filter_by_request_kind,
)
from snaplake.operators.merge import is_live
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import has_non_null_key
from snaplake.sources.lake import Lake
from snaplake.streaming.batches import MicroBatch, Trigger, start

# Flags tombstones created by this stream, which an earlier request may still backdate. A merge drops the column.
_RETIRED_ON_REQUEST_COLUMN = "_retired_on_request"


def apply_continuously(
    lake: Lake, requests: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Hard-delete the rows of purged keys, and tombstone the live rows of retired keys as of the earliest request."""
    return start(lake, "key_requests", requests, apply_requests, trigger)


def apply_requests(lake: Lake, batch: MicroBatch) -> None:
    """Apply a batch of requests, rewriting only the partitions that contain a requested key."""
    keys = lake.settings.schema.keys
    table = lake.silver
    requests = filter_by_request_kind(batch.rows, "purge", "retire").filter(
        has_non_null_key(keys)
    )
    if batch.is_new_to(table) and not requests.isEmpty():
        matched_df = filter_by_keys(table.read(), requests, keys)
        table.update_partitions(
            matched_df,
            lambda df: _apply_key_requests(requests, df, keys),
            **batch.marks,
        )


def _apply_key_requests(
    requests: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    request_kind = col("request_kind")
    actions_df = requests.groupBy(*keys).agg(
        bool_or(request_kind == "purge").alias("purge"),
        F.min(when(request_kind == "retire", col("requested_at"))).alias("retire_at"),
    )
    if _RETIRED_ON_REQUEST_COLUMN not in target_df.columns:
        target_df = target_df.withColumn(_RETIRED_ON_REQUEST_COLUMN, lit(False))

    retire_at = col("retire_at")
    should_retire = retire_at.isNotNull() & (
        is_live() | (col(_RETIRED_ON_REQUEST_COLUMN) & (retire_at < col("deleted_at")))
    )
    retained_df = lookup(target_df, actions_df, keys).filter(
        ~col("purge").eqNullSafe(True)
    )
    updated_df = update_where(
        retained_df,
        should_retire,
        {
            "updated_at": retire_at,
            "deleted_at": retire_at,
            _RETIRED_ON_REQUEST_COLUMN: lit(True),
        },
    )
    return updated_df.select(*target_df.columns)
