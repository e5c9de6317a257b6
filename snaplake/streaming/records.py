"""Streaming jobs over parsed records: continuous merge, change events and live counts.

State is kept in a table that each batch joins or aggregates with. Every snapshot touches nearly every key, so this
costs no more than a state store. It also stays in the JVM, pre-aggregates hot keys before the shuffle and is queryable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs import silver
from snaplake.operators.history import payload_changed
from snaplake.operators.marts import MART_GROUP_KEY, explode_marts, get_mart_columns
from snaplake.operators.sieve import RowPrefilter, digest
from snaplake.operators.skew import (
    MAX_BROADCAST_ROWS,
    find_hot_keys,
    build_hot_key_filter,
)
from snaplake.operators.snapshots import (
    has_non_null_key,
    get_latest_per_key,
    get_latest_per_key_and_slot,
)
from snaplake.schema import RecordSchema
from snaplake.session import cached
from snaplake.sources.lake import Lake
from snaplake.sources.scratch import Materializer, workspace
from snaplake.streaming.batches import MicroBatch, Trigger, start

EVENTS_TABLE = "silver/change_events"
LAST_SEEN_TABLE = "silver/last_seen"
OBSERVATIONS_TABLE = "silver/group_sightings"
COUNTS_TABLE = "gold/streamed_counts"

# Each batch appends to the observations table, which is compacted to one row per key after this many batches.
BATCHES_PER_COMPACTION = 20

_RECENCY_ORDER = ("run_at", "record_id")

# When a key has several observations in one run, the last in this sort order takes precedence.
_PRECEDENCE_ORDER = ("event_no", "record_id")


def sync_continuously(
    lake: Lake, records: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Merge runs into the silver table as they arrive. Runs must be complete and in order; a batch may hold several.

    The table commits its last run atomically with the data, so a redelivered run is skipped.
    """
    return start(lake, "silver_sync", records, merge_runs, trigger)


def merge_runs(lake: Lake, batch: MicroBatch) -> None:
    silver.backfill(lake, batch.rows)


def emit_change_events(
    lake: Lake, records: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Append an event when a key is ``new`` or ``updated`` since last seen. Runs must arrive complete and in order."""
    return start(lake, "change_events", records, append_events, trigger)


def append_events(lake: Lake, batch: MicroBatch) -> None:
    """Append change events, prefiltering by digest so that only candidate rows are shuffled and compared in full.

    Events are committed first: until the last-seen table is also committed, a replayed batch finds the same events.
    """
    schema = lake.settings.schema
    events_table = lake.table(EVENTS_TABLE)
    last_seen_table = lake.table(LAST_SEEN_TABLE)
    if not batch.is_new_to(last_seen_table):
        return
    incoming_df = batch.rows.filter(has_non_null_key(schema.keys)).select(
        *schema.keys,
        "run_at",
        "record_id",
        struct(*schema.payload).alias("payload"),
        lit(0).alias("event_no"),
    )
    existing_df = last_seen_table.read_or_empty(incoming_df.schema)
    observations_df = existing_df.unionByName(incoming_df)
    hot_keys = find_hot_keys(observations_df, schema.keys)
    with workspace(lake.spark) as materialize:
        key_filter, run_filter = _build_event_filters(
            observations_df, schema, hot_keys, materialize
        )
        candidates_df = key_filter.caught(
            existing_df.unionByName(run_filter.caught(incoming_df))
        )
        with cached(_number_changes(candidates_df, schema, hot_keys)) as changes_df:
            if batch.is_new_to(events_table):
                columns = (
                    "run_at",
                    *schema.keys,
                    "event_no",
                    "change_type",
                    "changed_fields",
                )
                events_table.append(
                    changes_df.filter("fresh").select(*columns), **batch.marks
                )
            latest_df = changes_df.filter("latest").select(*incoming_df.columns)
            last_seen_table.replace(
                key_filter.others(existing_df).unionByName(latest_df), **batch.marks
            )


def read_emitted_events(lake: Lake) -> DataFrame:
    schema = lake.settings.schema
    keys_ddl = StructType([schema.record_type()[key] for key in schema.keys]).toDDL()
    events_ddl = f"run_at timestamp_ntz, {keys_ddl}, event_no int, change_type string, changed_fields string"
    return lake.table(EVENTS_TABLE).read_or_empty(events_ddl)


def count_continuously(
    lake: Lake, records: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain per-mart counts from records arriving in any order. A late row never overwrites a newer one.

    ``total_count`` counts the keys present in the latest run, and ``missing_count`` those last seen in an earlier run.
    """
    return start(lake, "gold_counts", records, update_counts, trigger)


def update_counts(lake: Lake, batch: MicroBatch) -> None:
    """Incrementally update the counts for the batch's keys, then add its rows to the observations table.

    Counts are committed first: until the observations are also committed, a replayed batch finds the same deltas.
    """
    keys = lake.settings.schema.keys
    observations_table = lake.table(OBSERVATIONS_TABLE)
    incoming_df = batch.rows.filter(has_non_null_key(keys)).select(
        *keys, *_RECENCY_ORDER, *get_mart_columns(lake.settings.marts)
    )
    existing_df = observations_table.read_or_empty(incoming_df.schema)
    if batch.is_new_to(lake.table(COUNTS_TABLE)):
        _update_group_counts(lake, existing_df, incoming_df, batch)
    if batch.is_new_to(observations_table):
        if batch.number % BATCHES_PER_COMPACTION:
            observations_table.append(
                get_latest_per_key(incoming_df, keys, _RECENCY_ORDER), **batch.marks
            )
        else:
            observations_table.replace(
                get_latest_per_key(
                    existing_df.unionByName(incoming_df), keys, _RECENCY_ORDER
                ),
                **batch.marks,
            )


def read_current_counts(lake: Lake) -> DataFrame:
    return lake.table(COUNTS_TABLE).read_or_empty(
        "mart string, group_value string, total_count bigint, missing_count bigint"
    )


def _update_group_counts(
    lake: Lake, existing_df: DataFrame, incoming_df: DataFrame, batch: MicroBatch
) -> None:
    """For each key, decrement the groups of its latest existing row and increment those of its latest row overall."""
    keys = list(lake.settings.schema.keys)
    marts = lake.settings.marts
    counts_table = lake.table(COUNTS_TABLE)
    row_count, latest_incoming_run = incoming_df.agg(
        count("*"), F.max("run_at")
    ).first()
    if row_count <= MAX_BROADCAST_ROWS:
        existing_df = existing_df.join(broadcast(incoming_df), keys, "left_semi")
    counts_df = read_current_counts(lake)
    latest_run = counts_table.time_mark("newest_run")
    if latest_incoming_run and latest_incoming_run > latest_run:
        counts_df = counts_df.selectExpr(
            *MART_GROUP_KEY,
            "0 AS total_count",
            "total_count + missing_count AS missing_count",
        )
        latest_run = latest_incoming_run

    row_struct = struct(*_RECENCY_ORDER, *get_mart_columns(marts))
    delta = 2 * col("enters") - 1
    is_latest_run = col("run_at") == timestamp_ntz_lit(latest_run)
    deltas_df = (
        existing_df.withColumn("_known", lit(True))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max(when(col("_known"), row_struct)).alias("before"),
            F.max(row_struct).alias("after"),
        )
        .select(posexplode(array("before", "after")).alias("enters", "row"))
        .filter(col("row").isNotNull())
        .select("enters", "row.*")
        .select(
            explode_marts(marts),
            when(is_latest_run, delta).otherwise(0),
            when(is_latest_run, 0).otherwise(delta),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("total_count", "missing_count")]
    updated_df = (
        counts_df.union(deltas_df)
        .groupBy(*MART_GROUP_KEY)
        .agg(*sum_exprs)
        .filter("total_count + missing_count > 0")
    )
    counts_table.replace(updated_df, newest_run=latest_run.isoformat(), **batch.marks)


def _build_event_filters(
    observations_df: DataFrame,
    schema: RecordSchema,
    hot_keys: Sequence[int],
    materialize: Materializer,
) -> tuple[RowPrefilter, RowPrefilter]:
    """Build prefilters for the keys and the (key, run) pairs that may have an event, without shuffling payloads.

    A key's run is skipped if each of its rows has the same digest as the previous observation. The digest includes the
    key, so keys with colliding hashes are not confused. Hot keys bypass the window, and all their runs are candidates.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in schema.keys))
    payload_cols = {f"_value_{name}": col("payload")[name] for name in schema.payload}
    hashed_df = observations_df.withColumns({"_key": key_hash, **payload_cols})
    is_hot = build_hot_key_filter(observations_df, schema.keys, hot_keys)
    is_incoming = col("event_no") == 0
    non_hot_df = hashed_df if is_hot is None else hashed_df.filter(~is_hot)

    window = Window.partitionBy("_key").orderBy("run_at", *_PRECEDENCE_ORDER)
    high_unchanged, low_unchanged = (
        lag(digest_col).over(window).eqNullSafe(col(digest_col))
        for digest_col in ("high", "low")
    )
    candidates_df = (
        non_hot_df.select(
            "_key", "run_at", *_PRECEDENCE_ORDER, *digest([*schema.keys, *payload_cols])
        )
        .withColumn("repeats", high_unchanged & low_unchanged)
        .filter(is_incoming & ~col("repeats"))
        .select("_key", "run_at")
    )
    if is_hot is not None:
        candidates_df = candidates_df.union(
            hashed_df.filter(is_hot & is_incoming).select("_key", "run_at").distinct()
        )
    candidates_df = materialize(candidates_df)
    return (
        RowPrefilter.of(key_hash, candidates_df.select("_key"), materialize),
        RowPrefilter.of(
            xxhash64(key_hash, "run_at"),
            candidates_df.select(xxhash64("_key", "run_at")),
            materialize,
        ),
    )


def _number_changes(
    observations_df: DataFrame, schema: RecordSchema, hot_keys: Sequence[int]
) -> DataFrame:
    """Keep observations that differ from the previous one. Numbering continues from the key's stored (first) row."""
    window = Window.partitionBy(*schema.keys).orderBy("run_at")
    is_new = col("previous").isNull()
    changed_fields = [
        when(~col("payload")[name].eqNullSafe(col("previous")[name]), name)
        for name in schema.payload
    ]
    return (
        get_latest_per_key_and_slot(
            observations_df, schema.keys, ["run_at"], _PRECEDENCE_ORDER, hot_keys
        )
        .withColumn("previous", lag("payload").over(window))
        .filter(is_new | payload_changed())
        .withColumns(
            {
                "fresh": col("event_no") == 0,
                "latest": lead("run_at").over(window).isNull(),
                "event_no": F.sum(greatest("event_no", lit(1)))
                .over(window)
                .cast("int"),
                "change_type": when(is_new, "new").otherwise("updated"),
                "changed_fields": when(~is_new, concat_ws(",", *changed_fields)),
            }
        )
        .drop("previous")
    )
