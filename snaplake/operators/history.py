"""Track the change history of each key across a series of snapshots.

The input contains records from many runs, identified by ``run_at``. Most operators build on ``build_key_timeline``,
which needs one shuffle and one sort regardless of the number of runs. Each key's window has at most one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.operators.merge import is_live, pack_stored_payload, unpack_payload
from snaplake.operators.skew import lookup, skew_aware_outer_join
from snaplake.operators.snapshots import (
    RunCalendar,
    has_non_null_key,
    get_latest_per_key_and_slot,
)
from snaplake.schema import RecordSchema


def run_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("run_no")


def deduplicate_per_run(
    records: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    order: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Keep the last record by ``order`` for each key and run, returning the keys, ``run_no`` and ``payload``."""
    keyed_df = records.filter(has_non_null_key(schema.keys)).select(
        *schema.keys,
        calendar.number_of(col("run_at")).alias("run_no"),
        struct(*schema.payload).alias("payload"),
        struct(*order).alias("position"),
    )
    return get_latest_per_key_and_slot(
        keyed_df, schema.keys, ["run_no"], ["position"]
    ).drop("position")


def build_key_timeline(
    records: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    order: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Deduplicate per run, then add the key's ``previous`` payload and its previous and next run numbers."""
    window = run_order_window(schema.keys)
    return deduplicate_per_run(records, schema, calendar, order).withColumns(
        {
            "previous": lag("payload").over(window),
            "previous_run_no": lag("run_no").over(window),
            "next_run_no": lead("run_no").over(window),
        }
    )


def missed_run_count() -> Column:
    """Return the number of runs missed since the key's previous occurrence, or null for its first occurrence."""
    return col("run_no") - col("previous_run_no") - 1


def payload_changed() -> Column:
    return col("previous").isNotNull() & (col("payload") != col("previous"))


def is_missing_from_next_run(calendar: RunCalendar) -> Column:
    """Return whether a next run exists and does not contain the key."""
    return coalesce("next_run_no", lit(len(calendar))) > col("run_no") + 1


def replay_snapshots(
    records: DataFrame,
    stored_df: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    order: Sequence[str] = ("record_id",),
    delete_after: int = 1,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the result of merging every run into ``stored_df`` in order, using a single join.

    A row's final state depends only on its key's first occurrence, last change and last occurrence, so each key's
    history is reduced to those. A live row is soft-deleted once it is missing from ``delete_after`` consecutive runs.
    The added column ``missed_runs`` counts the runs since the key was last seen.
    """
    summaries_df = _summarise_keys(
        build_key_timeline(records, schema, calendar, order), schema.keys, delete_after
    )
    is_new = col("stored").isNull()
    is_seen = col("seen").isNotNull()
    first_run_no = col("seen.first_run_no")
    # A stored key that is missing from every run is treated as last seen just before the first run.
    last_run_no = coalesce("seen.last_run_no", lit(-1))

    # The first occurrence matters only if the row is never rewritten, in which case the last payload equals the first.
    was_tombstone = ~is_live() | (first_run_no >= delete_after)
    upserted_when_first_seen = (
        is_new | was_tombstone | (col("stored") != col("seen.payload"))
    )
    upserted_at = calendar.time_of(
        coalesce("seen.rewritten_run_no", when(upserted_when_first_seen, first_run_no))
    )
    # Null if the run that would delete the row has not happened yet.
    deleted_at = when(is_seen | is_live(), calendar.time_of(last_run_no + delete_after))

    replayed_df = skew_aware_outer_join(
        pack_stored_payload(stored_df, schema), summaries_df, schema.keys, hot_keys
    ).withColumns(
        {
            "payload": coalesce("seen.payload", "stored"),
            "created_at": when(is_new, calendar.time_of(first_run_no)).otherwise(
                col("created_at")
            ),
            "updated_at": coalesce(deleted_at, upserted_at, "updated_at"),
            "deleted_at": coalesce(deleted_at, when(~is_seen, col("deleted_at"))),
            "missed_runs": len(calendar) - 1 - last_run_no,
        }
    )
    return unpack_payload(replayed_df, schema, [*stored_df.columns, "missed_runs"])


def _summarise_keys(
    timeline_df: DataFrame, keys: Sequence[str], delete_after: int
) -> DataFrame:
    """Return a ``seen`` struct per key: its first and last run, latest payload, and last update or reinsertion.

    Taking cumulative window aggregates at each key's last row reuses the timeline's sort order.
    """
    cumulative_window = run_order_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_rewritten = payload_changed() | (missed_run_count() >= delete_after)
    summary = struct(
        first("run_no").over(cumulative_window).alias("first_run_no"),
        F.max(when(is_rewritten, col("run_no")))
        .over(cumulative_window)
        .alias("rewritten_run_no"),
        col("run_no").alias("last_run_no"),
        "payload",
    )
    return (
        timeline_df.withColumn("seen", summary)
        .filter(col("next_run_no").isNull())
        .select(*keys, "seen")
    )


def change_events(
    records: DataFrame, schema: RecordSchema, calendar: RunCalendar
) -> DataFrame:
    """Return ``new``, ``updated``, ``deleted`` and ``reinserted`` events per run and key, with that run's payload."""
    upsert_event = (
        when(col("previous").isNull(), "new")
        .when(missed_run_count() > 0, "reinserted")
        .when(payload_changed(), "updated")
    )
    delete_event = when(is_missing_from_next_run(calendar), "deleted")
    events_df = build_key_timeline(records, schema, calendar).select(
        *schema.keys,
        "run_no",
        "payload",
        posexplode(array(upsert_event, delete_event)).alias("delay", "change_type"),
    )
    return (
        events_df.filter(col("change_type").isNotNull())
        .withColumn("payload", when(col("change_type") != "deleted", col("payload")))
        .select(
            calendar.time_of(col("run_no") + col("delay")).alias("run_at"),
            *schema.keys,
            "change_type",
            "payload.*",
        )
    )


def versions(
    records: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    order: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per key and range of consecutive runs with the same payload.

    ``valid_to`` is exclusive, and null for open versions.
    """
    window = run_order_window(schema.keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts_df = (
        build_key_timeline(records, schema, calendar, order)
        .withColumn("final_run_no", F.max("run_no").over(unbounded_window))
        .filter(col("previous").isNull() | (missed_run_count() > 0) | payload_changed())
    )
    last_run_no = coalesce(lead("previous_run_no").over(window), "final_run_no")
    return version_starts_df.select(
        *schema.keys,
        row_number().over(window).alias("version_no"),
        calendar.time_of(col("run_no")).alias("valid_from"),
        calendar.time_of(last_run_no + 1).alias("valid_to"),
        "payload.*",
    )


def continue_versions(
    open_versions_df: DataFrame,
    absent: DataFrame,
    records: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    order: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Incrementally apply the later runs in ``records``, returning the previously open versions and any new ones.

    ``open_versions_df`` represents the last snapshot in the history, and ``absent`` provides the last ``version_no``
    of every other key. This avoids rereading earlier snapshots and closed versions.
    """
    baseline_run_at = calendar.runs[0] - datetime.resolution
    last_snapshot_df = open_versions_df.select(
        *schema.names, timestamp_ntz_lit(baseline_run_at).alias("run_at")
    )
    combined_df = records.unionByName(last_snapshot_df, allowMissingColumns=True)
    versions_df = versions(
        combined_df, schema, RunCalendar((baseline_run_at, *calendar.runs)), order
    )

    open_offsets_df = open_versions_df.select(
        *schema.keys, col("version_no") - 1, "valid_from"
    )
    version_offsets_df = open_offsets_df.union(
        absent.select(*schema.keys, "version_no", lit(None))
    ).toDF(*schema.keys, "_closed", "_since")
    was_open = col("valid_from") == timestamp_ntz_lit(baseline_run_at)
    return (
        versions_df.join(version_offsets_df, list(schema.keys), "left")
        .withColumn(
            "version_no", (col("version_no") + zeroifnull("_closed")).cast("int")
        )
        .withColumn(
            "valid_from", when(was_open, col("_since")).otherwise(col("valid_from"))
        )
        .select(*versions_df.columns)
    )


def absent_keys(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have no open version in ``versions_df``, each with its last ``version_no``."""
    latest_df = versions_df.groupBy(*keys).agg(
        F.max(struct("version_no", "valid_to")).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").filter(col("valid_to").isNotNull())


def lookup_as_of(
    requests_df: DataFrame,
    history_df: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
) -> DataFrame:
    """Look up each request in the output of ``versions``, as of the last run at or before its ``requested_at``.

    Adds that ``run_at``, a ``status`` (``live``, ``deleted`` or ``unknown``) and the last known payload. Each key's
    versions are collected into one array to avoid join fan-out.
    """
    all_versions = sort_array(
        collect_list(struct("valid_from", "valid_to", *schema.payload))
    )
    versions_by_key_df = history_df.groupBy(*schema.keys).agg(
        all_versions.alias("versions")
    )
    requests_with_run_df = requests_df.withColumn(
        "run_at", calendar.time_of(calendar.number_as_of(col("requested_at")))
    )
    started_versions = F.filter(
        "versions", lambda version: version.valid_from <= col("run_at")
    )
    status = (
        when(col("known").isNull(), "unknown")
        .when(col("known.valid_to") <= col("run_at"), "deleted")
        .otherwise("live")
    )
    return (
        lookup(requests_with_run_df, versions_by_key_df, schema.keys)
        .withColumn("known", try_element_at(started_versions, lit(-1)))
        .select(
            *requests_with_run_df.columns,
            status.alias("status"),
            *(f"known.`{name}`" for name in schema.payload),
        )
    )


def get_field_changes(
    records: DataFrame, schema: RecordSchema, calendar: RunCalendar
) -> DataFrame:
    """Return one row per field that changed since the key's previous occurrence, with its old and new values.

    ``reverted`` is true if the next occurrence restores the old value.
    """

    def build_field_change(name: str) -> Column:
        old = col("previous")[name]
        new = col("payload")[name]
        is_numeric = lit(schema.fields[name] == "DOUBLE")
        details = struct(
            lit(name).alias("field_name"),
            when(~is_numeric, old.cast("string")).alias("old_text"),
            when(~is_numeric, new.cast("string")).alias("new_text"),
            when(is_numeric, old.try_cast("double")).alias("old_number"),
            when(is_numeric, new.try_cast("double")).alias("new_number"),
            (col("next").isNotNull() & col("next")[name].eqNullSafe(old)).alias(
                "reverted"
            ),
        )
        return when(~old.eqNullSafe(new), details)

    return (
        build_key_timeline(records, schema, calendar)
        .withColumn("next", lead("payload").over(run_order_window(schema.keys)))
        .filter(payload_changed())
        .withColumn("change", explode(array(*map(build_field_change, schema.payload))))
        .filter(col("change").isNotNull())
        .select(
            *schema.keys, calendar.time_of(col("run_no")).alias("run_at"), "change.*"
        )
    )


def collect_runs_per_key(
    records: DataFrame, keys: Sequence[str], calendar: RunCalendar
) -> DataFrame:
    """Collect the sorted numbers of the ``runs`` that contain each key. Reads only the key columns and ``run_at``."""
    run_numbers = sort_array(collect_set(calendar.number_of(col("run_at"))))
    return (
        records.filter(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(run_numbers.alias("runs"))
    )


def find_absence_periods(
    records: DataFrame, keys: Sequence[str], calendar: RunCalendar
) -> DataFrame:
    """Return one row per key and range of consecutive runs that it is missing from after its first occurrence."""

    def gap_after(run_no: Column, index: Column) -> Column:
        return struct(
            (run_no + 1).alias("start"),
            coalesce(get("runs", index + 1), lit(len(calendar))).alias("end"),
        )

    gaps = F.filter(transform("runs", gap_after), lambda gap: gap["end"] > gap["start"])
    return (
        collect_runs_per_key(records, keys, calendar)
        .select(*keys, posexplode(gaps).alias("index", "gap"))
        .select(
            *keys,
            (col("index") + 1).alias("spell_no"),
            calendar.time_of(col("gap.start")).alias("missing_from"),
            calendar.time_of(col("gap.end")).alias("returned_at"),
            (col("gap.end") - col("gap.start")).alias("missed_runs"),
        )
    )
