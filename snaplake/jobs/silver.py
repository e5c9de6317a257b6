"""Silver: validate snapshots and merge them into the current-state table.

A merge uses digests to find keys that may have changed, joins the snapshot to the table on only those keys, and
persists the result. Merge counts, guard checks, partitions to rewrite and gold deltas are all derived from that result,
so the remaining rows are neither joined nor cached.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from snaplake.functions.text import squeeze
from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs import guards
from snaplake.operators.history import replay_snapshots
from snaplake.operators.merge import (
    CHANGE_TYPES,
    diff_snapshot,
    is_change,
    is_live,
    match,
    moves,
    plan_partition_actions,
    merge_filtered_rows,
    build_change_filter,
)
from snaplake.operators.pages import (
    READ_ORDER,
    is_json_object,
    validate_pages,
    parse_pages,
    get_rejected_rows,
    ensure_min_partitions,
)
from snaplake.operators.sieve import RowPrefilter
from snaplake.operators.skew import find_hot_keys
from snaplake.operators.snapshots import (
    build_snapshot,
    has_non_null_key,
    find_null_or_duplicate_keys,
)
from snaplake.schema import RecordSchema
from snaplake.session import create_local_df
from snaplake.sources.lake import Lake
from snaplake.sources.scratch import Materializer, workspace

log = logging.getLogger(__name__)

# Rows for the candidate keys of the latest snapshot comparison, classified by change type.
LAST_CHANGES_TABLE = "logs/last_changes"
# The latest no-op run. It is tracked separately because it produces no table commit.
LAST_UNCHANGED_RUN_FILE = "logs/last_unchanged_run.json"

# Up to this many stored rows, joining all keys is faster than prefiltering for changed keys.
SMALL_TABLE_ROWS = 50_000


@dataclass(frozen=True)
class MergeCounts:
    """Row counts by change type for a merge, and the resulting table size with and without tombstones."""

    new_rows: int
    updated_rows: int
    deleted_rows: int
    reinserted_rows: int
    stored_rows: int
    live_rows: int

    @property
    def changed_rows(self) -> int:
        return (
            self.new_rows + self.updated_rows + self.deleted_rows + self.reinserted_rows
        )

    @property
    def changed(self) -> bool:
        return self.changed_rows > 0

    @property
    def live_before(self) -> int:
        return self.live_rows - self.new_rows - self.reinserted_rows + self.deleted_rows


def read_current_rows(lake: Lake) -> DataFrame:
    """Validate the silver table's schema and read it, filling allowed additions it does not have yet with nulls.

    Falls back to an empty DataFrame only if the table was never written. An unreadable table raises, so it is never
    mistaken for an initial load.
    """
    guards.check_stored_schema(lake)
    stored_schema = lake.settings.stored_type
    return lake.silver.read_or_empty(stored_schema).to(stored_schema)


def get_last_merged_run(lake: Lake) -> datetime:
    """Return the latest run merged into the table, or ``datetime.min`` if none is recorded."""
    return _get_last_merge(lake)[0]


def last_changes(lake: Lake) -> DataFrame | None:
    """Return the rows that changed between the previous and current table versions, or None if unavailable."""
    changes_table = lake.table(LAST_CHANGES_TABLE)
    is_current = (
        _is_last_commit_merge(lake)
        and lake.silver.mark("changes_version") == changes_table.version_number()
    )
    return changes_table.read().filter(is_change()) if is_current else None


def sync(lake: Lake) -> MergeCounts | None:
    """Merge the currently published run. Returns None if no run is published or the table is already past it.

    Raises ``RunRejectedError`` and leaves the table unchanged if the pages or the silver table violate the schema, or
    if the run fails one of the ``guards``. Records with a null key, and all but the last duplicate of each key, are
    written to the run's ``quarantine`` table.
    """
    run_at = lake.published_run()
    if run_at is None or run_at <= get_last_merged_run(lake):
        return _get_recorded_counts(lake, run_at)
    with workspace(lake.spark) as materialize:
        parsed_df = materialize(_parse_run(lake, run_at))
        schema = guards.check_schemas(lake, parsed_df, run_at)
        records = parsed_df.filter(is_json_object()).drop(
            "held_fields", "mistyped_fields"
        )
        rejected_df = find_null_or_duplicate_keys(
            records, schema.keys, READ_ORDER, materialize
        ).filter(col("reason").isNotNull())
        lake.landed(run_at, "quarantine").replace(rejected_df)
        return merge_snapshot(
            lake, records.select(*schema.names, *READ_ORDER), run_at, READ_ORDER
        )


def preview(lake: Lake, run_at: datetime) -> DataFrame:
    """Compare a landed run to the silver table with ``diff_snapshot``, to review it before merging or after rejection.

    Nothing is validated or written. Values of the wrong type are treated as null, and allowed additions are ignored.
    """
    schema = lake.settings.schema
    snapshot_df = build_snapshot(_parse_run(lake, run_at), schema, READ_ORDER)
    return diff_snapshot(
        _clean_text_fields(lake, snapshot_df), read_current_rows(lake), schema
    )


def merge_snapshot(
    lake: Lake, snapshot_df: DataFrame, run_at: datetime, order: Sequence[str] = ()
) -> MergeCounts | None:
    """Merge a full snapshot with one row per key, rewriting only the partitions that changed.

    Allowed additions missing from the snapshot are not compared and keep their stored values.

    If ``order`` is given, the input may be raw records, which are deduplicated as in ``build_snapshot``. This avoids
    shuffling all records up front.
    """
    if run_at <= get_last_merged_run(lake):
        return _get_recorded_counts(lake, run_at)
    with workspace(lake.spark) as materialize:
        return _merge(lake, snapshot_df, order, run_at, materialize, complete=True)


def salvage(lake: Lake, run_at: datetime) -> MergeCounts | None:
    """Upsert the valid records of an incomplete or schema-drifted run without deleting any rows.

    The merge watermark is set to just before ``run_at``, so the run can still be completed and merged in full.
    """
    if run_at <= get_last_merged_run(lake):
        return None
    schema = lake.settings.schema
    with workspace(lake.spark) as materialize:
        validated_df = materialize(
            validate_pages(ensure_min_partitions(lake.pages(run_at)), schema)
        )
        lake.landed(run_at, "quarantine").replace(get_rejected_rows(validated_df))
        valid_df = validated_df.filter(col("verdict") == "ok").select(
            *schema.names, *READ_ORDER
        )
        return _merge(lake, valid_df, READ_ORDER, run_at, materialize, complete=False)


def backfill(
    lake: Lake, records: DataFrame, order: Sequence[str] = ("record_id",)
) -> int:
    """Merge all runs in ``records`` newer than the last merged run in one write; return the number of runs merged.

    Each run is deduplicated by key, keeping the last record by ``order``. Runs that fail the ``guards`` are skipped.
    """
    stored_df = read_current_rows(lake)
    pending_df = records.filter(
        col("run_at") > timestamp_ntz_lit(get_last_merged_run(lake))
    )
    calendar = guards.select_valid_runs(lake, pending_df, stored_df, order)
    if calendar.runs:
        accepted_df = _clean_text_fields(lake, calendar.rows_of(pending_df))
        hot_keys = _get_hot_keys(lake)
        replayed_df = replay_snapshots(
            accepted_df,
            stored_df,
            _resolve_schema(lake, records),
            calendar,
            order,
            hot_keys=hot_keys,
        )
        lake.silver.replace(
            replayed_df.drop("missed_runs"),
            **_build_merge_metadata(lake, calendar.runs[-1], hot_keys),
        )
    return len(calendar)


def undo_merge(lake: Lake, run_at: datetime | None = None) -> None:
    """Roll back the last merge or backfill. The rolled-back runs are not merged again.

    If given, ``run_at`` must be the last merged run; passing a run that changed nothing or was already undone is a
    no-op. Raises if any other operation has since modified the table, as a rollback could then restore purged rows.
    """
    last_committed_run = lake.silver.time_mark("merged_run")
    undone_runs = lake.silver.mark("undone_runs", [])
    if run_at and (
        run_at.isoformat() in undone_runs
        or last_committed_run < run_at == get_last_merged_run(lake)
    ):
        return
    if run_at not in (None, get_last_merged_run(lake)):
        raise ValueError(f"The run of {run_at} is not the last that was merged")
    if not _is_last_commit_merge(lake):
        raise ValueError("The last change to the stored table was no merge")
    metadata = {
        "merge_counts": None,
        "undone_runs": [*undone_runs, last_committed_run.isoformat()],
    }
    if previous_version := lake.silver.version_number() - 1:
        lake.silver.restore(previous_version, **metadata)
    else:
        lake.silver.replace(read_current_rows(lake).limit(0), **metadata)


def merge_changed_partitions(
    lake: Lake, snapshot_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Run ``merge_snapshot``; return before and after row counts and ``partition_action`` per top-level partition."""
    if run_at <= get_last_merged_run(lake):
        raise ValueError(f"The table already reflects the run of {run_at}")
    stored_df = read_current_rows(lake)
    schema = _resolve_schema(lake, snapshot_df)
    is_first_load = not lake.silver.exists()
    merge_snapshot(lake, snapshot_df, run_at)
    changes_df = (
        match(read_current_rows(lake), stored_df, schema, [])
        if is_first_load
        else lake.table(LAST_CHANGES_TABLE).read()
    )
    return plan_partition_actions(
        stored_df, changes_df.filter(is_change()), schema, lake.silver.partition_by[0]
    )


def _parse_run(lake: Lake, run_at: datetime) -> DataFrame:
    # Add an empty placeholder page so that a run with no pages is rejected for missing every field.
    empty_page_df = create_local_df(
        lake.spark, [(run_at, "[]")], "run_at timestamp_ntz, body string"
    )
    pages_df = ensure_min_partitions(lake.pages(run_at)).unionByName(
        empty_page_df, allowMissingColumns=True
    )
    return parse_pages(pages_df, lake.settings.widest_schema).drop("raw_text")


def _clean_text_fields(lake: Lake, records: DataFrame) -> DataFrame:
    if not lake.settings.clean_text:
        return records
    return records.withColumns(
        {name: squeeze(name) for name in _resolve_schema(lake, records).text_fields}
    )


def _merge(
    lake: Lake,
    records: DataFrame,
    order: Sequence[str],
    run_at: datetime,
    materialize: Materializer,
    complete: bool,
) -> MergeCounts:
    """Merge ``records``. Only if ``complete`` are limits checked, missing rows deleted and the run marked as merged."""
    table = lake.silver
    schema = _resolve_schema(lake, records)
    stored_schema = lake.settings.stored_type
    hot_keys, is_first_load, prefilter = (
        _get_hot_keys(lake),
        not table.exists(),
        RowPrefilter(),
    )
    stored_rows, live_rows = (0, 0) if is_first_load else _count_table_rows(lake)
    if order:
        records = records.filter(has_non_null_key(schema.keys))
    if stored_rows > SMALL_TABLE_ROWS:
        prefilter = build_change_filter(
            _clean_text_fields(lake, records),
            read_current_rows(lake),
            schema,
            materialize,
        )
    candidates_df = (
        build_snapshot(prefilter.caught(records), schema, order)
        if order
        else prefilter.caught(records)
    )
    cleaned_df = _clean_text_fields(lake, candidates_df)
    if is_first_load:
        inserted = cleaned_df.count()
        deleted = 0
        reinserted = 0
        updated = 0
    else:
        matches_df = match(
            cleaned_df, prefilter.caught(read_current_rows(lake)), schema, hot_keys
        )
        inserted, deleted, reinserted, updated = _write_changes(
            lake, matches_df, complete
        )
    counts = MergeCounts(
        inserted,
        updated,
        deleted,
        reinserted,
        stored_rows + inserted,
        live_rows + inserted + reinserted - deleted,
    )
    if complete:
        snapshot_df = candidates_df.select(*schema.names).union(
            prefilter.others(records).select(*schema.names)
        )
        guards.check_limits(
            lake, snapshot_df, run_at, counts.deleted_rows, counts.live_before
        )

    metadata = _build_merge_metadata(
        lake, run_at if complete else run_at - datetime.resolution, hot_keys, counts
    )
    if not counts.changed:
        lake.set_marker(
            LAST_UNCHANGED_RUN_FILE,
            merged_run=metadata["merged_run"],
            merge_counts=metadata["merge_counts"],
        )
    elif is_first_load:
        audit_columns = dict.fromkeys(
            ("created_at", "updated_at"), timestamp_ntz_lit(run_at)
        )
        table.replace(
            cleaned_df.select(*schema.names)
            .withColumns(audit_columns)
            .to(stored_schema),
            **metadata,
        )
    else:
        matches_df = lake.table(LAST_CHANGES_TABLE).read()
        changes_df = matches_df.filter(is_change())
        table.update_partitions(
            (
                moves(changes_df, schema, table.partition_by[0])
                if table.partition_by
                else changes_df
            ),
            lambda stored_df: merge_filtered_rows(
                stored_df.to(stored_schema), matches_df, schema, run_at, prefilter
            ),
            lambda stored_df: prefilter.others(stored_df.to(stored_schema)),
            **metadata
            | {"changes_version": lake.table(LAST_CHANGES_TABLE).version_number()},
        )
    log.info("%s the stored table: %s", "Changed" if counts.changed else "Kept", counts)
    return counts


def _write_changes(lake: Lake, matches_df: DataFrame, complete: bool) -> Sequence[int]:
    """Write the classified rows and return the row count for each of the ``CHANGE_TYPES``."""
    changes_table = lake.table(LAST_CHANGES_TABLE)
    changes_table.replace(
        matches_df
        if complete
        else matches_df.replace("deleted", "unchanged", "change_type")
    )
    return (
        changes_table.read()
        .agg(*(count_if(is_change(change_type)) for change_type in CHANGE_TYPES))
        .first()
    )


def _count_table_rows(lake: Lake) -> Sequence[int]:
    """Return the total and live row counts."""
    if _is_last_commit_merge(lake) and (counts := lake.silver.mark("merge_counts")):
        return counts["stored_rows"], counts["live_rows"]
    return read_current_rows(lake).agg(count("*"), count_if(is_live())).first()


def _build_merge_metadata(
    lake: Lake,
    merged_run: datetime,
    hot_keys: list[int],
    counts: MergeCounts | None = None,
) -> dict[str, Any]:
    """Build the metadata that a merge commits together with its rows."""
    return {
        "merged_run": merged_run.isoformat(),
        "merged_version": lake.silver.version_number() + 1,
        "merge_counts": asdict(counts) if counts else None,
        "changes_version": None,
        "hot_keys": hot_keys,
    }


def _is_last_commit_merge(lake: Lake) -> bool:
    return lake.silver.mark("merged_version") == lake.silver.version_number()


def _get_hot_keys(lake: Lake) -> list[int]:
    """Return the table's hot keys. A merge never adds rows for an existing key, so the next merge can reuse them."""
    if _is_last_commit_merge(lake) or not lake.silver.exists():
        return lake.silver.mark("hot_keys", [])
    return find_hot_keys(lake.silver.read(), lake.settings.schema.keys)


def _get_last_merge(lake: Lake) -> tuple[datetime, dict[str, int] | None]:
    """Return the latest merged run and its counts, whether or not it changed the table."""
    last_committed_run = lake.silver.time_mark("merged_run")
    unchanged_marker = lake.marker(LAST_UNCHANGED_RUN_FILE)
    if (
        unchanged_marker
        and (unchanged_run := datetime.fromisoformat(unchanged_marker["merged_run"]))
        > last_committed_run
    ):
        return unchanged_run, unchanged_marker["merge_counts"]
    return last_committed_run, lake.silver.mark("merge_counts")


def _get_recorded_counts(lake: Lake, run_at: datetime | None) -> MergeCounts | None:
    """Return the counts of the last merge if it was for ``run_at``, otherwise None."""
    merged_run, counts = _get_last_merge(lake)
    return MergeCounts(**counts) if counts and run_at == merged_run else None


def _resolve_schema(lake: Lake, snapshot_df: DataFrame) -> RecordSchema:
    additions = lake.settings.allowed_additions
    return lake.settings.schema.widened(
        {
            name: data_type
            for name, data_type in additions.items()
            if name in snapshot_df.columns
        }
    )
