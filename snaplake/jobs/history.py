"""History table (SCD Type 2): every version of every record, which the current-state table does not retain."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs import archive
from snaplake.operators.history import absent_keys, continue_versions, versions
from snaplake.operators.pages import READ_ORDER
from snaplake.operators.snapshots import RunCalendar
from snaplake.session import create_local_df
from snaplake.sources.lake import Lake
from snaplake.sources.scratch import workspace
from snaplake.sources.table import Table

# Keys with no open version, and their last version number, so that numbering can resume if a key reappears.
ABSENT_KEYS_TABLE = "silver/absent_keys"


def get_history_table(lake: Lake) -> Table:
    """Return the history table. It is partitioned by ``valid_to``, so closed versions are never rewritten."""
    return lake.table("silver/versions", ["valid_to"])


def get_last_recorded_run(lake: Lake) -> datetime:
    """Return the latest run in the history table, or ``datetime.min`` if there is none."""
    return get_history_table(lake).time_mark("recorded_run")


def record_versions(
    lake: Lake, records: DataFrame, order: Sequence[str] = ("record_id",)
) -> int:
    """Add the runs in ``records`` that are newer than the last recorded run; return the number of runs added."""
    table = get_history_table(lake)
    schema = lake.settings.schema
    recorded_run = get_last_recorded_run(lake)
    pending_df = records.filter(col("run_at") > timestamp_ntz_lit(recorded_run))
    calendar = RunCalendar.of(pending_df)
    if table.exists() and not calendar.runs:
        return 0
    absent_keys_table = lake.by_run(ABSENT_KEYS_TABLE)
    latest_run = max(calendar.runs, default=recorded_run)
    with workspace(lake.spark) as materialize:
        if recorded_run == datetime.min:
            versions_df = known_keys_df = materialize(
                versions(pending_df, schema, calendar, order)
            )
        else:
            prev_open_df = table.read(valid_to=[None])
            prev_absent_df = _read_absent_keys(lake, recorded_run)
            versions_df = materialize(
                continue_versions(
                    prev_open_df, prev_absent_df, pending_df, schema, calendar, order
                )
            )
            known_keys_df = versions_df.unionByName(
                prev_absent_df, allowMissingColumns=True
            )
        if calendar.runs:
            # Keep the previous run's absent keys alongside the new ones in case the history commit below fails.
            stale_df = (
                absent_keys_table.read().filter(
                    col("run_at") != timestamp_ntz_lit(recorded_run)
                )
                if absent_keys_table.exists()
                else None
            )
            absent_df = absent_keys(known_keys_df, schema.keys).withColumn(
                "run_at", timestamp_ntz_lit(latest_run)
            )
            absent_keys_table.replace_partitions(absent_df, covering=stale_df)
        open_partition_df = create_local_df(
            lake.spark, [(None,)], "valid_to timestamp_ntz"
        )
        table.replace_partitions(
            versions_df,
            open_partition_df,
            recorded_run=latest_run.isoformat(),
            lists_absent_keys=True,
        )
    return len(calendar)


def record_archived_runs(lake: Lake) -> int:
    """Run ``record_versions`` on compacted runs newer than the last recorded run, assuming each is complete."""
    return record_versions(
        lake, archive.read_records_after(lake, get_last_recorded_run(lake)), READ_ORDER
    )


def read_records_as_of(lake: Lake, time: datetime) -> DataFrame:
    """Return the snapshot of the last recorded run at or before ``time``, even if that run's files were deleted."""
    table = get_history_table(lake)
    closing_runs = RunCalendar.of(
        table.read().select(col("valid_to").alias("run_at")).dropna()
    )
    unexpired_df = table.read(valid_to=[None, *closing_runs.after(time)])
    return unexpired_df.filter(col("valid_from") <= timestamp_ntz_lit(time)).select(
        *lake.settings.schema.names
    )


def _read_absent_keys(lake: Lake, recorded_run: datetime) -> DataFrame:
    """Read the absent keys, falling back to a one-time full scan if the history was written without them."""
    if not get_history_table(lake).mark("lists_absent_keys"):
        return absent_keys(get_history_table(lake).read(), lake.settings.schema.keys)
    return lake.by_run(ABSENT_KEYS_TABLE).read(run_at=[recorded_run]).drop("run_at")
