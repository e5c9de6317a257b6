"""Queries that merge snapshots into the current-state silver table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snaplake.errors import SchemaDriftError
from snaplake.jobs import silver
from snaplake.operators.history import replay_snapshots
from snaplake.operators.merge import diff_snapshot, is_live
from snaplake.operators.quality import get_populated_fields
from snaplake.operators.snapshots import RunCalendar, get_last_run
from snaplake.plans.inputs import (
    load_first_snapshot,
    load_retained_runs,
    create_lake_with_partitioned_table,
    create_lake_with_table,
    load_last_snapshot,
    load_table,
    create_lake,
    load_published_runs,
    restore_run,
)
from snaplake.schema import BREWERIES
from snaplake.settings import Settings
from snaplake.sources.lake import Lake

log = logging.getLogger(__name__)

DEFAULT_STATES = ("Veskamond", "01", "")


def silver_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the latest published run and return the silver table. A rejected run changes nothing.

    The table and the run's pages are first loaded into a lake, where ``snaplake.jobs.silver.sync`` finds the run through
    the latest-run pointer, as in the daily job. See ``snaplake.operators.merge`` for the merge rules.
    """
    return _sync_latest(create_lake_with_partitioned_table(spark, data_dir), data_dir)


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the silver table from the latest published run.

    Every id is inserted with the run timestamp. The result is empty if the run is rejected.
    """
    return _sync_latest(create_lake(spark), data_dir)


def schema_evolution_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all published runs in order, accepting the new ``rating`` field and rejecting any other schema drift.

    ``rating`` is compared only in runs that include it, so adding or omitting the field does not update every row.
    """
    lake = create_lake_with_table(
        spark, data_dir, Settings(allowed_additions={"rating": "DOUBLE"})
    )
    pages = load_table(spark, data_dir, "bronze_pages")
    runs_with_pages = set(RunCalendar.of(pages).runs)
    for run_at in RunCalendar.of(load_published_runs(spark, data_dir)).runs:
        if run_at in runs_with_pages:
            _sync_run(lake, pages, run_at)
    return silver.read_current_rows(lake)


def partial_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid records of the latest run, published or not, and return the silver table.

    This recovers data from an aborted run. An id missing from a partial run may still exist, so nothing is deleted.
    """
    lake = create_lake_with_table(spark, data_dir)
    pages = load_table(spark, data_dir, "bronze_pages")
    if run_at := get_last_run(pages):
        restore_run(lake, pages, run_at, publish=False)
        silver.salvage(lake, run_at)
    return silver.read_current_rows(lake)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff between the latest retained snapshot and the silver table. Nothing is written.

    Each row has the snapshot's values, a ``change_type`` and a flag for each of the four kinds of change. Tombstones
    that stay deleted are included with no flag set, and unchanged rows are excluded.
    """
    return diff_snapshot(
        load_last_snapshot(spark, data_dir),
        load_table(spark, data_dir, "silver_breweries"),
        BREWERIES,
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the silver table from all retained snapshots, producing the same audit timestamps as daily merges.

    The table is written once, regardless of how many runs it is behind.
    """
    lake = create_lake_with_table(spark, data_dir)
    silver.backfill(lake, load_table(spark, data_dir, "snapshot_records"))
    return silver.read_current_rows(lake)


def guarded_backfill(
    spark: SparkSession, data_dir: str, may_be_empty: Sequence[str] = ()
) -> DataFrame:
    """Backfill the silver table from only the retained snapshots that pass the safety checks.

    A run is skipped if it is missing more than 10% of the live ids, or is all null in a field populated in the table.
    Merging it would leave spurious update timestamps on many rows, even after the next run restored the values.
    The null check also applies to sparsely populated fields, unless they are listed in ``may_be_empty``.
    """
    live_rows = load_table(spark, data_dir, "silver_breweries").filter(is_live())
    populated_fields = [
        name
        for name in get_populated_fields(live_rows, BREWERIES.payload)
        if name not in may_be_empty
    ]
    lake = create_lake_with_table(
        spark, data_dir, Settings(max_delete_share=0.1, never_all_null=populated_fields)
    )
    silver.backfill(lake, load_table(spark, data_dir, "snapshot_records"))
    return silver.read_current_rows(lake)


def grace_period_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from all retained snapshots, soft-deleting only ids missing from two consecutive runs.

    Paginating a changing source occasionally skips a record, which should not trigger a delete and a reinstatement.
    ``missed_runs`` is the number of runs for which each id has been missing.
    """
    lake = create_lake(spark)
    records, calendar = load_retained_runs(spark, data_dir)
    table = lake.table("silver/with_grace_period", lake.settings.partition_by)
    table.replace(
        replay_snapshots(
            records, silver.read_current_rows(lake), BREWERIES, calendar, delete_after=2
        )
    )
    return table.read()


def changed_partition_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next snapshot, rewriting only the changed state partitions, and report the outcome per partition.

    A partition is ``created``, ``removed``, ``rewritten`` or ``untouched``. Its row counts include tombstones.
    """
    lake = create_lake_with_partitioned_table(spark, data_dir)
    return silver.merge_changed_partitions(lake, *load_first_snapshot(spark, data_dir))


def state_partition_read(
    spark: SparkSession, data_dir: str, states: Sequence[str | None] = DEFAULT_STATES
) -> DataFrame:
    """Read the silver rows for the given states, using partition pruning to skip all other files."""
    return create_lake_with_partitioned_table(spark, data_dir).silver.read(state=states)


def _sync_latest(lake: Lake, data_dir: str) -> DataFrame:
    if run_at := get_last_run(load_published_runs(lake.spark, data_dir)):
        _sync_run(lake, load_table(lake.spark, data_dir, "bronze_pages"), run_at)
    return silver.read_current_rows(lake)


def _sync_run(lake: Lake, pages: DataFrame, run_at: datetime) -> None:
    restore_run(lake, pages, run_at)
    try:
        silver.sync(lake)
    except SchemaDriftError as error:
        log.warning("%s", error)
