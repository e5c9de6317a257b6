"""Queries that run the daily pipeline end to end over successive runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs import daily, gold, plain, silver
from snaplake.operators.merge import is_live
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import get_last_run, filter_by_run
from snaplake.plans.inputs import (
    load_retained_runs,
    create_lake_with_partitioned_table,
    create_lake_with_table,
    load_table,
    load_logged_runs,
)
from snaplake.schema import BREWERIES
from snaplake.settings import Settings
from snaplake.sources.lake import POINTER_PATH, SILVER_TABLE, Lake
from snaplake.sources.recorded import RecordedSource
from snaplake.sources.scratch import materialize
from snaplake.sources.table import Table

log = logging.getLogger(__name__)

# The response log is static, so failed stages are retried without a delay.
_STAGE_RETRIES = daily.StageRetryPolicy(delay=0)

# When a retained snapshot has duplicate keys, the last record in this order is kept.
_DEDUP_ORDER = ("record_id",)


class SimulatedCrash(BaseException):
    """Simulates a killed process: no stage can catch it or retry."""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every run in the response log through bronze, silver and gold; return the outcomes and gold counts.

    A ``refreshed`` run has one row per group in each gold table. A ``bronze_failed`` or ``silver_refused`` run leaves
    the tables unchanged and has a single row without counts.
    """
    lake = create_lake_with_table(spark, data_dir)
    responses, runs = load_logged_runs(spark, data_dir)
    for run_at in runs:
        daily.refresh(lake, RecordedSource(responses), run_at, retries=_STAGE_RETRIES)
    return daily.read_refresh_log(lake).drop("would_delete")


def guarded_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with data quality checks; return each run's outcome, missing live row count and gold counts.

    A snapshot is blocked if it is missing over a quarter of the live rows, has a record with a null name, or has an
    all-null field. Its pages and the failure reasons are kept in the lake, and the tables are left unchanged.
    """
    settings = Settings(
        max_delete_share=0.25, never_null=["name"], never_all_null=BREWERIES.payload
    )
    lake = create_lake_with_partitioned_table(spark, data_dir, settings)
    gold.publish(lake)
    exchanges, runs = load_logged_runs(spark, data_dir, "api_exchanges")
    gold_counts = (
        gold.counts(lake).withColumn("run_at", timestamp_ntz_lit(None)).limit(0)
    )
    for run_at in runs:
        daily.refresh(lake, RecordedSource(exchanges), run_at, retries=_STAGE_RETRIES)
        gold_counts = gold_counts.union(
            gold.counts(lake).withColumn("run_at", timestamp_ntz_lit(run_at))
        )
    return (
        daily.read_refresh_log(lake)
        .select("run_at", "outcome", "would_delete")
        .distinct()
        .join(gold_counts, "run_at")
    )


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery: crash and restart the daily job at three critical points, then return the final table.

    Crashes are injected after a run lands but before it is published, after the new silver files are written but before
    they are committed, and between the two gold tables. Each restart starts over using only persisted state.
    """
    crash_points = {POINTER_PATH, SILVER_TABLE, "gold/brewery_type"}

    def crash_once(name: str) -> None:
        if name in crash_points:
            crash_points.remove(name)
            raise SimulatedCrash(name)

    root = create_lake_with_table(spark, data_dir).root
    responses, runs = load_logged_runs(spark, data_dir)
    while True:
        lake = Lake(spark, root, before_commit=crash_once)
        try:
            for run_at in runs:
                daily.refresh(
                    lake, RecordedSource(responses), run_at, retries=_STAGE_RETRIES
                )
            return silver.read_current_rows(lake)
        except SimulatedCrash as crash:
            log.warning("Stopped before %s was committed; restarting", crash)


def refresh_skip_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the retained snapshots in order, writing silver and gold only when data changes, and return the merge log.

    Each run's row has counts for the four change types, the resulting row count, and a ``rewritten`` flag.
    """
    lake = create_lake_with_table(spark, data_dir)
    for snapshot, run_at in _iter_retained_snapshots(spark, data_dir):
        daily.refresh_from_snapshot(lake, snapshot, run_at, _DEDUP_ORDER)
    return daily.read_merge_log(lake)


def merge_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rollback: merge up to and including the smallest retained snapshot, roll it back, then backfill later runs.

    Returns the silver table, as if that run had never been merged, with the two gold counts for each row.
    """
    lake = create_lake_with_table(spark, data_dir)
    records = load_table(spark, data_dir, "snapshot_records")
    smallest_run = (
        records.groupBy("run_at")
        .agg(count_distinct("id").alias("ids"))
        .orderBy("ids", "run_at")
        .first()
    )
    if smallest_run:
        silver.backfill(
            lake, records.filter(col("run_at") < timestamp_ntz_lit(smallest_run.run_at))
        )
        daily.refresh_from_snapshot(
            lake,
            filter_by_run(records, smallest_run.run_at),
            smallest_run.run_at,
            _DEDUP_ORDER,
        )
        daily.undo(lake, smallest_run.run_at)
        silver.backfill(lake, records)
    gold.refresh_stale_marts(lake)
    return _with_gold_counts(
        silver.read_current_rows(lake), lambda mart: lake.gold(mart).read()
    )


def plain_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables as plain Parquet before and after merging the latest snapshot, then read the fixed paths.

    Returns what an external reader would see: each silver row with its two gold counts.
    """
    lake = create_lake_with_partitioned_table(spark, data_dir)
    records = load_table(spark, data_dir, "snapshot_records")
    plain.publish(lake)
    if run_at := get_last_run(records):
        silver.merge_snapshot(
            lake, filter_by_run(records, run_at), run_at, _DEDUP_ORDER
        )
    plain.publish(lake)
    read_parquet = spark.read.parquet
    return _with_gold_counts(
        read_parquet(plain.silver_path(lake)),
        lambda mart: read_parquet(plain.gold_path(lake, mart)),
    )


def superseded_file_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the retained snapshots in order, keeping one version of each table, and count the rows left in storage.

    Counts come from all data files under each table's root rather than from its version files, so any superseded file
    that was not cleaned up shows as extra rows.
    """
    lake = create_lake_with_partitioned_table(
        spark, data_dir, Settings(keep_versions=1)
    )
    gold.publish(lake)
    for snapshot, run_at in _iter_retained_snapshots(spark, data_dir):
        daily.refresh_from_snapshot(lake, snapshot, run_at, _DEDUP_ORDER)

    def count_file_rows(
        table_name: str, table: Table, group_column: str, live_row_count: Column
    ) -> DataFrame:
        reader = spark.read.schema(
            f"{group_column} string, deleted_at timestamp_ntz, total_count bigint"
        )
        df = reader.parquet(table.root, recursiveFileLookup=True)
        grouped = df.groupBy(
            lit(table_name).alias("table_name"), col(group_column).alias("group_value")
        )
        return grouped.agg(
            count("*").alias("file_rows"), live_row_count.alias("live_rows")
        )

    row_counts = count_file_rows(
        "silver",
        lake.silver,
        lake.silver.version().stored_as("state"),
        count_if(is_live()),
    )
    for mart, (group_column,) in lake.settings.marts.items():
        row_counts = row_counts.union(
            count_file_rows(mart, lake.gold(mart), group_column, F.sum("total_count"))
        )
    return row_counts


def _iter_retained_snapshots(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, datetime]]:
    records, calendar = load_retained_runs(spark, data_dir)
    partitioned_records = materialize(records, split_by=["run_at"])
    return (
        (filter_by_run(partitioned_records, run_at), run_at) for run_at in calendar.runs
    )


def _with_gold_counts(
    df: DataFrame, read_gold_table: Callable[[str], DataFrame]
) -> DataFrame:
    for mart, group_column, count_column in (
        ("location", "state", "location_count"),
        ("brewery_type", "brewery_type", "type_count"),
    ):
        df = (
            lookup(df, read_gold_table(mart), [group_column])
            .withColumn(count_column, zeroifnull("total_count"))
            .drop("total_count")
        )
    return df
