"""Helpers for reading exported tables and loading them into a lake for the jobs that need one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snaplake.functions.times import EPOCH
from snaplake.operators.pages import ensure_min_partitions
from snaplake.operators.snapshots import (
    RunCalendar,
    build_snapshot,
    get_first_run,
    get_last_run,
    filter_by_run,
)
from snaplake.schema import BREWERIES
from snaplake.session import configure_session
from snaplake.settings import Settings
from snaplake.sources.lake import Lake
from snaplake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_RECORD_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in BREWERIES.record_type()
)

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    # The API response to each request attempt. Page 0 is the metadata.
    "api_responses": (
        "run_at timestamp_ntz, feed_id bigint, page int, attempt int, requested_at timestamp_ntz, http_status int, "
        "elapsed_ms bigint, body string"
    ),
    # Later API responses, with their request parameters and up to three tries per run.
    "api_exchanges": (
        "run_at timestamp_ntz, feed_id bigint, stage_try int, page int, per_page int, sort_by string, attempt int, "
        "http_status int, body string"
    ),
    # One row per run. published_at is when the latest-run pointer moved to it, or null if the run was aborted.
    "bronze_runs": "run_at timestamp_ntz, published_at timestamp_ntz",
    # Raw metadata and pages, as landed.
    "bronze_metadata": "run_at timestamp_ntz, feed_id bigint, landed_at timestamp_ntz, body string",
    "bronze_pages": "run_at timestamp_ntz, feed_id bigint, page int, landed_at timestamp_ntz, body string",
    # Retained snapshots, parsed but not cleaned. Within a run, record_id increases in read order.
    "snapshot_records": f"record_id bigint, run_at timestamp_ntz, feed_id bigint, loaded_at timestamp_ntz, {_RECORD_DDL}",
    # The current-state table, used as the initial merge target.
    "silver_breweries": f"{_RECORD_DDL}, created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz",
    # Operator requests to look up, purge, prefix or retire an id.
    "key_requests": "request_id bigint, id string, request_kind string, requested_at timestamp_ntz",
    # Candidate duplicate pairs of stored listings, labelled once manually reviewed.
    "match_reviews": "review_id bigint, left_id string, right_id string, same_brewery boolean",
}


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def load_pages_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, data_dir, "bronze_pages"))


def load_logged_runs(
    spark: SparkSession, data_dir: str, table: str = "api_responses"
) -> tuple[DataFrame, Sequence[datetime]]:
    """Return an API response log and its run timestamps."""
    responses = load_table(spark, data_dir, table)
    return responses, RunCalendar.of(responses).runs


def load_retained_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RunCalendar]:
    """Return the records of all retained snapshots and their run calendar."""
    records = load_table(spark, data_dir, "snapshot_records")
    return records, RunCalendar.of(records)


def load_first_snapshot(
    spark: SparkSession, data_dir: str, *fields: str
) -> tuple[DataFrame, datetime]:
    """Return the oldest retained snapshot and its run timestamp.

    This is the next snapshot to merge into the silver table. It is empty if no snapshots are retained.
    """
    records = load_table(spark, data_dir, "snapshot_records")
    run_at = get_first_run(records) or EPOCH
    return _extract_snapshot(records, run_at, fields), run_at


def load_last_snapshot(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return the latest retained snapshot."""
    records = load_table(spark, data_dir, "snapshot_records")
    return _extract_snapshot(records, get_last_run(records), fields)


def load_published_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bronze_runs").filter("published_at IS NOT NULL")


def create_lake(spark: SparkSession, settings: Settings | None = None) -> Lake:
    """Create an empty lake in the shared scratch directory. It is left in place so query output can be inspected."""
    lake = Lake(spark, new_scratch_path(spark, "lake"), settings)
    log.info("Writing to %s", lake.root)
    return lake


def create_lake_with_table(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> Lake:
    """Create a lake that references the exported silver table in place. The first write partitions the table."""
    lake = create_lake(spark, settings)
    lake.silver.adopt(f"{data_dir}/silver_breweries.parquet")
    return lake


def create_lake_with_partitioned_table(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> Lake:
    """Create a lake with a partitioned copy of the exported silver table, as if written by an earlier merge."""
    lake = create_lake(spark, settings)
    lake.silver.replace(load_table(spark, data_dir, "silver_breweries"))
    return lake


def restore_run(
    lake: Lake, pages: DataFrame, run_at: datetime, publish: bool = True
) -> None:
    """Restore a run's exported pages to its landing directory and optionally publish the run."""
    lake.landed(run_at, "pages").replace(filter_by_run(pages, run_at))
    if publish:
        lake.publish(run_at)


def _extract_snapshot(
    records: DataFrame, run_at: datetime | None, fields: Sequence[str]
) -> DataFrame:
    """Build the snapshot for one run. If ``fields`` is given, read only those columns and the id."""
    return build_snapshot(
        filter_by_run(records, run_at),
        BREWERIES.narrowed(list(fields)) if fields else BREWERIES,
    )
