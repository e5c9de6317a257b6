"""Queries that derive change history from the retained snapshots, since the silver table holds only current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs.history import record_versions, get_history_table
from snaplake.operators import history
from snaplake.operators.keyed import filter_by_request_kind
from snaplake.operators.marts import count_group_transitions
from snaplake.operators.snapshots import get_last_run
from snaplake.plans.inputs import load_retained_runs, load_table, create_lake
from snaplake.schema import BREWERIES


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CDC feed of each run's inserts, updates, deletes and reinstatements for downstream consumers.

    Replaying the feed in order onto an empty table rebuilds each snapshot. Delete events have no payload.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    table = create_lake(spark).by_run("silver/change_feed")
    table.replace(history.change_events(records, BREWERIES, calendar))
    return table.read()


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history: every version of each brewery with its validity period.

    A version is closed when the record changes or is missing from a snapshot. Versions with a null ``valid_to`` make up
    the latest snapshot.
    """
    lake = create_lake(spark)
    record_versions(lake, load_table(spark, data_dir, "snapshot_records"))
    return get_history_table(lake).read()


def incremental_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest snapshot to the history table and return the versions it opens or closes.

    The history of the earlier runs is written first. The daily incremental step does not reread those runs or rewrite
    the files of closed versions.
    """
    lake = create_lake(spark)
    records = load_table(spark, data_dir, "snapshot_records")
    latest_run = timestamp_ntz_lit(get_last_run(records))
    record_versions(lake, records.filter(col("run_at") < latest_run))
    record_versions(lake, records)
    return (
        get_history_table(lake)
        .read()
        .filter((col("valid_from") == latest_run) | (col("valid_to") == latest_run))
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brewery record for each ``lookup`` request as of the request time.

    The status is ``live`` if the run in effect at that time contains the brewery, ``deleted`` (with its last known
    values) if only earlier runs do, and ``unknown`` otherwise.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    schema = BREWERIES.narrowed(["name", "brewery_type", "state"])
    requests = (
        filter_by_request_kind(load_table(spark, data_dir, "key_requests"), "lookup")
        .drop("request_kind")
        .distinct()
    )
    results = history.lookup_as_of(
        requests, history.versions(records, schema, calendar), schema, calendar
    )
    return results.select("request_id", "id", "run_at", "status", *schema.payload)


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field change with its old and new value, and whether it was immediately reverted.

    Each record is compared with its previous occurrence, even if it was missing from the runs in between. Coordinates
    are reported in the numeric columns and all other fields in the text columns.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return history.get_field_changes(records, BREWERIES, calendar)


def group_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brewery transitions between types and between states, such as planning to open to closed.

    Each pair of values has its transition count, its distinct brewery count and the run of its latest transition.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return count_group_transitions(records, BREWERIES, calendar).withColumnRenamed(
        "moved_keys", "breweries"
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period a brewery was missing from the source, to distinguish flapping records from real deletes.

    Duration is measured in runs, not days. ``returned_at`` is null while the brewery is still missing.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return history.find_absence_periods(records, BREWERIES.keys, calendar)
