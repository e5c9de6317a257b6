"""Queries that replay exported tables through the streaming jobs in several batches, with a restart in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from snaplake.jobs import silver
from snaplake.plans.inputs import (
    create_lake_with_table,
    load_table,
    create_lake,
    load_pages_for_parsing,
)
from snaplake.session import scoped_conf
from snaplake.streaming import alerts, key_requests, landing, records
from snaplake.streaming.playback import NUM_DELIVERIES, StreamInput, replay_stream


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw pages as they land and deduplicate to one typed record per run and id.

    The last record in read order is kept, regardless of arrival order. Values of the wrong type become null.
    """
    lake = create_lake(spark)
    stream_input = StreamInput.in_time_order(
        load_pages_for_parsing(spark, data_dir), "landed_at"
    )
    replay_stream(partial(landing.ingest_pages, lake), [stream_input])
    return landing.read_ingested_records(lake)


def stream_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming metadata and pages, and report when each feed of a run received all its expected pages.

    ``completed_at`` is when the last required file landed. A feed without a valid total is never complete.
    """
    lake = create_lake(spark)
    metadata = load_table(spark, data_dir, "bronze_metadata")
    pages = load_table(spark, data_dir, "bronze_pages").drop("body")
    stream_inputs = [
        StreamInput.in_time_order(df, "landed_at") for df in (metadata, pages)
    ]
    replay_stream(partial(landing.watch_completeness, lake), stream_inputs)
    return landing.feed_progress(lake)


def stream_silver_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each snapshot into the silver table exactly once as it arrives.

    The final table matches the result of daily merges, regardless of how runs are split into micro-batches.
    """
    lake = create_lake_with_table(spark, data_dir)
    stream_input = StreamInput.in_time_order(
        load_table(spark, data_dir, "snapshot_records"), "run_at"
    )
    replay_stream(partial(records.sync_continuously, lake), [stream_input])
    return silver.read_current_rows(lake)


def stream_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit change events for new or updated breweries from repeatedly polled records.

    Update events list their ``changed_fields``. No event is emitted when a record disappears or reappears unchanged.
    """
    lake = create_lake(spark)
    stream_input = StreamInput.in_time_order(
        load_table(spark, data_dir, "snapshot_records"), "run_at"
    )
    replay_stream(partial(records.emit_change_events, lake), [stream_input])
    return records.read_emitted_events(lake)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gold counts from records streamed in load order, including late-arriving records.

    Each id is grouped by its latest record. It counts towards ``total_count`` if that record is from the latest run, and
    towards ``missing_count`` otherwise.
    """
    lake = create_lake(spark)
    required_columns = [
        "id",
        "run_at",
        "record_id",
        "loaded_at",
        "state",
        "brewery_type",
    ]
    stream_input = StreamInput.in_time_order(
        load_table(spark, data_dir, "snapshot_records").select(*required_columns),
        "loaded_at",
    )
    replay_stream(partial(records.count_continuously, lake), [stream_input])
    return records.read_current_counts(lake)


def stream_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every ten-minute window in which more than 25% of request attempts failed.

    The window slides every five minutes. ``failing_feeds`` distinguishes a single failing feed from an outage.
    """
    lake = create_lake(spark)
    stream_input = StreamInput.in_time_order(
        load_table(spark, data_dir, "api_responses").drop("body"), "requested_at"
    )
    # Each shuffle partition has its own state store files, so more partitions than cores only add overhead.
    with scoped_conf(
        spark,
        "spark.sql.shuffle.partitions",
        str(spark.sparkContext.defaultParallelism),
    ):
        replay_stream(partial(alerts.watch_failures, lake), [stream_input])
    return alerts.get_current_alerts(lake)


def stream_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply purge and retire requests to the silver table as they arrive, out of event-time order.

    A purge always takes precedence. A live row is soft-deleted as of its earliest retire request, and pre-existing
    tombstones keep their timestamps.
    """
    lake = create_lake_with_table(spark, data_dir)
    stream_input = StreamInput(
        load_table(spark, data_dir, "key_requests"),
        pmod(xxhash64("request_id"), lit(NUM_DELIVERIES)),
    )
    replay_stream(partial(key_requests.apply_continuously, lake), [stream_input])
    return silver.read_current_rows(lake)
