"""Failure rate alerts over sliding windows of the source's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from snaplake.functions.times import from_utc_instant, utc_instant
from snaplake.operators.request_log import ATTEMPT_KEY
from snaplake.session import cached
from snaplake.sources.lake import Lake
from snaplake.sources.recorded import is_successful_attempt
from snaplake.sources.table import Table
from snaplake.streaming.batches import MicroBatch, Trigger, start

WINDOW_COUNTS_TABLE = "logs/request_windows"

_WINDOW_KEY = ("window_start", "window_end")
_WINDOW_COUNTS_SCHEMA = "day date, window_start timestamp_ntz, window_end timestamp_ntz, feed_id bigint, attempts bigint, failures bigint"


def watch_failures(
    lake: Lake,
    responses: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    max_delay: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Count deduplicated attempts and failures per window and feed.

    By default there is no watermark, so late rows are always accepted and state is kept indefinitely. A ``max_delay``
    such as ``"2 days"`` sets a watermark: rows later than that are dropped and expired state is evicted.
    """
    attempts_df = responses.select(
        *ATTEMPT_KEY, utc_instant(col("requested_at")).alias("time"), "http_status"
    )
    if max_delay:
        attempts_df = attempts_df.withWatermark("time", max_delay)
    counts_df = (
        attempts_df.dropDuplicates([*ATTEMPT_KEY, "time"])
        .groupBy(window("time", length, slide), "feed_id")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_successful_attempt()).alias("failures"),
        )
        .select(
            from_utc_instant(col("window.start")).alias("window_start"),
            from_utc_instant(col("window.end")).alias("window_end"),
            "feed_id",
            "attempts",
            "failures",
        )
    )
    return start(
        lake, "request_alerts", counts_df, store_counts, trigger, output_mode="update"
    )


def store_counts(lake: Lake, batch: MicroBatch) -> None:
    """Upsert the updated counts, rewriting only the affected day partitions.

    Counts never decrease, so taking the maximum makes the write idempotent when a batch is replayed.
    """
    table = _get_window_counts_table(lake)
    with cached(
        batch.rows.withColumn("day", col("window_start").cast("date"))
    ) as updates_df:
        days = [day for (day,) in updates_df.select("day").distinct().collect()]
        combined_df = table.read_or_empty(_WINDOW_COUNTS_SCHEMA, day=days).unionByName(
            updates_df
        )
        max_exprs = [F.max(name).alias(name) for name in ("attempts", "failures")]
        table.replace_partitions(
            combined_df.groupBy("day", *_WINDOW_KEY, "feed_id").agg(*max_exprs)
        )


def get_current_alerts(lake: Lake, max_failure_rate: float = 0.25) -> DataFrame:
    """Return per-window totals across all feeds, with ``alert`` set when ``max_failure_rate`` is exceeded."""
    return (
        _get_window_counts_table(lake)
        .read_or_empty(_WINDOW_COUNTS_SCHEMA)
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            count_if(col("failures") > 0).alias("failing_feeds"),
        )
        .withColumn("alert", col("failures") > max_failure_rate * col("attempts"))
    )


def _get_window_counts_table(lake: Lake) -> Table:
    return lake.table(WINDOW_COUNTS_TABLE, ["day"], clustered=True)
