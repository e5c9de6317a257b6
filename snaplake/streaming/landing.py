"""Streaming jobs that process raw metadata and pages as they land, in any order."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from snaplake.operators.pages import (
    PAGE_KEY,
    READ_ORDER,
    validate_pages,
    get_rejected_rows,
)
from snaplake.operators.paging import FEED_KEY, build_feed_plans, is_planned_page
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import (
    RunCalendar,
    has_non_null_key,
    get_latest_per_key,
)
from snaplake.session import cached
from snaplake.sources.lake import Lake
from snaplake.streaming.batches import MicroBatch, Trigger, start

RECORDS_TABLE = "bronze/parsed_records"
QUARANTINE_TABLE = "quarantine/stream_rejects"
ARRIVALS_TABLE = "logs/arrivals"
PROGRESS_TABLE = "logs/feed_progress"

_COMPACTION_POINTS = {4**power for power in range(1, 32)}
_PROGRESS_SCHEMA = (
    "run_at timestamp_ntz, feed_id bigint, planned_pages bigint, landed_pages bigint, is_complete boolean, "
    "completed_at timestamp_ntz, batch int"
)


def ingest_pages(
    lake: Lake, pages: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Parse pages and upsert one record per run and key, keeping the last in read order and counting its ``copies``.

    Unparseable pages and elements without a valid key are quarantined. Each batch appends its own records, and
    ``read_ingested_records`` deduplicates on read. A run is compacted each time its batch count quadruples, which keeps
    the number of rows written proportional to the input.
    """
    return start(lake, "page_ingest", pages, upsert_records, trigger)


def upsert_records(lake: Lake, batch: MicroBatch) -> None:
    schema = lake.settings.schema
    records_table = lake.by_run(RECORDS_TABLE)
    quarantine_table = lake.table(QUARANTINE_TABLE)
    if not batch.is_new_to(records_table):
        return
    with cached(validate_pages(batch.rows, schema)) as parsed_df:
        if batch.is_new_to(quarantine_table):
            quarantine_table.append(
                get_rejected_rows(parsed_df.filter(~has_non_null_key(schema.keys))),
                **batch.marks,
            )
        runs = RunCalendar.of(parsed_df).runs
        batch_counts = Counter(records_table.mark("batches_per_run"))
        batch_counts.update(run_at.isoformat() for run_at in runs)
        valid_df = parsed_df.filter(has_non_null_key(schema.keys)).withColumn(
            "copies", lit(1)
        )
        records_table.append(
            _deduplicate_records(lake, valid_df),
            batches_per_run=dict(batch_counts),
            **batch.marks,
        )
    if runs_to_compact := [
        run_at
        for run_at in runs
        if batch_counts[run_at.isoformat()] in _COMPACTION_POINTS
    ]:
        records_table.replace_partitions(
            _deduplicate_records(lake, records_table.read(run_at=runs_to_compact))
        )


def read_ingested_records(lake: Lake) -> DataFrame:
    return _deduplicate_records(
        lake, lake.by_run(RECORDS_TABLE).read_or_empty(_get_record_schema(lake))
    ).drop("array_position")


def watch_completeness(
    lake: Lake, metadata: DataFrame, pages: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Track, per run and feed, whether and when all planned pages have landed. Page bodies are not read.

    Pages may arrive before the metadata that defines which ones are expected, so all arrivals are logged. Each batch
    recomputes the status of the affected feeds from that log and appends the results.
    """
    plans_df = build_feed_plans(metadata, lake.settings.per_page).select(
        *FEED_KEY, "landed_at", "planned_pages"
    )
    arrivals_df = plans_df.unionByName(
        pages.select(*PAGE_KEY, "landed_at"), allowMissingColumns=True
    )
    return start(lake, "run_completeness", arrivals_df, update_progress, trigger)


def update_progress(lake: Lake, batch: MicroBatch) -> None:
    arrivals_table = lake.by_run(ARRIVALS_TABLE)
    progress_table = lake.by_run(PROGRESS_TABLE)
    with cached(batch.rows) as batch_df:
        if batch.is_new_to(arrivals_table):
            arrivals_table.append(batch_df, **batch.marks)
        if batch.is_new_to(progress_table):
            run_arrivals_df = arrivals_table.read(run_at=RunCalendar.of(batch_df).runs)
            affected_df = lookup(
                run_arrivals_df,
                batch_df.select(*FEED_KEY).distinct(),
                FEED_KEY,
                "left_semi",
            )
            progress_table.append(
                _compute_feed_progress(affected_df).withColumn(
                    "batch", lit(batch.number)
                ),
                **batch.marks,
            )


def feed_progress(lake: Lake) -> DataFrame:
    return get_latest_per_key(
        lake.by_run(PROGRESS_TABLE).read_or_empty(_PROGRESS_SCHEMA), FEED_KEY, ["batch"]
    ).drop("batch")


def _deduplicate_records(lake: Lake, records_df: DataFrame) -> DataFrame:
    schema = lake.settings.schema
    last_record = max_by(struct(*schema.payload, *READ_ORDER), struct(*READ_ORDER))
    deduplicated_df = records_df.groupBy("run_at", *schema.keys).agg(
        last_record.alias("last"), F.sum("copies").alias("copies")
    )
    return deduplicated_df.select("*", "last.*").select(*_get_record_schema(lake).names)


def _compute_feed_progress(arrivals_df: DataFrame) -> DataFrame:
    is_metadata = col("page").isNull()
    plans_df = arrivals_df.filter(is_metadata).select(*FEED_KEY, "planned_pages")
    is_complete = F.max("planned_pages").eqNullSafe(count_if(is_planned_page()))
    return (
        lookup(arrivals_df.drop("planned_pages"), plans_df, FEED_KEY)
        .groupBy(*FEED_KEY)
        .agg(
            F.max("planned_pages").alias("planned_pages"),
            count("page").alias("landed_pages"),
            is_complete.alias("is_complete"),
            when(
                is_complete,
                F.max(when(is_metadata | is_planned_page(), col("landed_at"))),
            ).alias("completed_at"),
        )
    )


def _get_record_schema(lake: Lake) -> StructType:
    lineage_fields = StructType.fromDDL(
        "feed_id bigint, page int, array_position int, copies bigint"
    )
    return StructType(
        [
            StructField("run_at", TimestampNTZType()),
            *lake.settings.schema.record_type(),
            *lineage_fields,
        ]
    )
