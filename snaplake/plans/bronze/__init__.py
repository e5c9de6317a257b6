"""Bronze layer queries that fetch, ingest and audit raw snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaplake.jobs import archive, bronze
from snaplake.operators.drift import (
    to_violations,
    build_drift_report,
    profile_fields,
    build_drift_errors,
)
from snaplake.operators.pages import parse_pages
from snaplake.operators.paging import (
    FEED_KEY,
    build_feed_plans,
    flag_landed_pages,
    find_page_overlaps,
    build_page_requests,
)
from snaplake.operators.request_log import summarise_requests
from snaplake.plans.inputs import (
    load_table,
    load_logged_runs,
    create_lake,
    load_pages_for_parsing,
)
from snaplake.schema import BREWERIES
from snaplake.sources.http import HttpClient, RequestPolicy
from snaplake.sources.recorded import RecordedSource, ReplayHttpSource

log = logging.getLogger(__name__)

_REPLAY_URL = "https://directory.example/feeds/{feed_id}"

# The live policy with delays 1,000 times shorter, since replaying a log needs no throttling.
REPLAY_POLICY = RequestPolicy(
    retry_delay=0.003, page_pause=0.001, pages_per_commit=200_000
)

MAX_STAGE_ATTEMPTS = 3

# A response log has no rate limit, so several runs can be ingested concurrently.
_MAX_CONCURRENCY = 6


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run in the response log and report the landed data, outcome and publish status per feed.

    The log replaces the live source, so only responses that a correct client would request are used. See
    ``snaplake.jobs.bronze`` for the possible outcomes.
    """
    responses, runs = load_logged_runs(spark, data_dir)
    lake = create_lake(spark)
    published_runs = bronze.ingest_all(
        lake, RecordedSource(responses), runs, at_once=_MAX_CONCURRENCY
    )
    return bronze.read_feed_reports(lake, runs, published_runs).drop(
        "attempts", "tries"
    )


def bronze_live_fetch(
    spark: SparkSession, data_dir: str, policy: RequestPolicy = REPLAY_POLICY
) -> DataFrame:
    """Ingest the logged runs sequentially through the HTTP client and also report the attempt count per feed.

    The client builds URLs, retries and throttles in real time, but responses are replayed from the log instead of the
    network. Pass ``RequestPolicy()`` for the live delays. Use ``snaplake bronze --pages-url`` to make real requests.
    """
    responses, runs = load_logged_runs(spark, data_dir)
    source = ReplayHttpSource(
        responses, HttpClient(_REPLAY_URL, f"{_REPLAY_URL}/meta", policy)
    )
    lake = create_lake(spark)
    return bronze.read_feed_reports(
        lake, runs, bronze.ingest_all(lake, source, runs)
    ).drop("tries")


def bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try each run up to three times in strict mode and report the tries, attempts and publish status per feed.

    Each retry resumes from the stored pages and requests only the missing ones. A page counts only if it contains
    records, so a truncated run is completed instead of being published with partial data.
    """
    exchanges, runs = load_logged_runs(spark, data_dir, "api_exchanges")
    lake, pending_runs = create_lake(spark), list(runs)
    for try_no in range(1, MAX_STAGE_ATTEMPTS + 1):
        source = RecordedSource(exchanges, try_no=try_no)
        published_runs = bronze.ingest_all(
            lake, source, pending_runs, strict=True, at_once=_MAX_CONCURRENCY
        )
        pending_runs = [
            run_at for run_at in pending_runs if run_at not in published_runs
        ]
    is_complete = (col("outcome") == "complete").alias("is_complete")
    return bronze.read_feed_reports(lake, runs, set(runs) - set(pending_runs)).select(
        *FEED_KEY,
        "tries",
        "attempts",
        "planned_pages",
        "landed_pages",
        "landed_bytes",
        is_complete,
        "published",
    )


def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages expected from each run's metadata and whether each has landed or must be fetched on resume.

    Metadata without a valid total produces no page requests; it is quarantined and counted in a warning.
    """
    plans = build_feed_plans(load_table(spark, data_dir, "bronze_metadata"))
    quarantine_table = create_lake(spark).table("quarantine/metadata")
    quarantine_table.replace(
        plans.filter(col("total").isNull()).drop("total", "planned_pages")
    )
    if quarantined_count := quarantine_table.read().count():
        log.warning(
            "%d metadata files have no usable total; see %s",
            quarantined_count,
            quarantine_table.root,
        )
    return flag_landed_pages(
        build_page_requests(plans), load_table(spark, data_dir, "bronze_pages")
    )


def snapshot_completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for completeness against its metadata and set the pointer to the latest complete run.

    A merge treats every missing id as deleted, so publishing a partial fetch would soft-delete records that still
    exist. A record count mismatch alone is reported but does not block the run.
    """
    metadata = load_table(spark, data_dir, "bronze_metadata")
    pages = load_pages_for_parsing(spark, data_dir)
    return bronze.publish_if_complete(create_lake(spark), metadata, pages)


def observed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types found in each run's raw pages.

    Types are not coerced, so a quoted number is reported as a string. Use this to debug a rejected run.
    """
    return profile_fields(load_pages_for_parsing(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run differs from the declared schema and log the validation error for each run with drift.

    ``affected`` counts records, or pages for the ``unreadable_page`` issue. Runs without drift produce no rows.
    """
    drift_table = create_lake(spark).table("logs/drift")
    drift_table.replace(
        build_drift_report(
            parse_pages(load_pages_for_parsing(spark, data_dir), BREWERIES), BREWERIES
        )
    )
    for error in build_drift_errors(
        to_violations(drift_table.read()), drift_table.root
    ).values():
        log.warning("%s", error)
    return drift_table.read()


def page_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page overlaps the previous one because the source changed during pagination.

    Pages are served by ascending id, so an overlap means that the snapshot may also have missed records.
    """
    return find_page_overlaps(load_pages_for_parsing(spark, data_dir))


def request_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics on requests, retries, throttling and errors per run and feed.

    A failed attempt counts as a warning, and a page for which every attempt failed counts as an error.
    """
    return summarise_requests(load_table(spark, data_dir, "api_responses"))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw pages of all runs into one typed archive and return every element with its validation status.

    Unlike the silver job, this never rejects a run: invalid pages and records are quarantined with their raw text, and
    unknown fields are ignored. Duplicate ids are kept.
    """
    lake = create_lake(spark)
    archive.compact(lake, load_pages_for_parsing(spark, data_dir))
    return archive.read_archive(lake)
