"""Bronze layer: fetch a full snapshot of the source, land the raw responses, and publish the run if no feed failed.

Each feed in a run ends with one of the outcomes below. A run can be published if every feed is ``complete`` or
``truncated``; strict mode accepts only ``complete``.

==================== ===============================================================
``complete``         every planned page landed
``truncated``        a page after the first had an empty body, which ends the feed
``empty_first_page`` page 1 had an empty body
``request_failed``   a page request failed after all retries
``bad_metadata``     the metadata request failed or returned no valid total
==================== ===============================================================

Strict mode also treats a page as empty unless it is a non-empty JSON array.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    octet_length,
    size,
    when,
    zeroifnull,
)

from snaplake.functions.times import RUN_DIR_FORMAT, timestamp_ntz_lit
from snaplake.operators.paging import (
    build_feed_plans,
    build_page_requests,
    run_completeness,
)
from snaplake.operators.snapshots import get_last_run, get_latest_per_key
from snaplake.session import create_local_df
from snaplake.sources.lake import Lake
from snaplake.sources.paged import METADATA_REQUEST, PagedSource
from snaplake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Request pages in exponentially growing batches, so a feed that reports far more pages than it serves stops early.
FIRST_WAVE_PAGES = 1_000
BATCH_GROWTH_FACTOR = 30

_REPORT_SCHEMA = (
    "run_at timestamp_ntz, feed_id bigint, run_dir string, total bigint, planned_pages bigint, landed_pages bigint, "
    "landed_bytes bigint, outcome string, attempts bigint, tries int, published boolean"
)


def ingest(
    lake: Lake, source: PagedSource, run_at: datetime, strict: bool = False
) -> bool:
    """Land one run, publish it unless a feed failed, and return whether it was published.

    With ``strict``, the run must be non-empty and have records on every planned page. It can be resumed until it does.
    """
    return land(lake, source, run_at, strict) and _publish(lake, run_at, strict)


def ingest_all(
    lake: Lake,
    source: PagedSource,
    runs: Sequence[datetime],
    strict: bool = False,
    at_once: int = 1,
) -> list[datetime]:
    """Ingest several runs, publish the successful ones in chronological order, and return the published runs.

    Up to ``at_once`` runs are landed concurrently. Runs from a rate-limited source are landed one at a time.
    """
    with ThreadPoolExecutor(at_once if source.pages_per_commit is None else 1) as pool:
        with_session = inheritable_thread_target(lake.spark)
        futures = {
            run: pool.submit(with_session(partial(land, lake, source, run, strict)))
            for run in sorted(runs)
        }
    return [
        run_at
        for run_at, future in futures.items()
        if future.result() and _publish(lake, run_at, strict)
    ]


def read_feed_reports(
    lake: Lake, runs: Sequence[datetime], published_runs: Collection[datetime]
) -> DataFrame:
    """Read the per-feed reports of ``runs``, flagging the rows whose run is in ``published_runs``."""
    report_dfs = (
        lake.landed(run, "report")
        .read()
        .withColumn("published", lit(run in published_runs))
        for run in runs
    )
    return reduce(
        DataFrame.unionByName,
        report_dfs,
        create_local_df(lake.spark, [], _REPORT_SCHEMA),
    )


def land(
    lake: Lake, source: PagedSource, run_at: datetime, strict: bool = False
) -> bool:
    """Write a run's ``metadata``, ``pages`` and per-feed ``report``, and return True if no feed failed.

    Responses are written directly to the run's directory, and progress is derived from the small status columns
    stored with them. Calling this again resumes the run as a new try, without refetching or rewriting landed pages.
    """
    success_outcomes = {"complete"} if strict else {"complete", "truncated"}
    if (
        lake.landed(run_at, "report").exists()
        and _read_progress(lake, run_at).keys() <= success_outcomes
    ):
        return True
    pages_table = lake.landed(run_at, "pages")
    try_no = _land_metadata(lake, source, run_at)
    pending_feeds_df = build_feed_plans(
        lake.landed(run_at, "metadata").read(), lake.settings.per_page
    )
    first_page, batch_size = 1, FIRST_WAVE_PAGES
    while True:
        requests_df = _find_missing_pages(
            lake,
            run_at,
            pending_feeds_df,
            first_page,
            source.pages_per_commit or batch_size,
        )
        if source.pages_per_commit:
            requests_df = requests_df.orderBy("page", "feed_id").limit(
                source.pages_per_commit
            )
        responses_df = source.fetch(
            run_at, requests_df, "records" if strict else "pages"
        )
        pages_table.append(
            _to_landing_rows(responses_df, run_at, try_no),
            has_unchecked=pages_table.mark("has_unchecked") or not strict,
        )
        lake.landed(run_at, "report").replace(_build_feed_report(lake, run_at, try_no))
        progress = _read_progress(lake, run_at)
        if "unfinished" not in progress:
            break
        pending_feeds_df = (
            lake.landed(run_at, "report").read().filter(col("outcome") == "unfinished")
        )
        first_page = progress["unfinished"] + 1
        batch_size = batch_size * BATCH_GROWTH_FACTOR
    if failures := sorted(progress.keys() - success_outcomes):
        log.error(
            "Run %s cannot be published, as feeds ended with %s",
            run_at,
            ", ".join(failures),
        )
    return not failures


def publish_if_complete(
    lake: Lake, metadata_df: DataFrame, pages: DataFrame
) -> DataFrame:
    """Check landed runs for completeness, publish the latest complete one, and return the per-run results.

    An incomplete snapshot would make the merge soft-delete every record that was not fetched.
    """
    completeness_df = materialize(
        run_completeness(metadata_df, pages, lake.settings.per_page)
    )
    latest_run = get_last_run(completeness_df.filter("publishable"))
    if latest_run is None:
        log.error("No run is complete enough to be published")
    else:
        lake.publish(latest_run)
    return completeness_df


def _publish(lake: Lake, run_at: datetime, strict: bool) -> bool:
    """Publish a run and return whether it succeeded. Strict mode reparses pages only if a non-strict try wrote any."""
    if strict and lake.landed(run_at, "pages").mark("has_unchecked"):
        metadata_df = get_latest_per_key(
            lake.landed(run_at, "metadata").read(), ["feed_id"], ["try_no"]
        )
        return (
            not publish_if_complete(lake, metadata_df, lake.pages(run_at))
            .filter("publishable")
            .isEmpty()
        )
    if strict and lake.pages(run_at).isEmpty():
        log.error("Run %s has no records at all", run_at)
        return False
    lake.publish(run_at)
    return True


def _land_metadata(lake: Lake, source: PagedSource, run_at: datetime) -> int:
    """Start a new try by fetching metadata for the feeds that have no valid total yet. Return the try number."""
    metadata_table = lake.landed(run_at, "metadata")
    requests_df = source.feeds(run_at).withColumns(
        {name: lit(value) for name, value in METADATA_REQUEST.items()}
    )
    if metadata_table.exists():
        requests_df = requests_df.join(
            build_feed_plans(metadata_table.read()).filter("total IS NOT NULL"),
            "feed_id",
            "left_anti",
        )
    try_no = metadata_table.version_number() + 1
    responses_df = source.fetch(run_at, requests_df, "metadata").drop("stops")
    metadata_table.append(
        responses_df.withColumns(
            {"run_at": timestamp_ntz_lit(run_at), "try_no": lit(try_no)}
        )
    )
    return try_no


def _find_missing_pages(
    lake: Lake, run_at: datetime, plans_df: DataFrame, first_page: int, batch_size: int
) -> DataFrame:
    requests_df = build_page_requests(
        plans_df,
        lake.settings.per_page,
        lake.settings.sort_by,
        first_page,
        first_page + batch_size - 1,
    )
    if lake.landed(run_at, "pages").exists():
        requests_df = requests_df.join(
            lake.pages(run_at), ["feed_id", "page"], "left_anti"
        )
    return requests_df.select("feed_id", "page", "per_page", "sort_by")


def _to_landing_rows(
    responses_df: DataFrame, run_at: datetime, try_no: int
) -> DataFrame:
    """Convert responses to landing rows. A response that stops its feed has a null body and its outcome in ``stop``."""
    stop_reason = when(~col("answered"), "request_failed").when(
        col("page") == 1, "empty_first_page"
    )
    body = when(~col("stops"), col("body"))
    return responses_df.select(
        timestamp_ntz_lit(run_at).alias("run_at"),
        "feed_id",
        "page",
        lit(try_no).alias("try_no"),
        "attempts",
        when(col("stops"), stop_reason.otherwise("truncated")).alias("stop"),
        octet_length(body).alias("bytes"),
        body.alias("body"),
    )


def _build_feed_report(lake: Lake, run_at: datetime, try_no: int) -> DataFrame:
    """Aggregate each feed's statistics across all tries. Stop reasons from earlier tries do not affect the outcome."""
    plans_df = build_feed_plans(
        lake.landed(run_at, "metadata").read(), lake.settings.per_page
    )
    responses_df = plans_df.unionByName(
        lake.landed(run_at, "pages").read(), allowMissingColumns=True
    )
    outcome_sql = f"""
        CASE
            WHEN max(total) IS NULL THEN 'bad_metadata'
            WHEN count(bytes) = max(planned_pages) THEN 'complete'
            ELSE coalesce(max(IF(try_no = {try_no}, stop, NULL)), 'unfinished')
        END
    """
    return responses_df.groupBy("run_at", "feed_id").agg(
        lit(run_at.strftime(RUN_DIR_FORMAT)).alias("run_dir"),
        F.max("total").alias("total"),
        F.max("planned_pages").alias("planned_pages"),
        count("bytes").alias("landed_pages"),
        zeroifnull(F.sum("bytes")).alias("landed_bytes"),
        expr(outcome_sql).alias("outcome"),
        F.sum("attempts").alias("attempts"),
        size(collect_set("try_no")).alias("tries"),
    )


def _read_progress(lake: Lake, run_at: datetime) -> dict[str, int]:
    """Map each outcome in the stored report to the minimum landed page count among feeds with that outcome."""
    return dict(
        lake.landed(run_at, "report")
        .read()
        .groupBy("outcome")
        .agg(F.min("landed_pages"))
        .collect()
    )
