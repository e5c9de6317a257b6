"""Daily refresh: run bronze, silver and gold in order. Each stage reads only the previous stage's persisted output."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, fields
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from snaplake.errors import LimitExceededError, MassDeleteError, RunRejectedError
from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs import bronze, gold, plain, silver
from snaplake.session import create_local_df
from snaplake.sources.lake import Lake
from snaplake.sources.paged import PagedSource
from snaplake.sources.table import Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_REFRESH_LOG_SCHEMA = "run_at timestamp_ntz, outcome string, would_delete bigint, mart string, group_value string, total_count bigint"
_MERGE_LOG_SCHEMA = ", ".join(
    [
        "run_at timestamp_ntz",
        *(f"{field.name} bigint" for field in fields(silver.MergeCounts)),
        "rewritten boolean",
    ]
)


@dataclass(frozen=True)
class StageRetryPolicy:
    """Retry count and delay in seconds for a failed stage. A ``RunRejectedError`` is never retried."""

    count: int = 2
    delay: float = 120.0

    def run(self, stage: Callable[..., Result], *args) -> Result:
        for _ in range(self.count):
            try:
                return stage(*args)
            except RunRejectedError:
                raise
            except Exception:
                log.exception(
                    "A stage broke down; running it again in %s seconds", self.delay
                )
                time.sleep(self.delay)
        return stage(*args)


def refresh(
    lake: Lake,
    source: PagedSource,
    run_at: datetime,
    strict: bool = False,
    retries: StageRetryPolicy = StageRetryPolicy(),
) -> str:
    """Execute all stages for one run and return the outcome.

    The outcome is ``refreshed``, ``bronze_failed``, ``silver_refused`` (schema violation), ``held_deletes`` or
    ``held_nulls`` (limit exceeded), or ``skipped``.

    A failed stage leaves downstream tables unchanged. To resume after an interruption or failure, call this again with
    the same ``run_at``: every stage reads its progress from storage. A run is skipped if it has already been refreshed
    or a later run has been published.
    """
    log_table = _get_refresh_log_table(lake)
    if run_at <= log_table.time_mark("refreshed_run") or run_at < (
        lake.published_run() or run_at
    ):
        return "skipped"
    outcome, would_delete = _run_stages(lake, source, run_at, strict, retries)
    outcome_df = create_local_df(
        lake.spark,
        [(run_at, outcome, would_delete, None, None, None)],
        _REFRESH_LOG_SCHEMA,
    )
    if outcome == "refreshed":
        entry_df = gold.counts(lake).select(
            timestamp_ntz_lit(run_at),
            lit(outcome),
            lit(would_delete).cast("bigint"),
            "*",
        )
        log_table.replace_partitions(
            entry_df.toDF(*outcome_df.columns), refreshed_run=run_at.isoformat()
        )
    else:
        log_table.replace_partitions(outcome_df)
    return outcome


def read_refresh_log(lake: Lake) -> DataFrame:
    """Return the latest ``refresh`` outcome of each run, with the resulting gold counts if it succeeded.

    ``would_delete`` is the number of live rows missing from the snapshot, provided it passed schema validation.
    """
    return _get_refresh_log_table(lake).read_or_empty(_REFRESH_LOG_SCHEMA)


def refresh_from_snapshot(
    lake: Lake, snapshot_df: DataFrame, run_at: datetime, order: Sequence[str] = ()
) -> None:
    """Run ``silver.merge_snapshot`` and log the counts. If nothing changed, neither silver nor gold is written."""
    log_table = lake.table("logs/merges")
    if run_at <= log_table.time_mark("logged_run"):
        return
    counts = silver.merge_snapshot(lake, snapshot_df, run_at, order)
    if counts is None:
        return
    if counts.changed:
        _run_post_merge_steps(lake)
    entry_df = create_local_df(
        lake.spark, [(run_at, *astuple(counts), counts.changed)], _MERGE_LOG_SCHEMA
    )
    log_table.append(entry_df, logged_run=run_at.isoformat())


def undo(lake: Lake, run_at: datetime | None = None) -> None:
    """Roll back a merge with ``silver.undo_merge`` and update the downstream tables to match."""
    silver.undo_merge(lake, run_at)
    _run_post_merge_steps(lake)


def read_merge_log(lake: Lake) -> DataFrame:
    """Return the merge counts logged by ``refresh_from_snapshot``."""
    return lake.table("logs/merges").read_or_empty(_MERGE_LOG_SCHEMA)


def _get_refresh_log_table(lake: Lake) -> Table:
    return lake.by_run("logs/refreshes", clustered=True)


def _run_stages(
    lake: Lake,
    source: PagedSource,
    run_at: datetime,
    strict: bool,
    retries: StageRetryPolicy,
) -> tuple[str, int | None]:
    if not retries.run(bronze.ingest, lake, source, run_at, strict):
        return "bronze_failed", None
    try:
        counts = retries.run(silver.sync, lake)
    except RunRejectedError as error:
        log.error("%s", error)
        if not isinstance(error, LimitExceededError):
            return "silver_refused", None
        return (
            "held_deletes" if isinstance(error, MassDeleteError) else "held_nulls"
        ), error.would_delete
    retries.run(_run_post_merge_steps, lake)
    return "refreshed", counts and counts.deleted_rows


def _run_post_merge_steps(lake: Lake) -> None:
    """Refresh the gold tables, then publish plain Parquet copies and remove superseded data as configured."""
    gold.refresh_stale_marts(lake)
    if lake.settings.publish_plain:
        plain.publish(lake)
    lake.remove_superseded()
