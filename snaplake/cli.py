"""The ``snaplake`` CLI. Exits with status 1 if a run is rejected or not published, so a scheduler can alert."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from snaplake.errors import RunRejectedError
from snaplake.functions.folders import NULL_PARTITION_DIR
from snaplake.jobs import (
    archive,
    bronze,
    daily,
    gold,
    history,
    maintenance,
    plain,
    silver,
)
from snaplake.jobs.export import export_pages
from snaplake.operators.cleaning import count_integrity_violations
from snaplake.plans import discover_queries
from snaplake.session import build_session
from snaplake.settings import Settings
from snaplake.sources.duckdb_table import read_duckdb_table
from snaplake.sources.http import HttpClient, HttpSource, RequestPolicy
from snaplake.sources.lake import Lake
from snaplake.sources.page_files import PageFileSource
from snaplake.sources.paged import PagedSource
from snaplake.sources.recorded import RecordedSource

log = logging.getLogger(__name__)

SUCCESS, FAILURE = 0, 1

_MAX_DISPLAY_ROWS = 50

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("snaplake").setLevel(logging.INFO)
    try:
        return options.run(options) or SUCCESS
    except RunRejectedError as error:
        log.error("%s", error)
        return FAILURE


def _cmd_refresh(options: Options) -> int:
    """Run bronze, silver and gold in order. To resume after an interruption, rerun with the same --run-at."""
    retry_policy = daily.StageRetryPolicy(
        options.stage_retries, options.stage_retry_delay
    )
    outcome = daily.refresh(
        _build_lake(options),
        _build_source(options),
        options.run_at,
        options.strict,
        retry_policy,
    )
    print(f"{options.run_at}: {outcome}")
    return SUCCESS if outcome in ("refreshed", "skipped") else FAILURE


def _cmd_bronze(options: Options) -> int:
    """Fetch a full snapshot, land the raw responses, and publish the run if no feed failed."""
    published = bronze.ingest(
        _build_lake(options), _build_source(options), options.run_at, options.strict
    )
    print(f"{options.run_at}: {'published' if published else 'not published'}")
    return SUCCESS if published else FAILURE


def _cmd_silver(options: Options) -> None:
    """Validate the latest published run and merge it into the silver table."""
    print(silver.sync(_build_lake(options)) or "No published run is waiting")


def _cmd_gold(options: Options) -> None:
    """Aggregate the active silver rows into counts and write the gold tables."""
    lake = _build_lake(options)
    gold.publish(lake, options.skip_unchanged)
    for mart, columns in lake.settings.marts.items():
        gold.sort_by_group_columns(lake.gold(mart).read(), columns).show(
            _MAX_DISPLAY_ROWS
        )


def _cmd_status(options: Options) -> None:
    """Show the status of each pipeline stage."""
    lake = _build_lake(options)
    print(f"published run: {lake.published_run() or 'none'}")
    print(
        f"last run that changed the stored table: {lake.silver.mark('merged_run', 'none')}"
    )
    for mart in lake.settings.marts:
        print(
            f"gold table {mart}: {'current' if gold.is_current(lake, mart) else 'out of date'}"
        )


def _cmd_preview(options: Options) -> None:
    """Show the changes a landed run would make to the silver table, without applying them."""
    lake = _build_lake(options)
    changes_df = silver.preview(lake, _resolve_run_at(lake, options))
    if options.output:
        changes_df.write.parquet(options.output)
    else:
        changes_df.groupBy("change_type").count().orderBy("change_type").show()


def _cmd_undo(options: Options) -> None:
    """Roll back the last merge into the silver table and rebuild the gold tables."""
    daily.undo(_build_lake(options), options.run_at)


def _cmd_compact(options: Options) -> None:
    """Parse a landed run into the typed archive, quarantining invalid pages and records."""
    lake = _build_lake(options)
    archive.compact_run(lake, _resolve_run_at(lake, options))


def _cmd_history(options: Options) -> None:
    """Update the record version history table with newer runs from the archive."""
    print(f"{history.record_archived_runs(_build_lake(options))} runs recorded")


def _cmd_as_of(options: Options) -> None:
    """Write a point-in-time snapshot of the records from the history table."""
    history.read_records_as_of(_build_lake(options), options.time).write.parquet(
        options.target
    )


def _cmd_salvage(options: Options) -> None:
    """Upsert the valid records of an incomplete or rejected run, without deleting any rows."""
    print(
        silver.salvage(_build_lake(options), options.run_at)
        or "The stored table is already past that run"
    )


def _cmd_backfill(options: Options) -> None:
    """Backfill the silver table from retained snapshots in a single write."""
    lake = _build_lake(options)
    print(
        f"{silver.backfill(lake, lake.spark.read.parquet(options.records))} runs merged"
    )


def _cmd_adopt(options: Options) -> None:
    """Initialize the silver table from existing Parquet files, without copying them."""
    _build_lake(options).silver.adopt(options.path)


def _cmd_import_duckdb(options: Options) -> None:
    """Initialize the silver table by copying a table written by DuckDB, including tombstones and audit timestamps."""
    lake = _build_lake(options)
    if lake.silver.exists():
        raise FileExistsError(f"{lake.silver.root} already holds a table")
    lake.silver.replace(
        read_duckdb_table(lake.spark, options.path, lake.settings, options.null_folder)
    )


def _cmd_audit(options: Options) -> None:
    """Count the silver rows with invalid keys or audit timestamps."""
    lake = _build_lake(options)
    count_integrity_violations(
        silver.read_current_rows(lake), lake.settings.schema.keys
    ).show(truncate=False)


def _cmd_repair(options: Options) -> None:
    """Deduplicate the silver table to one row per key with consistent audit timestamps, and quarantine the rest."""
    maintenance.repair(_build_lake(options))


def _cmd_clean(options: Options) -> None:
    """Trim the text fields of the silver table and collapse repeated spaces."""
    maintenance.clean_text(_build_lake(options))


def _cmd_purge(options: Options) -> None:
    """Hard-delete all silver rows with the given keys, leaving no tombstones."""
    lake = _build_lake(options)
    maintenance.purge(lake, lake.spark.read.parquet(options.keys))


def _cmd_expire(options: Options) -> None:
    """Move old tombstones from the silver table to an archive."""
    maintenance.expire_tombstones(_build_lake(options), options.before)


def _cmd_export(options: Options) -> None:
    """Export the active rows as JSON pages in the source's response format."""
    lake = _build_lake(options)
    export_pages(
        silver.read_current_rows(lake),
        lake.settings.widest_schema,
        options.target,
        lake.settings.per_page,
    )


def _publish(options: Options) -> None:
    """Copy the silver and gold tables to fixed paths as plain Parquet, and print those paths."""
    lake = _build_lake(options)
    plain.publish(lake)
    print(
        plain.silver_path(lake),
        *(plain.gold_path(lake, mart) for mart in lake.settings.marts),
        sep="\n",
    )


def _files(options: Options) -> None:
    """List the directories in the current version of the silver table."""
    print(*_build_lake(options).silver.folders(), sep="\n")


def _cmd_unused(options: Options) -> None:
    """List the directories in all tables that no retained version uses and a retention policy may delete."""
    lake = _build_lake(options)
    for table in lake.stored_tables():
        for folder in table.unused_folders(lake.settings.keep_versions or 1):
            print(folder)


def _cmd_query(options: Options) -> None:
    """Run a named query over a directory of exported tables."""
    result_df = discover_queries()[options.name](
        build_session(options.master), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _cmd_queries(options: Options) -> None:
    """List the named queries."""
    summaries = [
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in sorted(discover_queries().items())
    ]
    print("\n".join(summaries))


def _build_lake(options: Options) -> Lake:
    settings = (
        Settings.from_json(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else None
    )
    return Lake(build_session(options.master), options.lake, settings)


def _resolve_run_at(lake: Lake, options: Options) -> datetime:
    run_at = options.run_at or lake.published_run()
    if run_at is None:
        raise FileNotFoundError(
            f"No run has been published in {lake.root}; name one that has landed"
        )
    return run_at


def _build_source(options: Options) -> PagedSource:
    spark = build_session(options.master)
    if options.responses:
        return RecordedSource(
            spark.read.parquet(options.responses), options.max_attempts
        )
    if options.page_files:
        return PageFileSource(spark, options.page_files)
    headers = {**RequestPolicy().headers, **dict(options.header)}
    policy = RequestPolicy(
        options.max_attempts, options.retry_delay, options.page_pause, headers=headers
    )
    metadata_url = options.metadata_url or f"{options.pages_url}/meta"
    return HttpSource(
        spark,
        HttpClient(options.pages_url, metadata_url, policy, options.workers),
        options.feeds,
    )


def _parse_header(text: str) -> tuple[str, str]:
    name, value = text.split(":", 1)
    return name.strip().title(), value.strip()


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp into a naive datetime. Timezone-aware input is converted to UTC first."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snaplake", description="Keep a current-state table from daily snapshots."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else a local one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], int | None], requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="root of the lake, as a path or URI"
            )
            subparser.add_argument(
                "--settings",
                type=Path,
                help="JSON file of settings that differ from the defaults",
            )
        return subparser

    refresh_parser = add_command("refresh", _cmd_refresh)
    _add_fetch_options(refresh_parser)
    refresh_parser.add_argument(
        "--stage-retries", type=int, default=daily.StageRetryPolicy.count
    )
    refresh_parser.add_argument(
        "--stage-retry-delay",
        type=float,
        default=daily.StageRetryPolicy.delay,
        help="in seconds",
    )
    _add_fetch_options(add_command("bronze", _cmd_bronze))
    add_command("silver", _cmd_silver)
    add_command("gold", _cmd_gold).add_argument(
        "--skip-unchanged", action="store_true", help="keep tables that are current"
    )
    add_command("status", _cmd_status)
    preview_parser = add_command("preview", _cmd_preview)
    preview_parser.add_argument(
        "--output",
        help="new folder for the changed rows as Parquet; by default they are counted",
    )
    for run_parser in (preview_parser, add_command("compact", _cmd_compact)):
        run_parser.add_argument(
            "run_at",
            type=_parse_timestamp,
            nargs="?",
            help="start of the run; by default the published one",
        )
    add_command("undo", _cmd_undo).add_argument(
        "run_at",
        type=_parse_timestamp,
        nargs="?",
        help="the run that is meant, as a check",
    )
    add_command("history", _cmd_history)
    as_of_parser = add_command("as-of", _cmd_as_of)
    as_of_parser.add_argument(
        "time", type=_parse_timestamp, help="the time to go back to"
    )
    as_of_parser.add_argument("target", help="new folder for the records as Parquet")
    add_command("salvage", _cmd_salvage).add_argument(
        "run_at", type=_parse_timestamp, help="start of the run"
    )
    add_command("backfill", _cmd_backfill).add_argument(
        "records", help="Parquet with run_at, record_id and the fields"
    )
    add_command("adopt", _cmd_adopt).add_argument(
        "path", help="Parquet with the fields and the three audit times"
    )
    import_parser = add_command("import-duckdb", _cmd_import_duckdb)
    import_parser.add_argument("path", help="root of the partition folders")
    import_parser.add_argument(
        "--null-folder",
        default=NULL_PARTITION_DIR,
        help="how null is spelled in folder names",
    )
    add_command("audit", _cmd_audit)
    add_command("repair", _cmd_repair)
    add_command("clean", _cmd_clean)
    add_command("purge", _cmd_purge).add_argument(
        "keys", help="Parquet with the key columns"
    )
    add_command("expire", _cmd_expire).add_argument(
        "before", type=_parse_timestamp, help="rows deleted before this time are moved"
    )
    add_command("export", _cmd_export).add_argument(
        "target", help="new folder for the pages"
    )
    add_command("publish", _publish)
    add_command("files", _files)
    add_command("unused", _cmd_unused)

    query_parser = add_command("query", _cmd_query, requires_lake=False)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see 'snaplake queries'",
    )
    query_parser.add_argument("data_dir", help="folder of <table>.parquet")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    add_command("queries", _cmd_queries, requires_lake=False)
    return parser


def _add_fetch_options(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    parser.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=now,
        help="start of the run, which names it; by default now",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="publish only if every planned page holds records",
    )

    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--pages-url", help="fetch over HTTP; the URL may hold {feed_id}"
    )
    source_group.add_argument(
        "--responses", help="answer from a Parquet log of earlier responses"
    )
    source_group.add_argument(
        "--page-files", help="answer from a folder of downloaded JSON files"
    )

    http_group = parser.add_argument_group("fetching over HTTP")
    http_group.add_argument(
        "--metadata-url", help="by default the pages URL followed by /meta"
    )
    http_group.add_argument(
        "--feeds", type=int, nargs="+", default=[0], help="the values of {feed_id}"
    )
    http_group.add_argument(
        "--workers",
        type=int,
        default=HttpClient.workers,
        help="tasks that fetch side by side",
    )
    http_group.add_argument(
        "--max-attempts", type=int, default=RequestPolicy.max_attempts
    )
    http_group.add_argument(
        "--retry-delay",
        type=float,
        default=RequestPolicy.retry_delay,
        help="seconds between attempts",
    )
    http_group.add_argument(
        "--page-pause",
        type=float,
        default=RequestPolicy.page_pause,
        help="seconds between requests",
    )
    http_group.add_argument(
        "--header",
        type=_parse_header,
        action="append",
        default=[],
        help="'Name: value' for every request",
    )
