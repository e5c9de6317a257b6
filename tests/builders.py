"""Builders for synthetic listings, pages and API responses, and their DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake import BREWERIES, Lake
from snaplake.plans.inputs import TABLE_SCHEMAS, restore_run
from snaplake.session import create_local_df


def day(number: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=number)


def uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def listing(number: int | None, **fields) -> dict:
    """Build a record with every field present. The id is null if ``number`` is None."""
    defaults = {
        "id": None if number is None else uuid(number),
        "name": "Hop",
        "brewery_type": "micro",
        "state": "North",
    }
    return {**dict.fromkeys(BREWERIES.names), **defaults, **fields}


def live(number: int | None, **fields) -> dict:
    return {
        **listing(number),
        "created_at": day(0),
        "updated_at": day(0),
        "deleted_at": None,
        **fields,
    }


def tombstone(number: int | None, **fields) -> dict:
    return live(number, **{"deleted_at": day(0), **fields})


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(
        spark,
        [[row.get(name) for name in struct_type.names] for row in rows],
        struct_type,
    )


def make_snapshot_df(spark: SparkSession, *listings: Mapping) -> DataFrame:
    return frame(spark, listings, BREWERIES.record_type())


def make_stored_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, rows, BREWERIES.stored_type())


def make_records_df(spark: SparkSession, *runs: Sequence[Mapping]) -> DataFrame:
    """Create snapshot records for daily runs starting on day 1. ``loaded_at`` defaults to the day of the run."""
    rows = [
        {
            "run_at": day(day_number),
            "feed_id": 1,
            "loaded_at": day(day_number),
            **record,
        }
        for day_number, run in enumerate(runs, 1)
        for record in run
    ]
    return frame(
        spark,
        [{"record_id": index, **row} for index, row in enumerate(rows)],
        TABLE_SCHEMAS["snapshot_records"],
    )


def make_page_body(*elements) -> str:
    return json.dumps(elements)


def make_pages_df(
    spark: SparkSession, *bodies: str, run_at: datetime = day(1)
) -> DataFrame:
    rows = [
        {
            "run_at": run_at,
            "feed_id": 1,
            "page": page,
            "landed_at": run_at,
            "body": body,
        }
        for page, body in enumerate(bodies, 1)
    ]
    return frame(spark, rows, TABLE_SCHEMAS["bronze_pages"])


def land_run(lake: Lake, run_at: datetime, *bodies: str, publish: bool = True) -> None:
    restore_run(
        lake, make_pages_df(lake.spark, *bodies, run_at=run_at), run_at, publish
    )


def make_response(
    page: int, body: str | None, run_at: datetime = day(1), **fields
) -> dict:
    defaults = {
        "feed_id": 1,
        "attempt": 1,
        "requested_at": run_at,
        "http_status": 200,
        "elapsed_ms": 5,
    }
    return {"run_at": run_at, "page": page, "body": body, **defaults, **fields}


def make_feed_responses(*bodies: str | None, **fields) -> list[dict]:
    """Build a metadata response whose total matches the page count, followed by one response per page."""
    metadata = json.dumps({"total": 200 * len(bodies)})
    return [
        make_response(page, body, **fields)
        for page, body in enumerate([metadata, *bodies])
    ]


def make_responses_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return frame(spark, rows, TABLE_SCHEMAS["api_responses"])


class Interruption(Exception):
    """A failure injected by a test."""


def with_commit_failure(lake: Lake, failing_target: str) -> Lake:
    """Return the same lake, but with every write to the given table or pointer failing just before it commits."""

    def fail_before_commit(target: str) -> None:
        if target == failing_target:
            raise Interruption(failing_target)

    return Lake(lake.spark, lake.root, lake.settings, fail_before_commit)
