"""Compaction of raw pages into a single typed archive table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snaplake.operators.pages import (
    PAGE_KEY,
    validate_pages,
    get_rejected_rows,
    ensure_min_partitions,
)
from snaplake.operators.snapshots import RunCalendar
from snaplake.sources.lake import Lake
from snaplake.sources.scratch import workspace
from snaplake.sources.table import Table

ARCHIVE_TABLE = "archive/records"
QUARANTINE_TABLE = "quarantine/archive_rejects"


def compact(lake: Lake, pages_df: DataFrame) -> None:
    """Parse whole runs into the archive, and quarantine invalid pages and records with their raw text.

    Overwrites exactly the partitions of the runs in ``pages_df`` in both tables, even if a run no longer has rows
    for one of them.
    """
    runs_df = pages_df.select("run_at")
    with workspace(lake.spark) as save:
        validated_df = save(validate_pages(pages_df, lake.settings.schema))
        lake.by_run(QUARANTINE_TABLE).replace_partitions(
            get_rejected_rows(validated_df), covering=runs_df
        )
        records_df = validated_df.filter(col("verdict") == "ok").drop(
            "verdict", "raw_text"
        )
        _get_archive_table(lake).replace_partitions(records_df, covering=runs_df)


def compact_run(lake: Lake, run_at: datetime) -> None:
    """Compact a single landed run into the archive."""
    compact(lake, ensure_min_partitions(lake.pages(run_at)))


def read_records_after(lake: Lake, cutoff: datetime) -> DataFrame:
    """Read the typed records of runs that started after ``cutoff``. Only ``run_at`` is scanned for other runs."""
    table = _get_archive_table(lake)
    return table.read(run_at=RunCalendar.of(table.read()).after(cutoff))


def read_archive(lake: Lake) -> DataFrame:
    """Read all archived and quarantined rows with their ``verdict``. Only ``ok`` rows have field values."""
    records_df = _get_archive_table(lake).read().withColumn("verdict", lit("ok"))
    combined_df = records_df.unionByName(
        lake.by_run(QUARANTINE_TABLE).read(), allowMissingColumns=True
    )
    return combined_df.select(
        *PAGE_KEY, "array_position", "verdict", *lake.settings.schema.names
    )


def _get_archive_table(lake: Lake) -> Table:
    """Return the archive table. Pages are already clustered by run, so writing their records needs no shuffle."""
    return lake.by_run(ARCHIVE_TABLE, clustered=True)
