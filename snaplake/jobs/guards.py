"""Validation checks that a snapshot must pass before it is merged.

The schema is always validated. A truncated run, or one that lost a column's values, can still pass that check, and
merging it would soft-delete records or overwrite values with nulls. The settings can therefore also limit deletes and
nulls.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, format_string, sort_array, when
from pyspark.sql.types import StructType

from snaplake.errors import (
    SchemaViolation,
    MassDeleteError,
    NullValuesError,
    SchemaDriftError,
)
from snaplake.functions.times import timestamp_ntz_lit
from snaplake.operators.drift import (
    to_violations,
    build_drift_report,
    build_drift_errors,
    find_schema_violations,
)
from snaplake.operators.history import deduplicate_per_run
from snaplake.operators.merge import is_live
from snaplake.operators.quality import check_deletion_threshold, check_nulls
from snaplake.operators.snapshots import RunCalendar
from snaplake.schema import RecordSchema
from snaplake.session import create_local_df
from snaplake.settings import Settings
from snaplake.sources.lake import Lake
from snaplake.sources.table import is_internal_column

log = logging.getLogger(__name__)

REJECTED_RUNS_TABLE = "logs/held_back"


def check_schemas(lake: Lake, parsed_df: DataFrame, run_at: datetime) -> RecordSchema:
    """Validate a parsed run and the silver table; return the schema plus the allowed additions present in the run.

    All violations from both are saved with the run and raised as a single error.
    """
    settings = lake.settings
    is_missing_addition = (col("issue") == "missing") & col("field_name").isin(
        *settings.allowed_additions
    )
    drift_df = build_drift_report(parsed_df, settings.widest_schema)
    stored_violations = _find_stored_schema_violations(lake)
    # Collect one row per allowed addition missing from the run; all actual violations collapse into a single null.
    findings = {
        name
        for (name,) in drift_df.select(when(is_missing_addition, col("field_name")))
        .distinct()
        .collect()
    }
    if None in findings or stored_violations:
        run_violations_df = to_violations(drift_df.filter(~is_missing_addition))
        table = lake.landed(run_at, "faults")
        stored_violations_df = create_local_df(
            lake.spark,
            [(run_at, *violation) for violation in stored_violations],
            run_violations_df.schema,
        )
        table.replace(run_violations_df.union(stored_violations_df))
        raise build_drift_errors(table.read(), table.root)[run_at]
    present_additions = {
        name: data_type
        for name, data_type in settings.allowed_additions.items()
        if name not in findings
    }
    return settings.schema.widened(present_additions)


def check_stored_schema(lake: Lake) -> None:
    if violations := _find_stored_schema_violations(lake):
        raise SchemaDriftError(violations)


def check_limits(
    lake: Lake,
    snapshot_df: DataFrame,
    run_at: datetime,
    would_delete: int,
    live_rows: int,
) -> None:
    """Raise if a snapshot exceeds the delete or null limits, after logging all reasons to ``REJECTED_RUNS_TABLE``."""
    settings, reasons = lake.settings, []
    if (
        exceeds_delete_limit := settings.delete_limit is not None
        and would_delete > settings.delete_limit * live_rows
    ):
        reasons.append(f"The snapshot lacks {would_delete} of {live_rows} live rows")
    if settings.null_checked:
        reasons += _describe_null_violations(
            settings, snapshot_df.withColumn("run_at", timestamp_ntz_lit(run_at))
        ).values()
    if reasons:
        _log_rejected_runs(lake, [(run_at, reason) for reason in reasons])
        raise (MassDeleteError if exceeds_delete_limit else NullValuesError)(
            reasons, would_delete
        )


def select_valid_runs(
    lake: Lake, records_df: DataFrame, stored_df: DataFrame, order: Sequence[str]
) -> RunCalendar:
    """Return the runs within the null and delete limits, logging the rest to ``REJECTED_RUNS_TABLE`` with a reason.

    All runs are validated together using only their keys and null-checked fields, so deletes are counted in keys
    rather than rows.
    """
    calendar = RunCalendar.of(records_df)
    reasons = _find_runs_with_null_violations(
        lake.settings, records_df, calendar, order
    )
    reasons |= _find_truncated_runs(
        lake.settings, records_df, stored_df, calendar.without(reasons)
    )
    if reasons:
        rejections = sorted(reasons.items())
        for run_at, reason in rejections:
            log.error("Run %s is held back. %s", run_at, reason)
        _log_rejected_runs(lake, rejections)
    return calendar.without(reasons)


def _log_rejected_runs(lake: Lake, reasons: Sequence[tuple[datetime, str]]) -> None:
    lake.by_run(REJECTED_RUNS_TABLE).replace_partitions(
        create_local_df(lake.spark, reasons, "run_at timestamp_ntz, reason string")
    )


def _find_stored_schema_violations(lake: Lake) -> list[SchemaViolation]:
    version = lake.silver.version()
    if version is None:
        return []
    actual_schema = StructType(
        [column for column in version.schema if not is_internal_column(column.name)]
    )
    return find_schema_violations(
        actual_schema, lake.settings.stored_type, lake.settings.allowed_additions
    )


def _find_runs_with_null_violations(
    settings: Settings,
    records_df: DataFrame,
    calendar: RunCalendar,
    order: Sequence[str],
) -> dict[datetime, str]:
    if not settings.null_checked:
        return {}
    snapshots_df = deduplicate_per_run(
        records_df, settings.schema.narrowed(settings.null_checked), calendar, order
    )
    run_at = calendar.time_of(col("run_no")).alias("run_at")
    return _describe_null_violations(
        settings, snapshots_df.select(run_at, *settings.schema.keys, "payload.*")
    )


def _describe_null_violations(
    settings: Settings, snapshots_df: DataFrame
) -> dict[datetime, str]:
    """Return one message per failing run. The checks yield one row per run and field, regardless of record count."""
    checks_df = check_nulls(
        snapshots_df,
        settings.schema.narrowed(settings.null_checked),
        settings.never_null,
    )
    message = format_string(
        "%s is null in %d of %d records", "field_name", "null_count", "row_count"
    )
    violations_df = (
        checks_df.filter(col("verdict") != "pass")
        .groupBy("run_at")
        .agg(sort_array(collect_list(message)))
    )
    return {
        run_at: f"In the snapshot, {' and '.join(messages)}"
        for run_at, messages in violations_df.collect()
    }


def _find_truncated_runs(
    settings: Settings,
    records_df: DataFrame,
    stored_df: DataFrame,
    calendar: RunCalendar,
) -> dict[datetime, str]:
    """Find runs over the delete limit. Live silver rows form a synthetic baseline run for the first real run."""
    if settings.delete_limit is None or not calendar.runs:
        return {}
    keys = settings.schema.keys
    baseline_run = calendar.runs[0] - datetime.resolution
    live_keys_df = stored_df.filter(is_live()).select(
        *keys, timestamp_ntz_lit(baseline_run).alias("run_at")
    )
    all_keys_df = live_keys_df.unionByName(
        calendar.rows_of(records_df).select(*live_keys_df.columns)
    )
    checks_df = check_deletion_threshold(
        all_keys_df,
        keys,
        RunCalendar((baseline_run, *calendar.runs)),
        settings.delete_limit,
    )
    return {
        run.run_at: f"The snapshot lacks {run.missing_ids} of {run.baseline_ids} live keys"
        for run in checks_df.filter(~col("accepted")).collect()
    }
