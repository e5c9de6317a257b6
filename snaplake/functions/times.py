"""Helpers for timezone-naive timestamps. None of them depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_micros, unix_micros

# Format of a run's directory name, derived from its start time.
RUN_DIR_FORMAT = "%Y%m%d-%H%M%S"

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` converts via the local time zone and can shift at DST transitions."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    elapsed = timestamp - timestamp_ntz_lit(EPOCH)
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def utc_instant(timestamp: Column) -> Column:
    """Interpret a naive timestamp as UTC and convert it to the timezone-aware type that watermarks require."""
    return timestamp_micros(to_epoch_micros(timestamp))


def from_utc_instant(instant: Column) -> Column:
    """Convert an instant to a naive UTC timestamp. Inverse of ``utc_instant``."""
    return timestamp_ntz_lit(EPOCH) + unix_micros(instant) * lit(
        timedelta(microseconds=1)
    )
