"""Build snapshots with one row per key from source records that may have null or duplicate keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    max_by,
    size,
    split,
    struct,
    when,
)

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.operators.skew import broadcast_if_small, build_hot_key_filter, lookup
from snaplake.schema import RecordSchema
from snaplake.session import create_local_df
from snaplake.sources.scratch import Materializer, materialize

# The calendar is held in driver memory, so jobs fail above this limit. The default covers 10+ years of hourly runs.
MAX_RUNS_SETTING = "spark.snaplake.maxRuns"
DEFAULT_MAX_RUNS = 100_000


@dataclass(frozen=True)
class RunCalendar:
    """A table's run timestamps in chronological order, indexed from 0. Its size is independent of data volume."""

    runs: tuple[datetime, ...]

    @classmethod
    def of(cls, df: DataFrame) -> RunCalendar:
        max_runs = int(
            df.sparkSession.conf.get(MAX_RUNS_SETTING, str(DEFAULT_MAX_RUNS))
        )
        rows = (
            df.select("run_at")
            .distinct()
            .orderBy("run_at")
            .limit(max_runs + 1)
            .collect()
        )
        if len(rows) > max_runs:
            raise ValueError(
                f"More than {max_runs} runs; raise {MAX_RUNS_SETTING} or process them in slices of time"
            )
        return cls(tuple(row.run_at for row in rows))

    def __len__(self) -> int:
        return len(self.runs)

    def after(self, timestamp: datetime) -> list[datetime]:
        return [run_at for run_at in self.runs if run_at > timestamp]

    def without(self, excluded_runs: Collection[datetime]) -> RunCalendar:
        return RunCalendar(
            tuple(run_at for run_at in self.runs if run_at not in excluded_runs)
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the runs in this calendar."""
        return df.filter(array_contains(self._times(), col("run_at")))

    def number_of(self, run_at: Column) -> Column:
        return (array_position(self._times(), run_at) - 1).cast("int")

    def number_as_of(self, timestamp: Column) -> Column:
        """Return the index of the latest run at or before ``timestamp``, or -1 if there is none."""
        return size(F.filter(self._times(), lambda run_at: run_at <= timestamp)) - 1

    def time_of(self, run_no: Column) -> Column:
        """Return the start time of a run, or null if ``run_no`` is out of range."""
        return get(self._times(), run_no)

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, list(enumerate(self.runs)), "run_no int, run_at timestamp_ntz"
        )

    def _times(self) -> Column:
        """Return all start times as a constant array, built from a single literal regardless of the number of runs."""
        iso_timestamps = (
            split(lit(",".join(run.isoformat() for run in self.runs)), ",")
            if self.runs
            else array()
        )
        return iso_timestamps.cast("array<timestamp_ntz>")


def get_first_run(df: DataFrame) -> datetime | None:
    return df.agg(F.min("run_at")).first()[0]


def get_last_run(df: DataFrame) -> datetime | None:
    return df.agg(F.max("run_at")).first()[0]


def filter_by_run(df: DataFrame, run_at: datetime | None) -> DataFrame:
    """Filter to a single run. Files from other runs are pruned only if ``df`` is partitioned by run."""
    return df.filter(col("run_at") == timestamp_ntz_lit(run_at))


def has_non_null_key(keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation reduces duplicates before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def get_latest_per_key_and_slot(
    df: DataFrame,
    keys: Sequence[str],
    slot_columns: Sequence[str],
    order_by: Sequence[str],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``get_latest_per_key`` by key and slot (such as the run), partitioning the result by the keys alone.

    Downstream windows and joins by key then need no second shuffle. Hot keys are first deduplicated to one row per
    slot so that no single task receives all their duplicates. They are detected unless ``hot_keys`` is provided.
    """
    is_hot = build_hot_key_filter(df, keys, hot_keys)
    if is_hot is not None:
        df = df.filter(~is_hot).unionByName(
            get_latest_per_key(df.filter(is_hot), [*keys, *slot_columns], order_by)
        )
    return get_latest_per_key(df.repartition(*keys), [*keys, *slot_columns], order_by)


def build_snapshot(
    records: DataFrame, schema: RecordSchema, order_by: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Build a snapshot from one run's records by dropping null keys and keeping the last record per key."""
    keyed_records = records.filter(has_non_null_key(schema.keys)).select(
        *schema.names, *order_by
    )
    return get_latest_per_key(keyed_records, schema.keys, order_by).select(
        *schema.names
    )


def find_null_or_duplicate_keys(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the records whose key is null or duplicated within their run.

    ``reason`` is ``null_id`` or ``superseded`` for records that a merge drops, and null for the duplicate it keeps.
    Detection shuffles only the key and ordering columns; full records are shuffled only if many keys are invalid.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    key_stats = records.groupBy("run_at", *keys).agg(
        count("*").alias("_copies"), F.max(sort_key).alias("_kept")
    )
    invalid_keys = materializer(
        key_stats.filter((col("_copies") > 1) | ~has_non_null_key(keys))
    )
    invalid_keys = broadcast_if_small(invalid_keys, invalid_keys.count())
    reason = when(~has_non_null_key(keys), "null_id").when(
        sort_key != col("_kept"), "superseded"
    )
    return lookup(records, invalid_keys, ["run_at", *keys], "inner").select(
        *records.columns, reason.alias("reason")
    )
