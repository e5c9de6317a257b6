"""Gold: publish live row counts, writing each mart as one unpartitioned Parquet file."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.jobs.silver import read_current_rows, last_changes, get_last_merged_run
from snaplake.operators.marts import (
    compute_count_deltas,
    group_value,
    live_counts,
    get_mart_columns,
    count_group_movements,
    apply_group_movements,
    sum_counts,
)
from snaplake.operators.merge import is_change
from snaplake.session import cached
from snaplake.sources.lake import Lake
from snaplake.sources.table import Table

log = logging.getLogger(__name__)


def publish(lake: Lake, skip_unchanged: bool = False) -> list[str]:
    """Recompute the gold tables from one scan of the silver table and return the names of those written.

    With ``skip_unchanged``, tables for which ``is_current`` is true are skipped.
    """
    marts = {
        mart: columns
        for mart, columns in lake.settings.marts.items()
        if not (skip_unchanged and is_current(lake, mart))
    }
    if marts:
        with cached(
            live_counts(read_current_rows(lake), get_mart_columns(marts))
        ) as base_counts_df:
            for mart, columns in marts.items():
                lake.gold(mart).replace(
                    sum_counts(base_counts_df, columns).repartition(1),
                    **_build_commit_metadata(lake),
                )
    log.info("Gold tables counted: %s", list(marts))
    return list(marts)


def refresh_stale_marts(lake: Lake) -> None:
    """Refresh stale gold tables: incrementally where possible if one merge behind, otherwise by a full recompute."""
    if (changes_df := last_changes(lake)) is not None:
        for mart, columns in lake.settings.marts.items():
            table = lake.gold(mart)
            compared_columns = changes_df.schema["incoming"].dataType.names
            if table.mark("silver_version") == lake.silver.version_number() - 1 and set(
                columns
            ) <= set(compared_columns):
                updated_df = sum_counts(
                    table.read().union(compute_count_deltas(changes_df, columns)),
                    columns,
                )
                table.replace(
                    updated_df.filter(col("total_count") > 0).coalesce(1),
                    **_build_commit_metadata(lake),
                )
    publish(lake, skip_unchanged=True)


def is_current(lake: Lake, mart: str) -> bool:
    """Return whether a gold table was computed from the current version of the silver table."""
    return lake.gold(mart).mark("silver_version") == lake.silver.version_number()


def apply_changes(lake: Lake, matches_df: DataFrame, run_at: datetime) -> None:
    """Update the gold tables incrementally from a merge's classified rows, without rescanning the silver table.

    Each table records the last run applied to it and is skipped if that is ``run_at`` or later.
    """
    with cached(
        matches_df.filter(is_change()).select("change_type", "stored", "incoming")
    ) as changes_df:
        for mart, columns in lake.settings.marts.items():
            table, delta_log = lake.gold(mart), _get_delta_log_table(lake, mart)
            if table.time_mark("applied_run") < run_at:
                deltas_df = apply_group_movements(
                    table.read(), count_group_movements(changes_df, columns), columns
                )
                delta_log.replace_partitions(
                    deltas_df.withColumn("run_at", timestamp_ntz_lit(run_at))
                )
                updated_df = delta_log.read(run_at=[run_at]).select(
                    *columns, col("count_after").alias("total_count")
                )
                non_empty_groups_df = updated_df.filter(
                    col("total_count") > 0
                ).repartition(1)
                table.replace(
                    non_empty_groups_df,
                    applied_run=run_at.isoformat(),
                    silver_version=None,
                )


def read_applied_deltas(lake: Lake, run_at: datetime) -> DataFrame:
    """Return a run's ``apply_changes`` log: per group, the count before, rows added and removed, and count after."""
    dfs_by_mart = {
        mart: _get_delta_log_table(lake, mart).read(run_at=[run_at])
        for mart in lake.settings.marts
    }
    return _union_marts(lake, dfs_by_mart).drop("run_at")


def counts(lake: Lake) -> DataFrame:
    """Union all gold tables into one DataFrame with ``mart``, ``group_value`` and ``total_count`` columns."""
    return _union_marts(
        lake, {mart: lake.gold(mart).read() for mart in lake.settings.marts}
    )


def sort_by_group_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort a gold table by its grouping columns, ascending with nulls last."""
    return table.orderBy(*map(asc_nulls_last, columns))


def report(lake: Lake) -> DataFrame:
    """Return ``counts`` sorted with nulls last, adding each row's ``sort_position`` within its single-file mart."""
    position = row_number().over(
        Window.partitionBy("mart").orderBy(asc_nulls_last("group_value"))
    )
    return (
        counts(lake)
        .withColumn("sort_position", position.cast("bigint"))
        .orderBy("mart", "sort_position")
    )


def _build_commit_metadata(lake: Lake) -> dict[str, int | str]:
    return {
        "silver_version": lake.silver.version_number(),
        "applied_run": get_last_merged_run(lake).isoformat(),
    }


def _get_delta_log_table(lake: Lake, mart: str) -> Table:
    return lake.by_run(f"logs/{mart}_movements", clustered=True)


def _union_marts(lake: Lake, dfs_by_mart: dict[str, DataFrame]) -> DataFrame:
    def add_mart_labels(mart: str) -> DataFrame:
        columns = lake.settings.marts[mart]
        label_columns = [
            lit(mart).alias("mart"),
            group_value(columns).alias("group_value"),
        ]
        return dfs_by_mart[mart].select(*label_columns, "*").drop(*columns)

    return reduce(DataFrame.unionByName, map(add_mart_labels, dfs_by_mart))
