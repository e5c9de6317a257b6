"""Queries that build the gold tables and reports at other grains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.jobs import gold, silver
from snaplake.jobs.export import export_pages
from snaplake.operators.marts import (
    build_count_history,
    get_top_members,
    rollup_by_level,
    get_mart_columns,
    compute_monthly_flow,
)
from snaplake.operators.merge import match
from snaplake.plans.inputs import (
    load_first_snapshot,
    load_retained_runs,
    create_lake_with_partitioned_table,
    create_lake_with_table,
    load_table,
    create_lake,
)
from snaplake.schema import BREWERIES
from snaplake.settings import LOCATION_LEVELS, Settings


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish live brewery counts by state and by type, and return both as a sorted report.

    Values are grouped exactly as stored. Nulls form their own group, which sorts last.
    """
    lake = create_lake_with_partitioned_table(spark, data_dir)
    gold.publish(lake)
    return gold.report(lake)


def location_layout_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the silver table by country, state and city, and publish live counts at that grain.

    This layout suits single-city reads, at the cost of many more files.
    """
    settings = Settings(
        partition_by=LOCATION_LEVELS, marts={"location": LOCATION_LEVELS}
    )
    lake = create_lake_with_partitioned_table(spark, data_dir, settings)
    gold.publish(lake)
    return lake.gold("location").read()


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both gold tables from the next snapshot's changes and return the delta per group.

    An updated row that stays in its group produces no delta. Groups whose count drops to zero are removed from the gold
    tables but still appear in the result.
    """
    lake = create_lake_with_table(spark, data_dir)
    gold.publish(lake)
    mart_schema = BREWERIES.narrowed(get_mart_columns())
    snapshot, run_at = load_first_snapshot(spark, data_dir, *mart_schema.payload)
    gold.apply_changes(
        lake, match(snapshot, silver.read_current_rows(lake), mart_schema), run_at
    )
    return gold.read_applied_deltas(lake, run_at)


def gold_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of both gold tables as of each retained snapshot, with run-over-run deltas.

    A group that appears in any snapshot gets a row for every run, so its time series has no gaps.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return build_count_history(records, BREWERIES, calendar)


def location_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold rollup of live counts at every location level, by type and in total.

    Subtotal rows have nulls in the rolled-up columns; ``location_level`` and ``by_type`` distinguish these from nulls
    in the data.
    """
    rollup = rollup_by_level(
        load_table(spark, data_dir, "silver_breweries"), LOCATION_LEVELS, "brewery_type"
    )
    table = create_lake(spark).gold("location_by_type")
    table.replace(
        rollup.withColumnsRenamed({"level": "location_level", "is_split": "by_type"})
    )
    return table.read()


def top_cities(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the cities with the most live breweries in each state, with their share of the state total.

    Ties are broken by name. Breweries without a city are not ranked but count towards the state total.
    """
    ranked_cities = get_top_members(
        load_table(spark, data_dir, "silver_breweries"),
        ["country", "state"],
        "city",
        count,
    )
    return ranked_cities.withColumnsRenamed(
        {"rank": "city_rank", "share": "state_share"}
    )


def monthly_listing_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings added and removed per state and month, with a running total.

    The audit timestamps do not record reverted deletes, so only current tombstones count as removals. Rows without a
    ``created_at`` cannot be assigned to a month and are excluded.
    """
    return compute_monthly_flow(
        load_table(spark, data_dir, "silver_breweries"), "state"
    )


def paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export live breweries as JSON pages in ascending id order and return the page index.

    Consumers written for the source API can use the export as a drop-in replacement.
    """
    return export_pages(
        load_table(spark, data_dir, "silver_breweries"),
        BREWERIES,
        f"{create_lake(spark).root}/export",
    )
