"""Approximate, sketch-based queries that are cheap enough to run on every snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import sketches
from snaplake.operators.bloom import BloomFilter
from snaplake.operators.snapshots import get_last_run, filter_by_run
from snaplake.plans.inputs import load_table, create_lake
from snaplake.schema import BREWERIES


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of each field in each snapshot.

    The estimates have a standard error below 1%. A sudden drop indicates that a field was filled with placeholder
    values.
    """
    return sketches.estimate_field_cardinalities(
        load_table(spark, data_dir, "snapshot_records"), BREWERIES.names
    )


def approx_weekly_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling seven-day distinct brewery count per state and run from persisted per-run sketches.

    The sketches can be merged over any other time window without rescanning the records.
    """
    sketch_table = create_lake(spark).table("gold/id_sketches")
    sketch_table.replace(
        sketches.build_key_sketches(
            load_table(spark, data_dir, "snapshot_records"), "id", "state"
        )
    )
    return sketches.estimate_rolling_distinct(
        sketch_table.read(), "state", timedelta(days=7)
    )


def approx_record_age_quantiles(
    spark: SparkSession, data_dir: str, today: date = date(2024, 3, 1)
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile age of the live records in each state.

    Age measures staleness as the number of days from the last update to ``today``.
    """
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return sketches.estimate_age_quantiles(
        load_table(spark, data_dir, "silver_breweries"), "state", today, quantiles
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and hot keys: all values with a frequency of at least 0.2% in a field, and none below 0.1%."""
    fields = ["name", "phone", "website_url", "city", "state"]
    return sketches.find_frequent_values(
        load_table(spark, data_dir, "snapshot_records"), fields, min_share=0.0015
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest snapshot's ids as definitely new or possibly stored, using a persisted Bloom filter.

    Rows whose ``maybe_stored`` is false can be inserted without a diff. The filter takes under three bytes per key.
    """
    bloom_filter = BloomFilter.build(
        load_table(spark, data_dir, "silver_breweries"), BREWERIES.keys
    )
    table = create_lake(spark).table("silver/key_filter")
    table.replace(bloom_filter.bits, blocks=bloom_filter.blocks)

    records = load_table(spark, data_dir, "snapshot_records")
    ids = filter_by_run(records, get_last_run(records)).select("id").dropna().distinct()
    return BloomFilter(table.read(), table.mark("blocks"), BREWERIES.keys).screen(
        ids, "maybe_stored"
    )
