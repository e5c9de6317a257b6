"""Approximate data profiling using sketches that are built per partition and then merged."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from snaplake.functions.times import to_epoch_micros
from snaplake.operators.merge import is_live

# 2**14 registers: 8 KB per sketch and a standard error of 0.8 percent.
_HLL_LOG_SIZE = 14

_MAX_TRACKED_VALUES = 10_000
_PARTITIONS_PER_MERGE = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first to support any type and ``''``."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LOG_SIZE
    )


def estimate_field_cardinalities(
    records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per run and field."""
    profiles = [
        struct(
            lit(name).alias("field_name"),
            count(name).alias("filled_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in fields
    ]
    return (
        records.groupBy("run_at")
        .agg(array(*profiles).alias("profiles"))
        .select("run_at", inline("profiles"))
    )


def build_key_sketches(records: DataFrame, key: str, group_column: str) -> DataFrame:
    """Return the count of rows with a non-null key and a mergeable ``sketch`` of those keys per run and group."""
    keyed_records = records.filter(col(key).isNotNull())
    return keyed_records.groupBy("run_at", group_column).agg(
        count("*").alias("row_count"), distinct_sketch(key).alias("sketch")
    )


def estimate_rolling_distinct(
    sketches: DataFrame, group_column: str, lookback: timedelta
) -> DataFrame:
    """Estimate each group's distinct keys over ``(run_at - lookback, run_at]`` from ``build_key_sketches`` output."""
    lookback_micros = lookback // timedelta(microseconds=1) - 1
    window = (
        Window.partitionBy(group_column)
        .orderBy(to_epoch_micros(col("run_at")))
        .rangeBetween(-lookback_micros, Window.currentRow)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return sketches.select(
        "run_at", group_column, "row_count", estimate.alias("distinct_estimate")
    )


def estimate_age_quantiles(
    df: DataFrame, group_column: str, today: date, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate named quantiles of days since last update for each group's live rows, within 0.1 percent rank error."""
    age_days = datediff(lit(today), col("updated_at").cast("date"))
    return (
        df.filter(is_live() & col("updated_at").isNotNull())
        .groupBy(group_column)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(age_days, list(quantiles.values()), 1_000).alias("ages"),
        )
        .select(
            group_column,
            "row_count",
            *(col("ages")[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_values(
    records: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values whose estimated share of their field's non-null values is at least ``min_share``.

    Each partition keeps a fixed number of counters per field, so the count error is below 0.03 percent of the field's
    values. Sketches are merged in two stages so that no single task receives one from every partition.
    """
    if min_share * _MAX_TRACKED_VALUES < 10:
        raise ValueError(
            f"A share below {10 / _MAX_TRACKED_VALUES} is too close to the error of the summary"
        )
    values = records.unpivot([], list(fields), "field_name", "value").filter(
        col("value").isNotNull()
    )
    partial_sketches = (
        values.withColumn("batch", floor(spark_partition_id() / _PARTITIONS_PER_MERGE))
        .groupBy("field_name", "batch")
        .agg(
            count("*").alias("filled"),
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias(
                "part"
            ),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(part, {_MAX_TRACKED_VALUES}), {math.ceil(2 / min_share)})"
    )
    return (
        partial_sketches.groupBy("field_name")
        .agg(F.sum("filled").alias("filled"), top_k.alias("top"))
        .select("field_name", "filled", inline("top"))
        .filter(col("count") >= min_share * col("filled"))
        .select(
            "field_name",
            col("item").alias("field_value"),
            col("count").alias("count_estimate"),
        )
    )
