"""Global row numbers, ordered slices and medians, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from snaplake.session import create_local_df
from snaplake.sources.scratch import materialize

MAX_TOP_ROWS = 100_000


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number. Tied rows are numbered in arbitrary order.

    Rows are range-partitioned, then sorted and numbered within each partition; a per-partition offset makes the numbers
    global. The input partition id is the last range key, so that a large group of ties can span several partitions.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    locally_numbered = materialize(
        partitioned.sortWithinPartitions(*order).select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    offsets, next_row_number = [], 1
    for partition_id, min_row_id, row_count in sorted(
        locally_numbered.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_row_number - min_row_id))
        next_row_number += row_count
    partition_offsets = broadcast(
        create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    row_number = col("_serial") + col("_shift")
    return locally_numbered.join(partition_offsets, "_range").select(
        *df.columns, row_number.alias(name)
    )


def get_ordered_slice(
    df: DataFrame, order: Sequence[str], offset: int, limit: int, name: str
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, each with its global row number.

    Small offsets need only the top rows of each partition. Larger ones require numbering every row.
    """
    end = offset + limit
    if end <= MAX_TOP_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = df.orderBy(*order).limit(end).withColumn(name, row_number)
    else:
        numbered = add_global_row_number(df, order, name)
    return numbered.filter(col(name).between(offset + 1, end))


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    Spark limits each group to ``count`` rows per input partition before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= count)


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's ``row_count`` and exact median of ``value_column`` (the lower middle value for even counts).

    The built-in ``median`` collects a group's values in one task. Here each group is a contiguous range of a single
    distributed sort.
    """
    numbered = add_global_row_number(
        df.select(*keys, value_column), [*keys, value_column], "_position"
    )
    median_position = F.min("_position") + shiftright(F.count("*") - 1, 1)
    median_positions = (
        numbered.groupBy(*keys)
        .agg(median_position.alias("_position"), F.count("*").alias("row_count"))
        .drop(*keys)
    )
    return numbered.join(median_positions, "_position").drop("_position")
