"""Exact k-nearest-neighbour search whose cost stays linear regardless of point density.

Each point gets its own search radius: its neighbours along a Z-order curve give an upper bound on the distance to its
nearest neighbours, and that radius selects one of several grid resolutions. Points in a dense cluster therefore search
small cells, and only the few points around a cluster ever scan all of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from snaplake.functions.geo import (
    grid_cell,
    neighbour_cells,
    rounded_distance_m,
    may_be_within_radius,
    z_order,
)
from snaplake.operators.ordering import get_top_n_per_group
from snaplake.operators.skew import lookup
from snaplake.sources.scratch import materialize

# Ratio between successive grid cell sizes: 1 m, 4 m, 16 m and so on.
_GRID_STEP = 4

# Distances are rounded to whole metres, so pad the radius by half a metre plus a floating-point tolerance.
_MARGIN_M = 0.501

# Cell size for detecting dense clusters, small enough that all distances within a cell round to 0 m.
_DENSE_CELL_SIZE_M = 0.25


def find_nearest_neighbours(points: DataFrame, count: int, within_m: int) -> DataFrame:
    """Find up to ``count`` neighbours of each ``(id, point)`` within ``within_m`` whole metres; lower ids win ties."""
    points = materialize(points)
    # Among points with identical coordinates, only the count + 1 smallest ids can be returned as neighbours.
    targets = get_top_n_per_group(
        points, ["point.latitude", "point.longitude"], ["id"], count + 1
    ).drop("rank")
    annotated_points = materialize(
        _with_representative(
            _with_search_radius(points, count, within_m), points, count
        )
    )

    has_no_representative = col("delegate").isNull()
    query_points = annotated_points.filter(
        has_no_representative | (col("id") == col("delegate"))
    ).withColumn(
        "reach",
        when(has_no_representative, col("reach")).otherwise(
            _MARGIN_M + _DENSE_CELL_SIZE_M * math.sqrt(3)
        ),
    )
    pairs = _join_within_radius(query_points, targets, within_m).filter(
        has_no_representative | (col("neighbour_id") <= col("delegate"))
    )

    candidates_by_query = pairs.select(
        col("id").alias("searcher"), "neighbour_id", "neighbour"
    )
    candidates = (
        annotated_points.withColumn("searcher", coalesce("delegate", "id"))
        .join(candidates_by_query, "searcher")
        .select(
            "id",
            "neighbour_id",
            rounded_distance_m(col("point"), col("neighbour")).alias("distance_m"),
        )
        .filter((col("id") != col("neighbour_id")) & (col("distance_m") <= within_m))
    )
    nearest = get_top_n_per_group(
        candidates, ["id"], ["distance_m", "neighbour_id"], count, "neighbour_rank"
    )
    return nearest.select("id", "neighbour_rank", "neighbour_id", "distance_m")


def _with_search_radius(points: DataFrame, count: int, within_m: int) -> DataFrame:
    """Add ``reach``, a search radius in metres that is guaranteed to cover each point's nearest neighbours."""
    partitioned = points.withColumn("place", z_order(col("point"))).repartitionByRange(
        "place", "id"
    )
    z_order_window = Window.partitionBy("stretch").orderBy("place", "id")
    offsets = [offset for offset in range(-count, count + 1) if offset]
    distances = array(
        *(rounded_distance_m(col("point"), col(f"step{offset}")) for offset in offsets)
    )
    upper_bound = least(array_sort(distances)[count - 1], lit(within_m))
    return (
        partitioned.withColumn("stretch", spark_partition_id())
        .withColumns(
            {
                f"step{offset}": lead("point", offset).over(z_order_window)
                for offset in offsets
            }
        )
        .select("id", "point", (upper_bound + _MARGIN_M).alias("reach"))
    )


def _with_representative(df: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Add ``delegate``, the id of the point that searches for all points in a dense cell; null outside dense cells.

    In a cell with more than ``count`` points, every point has enough neighbours at distance 0, so ranking depends only
    on id and no radius is small enough to avoid an all-pairs join. No neighbour's id can exceed the cell's
    ``count + 1`` smallest ids. The largest of those is the representative, which searches once with its id as the
    upper bound.
    """
    cell = grid_cell(col("point"), _DENSE_CELL_SIZE_M).alias("spot")
    smallest_ids = get_top_n_per_group(
        points.select("id", cell), ["spot"], ["id"], count + 1
    )
    representatives = smallest_ids.filter(col("rank") > count).select(
        "spot", col("id").alias("delegate")
    )
    return lookup(df.select("*", cell), representatives, ["spot"]).drop("spot")


def _join_within_radius(
    query_points: DataFrame, targets: DataFrame, within_m: int
) -> DataFrame:
    """Join each query point to every target within its search radius, as ``neighbour_id`` and ``neighbour``."""
    cell_sizes = [1]
    while cell_sizes[-1] < within_m + _MARGIN_M:
        cell_sizes.append(cell_sizes[-1] * _GRID_STEP)

    def covers_radius(cell_size: Column) -> Column:
        return cell_size >= col("reach")

    point = col("point")
    radius = col("reach")
    cell_size = col("side")
    probes = query_points.withColumn(
        "side", F.filter(lit(cell_sizes), covers_radius)[0]
    ).withColumn("cube", explode(neighbour_cells(point, radius, cell_size)))
    grid_index = targets.withColumn("side", explode(lit(cell_sizes))).select(
        "side",
        grid_cell(point, cell_size).alias("cube"),
        col("id").alias("neighbour_id"),
        point.alias("neighbour"),
    )
    return probes.join(grid_index, ["side", "cube"]).filter(
        may_be_within_radius(point, col("neighbour"), radius)
    )
