"""Exact grid-based density clustering (DBSCAN), based on Gan and Tao, "DBSCAN Revisited", 2015.

Grid cells are cubes small enough that any two points in the same cell are neighbours. A dense cell therefore contains
only core points of a single cluster, and is collapsed into one graph *node* without pairwise comparisons. Each point
in a sparse cell is its own node and needs a neighbour search; any neighbourhood has a bounded number of such points.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from snaplake.functions.geo import (
    AXES,
    chord_length_m,
    grid_cell,
    neighbour_cells,
    rounded_distance_m,
    may_be_within_radius,
)
from snaplake.operators.graph import connected_components
from snaplake.operators.skew import lookup
from snaplake.sources.scratch import materialize

# Cells with at most this many points are treated as sparse and processed point by point.
LIGHT_CUBE = 8

_BOX_REFINEMENT_FACTOR = 4
_PRECISION_M = 1e-8


def cluster_by_density(
    points_df: DataFrame, near_m: int, min_neighbours: int
) -> DataFrame:
    """Cluster ``(id, point)`` rows, returning ``id``, ``is_core`` and ``cluster_id`` (the cluster's smallest core id).

    Points are neighbours if their distance in whole metres is at most ``near_m``. A core point has at least
    ``min_neighbours`` neighbours, excluding itself. A border point takes the smallest ``cluster_id`` among its core
    neighbours, and a noise point has a null ``cluster_id``.
    """
    side = near_m / math.sqrt(3)
    gridded_df = materialize(points_df).withColumn(
        "cube", grid_cell(col("point"), side)
    )
    is_dense = count("*") > max(LIGHT_CUBE, min_neighbours)
    representatives_df = (
        gridded_df.groupBy("cube")
        .agg(when(is_dense, F.min("id")).alias("leader"))
        .dropna()
    )
    point_nodes_df = materialize(
        lookup(gridded_df, representatives_df, ["cube"]).select(
            "id",
            "point",
            coalesce("leader", "id").alias("node"),
            col("leader").isNotNull().alias("heavy"),
        )
    )
    neighbours_df = materialize(
        _find_sparse_neighbours(
            point_nodes_df.filter(~col("heavy")), point_nodes_df, near_m
        )
    )

    sparse_cores_df = (
        neighbours_df.groupBy("a")
        .agg(F.sum("count").alias("near"))
        .filter(col("near") >= min_neighbours)
    )
    dense_df = point_nodes_df.filter("heavy")
    cores_df = sparse_cores_df.select("a").union(
        dense_df.filter(col("id") == col("node")).select("node")
    )
    edges_to_cores_df = lookup(
        neighbours_df, cores_df.toDF("b"), ["b"], "left_semi"
    ).select("a", "b")
    edges_df = reduce(
        DataFrame.unionByName,
        _link_dense_cells(dense_df, side, near_m),
        edges_to_cores_df.join(cores_df, "a", "left_semi"),
    )

    core_components_df = cores_df.toDF("node").join(
        connected_components(edges_df), "node", "left"
    )
    core_labels_df = materialize(
        core_components_df.select("node", coalesce("component", "node").alias("label"))
    )
    border_labels_df = (
        lookup(
            neighbours_df.join(cores_df, "a", "left_anti"),
            core_labels_df.toDF("b", "label"),
            ["b"],
            "inner",
        )
        .groupBy(col("a").alias("node"))
        .agg(F.min("label").alias("label"))
    )
    clustered_df = core_labels_df.withColumn("is_core", lit(True)).unionByName(
        border_labels_df, allowMissingColumns=True
    )
    return lookup(point_nodes_df, clustered_df, ["node"]).select(
        "id",
        col("is_core").isNotNull().alias("is_core"),
        col("label").alias("cluster_id"),
    )


def _join_within_radius(
    left_df: DataFrame, right_df: DataFrame, radius_m: float
) -> DataFrame:
    """Join rows whose points may be within ``radius_m`` of each other, returning them as structs ``a`` and ``b``."""
    point, side = col("point"), 2 * radius_m
    probes_df = left_df.select(
        struct(*left_df.columns).alias("a"),
        explode(neighbour_cells(point, radius_m, side)).alias("at"),
    )
    index_df = right_df.select(
        struct(*right_df.columns).alias("b"), grid_cell(point, side).alias("at")
    )
    return (
        probes_df.join(index_df, "at")
        .filter(may_be_within_radius(col("a.point"), col("b.point"), radius_m))
        .drop("at")
    )


def _are_neighbours(near_m: int) -> Column:
    return rounded_distance_m(col("a.point"), col("b.point")) <= near_m


def _find_sparse_neighbours(
    sparse_df: DataFrame, point_nodes_df: DataFrame, near_m: int
) -> DataFrame:
    """For each sparse-cell point ``a``, return every neighbouring node ``b`` and its ``count`` of points in range."""
    candidates_df = _join_within_radius(
        sparse_df.select("node", "point"),
        point_nodes_df.select("node", "point"),
        near_m + 1,
    )
    neighbours_df = candidates_df.filter(
        (col("a.node") != col("b.node")) & _are_neighbours(near_m)
    )
    return neighbours_df.groupBy(
        col("a.node").alias("a"), col("b.node").alias("b")
    ).count()


def _link_dense_cells(dense_df: DataFrame, side: float, near_m: int) -> list[DataFrame]:
    """Return the edges ``(a, b)`` between dense cells that have at least one pair of neighbouring points.

    Cells are compared using bounding boxes, each with a representative point. If the representatives are neighbours,
    the cells are linked; if the boxes are too far apart, the pair is pruned. The rest are subdivided and compared again.
    """
    boxes_df = _compute_bounding_boxes(dense_df, side)
    pairs_df = _join_within_radius(boxes_df, boxes_df, 3 * near_m + 1).filter(
        col("a.node") < col("b.node")
    )
    boxes_in_range = (
        _box_distance_m(col("a"), col("b"))
        <= chord_length_m(near_m + 0.5) + _PRECISION_M
    )
    edge = struct(col("a.node").alias("a"), col("b.node").alias("b"))

    edge_dfs, unresolved_df = [], dense_df
    while side > _PRECISION_M and not unresolved_df.isEmpty():
        checked_df = materialize(
            pairs_df.filter(boxes_in_range).withColumns(
                {"link": edge, "near": _are_neighbours(near_m)}
            )
        )
        linked_df = checked_df.filter("near").select("link").distinct()
        edge_dfs.append(linked_df.select("link.*"))
        unresolved_df = pairs_df = lookup(
            checked_df, linked_df, ["link"], "left_anti"
        ).select("a", "b")
        side /= _BOX_REFINEMENT_FACTOR
        child_boxes_df = _compute_bounding_boxes(dense_df, side).select(
            col("parent").alias("split"), struct("*").alias("part")
        )
        for endpoint in ("a", "b"):
            refined_df = pairs_df.join(
                child_boxes_df, col(f"{endpoint}.box") == col("split")
            )
            pairs_df = refined_df.withColumn(endpoint, col("part")).select("a", "b")
    return edge_dfs


def _compute_bounding_boxes(dense_df: DataFrame, side: float) -> DataFrame:
    """Return a representative point and the bounding box corners for each node and grid cell of size ``side``."""
    point = col("point")
    parent = grid_cell(point, side * _BOX_REFINEMENT_FACTOR).alias("parent")
    box = grid_cell(point, side).alias("box")
    return dense_df.groupBy("node", parent, box).agg(
        F.min(point).alias("point"),
        struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
    )


def _box_distance_m(a: Column, b: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in AXES
    )
    return sqrt(sum(gap**2 for gap in gaps))
