"""Geospatial queries on brewery locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators.coordinates import (
    COORDINATE_COLUMNS,
    find_coordinate_issues,
    select_valid_points,
)
from snaplake.operators.density import cluster_by_density
from snaplake.operators.merge import is_live
from snaplake.operators.neighbours import find_nearest_neighbours
from snaplake.plans.inputs import load_last_snapshot, load_table
from snaplake.settings import LOCATION_LEVELS


def coordinate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live breweries whose coordinates are incomplete, invalid, or over 100 km from their city's centre.

    A city's centre is computed only if it has at least five valid points. Rows with no coordinates are not flagged.
    """
    live_rows = load_table(spark, data_dir, "silver_breweries").filter(is_live())
    return find_coordinate_issues(
        live_rows.select("id", *LOCATION_LEVELS, *COORDINATE_COLUMNS), LOCATION_LEVELS
    )


def nearest_breweries(
    spark: SparkSession, data_dir: str, count: int = 3, radius_m: int = 2_000
) -> DataFrame:
    """Find each brewery's nearest neighbours in the latest snapshot.

    Distances are great-circle distances in whole metres, regardless of city or country. Listings without valid
    coordinates are excluded.
    """
    return find_nearest_neighbours(
        select_valid_points(load_last_snapshot(spark, data_dir, *COORDINATE_COLUMNS)),
        count,
        radius_m,
    )


def brewery_districts(
    spark: SparkSession, data_dir: str, radius_m: int = 300
) -> DataFrame:
    """Group breweries into walkable districts using density-based clustering (DBSCAN).

    A core point has at least two other breweries within ``radius_m``. Connected core points form a district, identified
    by their smallest id. Border points join a nearby core point's district; noise points have a null ``district_id``.
    """
    points = select_valid_points(
        load_last_snapshot(spark, data_dir, *COORDINATE_COLUMNS)
    )
    return cluster_by_density(points, radius_m, min_neighbours=2).withColumnRenamed(
        "cluster_id", "district_id"
    )
