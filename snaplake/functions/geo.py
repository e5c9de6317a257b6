"""Great-circle distances and a 3D grid index for proximity search.

A *point* is a struct with ``latitude`` and ``longitude`` in degrees and the Cartesian ``x``, ``y`` and ``z`` in
metres. Cubic grid cells need no special handling at the poles or the antimeridian, and since a chord is never longer
than its arc, a grid search has no false negatives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    flatten,
    floor,
    lit,
    nanvl,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinate_range() -> Column:
    """Check whether a row's latitude and longitude are in range. NaN is invalid."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def is_null_island() -> Column:
    """Check whether a row is at (0, 0), which sources use as a placeholder for an unknown location."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def has_valid_location() -> Column:
    return has_valid_coordinate_range() & ~is_null_island()


def to_cartesian_point() -> Column:
    """Convert a row's coordinates to a point struct."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return struct(
        "latitude",
        "longitude",
        (EARTH_RADIUS_M * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * sin(latitude)).alias("z"),
    )


def distance_m(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two coordinate structs using the haversine formula."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(a["latitude"])) * cos(radians(b["latitude"])) * sin_half_dlon**2
    )
    # Floating-point error can push the haversine of antipodal points just above 1.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def rounded_distance_m(a: Column, b: Column) -> Column:
    return floor(distance_m(a, b) + 0.5).cast("int")


def chord_length_m(arc_m: float) -> float:
    """Return the straight-line distance between two points that are ``arc_m`` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def may_be_within_radius(a: Column, b: Column, radius_m: Column | float) -> Column:
    """Prefilter point pairs cheaply by chord distance. Every pair at most ``radius_m`` apart passes."""
    return (
        sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES)
        <= radius_m * radius_m
    )


def grid_cell(point: Column, cell_size_m: Column | float) -> Column:
    return struct(*(floor(point[axis] / cell_size_m).alias(axis) for axis in AXES))


def neighbour_cells(
    point: Column, radius_m: Column | float, cell_size_m: Column | float
) -> Column:
    """Return the grid cells that may contain a point within ``radius_m``.

    There are at most 8 if the cell size is twice the radius, and 27 if it equals the radius.
    """
    xs, ys, zs = (
        sequence(
            floor((point[axis] - radius_m) / cell_size_m),
            floor((point[axis] + radius_m) / cell_size_m),
        )
        for axis in AXES
    )

    def cells_at_x(x: Column) -> Column:
        def cells_at_y(y: Column) -> Column:
            return transform(
                zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z"))
            )

        return flatten(transform(ys, cells_at_y))

    return flatten(transform(xs, cells_at_x))


def z_order(point: Column) -> Column:
    """Compute a point's Z-order (Morton) index at a resolution of about two centimetres."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit next to each one, ready for interleaving.
        return conv(F.bin(floor((degrees + 180) / 360 * (2**31 - 1))), 4, 10).cast(
            "bigint"
        )

    return spread_bits(point["latitude"]) * 2 + spread_bits(point["longitude"])
