"""Data quality checks for listing coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from snaplake.functions.geo import (
    to_cartesian_point,
    is_null_island,
    distance_m,
    has_valid_coordinate_range,
    has_valid_location,
)
from snaplake.operators.ordering import compute_lower_medians
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import has_non_null_key

COORDINATE_COLUMNS = ["latitude", "longitude"]


def select_valid_points(df: DataFrame) -> DataFrame:
    """Return the ``id`` and Cartesian ``point`` of each row with valid coordinates."""
    return df.filter(has_valid_location()).select(
        "id", to_cartesian_point().alias("point")
    )


def find_coordinate_issues(
    df: DataFrame,
    city_cols: Sequence[str],
    min_city_rows: int = 5,
    max_km: float = 100.0,
) -> DataFrame:
    """Return the rows whose coordinates are ``incomplete``, ``out_of_range``, ``zero`` or ``far_from_city``.

    A city's centre is the median latitude and longitude of its valid rows, which makes it robust to outliers.
    """
    unpivoted_df = df.filter(
        has_valid_location() & has_non_null_key(city_cols)
    ).unpivot(list(city_cols), COORDINATE_COLUMNS, "axis", "degrees")
    medians_df = compute_lower_medians(
        unpivoted_df, [*city_cols, "axis"], "degrees"
    ).filter(col("row_count") >= min_city_rows)
    centre = struct(
        *(
            F.max(when(col("axis") == axis, col("degrees"))).alias(axis)
            for axis in COORDINATE_COLUMNS
        )
    )
    centres_df = medians_df.groupBy(*city_cols).agg(centre.alias("centre"))

    distance_km = when(
        has_valid_location(),
        distance_m(struct(*COORDINATE_COLUMNS), col("centre")) / 1000,
    )
    issue = (
        when(col("latitude").isNull() != col("longitude").isNull(), "incomplete")
        .when(~has_valid_coordinate_range(), "out_of_range")
        .when(is_null_island(), "zero")
        .when(distance_km > max_km, "far_from_city")
    )
    checked_df = lookup(df, centres_df, city_cols).select(
        *df.columns, issue.alias("issue"), distance_km.alias("distance_km")
    )
    return checked_df.filter(col("issue").isNotNull())
