"""Predict a listing's state from its coordinates by majority vote of nearby listings.

The model is a table of grid cells and their most common state. It is fitted with aggregations and applied with a join,
so neither the states nor the training examples have to fit on one machine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
)

from snaplake.operators.skew import lookup

# Cell sizes range from about 2 km to about 2,000 km.
CELL_DEGREES = (0.02, 0.08, 0.32, 1.28, 5.12, 20.48)

# Each cell size uses three diagonally offset grids, so that no point is near a cell boundary in all of them.
_GRID_OFFSETS = (0.0, 1 / 3, 2 / 3)


class StateModel(NamedTuple):
    # One row per non-empty ``cell``, with its majority label (``winner``) and the ``confidence`` in that label.
    cells: DataFrame
    # Fallback for rows far from all training examples. Storing it as a cell would skew the join onto a single key.
    most_common: str | None


def fit_state_model(training_df: DataFrame, label_col: str) -> StateModel:
    """Fit a model that predicts ``label_col``, ignoring rows with a null label."""
    labelled_df = training_df.filter(col(label_col).isNotNull())
    majority_label = min_by(label_col, struct(-col("count"), label_col))
    votes_df = (
        labelled_df.select(label_col, _explode_grid_cells())
        .groupBy("cell", label_col)
        .count()
    )
    confidence = F.max("count") / (F.sum("count") + 1)
    cells_df = votes_df.groupBy("cell").agg(
        majority_label.alias("winner"), confidence.alias("confidence")
    )
    return StateModel(
        cells_df, labelled_df.groupBy(label_col).count().agg(majority_label).first()[0]
    )


def predict_states(model: StateModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_state`` to each distinct row, using the most confident of its smallest non-empty cells."""
    sort_key = struct(col("winner").isNull(), "cell.size", -col("confidence"), "winner")
    candidates_df = lookup(df.select("*", _explode_grid_cells()), model.cells, ["cell"])
    prediction = coalesce(min_by("winner", sort_key), lit(model.most_common))
    return candidates_df.groupBy(*df.columns).agg(prediction.alias("predicted_state"))


def _explode_grid_cells() -> Column:
    """Return an expression that explodes each row into its containing cell in every grid."""
    grids = [
        struct(lit(size).alias("size"), lit(offset).alias("shift"))
        for size in CELL_DEGREES
        for offset in _GRID_OFFSETS
    ]

    def to_cell(grid: Column) -> Column:
        indices = (
            floor((col(name) + 180) / grid["size"] + grid["shift"])
            for name in ("latitude", "longitude")
        )
        return struct(
            grid["size"].alias("size"), xxhash64(grid["shift"], *indices).alias("place")
        )

    return explode(transform(array(*grids), to_cell)).alias("cell")
