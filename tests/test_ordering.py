"""Tests for global row numbers, slices and medians computed with a distributed sort."""

from random import Random
from statistics import median_low

import pytest

from snaplake.operators import ordering
from snaplake.session import create_local_df
from tests.comparison import assert_same_rows

# Skewed data: one value accounts for a third of the rows.
VALUES = Random(0).sample([*range(400), *[123] * 200], 600)


@pytest.fixture
def values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return create_local_df(
        session, [(value % 4 or None, value) for value in VALUES], "key int, value int"
    )


def test_global_row_numbers_are_consecutive_in_sort_order(values):
    numbered = ordering.add_global_row_number(values, ["value"], "position")
    assert_same_rows(numbered.select("position", "value"), enumerate(sorted(VALUES), 1))


@pytest.mark.parametrize("max_top_rows", [0, 1_000], ids=["deep", "shallow"])
@pytest.mark.parametrize("offset", [120, 597, 700])
def test_ordered_slice_is_same_for_top_n_and_full_sort(
    values, monkeypatch, max_top_rows, offset
):
    monkeypatch.setattr(ordering, "MAX_TOP_ROWS", max_top_rows)
    sliced = ordering.get_ordered_slice(values, ["value"], offset, 5, "position")
    assert_same_rows(
        sliced.select("position", "value"),
        list(enumerate(sorted(VALUES), 1))[offset : offset + 5],
    )


def test_medians_are_exact(values):
    groups = {
        key or None: [value for value in VALUES if value % 4 == key] for key in range(4)
    }
    expected = [
        (key, median_low(group_values), len(group_values))
        for key, group_values in groups.items()
    ]
    assert_same_rows(ordering.compute_lower_medians(values, ["key"], "value"), expected)
