"""Tests for nearest-neighbour search and density clustering against a brute-force pairwise reference."""

from random import Random

import pytest

from snaplake.operators import density
from snaplake.operators.coordinates import select_valid_points
from snaplake.operators.neighbours import find_nearest_neighbours
from snaplake.session import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows

DEGREES_PER_METRE = 1 / 111_195


@pytest.fixture(scope="module")
def positions():
    rng = Random(0)

    def generate_points(count, latitude, longitude, max_offset_m):
        offsets = [
            [
                rng.uniform(-max_offset_m, max_offset_m) * DEGREES_PER_METRE
                for _ in range(2)
            ]
            for _ in range(count)
        ]
        return [
            (latitude + north, (longitude + east + 180) % 360 - 180)
            for north, east in offsets
        ]

    hotspot_points = generate_points(150, 40, 7, 0) + generate_points(10, 40, 7, 400)
    sub_metre_points = generate_points(80, -30, 100, 0.4)
    dense_points = generate_points(90, 10, 10, 2_000)
    sparse_points = generate_points(30, 50, -60, 8_000)
    antimeridian_points = generate_points(40, 5, 180, 900)
    polar_points = [
        (90 - rng.uniform(0, 800) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(20)
    ]
    # Adjacent groups in this line are just inside or just outside the 300 m clustering radius of each other.
    borderline_points = [
        point
        for step in range(8)
        for point in generate_points(
            15, -5, 60 + step * (300 + 4 * step) * DEGREES_PER_METRE, 20
        )
    ]
    points = (
        hotspot_points
        + sub_metre_points
        + dense_points
        + sparse_points
        + antimeridian_points
        + polar_points
        + borderline_points
    )
    return {
        f"{index:04d}": point
        for index, point in enumerate(rng.sample(points, len(points)))
    }


@pytest.fixture
def points(spark, positions):
    invalid_rows = [
        ("zero", 0.0, 0.0),
        ("half", 10.0, None),
        ("nan", float("nan"), 10.0),
        ("beyond", 10.0, 370.0),
    ]
    rows = [
        (key, *map(float, position)) for key, position in positions.items()
    ] + invalid_rows
    return select_valid_points(
        create_local_df(spark, rows, "id string, latitude double, longitude double")
    )


def test_nearest_neighbours_match_brute_force(points, positions):
    expected = [
        (key, rank, neighbour_id, distance_m)
        for key, neighbours in brute_force.find_neighbours_within(
            positions, 2_000
        ).items()
        for rank, (distance_m, neighbour_id) in enumerate(neighbours[:3], 1)
    ]
    assert_same_rows(find_nearest_neighbours(points, count=3, within_m=2_000), expected)


@pytest.mark.parametrize("light_cube", [2, density.LIGHT_CUBE])
def test_density_clusters_match_brute_force(points, positions, monkeypatch, light_cube):
    monkeypatch.setattr(density, "LIGHT_CUBE", light_cube)
    neighbours_by_key = brute_force.find_neighbours_within(positions, 300)
    adjacency = {
        key: {neighbour_id for _, neighbour_id in neighbours}
        for key, neighbours in neighbours_by_key.items()
    }
    core_ids = {key for key in adjacency if len(adjacency[key]) >= 2}
    clusters = brute_force.components(
        (core_id, neighbour_id)
        for core_id in core_ids
        for neighbour_id in adjacency[core_id] & core_ids | {core_id}
    )
    expected = [
        (
            key,
            key in core_ids,
            min(
                (clusters[core_id] for core_id in (adjacency[key] | {key}) & core_ids),
                default=None,
            ),
        )
        for key in adjacency
    ]
    assert_same_rows(
        density.cluster_by_density(points, near_m=300, min_neighbours=2), expected
    )
