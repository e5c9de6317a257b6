"""Tests for the similarity join and graph algorithms against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from snaplake.operators import similarity
from snaplake.operators.duplicates import (
    POSTAL_AREA_COLUMNS,
    cluster_by_contact,
    find_similar_names,
)
from snaplake.operators.graph import connected_components, find_roots
from snaplake.plans.duplicates import duplicate_candidates
from snaplake.plans.inputs import load_last_snapshot
from snaplake.session import create_local_df
from tests import brute_force
from tests.builders import listing, make_snapshot_df, uuid
from tests.comparison import assert_same_rows

# Covers UTF-8 characters of one to four bytes.
ALPHABET = "ab é酒\U0001f37a"


def add_random_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    ("small_bucket", "tile_rows"), [(1, 2), (1_000, 1_000)], ids=["crowded", "roomy"]
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, small_bucket, tile_rows
):
    monkeypatch.setattr(similarity, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(similarity, "TILE_ROWS", tile_rows)
    rng = Random(0)
    base_names = [
        "a",
        "酒b\U0001f37a",
        "aaaaaaa",
        "old ale works",
        "bold ale works",
        "été ale works",
    ]
    rows = [
        (key, rng.randrange(2), add_random_typos(rng, rng.choice(base_names)))
        for key in range(200)
    ]
    distances = [
        (a[0], b[0], brute_force.edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    names_df = create_local_df(spark, rows, "id int, area int, name string")
    pairs_df = similarity.find_similar_pairs(
        names_df, "id", ["area"], "name", max_edits=2
    )
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= 2])


def test_similarity_join_distinguishes_texts_with_long_common_prefix(spark):
    rng = Random(0)
    infixes = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 7))) for _ in range(150)]
    rows = [
        (key, 0, "ale works " * 300 + infix + " and company")
        for key, infix in enumerate(infixes)
    ]
    distances = [
        (a, b, brute_force.edit_distance(infixes[a], infixes[b]))
        for a, b in combinations(range(len(infixes)), 2)
    ]
    names_df = create_local_df(spark, rows, "id int, area int, name string")
    pairs_df = similarity.find_similar_pairs(
        names_df, "id", ["area"], "name", max_edits=2
    )
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= 2])


def test_normalized_names_are_compared_within_complete_postal_areas(spark):
    area = {"country": "Isle", "city": "Port", "postal_code": "1"}
    snapshot_df = make_snapshot_df(
        spark,
        listing(1, name="Hop Hall", **area),
        listing(2, name=" HOP   hall", **area | {"city": "port "}),
        listing(3, name="Höp Halls", **area),
        listing(4, name="Hop Hall", **area | {"postal_code": "2"}),
        *(listing(i, name="Hop Hall", **area | {"postal_code": " "}) for i in (5, 6)),
        *(listing(i, name="", **area) for i in (7, 8)),
    )
    expected = [(uuid(1), uuid(2), 0), (uuid(1), uuid(3), 2), (uuid(2), uuid(3), 2)]
    assert_same_rows(find_similar_names(snapshot_df), expected)


def test_duplicate_candidates_match_brute_force_on_sample_tables(spark, medium_tables):
    names_by_area = defaultdict(dict)
    for key, *texts in load_last_snapshot(
        spark, medium_tables, "name", *POSTAL_AREA_COLUMNS
    ).collect():
        name, *area = (
            " ".join(filter(None, (text or "").lower().split(" "))) for text in texts
        )
        if name and all(area):
            names_by_area[tuple(area)][key] = name
    distances = [
        (left, right, brute_force.edit_distance(names[left], names[right]))
        for names in names_by_area.values()
        for left, right in combinations(sorted(names), 2)
    ]
    assert_same_rows(
        duplicate_candidates(spark, medium_tables),
        [pair for pair in distances if pair[2] <= 2],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    path_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(299, leaf) for leaf in range(100, 299)]
    random_edges = [tuple(rng.sample(range(300, 500), 2)) for _ in range(100)]
    edges = path_edges + star_edges + random_edges * 2
    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert_same_rows(components_df, brute_force.components(edges).items())


def test_clusters_link_transitively_by_phone_and_address_ignoring_placeholders(spark):
    address = {"country": "Isle", "city": "Port", "postal_code": "1"}
    snapshot_df = make_snapshot_df(
        spark,
        listing(3, phone="(555) 010-0200"),
        listing(2, phone="5550100200", street="1  QUAY", **address),
        listing(1, phone="0000000", street="1 Quay", **address),
        listing(4, phone="0000000", street="", **address),
        listing(5, street="", **address),
    )
    expected = [
        *((uuid(i), uuid(1), 3) for i in (1, 2, 3)),
        (uuid(4), uuid(4), 1),
        (uuid(5), uuid(5), 1),
    ]
    assert_same_rows(cluster_by_contact(snapshot_df), expected)


@pytest.mark.parametrize("length", [0, 1, 8, 21])
def test_find_roots_resolves_chains_of_any_length(spark, length):
    nodes = range(1, length + 1)
    edges_df = create_local_df(
        spark, [(node, node - 1) for node in nodes], "node int, parent int"
    )
    assert_same_rows(find_roots(edges_df), [(node, 0, node) for node in nodes])
