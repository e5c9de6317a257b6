"""Tests that merges on the large-table code path produce the same rows while shuffling few of them."""

import random

import pytest

from snaplake import BREWERIES
from snaplake.jobs import silver
from snaplake.operators import sieve
from snaplake.operators.merge import build_change_filter
from snaplake.sources import table as table_module
from snaplake.sources.scratch import materialize
from tests import brute_force
from tests.builders import (
    day,
    listing,
    live,
    make_records_df,
    make_snapshot_df,
    make_stored_df,
    tombstone,
    uuid,
)
from tests.comparison import assert_same_rows
from tests.traffic import BULK_BYTES, bulky, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_small_tables")


def test_change_filter_selects_only_merge_candidate_keys(spark):
    unchanged_rows = [live(1), live(1), tombstone(2)]
    candidate_rows = [
        live(3),
        live(4),
        tombstone(4),
        live(5, address_1="A"),
        live(6),
        tombstone(7),
        live(None),
    ]
    incoming_records = [
        listing(1),
        listing(4),
        listing(5, address_2="A"),
        *map(listing, (6, 6, 7, 8, None)),
    ]
    records = make_snapshot_df(spark, *incoming_records)
    stored = make_stored_df(spark, *unchanged_rows, *candidate_rows)
    filter_candidates = build_change_filter(
        records, stored, BREWERIES, materialize
    ).caught
    ids = records.select("id").union(stored.select("id"))
    assert {row.id for row in filter_candidates(ids).collect()} == {
        None,
        *map(uuid, range(3, 9)),
    }


@pytest.mark.usefixtures("low_hot_key_threshold")
def test_merges_match_reference_when_change_filter_is_saturated(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    rng, keys = random.Random(0), [None, *range(200)]

    def make_random_rows(row_factory, count):
        return [
            row_factory(
                rng.choice(keys), state=rng.choice([None, "", "a/b", *["North"] * 9])
            )
            for _ in range(count)
        ]

    unchanged_keys = range(200, 400)
    table = [
        *make_random_rows(live, 200),
        *make_random_rows(tombstone, 40),
        *(live(key, state="Calm") for key in unchanged_keys),
    ]
    lake.silver.replace(make_stored_df(spark, *table))
    unchanged_files = {
        file for file in lake.silver.read().inputFiles() if "state=Calm" in file
    }
    for run_number in (1, 2):
        records = [
            *make_random_rows(listing, 300),
            *(
                listing(key, state="Calm")
                for key in (*unchanged_keys, unchanged_keys[0])
            ),
        ]
        silver.merge_snapshot(
            lake, make_records_df(spark, records), day(run_number), ["record_id"]
        )
        table = brute_force.reference_merge(table, records, day(run_number))
    assert_same_rows(lake.silver.read(), [row.values() for row in table])
    assert unchanged_files < set(lake.silver.read().inputFiles())


def test_unchanged_rows_are_shuffled_only_during_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(table_module, "VERSIONS_PER_COMPACTION", 2)
    lake.silver.replace(
        make_stored_df(
            spark, *(live(number, name=bulky(number)) for number in range(200))
        )
    )

    def merge_and_check_counts(run_number):
        records = make_records_df(
            spark,
            [
                listing(number, name=bulky(number))
                for number in range(run_number, 200 + run_number)
            ],
        )
        counts = silver.merge_snapshot(lake, records, day(run_number), ["record_id"])
        assert counts == silver.MergeCounts(
            1, 0, 1, 0, stored_rows=200 + run_number, live_rows=200
        )

    assert (
        measure_shuffle_bytes(spark, lambda: merge_and_check_counts(1))
        < 0.2 * 200 * BULK_BYTES
    )
    merge_and_check_counts(2)
    assert (lake.silver.read().count(), len(lake.silver.read().inputFiles())) == (
        202,
        1,
    )
