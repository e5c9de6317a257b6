"""Tests for diffing a snapshot against the stored table and merging the changes."""

import pytest

from snaplake import BREWERIES, RecordSchema
from snaplake.jobs import silver
from snaplake.operators.merge import diff_snapshot, merge
from snaplake.operators.snapshots import build_snapshot, find_null_or_duplicate_keys
from tests.builders import (
    day,
    frame,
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

THEN, NOW = day(0), day(1)
OUTCOME_COLUMNS = (
    "id",
    "change_type",
    "name",
    "created_at",
    "updated_at",
    "deleted_at",
)

# Each case is (stored row, snapshot record, expected change type, name and audit timestamps after the merge).
MERGE_CASES = [
    (None, listing(1, name="A"), ("new", "A", NOW, NOW, None)),
    (live(2, name="B"), listing(2, name="B"), ("unchanged", "B", THEN, THEN, None)),
    (live(3, name="C"), listing(3, name="C2"), ("updated", "C2", THEN, NOW, None)),
    (live(4, name="D"), listing(4, name=None), ("updated", None, THEN, NOW, None)),
    (live(5, name=None), listing(5, name=""), ("updated", "", THEN, NOW, None)),
    (live(6, name=None), listing(6, name=None), ("unchanged", None, THEN, THEN, None)),
    (live(7, name="G"), None, ("deleted", "G", THEN, NOW, NOW)),
    (
        tombstone(8, name="H"),
        listing(8, name="H"),
        ("reinserted", "H", THEN, NOW, None),
    ),
    (
        tombstone(9, name="I"),
        listing(9, name="I2"),
        ("reinserted", "I2", THEN, NOW, None),
    ),
    (tombstone(10, name="J"), None, ("still_deleted", "J", THEN, THEN, THEN)),
    (
        live(11, name="K", created_at=None),
        listing(11, name="K "),
        ("updated", "K ", None, NOW, None),
    ),
    (live(None, name="L"), None, ("deleted", "L", THEN, NOW, NOW)),
]


@pytest.fixture
def stored(spark):
    return make_stored_df(spark, *(row for row, _, _ in MERGE_CASES if row))


@pytest.fixture
def snapshot(spark):
    return make_snapshot_df(spark, *(record for _, record, _ in MERGE_CASES if record))


def test_merge_applies_each_change_type(snapshot, stored):
    expected = [
        ((row or record)["id"], *outcome) for row, record, outcome in MERGE_CASES
    ]
    assert_same_rows(
        merge(snapshot, stored, BREWERIES, NOW).select(*OUTCOME_COLUMNS), expected
    )


def test_merge_snapshot_returns_change_and_table_counts(lake, snapshot, stored):
    lake.silver.replace(stored)
    counts = silver.merge_snapshot(lake, snapshot, NOW)
    assert_same_rows(
        lake.silver.read(), merge(snapshot, stored, BREWERIES, NOW).drop("change_type")
    )
    assert (
        counts.new_rows,
        counts.updated_rows,
        counts.deleted_rows,
        counts.reinserted_rows,
    ) == (1, 4, 2, 2)
    assert (counts.stored_rows, counts.live_rows) == (12, 9)


def test_merge_is_idempotent(snapshot, stored):
    merged = merge(snapshot, stored, BREWERIES, NOW).drop("change_type")
    assert_same_rows(
        merge(snapshot, merged, BREWERIES, day(2)).drop("change_type"), merged
    )


def test_diff_returns_snapshot_values_and_one_flag_per_change_type(snapshot, stored):
    flagged_types = ("new", "deleted", "reinserted", "updated")
    expected = [
        (
            (row or record)["id"],
            record and record["name"],
            *(change_type == flag for flag in flagged_types),
        )
        for row, record, (change_type, *_) in MERGE_CASES
        if change_type != "unchanged"
    ]
    flag_columns = [f"__{flag}_record" for flag in flagged_types]
    assert_same_rows(
        diff_snapshot(snapshot, stored, BREWERIES).select("id", "name", *flag_columns),
        expected,
    )


def test_partial_snapshot_does_not_delete_missing_keys(snapshot, stored):
    merged = merge(snapshot, stored, BREWERIES, NOW, delete_absent=False)
    assert_same_rows(
        merged.filter("deleted_at IS NOT NULL").select("id", "deleted_at"),
        [(uuid(10), THEN)],
    )


def test_diff_detects_value_moved_to_adjacent_column(spark):
    changes = diff_snapshot(
        make_snapshot_df(spark, listing(1, address_2="x")),
        make_stored_df(spark, live(1, address_1="x")),
        BREWERIES,
    )
    assert changes.first().change_type == "updated"


def test_diff_treats_nans_and_signed_zeros_as_unchanged(spark):
    snapshot = make_snapshot_df(
        spark, listing(1, latitude=float("nan"), longitude=-0.0)
    )
    assert diff_snapshot(
        snapshot,
        make_stored_df(spark, live(1, latitude=float("nan"), longitude=0.0)),
        BREWERIES,
    ).isEmpty()


def test_stored_rows_with_duplicate_keys_are_classified_independently(spark):
    stored = make_stored_df(spark, live(1), live(1), live(1, name="Old"), tombstone(1))
    changes = merge(make_snapshot_df(spark, listing(1)), stored, BREWERIES, NOW).select(
        "change_type"
    )
    assert_same_rows(
        changes, [("unchanged",), ("unchanged",), ("updated",), ("reinserted",)]
    )


def test_merge_supports_custom_schema_with_composite_key(spark):
    schema = RecordSchema(
        {"site": "BIGINT", "tap": "VARCHAR", "open": "BOOLEAN"}, keys=("site", "tap")
    )
    stored = frame(
        spark,
        [{"site": 1, "tap": "a", "open": True}, {"site": 1, "open": True}],
        schema.stored_type(),
    )
    snapshot = frame(
        spark,
        [{"site": 1, "tap": "a", "open": False}, {"site": 2, "tap": "a"}],
        schema.record_type(),
    )
    assert_same_rows(
        merge(snapshot, stored, schema, NOW).select(*schema.names, "change_type"),
        [(1, "a", False, "updated"), (1, None, True, "deleted"), (2, "a", None, "new")],
    )


def test_keeps_last_record_per_key_and_reports_null_or_duplicate_keys(spark):
    records = make_records_df(
        spark,
        [listing(1, name="first"), listing(None), listing(2), listing(1, name=None)],
    )
    assert_same_rows(
        build_snapshot(records, BREWERIES).select("id", "name"),
        [(uuid(1), None), (uuid(2), "Hop")],
    )
    key_violations = find_null_or_duplicate_keys(
        records, BREWERIES.keys, ["record_id"]
    ).select("record_id", "reason")
    assert_same_rows(key_violations, [(0, "superseded"), (1, "null_id"), (3, None)])


def test_finds_rare_duplicate_keys_without_full_shuffle(spark):
    records = make_records_df(
        spark, [listing(number % 199, name=bulky(number)) for number in range(200)]
    )

    def assert_duplicates_found():
        assert [
            row.id
            for row in find_null_or_duplicate_keys(
                records, ["id"], ["record_id"]
            ).collect()
        ] == [uuid(0)] * 2

    assert (
        measure_shuffle_bytes(spark, assert_duplicates_found) < 0.2 * 200 * BULK_BYTES
    )
