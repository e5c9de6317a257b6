"""Tests for manual updates and deletes by key, and for maintenance jobs on the stored table."""

from pathlib import Path

import pytest

from snaplake import BREWERIES
from snaplake.jobs import maintenance
from snaplake.operators.cleaning import count_integrity_violations
from snaplake.operators.keyed import (
    delete_by_keys,
    filter_by_keys,
    build_prefix_update,
    build_soft_delete_update,
    update_by_keys,
)
from snaplake.operators.merge import diff_snapshot
from snaplake.operators.ordering import get_ordered_slice
from snaplake.session import create_local_df
from snaplake.sources.lake import SILVER_TABLE
from tests.builders import (
    Interruption,
    day,
    with_commit_failure,
    listing,
    live,
    make_snapshot_df,
    make_stored_df,
    tombstone,
    uuid,
)
from tests.comparison import assert_same_rows

KEYS = BREWERIES.keys


def make_requests_df(spark, *requests):
    return create_local_df(spark, requests, "id string, request_kind string")


def test_duplicate_keys_do_not_fan_out_and_null_keys_do_not_match(spark):
    stored = make_stored_df(spark, live(1), tombstone(1), live(2), live(None))
    keys_df = make_requests_df(
        spark, (uuid(1), None), (uuid(1), None), (None, None), (uuid(2).upper(), None)
    )
    assert_same_rows(
        filter_by_keys(stored, keys_df, KEYS).select("id"), [(uuid(1),), (uuid(1),)]
    )
    assert_same_rows(
        delete_by_keys(stored, keys_df, KEYS).select("id"), [(uuid(2),), (None,)]
    )


def test_edits_on_key_slices_produce_all_four_change_types(spark):
    def make_slice_requests(df, offset, limit, request_kind=None):
        selected_rows = get_ordered_slice(df, KEYS, offset, limit, "position").collect()
        return make_requests_df(
            spark, *((row.id, request_kind) for row in selected_rows)
        )

    stored = make_stored_df(spark, *map(live, range(1, 21)))
    snapshot = make_snapshot_df(spark, *map(listing, range(1, 21)))
    edits = {
        "prefix": build_prefix_update({"name": "X_", "state": "Y_"}),
        "retire": build_soft_delete_update(day(1)),
    }
    stored = delete_by_keys(stored, make_slice_requests(stored, 0, 2), KEYS)
    stored = update_by_keys(
        stored, make_slice_requests(stored, 0, 2, "prefix"), KEYS, edits
    )
    snapshot = delete_by_keys(snapshot, make_slice_requests(stored, 5, 2), KEYS)
    stored = update_by_keys(
        stored, make_slice_requests(snapshot, 12, 3, "retire"), KEYS, edits
    )

    expected = {
        "new": (1, 2),
        "updated": (3, 4),
        "deleted": (8, 9),
        "reinserted": (15, 16, 17),
    }
    assert_same_rows(
        diff_snapshot(snapshot, stored, BREWERIES).select("change_type", "id"),
        [
            (change_type, uuid(number))
            for change_type, numbers in expected.items()
            for number in numbers
        ],
    )


def test_purge_rewrites_only_partitions_containing_the_key(spark, lake):
    lake.silver.replace(
        make_stored_df(
            spark, live(1), tombstone(1, state=None), live(2), live(3, state="Apart")
        )
    )
    files_before = set(lake.silver.read().inputFiles())
    for _ in range(2):
        maintenance.purge(lake, make_requests_df(spark, (uuid(1), "purge")))
    files_after = set(lake.silver.read().inputFiles())
    assert_same_rows(
        spark.read.parquet(*files_after).select("id"), [(uuid(2),), (uuid(3),)]
    )
    assert [Path(path).parent.name for path in files_before & files_after] == [
        "state=Apart"
    ]
    assert lake.silver.version_number() == 2


def test_each_edit_applies_once_and_moves_row_to_new_partition(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1, name=None)))
    requests = make_requests_df(
        spark, (uuid(1), "prefix"), (uuid(1), "prefix"), (uuid(1), "retire")
    )
    maintenance.apply_edit_requests(
        lake,
        requests,
        {
            "prefix": build_prefix_update({"name": "X_", "state": "Y_"}),
            "retire": build_soft_delete_update(day(3)),
        },
    )
    assert lake.silver.read(state=["North"]).isEmpty()
    assert_same_rows(
        lake.silver.read().select("name", "state", "deleted_at"),
        [(None, "Y_North", day(3))],
    )


def test_clean_text_normalizes_only_ascii_spaces_and_is_idempotent(spark, lake):
    city = "\tPort\N{NO-BREAK SPACE}"
    lake.silver.replace(
        make_stored_df(spark, live(1, name=" Hop   Hall ", city=city, state="  "))
    )
    assert [maintenance.clean_text(lake).first().cleaned_fields for _ in range(2)] == [
        2,
        0,
    ]
    assert_same_rows(
        lake.silver.read(state=[""]).select("name", "city"), [("Hop Hall", city)]
    )


def test_repair_deduplicates_by_key_and_quarantines_dropped_rows_once(spark, lake):
    latest_row = live(1, name="Newest", created_at=day(5), updated_at=day(4))
    lake.silver.replace(
        make_stored_df(
            spark,
            latest_row,
            latest_row,
            tombstone(1, name="Older", created_at=None),
            live(None),
        )
    )
    with pytest.raises(Interruption):
        maintenance.repair(with_commit_failure(lake, SILVER_TABLE))
    assert [maintenance.repair(lake).first().source_rows for _ in range(2)] == [3, 1]
    assert_same_rows(
        lake.silver.read(),
        [live(1, name="Newest", created_at=day(0), updated_at=day(5)).values()],
    )
    assert (
        count_integrity_violations(lake.silver.read(), KEYS)
        .filter("row_count > 0")
        .isEmpty()
    )
    assert_same_rows(
        lake.table(maintenance.REPAIR_QUARANTINE_TABLE)
        .read()
        .select("name", "reason", "copies"),
        [
            ("Newest", "superseded", 1),
            ("Older", "superseded", 1),
            ("Hop", "null_id", 1),
        ],
    )


def test_expire_tombstones_is_idempotent_after_partial_failure(spark, lake):
    expired_rows = [tombstone(1), tombstone(1), tombstone(None)]
    retained_rows = [live(2), tombstone(3, deleted_at=day(1))]
    lake.silver.replace(make_stored_df(spark, *expired_rows, *retained_rows))
    with pytest.raises(Interruption):
        maintenance.expire_tombstones(
            with_commit_failure(lake, SILVER_TABLE), cutoff=day(1)
        )
    for _ in range(2):
        maintenance.expire_tombstones(lake, cutoff=day(1))
    assert_same_rows(
        lake.table(maintenance.TOMBSTONE_ARCHIVE_TABLE).read(),
        [row.values() for row in expired_rows],
    )
    assert_same_rows(lake.silver.read(), [row.values() for row in retained_rows])
