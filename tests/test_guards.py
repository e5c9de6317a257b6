"""Tests that every merge path rejects snapshots that match the schema but fail data quality checks."""

import pytest

from snaplake import BREWERIES, Lake, Settings
from snaplake.errors import MassDeleteError, NullValuesError
from snaplake.jobs import guards, silver
from snaplake.plans.inputs import load_table
from snaplake.plans.silver import guarded_backfill
from tests import brute_force
from tests.builders import (
    day,
    listing,
    live,
    make_records_df,
    make_snapshot_df,
    make_stored_df,
    tombstone,
)
from tests.comparison import assert_same_rows

MERGE_FUNCTIONS = [silver.merge_snapshot, silver.merge_changed_partitions]
STORED_ROWS = [*map(live, range(4)), tombstone(4), tombstone(None)]


@pytest.fixture
def guarded(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path),
        Settings(max_delete_share=0.25, never_null=["name"], never_all_null=["state"]),
    )
    lake.silver.replace(make_stored_df(spark, *STORED_ROWS))
    return lake


@pytest.mark.parametrize("merge", MERGE_FUNCTIONS)
def test_null_values_error_lists_all_violating_fields(spark, guarded, merge):
    snapshot = make_snapshot_df(
        spark,
        listing(0, name=None, state=None),
        listing(1, state=None),
        listing(2, state=None),
    )
    with pytest.raises(
        NullValuesError,
        match="name is null in 1 of 3 records and state is null in 3 of 3",
    ):
        merge(guarded, snapshot, day(1))
    assert guarded.silver.version_number() == 1


@pytest.mark.parametrize("merge", MERGE_FUNCTIONS)
def test_rejects_snapshot_exceeding_delete_threshold(spark, guarded, merge):
    with pytest.raises(MassDeleteError, match="lacks 2 of 4"):
        merge(
            guarded, make_snapshot_df(spark, listing(0), listing(1, state=None)), day(1)
        )
    assert guarded.silver.version_number() == 1


def test_delete_share_at_threshold_passes_despite_float_rounding(spark, tmp_path):
    assert 29 > 0.29 * 100
    lake = Lake(spark, str(tmp_path), Settings(max_delete_share=0.29))
    guards.check_limits(
        lake, make_snapshot_df(spark), day(1), would_delete=29, live_rows=100
    )


def test_rejected_run_records_every_violation(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path), Settings(max_delete_share=0.25, never_null=["name"])
    )
    lake.silver.replace(make_stored_df(spark, live(1), live(2)))
    with pytest.raises(MassDeleteError, match="lacks 1 of 2.*name is null"):
        silver.merge_snapshot(
            lake, make_snapshot_df(spark, listing(1, name=None)), day(1)
        )
    assert (
        lake.by_run(guards.REJECTED_RUNS_TABLE).read().count(),
        lake.silver.version_number(),
    ) == (2, 1)


def test_backfill_skips_rejected_runs_and_validates_against_last_accepted_run(
    spark, guarded
):
    runs = [
        [listing(0), listing(4)],
        [
            listing(0, name=None),
            listing(0, name="Renamed"),
            listing(1),
            listing(2),
            listing(None, name=None),
        ],
        [listing(number, state=None) for number in range(9)],
        [listing(None)],
        [listing(0), listing(1, state=None), listing(2), listing(5)],
        [listing(0, name=None), listing(1), listing(2), listing(5)],
    ]
    assert [
        silver.backfill(guarded, make_records_df(spark, *runs)) for _ in range(2)
    ] == [2, 0]
    expected = brute_force.reference_merge(
        brute_force.reference_merge(STORED_ROWS, runs[1], day(2)), runs[4], day(5)
    )
    assert_same_rows(guarded.silver.read(), [row.values() for row in expected])
    assert_same_rows(
        guarded.by_run(guards.REJECTED_RUNS_TABLE).read(),
        [
            (day(1), "The snapshot lacks 3 of 4 live keys"),
            (day(3), "In the snapshot, state is null in 9 of 9 records"),
            (day(4), "The snapshot lacks 3 of 3 live keys"),
            (day(6), "In the snapshot, name is null in 1 of 4 records"),
        ],
    )


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_guarded_backfill_matches_reference_merge_of_valid_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = [
        row.asDict()
        for row in load_table(spark, data_dir, "silver_breweries").collect()
    ]
    records = load_table(spark, data_dir, "snapshot_records").orderBy(
        "run_at", "record_id"
    )
    live_rows = [row for row in table if row["deleted_at"] is None]
    required_fields = {
        name
        for name in BREWERIES.payload
        if any(row[name] is not None for row in live_rows)
    }
    runs, rejected_count = {}, 0
    for row in records.drop("record_id", "feed_id", "loaded_at").collect():
        record = row.asDict()
        runs.setdefault(record.pop("run_at"), {})[row.id] = record
    for run_at, records_by_id in runs.items():
        records_by_id.pop(None, None)
        live_ids = {
            row["id"] for row in table if row["id"] and row["deleted_at"] is None
        }
        populated_fields = {
            name
            for record in records_by_id.values()
            for name, value in record.items()
            if value is not None
        }
        if (
            len(live_ids - records_by_id.keys()) * 10 <= len(live_ids)
            and required_fields <= populated_fields
        ):
            table = brute_force.reference_merge(
                table, list(records_by_id.values()), run_at
            )
        else:
            rejected_count += 1
    assert 0 < rejected_count < len(runs)
    assert_same_rows(guarded_backfill(spark, data_dir), [row.values() for row in table])


def test_rejects_run_with_all_null_sparse_field_unless_exempt(spark, tmp_path):
    stored = make_stored_df(
        spark, live(0, address_3="Back door"), *map(live, range(1, 200))
    )
    stored.write.parquet(str(tmp_path / "silver_breweries.parquet"))
    make_records_df(spark, list(map(listing, range(200)))).write.parquet(
        str(tmp_path / "snapshot_records.parquet")
    )
    assert_same_rows(guarded_backfill(spark, str(tmp_path)), stored)
    assert (
        guarded_backfill(spark, str(tmp_path), may_be_empty=["address_3"])
        .filter("address_3 IS NOT NULL")
        .isEmpty()
    )
