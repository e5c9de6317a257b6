"""Tests for validating published runs and merging them into the silver table. Malformed input is synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from snaplake import BREWERIES, Lake, RecordSchema, Settings
from snaplake.errors import MassDeleteError, SchemaDriftError
from snaplake.jobs import maintenance, silver
from snaplake.operators.merge import merge
from snaplake.session import create_local_df
from tests.builders import (
    make_page_body,
    day,
    land_run,
    listing,
    live,
    make_records_df,
    make_snapshot_df,
    make_stored_df,
    tombstone,
    uuid,
)
from tests.comparison import assert_same_rows


def test_initial_load_uses_published_run_and_quarantines_rejected_records(lake):
    assert silver.sync(lake) is None
    land_run(
        lake,
        day(1),
        make_page_body(listing(1, name="early"), listing(None)),
        make_page_body(listing(1, name="late")),
    )
    land_run(lake, day(2), make_page_body(listing(2)), publish=False)
    assert silver.sync(lake) == silver.MergeCounts(
        1, 0, 0, 0, stored_rows=1, live_rows=1
    )
    assert_same_rows(
        lake.silver.read(),
        [live(1, name="late", created_at=day(1), updated_at=day(1)).values()],
    )
    quarantined_df = lake.landed(day(1), "quarantine").read().select("name", "reason")
    assert_same_rows(quarantined_df, [("early", "superseded"), ("Hop", "null_id")])


def test_sync_skips_write_for_rerun_or_unchanged_snapshot(spark, lake):
    lake.silver.replace(make_stored_df(spark, tombstone(2)))
    land_run(lake, day(1), make_page_body(listing(1)))
    assert silver.sync(lake) == silver.sync(lake)
    land_run(lake, day(2), make_page_body(listing(1)))
    assert not silver.sync(lake).changed
    assert (
        len(list(Path(lake.silver.root).glob("write=*")))
        == lake.silver.version_number()
        == 2
    )


def test_older_runs_are_skipped_after_no_op_merge(spark, lake):
    for day_number, records in (
        (1, [listing(1)]),
        (2, [listing(1, name="Old"), listing(2)]),
        (3, [listing(1)]),
    ):
        land_run(
            lake, day(day_number), make_page_body(*records), publish=day_number != 2
        )
        counts = silver.sync(lake)
    assert not counts.changed and silver.sync(lake) == counts
    assert silver.salvage(lake, day(2)) is None
    assert (
        silver.backfill(lake, make_records_df(spark, [listing(1)], [listing(2)])) == 0
    )
    assert lake.silver.version_number() == 1


def test_merge_never_caches_and_initial_load_skips_join(spark, lake, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", Mock(side_effect=AssertionError)
    )
    monkeypatch.setattr(silver, "match", match_spy := Mock(wraps=silver.match))
    for day_number in (1, 2):
        land_run(lake, day(day_number), make_page_body(listing(day_number)))
        assert silver.sync(lake).changed and match_spy.call_count == day_number - 1


def test_backfill_and_merge_support_composite_key_partitioned_by_one_key_column(
    spark, tmp_path
):
    schema = RecordSchema(
        {"shop": "VARCHAR", "sku": "BIGINT", "price": "DOUBLE"}, ("shop", "sku")
    )
    lake = Lake(spark, str(tmp_path), Settings(schema, partition_by=["shop"], marts={}))
    rows = [
        ("a", 1, 1.0, day(1)),
        ("b", 1, 2.0, day(1)),
        ("a", None, 3.0, day(1)),
        ("a", 1, 4.0, day(2)),
    ]
    records_df = create_local_df(
        spark, rows, "shop string, sku bigint, price double, run_at timestamp_ntz"
    )
    assert silver.backfill(lake, records_df, order=["price"]) == 2
    silver.merge_snapshot(
        lake,
        create_local_df(spark, [("a", 1, 4.0), ("c", 1, 5.0)], schema.record_type()),
        day(3),
    )
    assert_same_rows(
        lake.silver.read().drop("created_at"),
        [
            ("a", 1, 4.0, day(2), None),
            ("b", 1, 2.0, day(2), day(2)),
            ("c", 1, 5.0, day(3), None),
        ],
    )


def test_single_drift_error_lists_run_and_table_violations(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1)).drop("deleted_at"))
    land_run(lake, day(1), make_page_body(listing(1, rating=4)))
    with pytest.raises(
        SchemaDriftError, match="(?s)added 'rating'.*stored table: missing 'deleted_at'"
    ):
        silver.sync(lake)
    assert lake.silver.version_number() == 1
    assert lake.landed(day(1), "faults").read().count() == 2


def test_large_violation_set_is_fully_stored_and_exposed_on_error(lake):
    extra_fields = {f"field_{index}": 1 for index in range(10_050)}
    land_run(lake, day(1), make_page_body(listing(1, latitude="north", **extra_fields)))
    with pytest.raises(SchemaDriftError, match="10050 added") as exc_info:
        silver.sync(lake)
    violations_table = lake.landed(day(1), "faults")
    assert (exc_info.value.counts, exc_info.value.location) == (
        {"added": 10_050, "type_mismatch": 1},
        violations_table.root,
    )
    assert {violation.field_name for violation in exc_info.value.faults} == {
        "latitude",
        *extra_fields,
    }
    assert (
        violations_table.read().count() == 10_051 and len(str(exc_info.value)) < 10_000
    )


def test_run_without_pages_is_rejected_and_deletes_nothing(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1)))
    land_run(lake, day(1))
    with pytest.raises(SchemaDriftError):
        silver.sync(lake)
    assert_same_rows(lake.silver.read(), [live(1).values()])


def test_corrupt_table_is_not_treated_as_initial_load(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1)))
    next(Path(lake.silver.root).rglob("*.parquet")).write_bytes(b"not parquet at all")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        silver.merge_snapshot(lake, make_snapshot_df(spark, listing(2)), day(1))
    assert lake.silver.version_number() == 1


def test_snapshot_exceeding_delete_threshold_is_rejected(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Settings(max_delete_share=0.25))
    lake.silver.replace(
        make_stored_df(spark, *map(live, range(4)), *map(tombstone, range(4, 9)))
    )
    with pytest.raises(MassDeleteError, match="lacks 2 of 4"):
        silver.merge_snapshot(
            lake, make_snapshot_df(spark, *map(listing, range(2, 20))), day(1)
        )
    assert (
        silver.merge_snapshot(
            lake, make_snapshot_df(spark, *map(listing, range(3))), day(2)
        ).deleted_rows
        == 1
    )


def test_allowed_addition_is_compared_only_in_runs_that_contain_it(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Settings(allowed_additions={"rating": "DOUBLE"}))
    lake.silver.replace(make_stored_df(spark, live(1), live(2)))
    land_run(lake, day(1), make_page_body(listing(1, rating=4), listing(2)))
    silver.sync(lake)
    land_run(
        lake, day(2), make_page_body(listing(1, name="New"), listing(2), listing(3))
    )
    silver.sync(lake)
    land_run(lake, day(3), make_page_body(listing(1, rating="good")))
    with pytest.raises(SchemaDriftError, match="type_mismatch 'rating'"):
        silver.sync(lake)
    assert_same_rows(
        lake.silver.read().select("id", "rating", "updated_at"),
        [(uuid(1), 4.0, day(2)), (uuid(2), None, day(0)), (uuid(3), None, day(2))],
    )


def test_salvage_upserts_valid_records_idempotently_and_deletes_nothing(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1), tombstone(2), live(3)))
    land_run(
        lake,
        day(1),
        make_page_body(listing(2, rating=1), listing(3, name=5)),
        "<html>",
        publish=False,
    )
    assert silver.salvage(lake, day(1)) == silver.MergeCounts(
        0, 0, 0, 1, stored_rows=3, live_rows=3
    )
    assert not silver.salvage(lake, day(1)).changed
    assert_same_rows(
        lake.landed(day(1), "quarantine").read().select("verdict"),
        [("bad_type",), ("unreadable_page",)],
    )


def test_salvaged_run_can_be_fully_merged_but_older_run_is_skipped(spark, lake):
    land_run(lake, day(2), make_page_body(listing(1)), publish=False)
    silver.salvage(lake, day(2))
    assert (
        silver.merge_snapshot(lake, make_snapshot_df(spark, listing(3)), day(1)) is None
    )
    assert (
        silver.merge_snapshot(
            lake, make_snapshot_df(spark, listing(1), listing(2)), day(2)
        ).live_rows
        == 2
    )


def test_backfill_skips_already_applied_runs(spark, lake):
    runs = [
        [listing(1, name="A")],
        [listing(1, name="B")],
        [listing(1, name="B"), listing(2)],
    ]
    assert [
        silver.backfill(lake, make_records_df(spark, *runs[:run_count]))
        for run_count in (2, 3, 3)
    ] == [2, 1, 0]
    assert_same_rows(
        lake.silver.read().select("id", "updated_at"),
        [(uuid(1), day(2)), (uuid(2), day(3))],
    )


def test_rewriting_only_changed_partitions_matches_full_merge(spark, lake):
    stored_df = make_stored_df(
        spark,
        live(1, state="Same"),
        tombstone(2, state="Same"),
        live(3, state=""),
        live(4, state=None),
    )
    snapshot_df = make_snapshot_df(
        spark, listing(1, state="Same"), listing(3, state="Moved")
    )
    lake.silver.replace(stored_df)
    files_before = set(lake.silver.read().inputFiles())
    assert_same_rows(
        silver.merge_changed_partitions(lake, snapshot_df, day(1)),
        [
            ("Same", 2, 2, "untouched"),
            ("", 1, 0, "removed"),
            ("Moved", 0, 1, "created"),
            (None, 1, 1, "rewritten"),
        ],
    )
    assert_same_rows(
        lake.silver.read(),
        merge(snapshot_df, stored_df, BREWERIES, day(1)).drop("change_type"),
    )
    assert [
        Path(path).parent.name
        for path in files_before & set(lake.silver.read().inputFiles())
    ] == ["state=Same"]


def test_clean_text_ignores_whitespace_only_changes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Settings(clean_text=True))
    silver.backfill(
        lake, make_records_df(spark, [listing(1, name="Old  Hop", state=" North")])
    )
    assert not silver.merge_snapshot(
        lake, make_snapshot_df(spark, listing(1, name=" Old Hop ")), day(2)
    ).changed
    assert_same_rows(lake.silver.read().select("name", "state"), [("Old Hop", "North")])


def test_preview_returns_changes_for_drifted_run_without_writing(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1), live(2)))
    land_run(
        lake, day(1), make_page_body(listing(1, rating=4), listing(3), 7), "<html>"
    )
    changes_df = silver.preview(lake, day(1)).select("id", "change_type")
    assert_same_rows(changes_df, [(uuid(2), "deleted"), (uuid(3), "new")])
    assert lake.silver.version_number() == 1


def test_undone_merge_is_not_reapplied_and_next_run_uses_restored_table(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1), tombstone(2)))
    land_run(lake, day(1), make_page_body(listing(2)))
    silver.sync(lake)
    silver.undo_merge(lake)
    assert silver.sync(lake) is None
    assert_same_rows(lake.silver.read(), [live(1).values(), tombstone(2).values()])
    assert not silver.merge_snapshot(
        lake, make_snapshot_df(spark, listing(1)), day(2)
    ).changed


def test_undo_by_run_accepts_only_last_merged_run_and_is_idempotent(spark, lake):
    for day_number in (1, 2):
        silver.merge_snapshot(
            lake, make_snapshot_df(spark, listing(day_number)), day(day_number)
        )
    with pytest.raises(ValueError, match="not the last"):
        silver.undo_merge(lake, day(1))
    for _ in range(2):
        silver.undo_merge(lake, day(2))
    assert (lake.silver.version_number(), lake.silver.read().count()) == (3, 1)


def test_undoing_initial_load_leaves_empty_table(spark, lake):
    silver.merge_snapshot(lake, make_snapshot_df(spark, listing(1)), day(1))
    silver.undo_merge(lake)
    assert silver.read_current_rows(lake).isEmpty()


def test_undo_never_restores_purged_rows(spark, lake):
    silver.merge_snapshot(lake, make_snapshot_df(spark, listing(1), listing(2)), day(1))
    maintenance.purge(lake, make_snapshot_df(spark, listing(1)))
    with pytest.raises(ValueError, match="no merge"):
        silver.undo_merge(lake)


@pytest.mark.usefixtures("low_hot_key_threshold")
def test_hot_key_detection_runs_once_across_consecutive_merges(
    spark, lake, monkeypatch
):
    find_hot_keys_spy = Mock(wraps=silver.find_hot_keys)
    monkeypatch.setattr(silver, "find_hot_keys", find_hot_keys_spy)
    lake.silver.replace(
        make_stored_df(spark, *[live(1)] * 3, *[live(None)] * 3, live(2))
    )
    for day_number in (1, 2):
        counts = silver.merge_snapshot(
            lake,
            make_snapshot_df(spark, listing(1, name=str(day_number))),
            day(day_number),
        )
        assert (counts.updated_rows, counts.stored_rows) == (3, 7)
    assert (find_hot_keys_spy.call_count, len(lake.silver.mark("hot_keys"))) == (1, 2)

    lake.silver.replace(make_stored_df(spark, live(1)))
    silver.merge_snapshot(lake, make_snapshot_df(spark, listing(2)), day(3))
    assert (find_hot_keys_spy.call_count, lake.silver.mark("hot_keys")) == (2, [])
