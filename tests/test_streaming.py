"""Test that streaming jobs produce the same results with out-of-order rows and mid-batch failures."""

import random
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, expr

from snaplake.jobs import silver
from snaplake.plans.inputs import TABLE_SCHEMAS
from snaplake.sources.lake import SILVER_TABLE
from snaplake.streaming import alerts, key_requests, landing, records
from snaplake.streaming.batches import MicroBatch
from snaplake.streaming.playback import StreamInput
from tests.builders import (
    make_page_body,
    day,
    frame,
    with_commit_failure,
    listing,
    live,
    make_pages_df,
    make_records_df,
    make_response,
    make_responses_df,
    make_snapshot_df,
    make_stored_df,
    tombstone,
    uuid,
)
from tests.comparison import assert_same_rows


def run_available_now(job, lake, *sources, **options):
    job(
        lake,
        *(source.stream for source in sources),
        trigger={"availableNow": True},
        **options,
    ).awaitTermination()


def run_with_failure_and_replay(job, lake, table_name, *sources):
    """Process batch 0, fail batch 1 before it commits to ``table_name``, then restart the job to replay it."""
    for source in sources:
        source.deliver(0)
    run_available_now(job, lake, *sources)
    for source in sources:
        source.deliver(1)
    with pytest.raises(StreamingQueryException, match="Interruption"):
        run_available_now(job, with_commit_failure(lake, table_name), *sources)
    run_available_now(job, lake, *sources)


def split_into_two_batches(df, second_batch_condition):
    return StreamInput(df, expr(f"IF({second_batch_condition}, 1, 0)"))


def test_late_arriving_earlier_page_does_not_overwrite_later_page(spark, lake):
    # The third page is deliberately malformed synthetic data.
    pages_df = make_pages_df(
        spark,
        make_page_body(listing(1, name="A"), listing(2, name=5)),
        make_page_body(listing(1, name="B")),
        "<html>",
    )
    run_with_failure_and_replay(
        landing.ingest_pages,
        lake,
        landing.RECORDS_TABLE,
        split_into_two_batches(pages_df, "page <> 2"),
    )
    ingested_df = landing.read_ingested_records(lake).select(
        "id", "name", "page", "copies"
    )
    assert_same_rows(ingested_df, [(uuid(1), "B", 2, 2), (uuid(2), None, 1, 1)])
    assert_same_rows(
        lake.table(landing.QUARANTINE_TABLE).read().select("raw_text"), [("<html>",)]
    )


def test_page_upserts_have_bounded_write_amplification(spark, lake):
    for batch_id in range(20):
        landing.upsert_records(
            lake,
            MicroBatch(
                "page_ingest",
                batch_id,
                make_pages_df(spark, make_page_body(listing(batch_id))),
            ),
        )
    assert landing.read_ingested_records(lake).count() == 20
    assert spark.read.parquet(lake.by_run(landing.RECORDS_TABLE).root).count() <= 2 * 20


def test_alerts_use_rocksdb_state_store(spark, lake):
    source = split_into_two_batches(
        make_responses_df(spark, [make_response(1, "[]")]), "false"
    )
    source.deliver(0)
    run_available_now(alerts.watch_failures, lake, source)
    assert (
        "RocksDBStateStoreProvider"
        in Path(lake.root, "streams/request_alerts/offsets/0").read_text()
    )


def test_pages_can_arrive_before_metadata(spark, lake):
    metadata_rows = [
        {
            "run_at": day(1),
            "feed_id": feed_id,
            "landed_at": day(2),
            "body": f'{{"total": {total}}}',
        }
        for feed_id, total in ((1, 400), (2, 1), (3, 0))
    ]
    metadata_source = split_into_two_batches(
        frame(spark, metadata_rows, TABLE_SCHEMAS["bronze_metadata"]), "feed_id = 1"
    )
    pages_source = split_into_two_batches(
        make_pages_df(spark, "[]", "[]", "[]"), "page = 1"
    )
    run_with_failure_and_replay(
        landing.watch_completeness,
        lake,
        landing.PROGRESS_TABLE,
        metadata_source,
        pages_source,
    )
    assert_same_rows(
        landing.feed_progress(lake).drop("run_at"),
        [(1, 2, 3, True, day(2)), (2, 1, 0, False, None), (3, 0, 0, True, day(2))],
    )


def test_streaming_merge_applies_each_run_exactly_once(spark, lake):
    records_df = make_records_df(
        spark, [listing(1), listing(2)], [listing(2)], [listing(1)]
    )
    run_with_failure_and_replay(
        records.sync_continuously,
        lake,
        SILVER_TABLE,
        split_into_two_batches(records_df, "record_id > 1"),
    )
    records.merge_runs(lake, MicroBatch("silver_sync", 1, records_df))
    assert lake.silver.version_number() == 2
    assert_same_rows(
        lake.silver.read().select("id", "created_at", "updated_at", "deleted_at"),
        [(uuid(1), day(1), day(3), None), (uuid(2), day(1), day(3), day(3))],
    )


def test_change_events_are_appended_once_and_numbered_across_restarts(spark, lake):
    moved_listing = listing(1, name=None, state="South")
    records_df = make_records_df(
        spark,
        [listing(1)],
        [moved_listing],
        [listing(2)],
        [moved_listing],
        [listing(1, state="South")],
    )
    run_with_failure_and_replay(
        records.emit_change_events,
        lake,
        records.LAST_SEEN_TABLE,
        split_into_two_batches(records_df, "record_id > 1"),
    )
    assert_same_rows(
        records.read_emitted_events(lake),
        [
            (day(1), uuid(1), 1, "new", None),
            (day(2), uuid(1), 2, "updated", "name,state"),
            (day(3), uuid(2), 1, "new", None),
            (day(5), uuid(1), 3, "updated", "name"),
        ],
    )


def test_late_row_does_not_overwrite_newer_row(spark, lake):
    records_df = make_records_df(
        spark, [listing(1, state="Left"), listing(2, state=None)], [listing(1)]
    )
    run_with_failure_and_replay(
        records.count_continuously,
        lake,
        records.COUNTS_TABLE,
        split_into_two_batches(records_df, "record_id < 2"),
    )
    assert_same_rows(
        records.read_current_counts(lake),
        [
            ("location", "North", 1, 0),
            ("location", None, 0, 1),
            ("brewery_type", "micro", 1, 1),
        ],
    )


def test_counts_update_once_when_batch_fails_after_counts_commit(spark, lake):
    records_df = make_records_df(
        spark, [listing(1, state="Left"), listing(2)], [listing(1)]
    )
    run_with_failure_and_replay(
        records.count_continuously,
        lake,
        records.OBSERVATIONS_TABLE,
        split_into_two_batches(records_df, "record_id = 2"),
    )
    assert_same_rows(
        records.read_current_counts(lake),
        [("location", "North", 1, 1), ("brewery_type", "micro", 1, 1)],
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_incremental_counts_match_full_recount_after_every_batch(
    spark, lake, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(records, "BATCHES_PER_COMPACTION", 3)
    monkeypatch.setattr(records, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    choose = random.Random(max_broadcast_rows).choice
    all_rows = []
    for batch_id, run_days in enumerate([[], [1, 2], [1, 3], [2], [4, 1]]):
        batch_rows = [
            listing(
                choose([None, *range(6)]),
                state=choose([None, "", "A"]),
                run_at=day(run_day),
                record_id=record_id,
            )
            for record_id, run_day in enumerate(run_days * 3, len(all_rows))
        ]
        records.update_counts(
            lake,
            MicroBatch(
                "gold_counts",
                batch_id,
                frame(spark, batch_rows, TABLE_SCHEMAS["snapshot_records"]),
            ),
        )
        all_rows += batch_rows
        latest_rows = {
            row["id"]: row
            for row in sorted(all_rows, key=itemgetter("run_at"))
            if row["id"]
        }.values()
        latest_run_at = max((row["run_at"] for row in latest_rows), default=None)
        counts = Counter(
            (row["state"], row["run_at"] == latest_run_at) for row in latest_rows
        )
        expected = {
            ("location", state, counts[state, True], counts[state, False])
            for state, _ in counts
        }
        assert_same_rows(
            records.read_current_counts(lake).filter("mart = 'location'"), expected
        )


def test_earliest_retire_request_applies_even_if_it_arrives_last(spark, lake):
    lake.silver.replace(
        make_stored_df(
            spark, live(1), tombstone(2, deleted_at=day(9)), live(3), live(None)
        )
    )
    requests = [
        (1, "retire", 5),
        (3, "retire", 5),
        (1, "retire", 2),
        (2, "retire", 2),
        (3, "purge", 9),
    ]
    rows = [
        {
            "request_id": index,
            "id": uuid(key),
            "request_kind": kind,
            "requested_at": day(request_day),
        }
        for index, (key, kind, request_day) in enumerate(requests)
    ]
    source = split_into_two_batches(
        frame(spark, rows, TABLE_SCHEMAS["key_requests"]), "request_id > 1"
    )
    run_with_failure_and_replay(
        key_requests.apply_continuously, lake, SILVER_TABLE, source
    )
    actual_df = silver.read_current_rows(lake).select("id", "deleted_at")
    assert_same_rows(actual_df, [(uuid(1), day(2)), (uuid(2), day(9)), (None, None)])


def test_merge_can_run_after_streamed_key_requests(spark, lake):
    lake.silver.replace(make_stored_df(spark, live(1), live(2, state="South")))
    request = {"id": uuid(1), "request_kind": "retire", "requested_at": day(1)}
    key_requests.apply_requests(
        lake,
        MicroBatch(
            "key_requests", 0, frame(spark, [request], TABLE_SCHEMAS["key_requests"])
        ),
    )
    silver.merge_changed_partitions(
        lake, make_snapshot_df(spark, listing(1), listing(2, state="South")), day(2)
    )
    assert_same_rows(
        lake.silver.read(),
        [live(1, updated_at=day(2)).values(), live(2, state="South").values()],
    )


def test_duplicate_attempt_is_counted_once_per_window(spark, lake):
    attempts_df = make_responses_df(
        spark,
        [
            make_response(1, None, http_status=None),
            make_response(2, "[]"),
            make_response(3, "[]"),
        ],
    )
    source = StreamInput(
        attempts_df, explode(expr("IF(page = 1, array(0, 1), array(1))"))
    )
    run_with_failure_and_replay(
        alerts.watch_failures, lake, alerts.WINDOW_COUNTS_TABLE, source
    )
    assert_same_rows(
        alerts.get_current_alerts(lake).drop("window_start", "window_end"),
        [(3, 1, 1, True)] * 2,
    )


@pytest.mark.parametrize(("max_delay", "windows"), [(None, 6), ("1 day", 4)])
def test_late_attempts_are_dropped_only_when_max_delay_is_set(
    spark, lake, max_delay, windows
):
    attempts = [
        make_response(page, "[]", requested_at=day(request_day))
        for page, request_day in enumerate((8, 9, 1))
    ]
    source = StreamInput(make_responses_df(spark, attempts), col("page"))
    for batch_id in range(3):
        source.deliver(batch_id)
        run_available_now(alerts.watch_failures, lake, source, max_delay=max_delay)
    assert alerts.get_current_alerts(lake).count() == windows
