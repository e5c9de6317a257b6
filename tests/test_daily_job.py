"""Integration tests for the bronze, silver and gold stages, including recovery from a crash at any point."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from snaplake import Lake, Settings
from snaplake.errors import RunRejectedError
from snaplake.jobs import daily, gold, plain
from snaplake.plans.daily import daily_refresh_restart
from snaplake.sources.lake import POINTER_PATH, SILVER_TABLE
from snaplake.sources.recorded import RecordedSource
from tests.builders import (
    Interruption,
    make_page_body,
    day,
    listing,
    live,
    make_responses_df,
    make_feed_responses,
    make_snapshot_df,
    make_stored_df,
    tombstone,
)
from tests.comparison import assert_same_rows, to_multiset

NO_RETRIES = daily.StageRetryPolicy(count=0)


def test_failed_stage_leaves_downstream_tables_unchanged(spark, lake):
    responses = [
        *make_feed_responses(make_page_body(listing(1)), run_at=day(1)),
        *make_feed_responses("", run_at=day(2)),
        *make_feed_responses(make_page_body(listing(2, rating=5)), run_at=day(3)),
    ]
    source = RecordedSource(make_responses_df(spark, responses))
    outcomes = [
        daily.refresh(lake, source, day(day_number), retries=NO_RETRIES)
        for day_number in (1, 2, 3, 1)
    ]
    assert outcomes == ["refreshed", "bronze_failed", "silver_refused", "skipped"]
    assert (lake.silver.version_number(), lake.gold("location").version_number()) == (
        1,
        1,
    )
    assert_same_rows(
        daily.read_refresh_log(lake),
        [
            (day(1), "refreshed", 0, "location", "North", 1),
            (day(1), "refreshed", 0, "brewery_type", "micro", 1),
            (day(2), "bronze_failed", None, None, None, None),
            (day(3), "silver_refused", None, None, None, None),
        ],
    )


def test_failed_run_can_be_rerun(spark, lake):
    responses = make_feed_responses(
        make_page_body(listing(1)), make_page_body(listing(2))
    )
    for available_responses, expected_outcome in (
        (responses[:-1], "bronze_failed"),
        (responses, "refreshed"),
    ):
        source = RecordedSource(make_responses_df(spark, available_responses))
        assert (
            daily.refresh(lake, source, day(1), retries=NO_RETRIES) == expected_outcome
        )
    assert_same_rows(
        daily.read_refresh_log(lake).select("outcome", "total_count"),
        [("refreshed", 2)] * 2,
    )


def test_crash_before_each_commit_causes_no_data_loss_or_duplicates(spark, lake):
    before = [live(1), live(2), tombstone(3)]
    after = [
        live(1, state="South", updated_at=day(1)),
        tombstone(2, updated_at=day(1), deleted_at=day(1)),
        tombstone(3),
    ]
    lake.silver.replace(make_stored_df(spark, *before))
    source = RecordedSource(
        make_responses_df(
            spark, make_feed_responses(make_page_body(listing(1, state="South")))
        )
    )
    failed_commits = []

    def fail_once(name):
        if name not in failed_commits:
            failed_commits.append(name)
            raise Interruption(name)

    outcome = None
    while outcome is None:
        try:
            outcome = daily.refresh(
                Lake(spark, lake.root, before_commit=fail_once),
                source,
                day(1),
                retries=NO_RETRIES,
            )
        except Interruption:
            assert to_multiset(lake.silver.read()) in [
                to_multiset(row.values() for row in rows) for rows in (before, after)
            ]

    assert outcome == "refreshed"
    assert {POINTER_PATH, SILVER_TABLE, "gold/location", "gold/brewery_type"} < set(
        failed_commits
    )
    assert_same_rows(lake.silver.read(), [row.values() for row in after])
    assert_same_rows(
        gold.counts(lake), [("location", "South", 1), ("brewery_type", "micro", 1)]
    )
    assert daily.read_refresh_log(lake).count() == 2


@pytest.mark.parametrize(
    ("error", "expected_calls"), [(Interruption, 3), (RunRejectedError, 1)]
)
def test_retries_failures_twice_but_never_rejections(error, expected_calls):
    calls = []

    def failing_stage():
        calls.append(error)
        raise error

    with pytest.raises(error):
        daily.StageRetryPolicy(delay=0).run(failing_stage)
    assert len(calls) == expected_calls


def test_unchanged_snapshot_is_logged_without_rewriting_tables(spark, lake):
    for day_number in (1, 2, 2):
        daily.refresh_from_snapshot(
            lake, make_snapshot_df(spark, listing(1)), day(day_number)
        )
    merge_log_df = daily.read_merge_log(lake).select(
        "run_at", "new_rows", "stored_rows", "rewritten"
    )
    assert_same_rows(merge_log_df, [(day(1), 1, 1, True), (day(2), 0, 1, False)])
    assert [
        table.version_number()
        for table in (lake.silver, *map(lake.gold, lake.settings.marts))
    ] == [1, 1, 1]


def test_refresh_reuses_unchanged_partitions_and_updates_gold_incrementally(
    spark, lake, monkeypatch
):
    stored_rows = [
        live(1, state="Same"),
        live(2),
        live(2, name="Copy"),
        live(None),
        tombstone(3, state=None),
    ]
    lake.silver.replace(make_stored_df(spark, *stored_rows))
    gold.publish(lake)
    files_before = set(lake.silver.read().inputFiles())
    page = make_page_body(
        listing(1, state="Same"),
        listing(2, state=""),
        listing(3, brewery_type=None),
        listing(4),
    )
    with monkeypatch.context() as patch:
        patch.setattr(gold, "live_counts", Mock(side_effect=AssertionError))
        daily.refresh(
            lake,
            RecordedSource(make_responses_df(spark, make_feed_responses(page))),
            day(1),
            retries=NO_RETRIES,
        )
    assert [
        Path(path).parent.name
        for path in files_before & set(lake.silver.read().inputFiles())
    ] == ["state=Same"]
    assert [
        len(lake.gold(mart).read().inputFiles()) for mart in lake.settings.marts
    ] == [1, 1]
    incremental_counts = gold.counts(lake).collect()
    gold.publish(lake)
    assert_same_rows(incremental_counts, gold.counts(lake))


def test_restart_query_is_interrupted_at_all_three_failure_points(
    spark, small_tables, caplog
):
    daily_refresh_restart(spark, small_tables)
    failed_commits = [
        str(record.args[0])
        for record in caplog.records
        if record.msg.startswith("Stopped before")
    ]
    assert failed_commits == [POINTER_PATH, SILVER_TABLE, "gold/brewery_type"]


def test_plain_parquet_paths_expose_only_current_table_versions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Settings(publish_plain=True))
    states = [None, "", "01", "__HIVE_DEFAULT_PARTITION__"]
    daily.refresh_from_snapshot(
        lake,
        make_snapshot_df(
            spark, *(listing(i, state=state) for i, state in enumerate(states))
        ),
        day(1),
    )
    assert_same_rows(
        spark.read.parquet(plain.silver_path(lake)).select("state"), zip(states)
    )
    lake.silver.replace(make_stored_df(spark, live(1)))
    assert plain.publish(lake) and not plain.publish(lake)
    assert_same_rows(spark.read.parquet(plain.silver_path(lake)), [live(1).values()])
    assert Path(plain.gold_path(lake, "location")).is_file()
    assert_same_rows(
        spark.read.parquet(plain.gold_path(lake, "location")), [("North", 1)]
    )
