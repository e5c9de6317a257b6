"""Tests for landing and publishing bronze runs. The malformed response bodies are synthetic."""

import json
from pathlib import Path

import pytest

from snaplake.jobs import archive, bronze
from snaplake.plans.bronze import bronze_ingest, bronze_live_fetch
from snaplake.sources.lake import POINTER_PATH
from snaplake.sources.recorded import RecordedSource
from tests.builders import (
    Interruption,
    make_page_body,
    day,
    with_commit_failure,
    listing,
    make_pages_df,
    make_response,
    make_responses_df,
    make_feed_responses,
    uuid,
)
from tests.comparison import assert_same_rows
from tests.traffic import BULK_BYTES, bulky, measure_shuffle_bytes


def ingest(lake, responses, run_at=day(1), **options):
    return bronze.ingest(
        lake,
        RecordedSource(make_responses_df(lake.spark, responses)),
        run_at,
        **options,
    )


def landed_pages(lake):
    return lake.pages(day(1)).select("page", "body")


def test_complete_run_lands_raw_pages_and_advances_pointer(lake):
    assert ingest(
        lake,
        [*make_feed_responses("[ 1,\n2 ]", "<html>"), make_response(3, "past the end")],
    )
    assert_same_rows(landed_pages(lake), [(1, "[ 1,\n2 ]"), (2, "<html>")])
    assert lake.landed(day(1), "metadata").read().first().body == '{"total": 400}'
    assert json.loads(Path(lake.root, POINTER_PATH).read_text()) == {
        "last_run_directory": "20240302-000000"
    }


def test_any_failed_feed_leaves_pointer_unchanged(lake):
    lake.publish(day(0))
    responses = [
        *make_feed_responses("[]", "é", feed_id=1, attempt=5),
        *make_feed_responses("[]", "", "[]", feed_id=2),
        *make_feed_responses(None, feed_id=3),
        *make_feed_responses("[]", "[]", feed_id=4)[:2],
        make_response(2, "[]", feed_id=4, attempt=6),
        make_response(0, "<html>", feed_id=5),
    ]
    assert not ingest(lake, responses)
    assert lake.published_run() == day(0)
    assert_same_rows(
        lake.landed(day(1), "report")
        .read()
        .select("feed_id", "outcome", "landed_pages", "landed_bytes"),
        [
            (1, "complete", 2, 4),
            (2, "truncated", 1, 2),
            (3, "empty_first_page", 0, 0),
            (4, "request_failed", 1, 2),
            (5, "bad_metadata", 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("bodies", "published"),
    [(["[1]", "[2]"], True), (["[1]", ""], False), (["[1]", "[]"], False), ([], False)],
    ids=["whole", "truncated", "page without records", "total of zero"],
)
def test_strict_run_requires_records_on_every_planned_page(lake, bodies, published):
    assert ingest(lake, make_feed_responses(*bodies), strict=True) == published
    assert lake.published_run() == (day(1) if published else None)


def test_resumed_run_fetches_only_missing_pages(lake):
    assert not ingest(lake, make_feed_responses("first try", "lost", "lost")[:2])
    assert ingest(lake, make_feed_responses("second try", "second try", "second try"))
    assert_same_rows(
        landed_pages(lake), [(1, "first try"), (2, "second try"), (3, "second try")]
    )


@pytest.mark.parametrize(
    "cut_short", ["", "[]", "[2, "], ids=["empty", "no records", "cut off"]
)
def test_retry_completes_truncated_strict_run(lake, cut_short):
    assert not ingest(lake, make_feed_responses("[1]", cut_short, "[1]"), strict=True)
    assert ingest(lake, make_feed_responses("[2]", "[2]", "[2]"), strict=True)
    assert_same_rows(landed_pages(lake), [(1, "[1]"), (2, "[2]"), (3, "[2]")])
    assert_same_rows(
        lake.landed(day(1), "report").read().select("tries", "attempts"), [(2, 5)]
    )


def test_response_bodies_are_written_once(spark, lake):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    assert ingest(lake, make_feed_responses("[1]", "[2]"))
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    assert spark.read.parquet(lake.landed(day(1), "pages").root).count() == 2


def test_crash_before_pointer_commit_does_not_duplicate_pages(lake):
    with pytest.raises(Interruption):
        ingest(with_commit_failure(lake, POINTER_PATH), make_feed_responses("[1]"))
    assert lake.published_run() is None
    assert ingest(lake, make_feed_responses("[2]"))
    assert_same_rows(landed_pages(lake), [(1, "[1]")])


def test_feed_with_inflated_total_stops_after_a_few_batches(lake, monkeypatch):
    monkeypatch.setattr(bronze, "FIRST_WAVE_PAGES", 2)
    pages = make_feed_responses("1", "2", "3", "", "5")[1:]
    assert ingest(lake, [make_response(0, json.dumps({"total": 10**15})), *pages])
    assert_same_rows(landed_pages(lake), [(1, "1"), (2, "2"), (3, "3")])


def test_pointer_never_moves_backward(lake):
    for run_at in (day(1), day(3), day(2)):
        lake.publish(run_at)
    assert lake.published_run() == day(3)


def test_http_fetch_matches_response_log_join(spark, small_tables):
    fetched_df = bronze_live_fetch(spark, small_tables)
    assert_same_rows(fetched_df.drop("attempts"), bronze_ingest(spark, small_tables))
    assert fetched_df.filter("attempts <= landed_pages").isEmpty()


def test_recompacting_overwrites_only_that_run(spark, lake):
    first_run_df = make_pages_df(spark, make_page_body(listing(1), 5), run_at=day(1))
    archive.compact(
        lake,
        first_run_df.union(
            make_pages_df(spark, make_page_body(listing(2)), "<html>", run_at=day(2))
        ),
    )
    archive.compact(
        lake, make_pages_df(spark, make_page_body(listing(3)), run_at=day(2))
    )
    assert_same_rows(
        archive.read_archive(lake).select("run_at", "verdict", "id"),
        [
            (day(1), "ok", uuid(1)),
            (day(1), "not_object", None),
            (day(2), "ok", uuid(3)),
        ],
    )
    assert lake.by_run(archive.QUARANTINE_TABLE).read().first().raw_text == "5"


def test_landing_shuffles_recorded_bodies_once(spark, lake, tmp_path):
    responses = [
        *make_feed_responses(*(make_page_body(bulky(i)) for i in range(200))),
        *make_feed_responses("[1]", "[]", "[1]", feed_id=2),
    ]
    request_param_exprs = (
        "IF(page = 0, 0, 200) AS per_page",
        f"IF(page = 0, '', '{lake.settings.sort_by}') AS sort_by",
    )
    make_responses_df(spark, responses).selectExpr(
        "*", *request_param_exprs
    ).write.parquet(str(tmp_path / "log"))
    source = RecordedSource(spark.read.parquet(str(tmp_path / "log")))
    assert (
        measure_shuffle_bytes(
            spark, lambda: bronze.land(lake, source, day(1), strict=True)
        )
        < 1.5 * 200 * BULK_BYTES
    )
    assert landed_pages(lake).count() == 201
