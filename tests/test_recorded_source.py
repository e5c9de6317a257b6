"""Tests for serving page requests from a log of synthetic responses."""

import pytest

from snaplake.session import create_local_df
from snaplake.settings import PER_PAGE, SORT_BY
from snaplake.sources.recorded import RecordedSource
from tests.builders import day, make_response, make_responses_df, make_feed_responses
from tests.comparison import assert_same_rows, get_final_plan


def fetch_three_pages(spark, responses, wanted="pages"):
    feed_ids = {row["feed_id"] for row in responses}
    rows = [
        (feed_id, page, PER_PAGE, SORT_BY) for feed_id in feed_ids for page in (1, 2, 3)
    ]
    requests_df = create_local_df(
        spark, rows, "feed_id bigint, page int, per_page int, sort_by string"
    )
    return RecordedSource(make_responses_df(spark, responses)).fetch(
        day(1), requests_df, wanted
    )


def test_fetch_does_not_sort_bodies_of_pages_logged_once(spark):
    plan = get_final_plan(
        fetch_three_pages(spark, make_feed_responses("[1]", "[2]", ""))
    )
    assert not [line for line in plan.splitlines() if "Sort" in line and "body" in line]
    assert "ShuffledHashJoin" in plan


@pytest.mark.parametrize("wanted", ["pages", "records"])
def test_fetch_returns_first_success_per_page_until_feed_stops(spark, wanted):
    retried = [
        make_response(1, "[0]", http_status=500),
        *[make_response(1, "[1]", attempt=2)] * 3,
        make_response(1, "", attempt=3),
    ]
    truncated = [
        make_response(2, None),
        make_response(2, "[2]", attempt=2),
        make_response(3, "[3]"),
    ]
    failing = [
        make_response(1, "[4]", feed_id=2),
        make_response(2, "[5]", feed_id=2, attempt=6),
        make_response(3, "[6]", feed_id=2),
    ]
    assert_same_rows(
        fetch_three_pages(spark, [*retried, *truncated, *failing], wanted),
        [
            (1, 1, True, 2, "[1]", False),
            (1, 2, True, 1, None, True),
            (2, 1, True, 1, "[4]", False),
            (2, 2, False, 5, None, True),
        ],
    )
