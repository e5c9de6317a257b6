"""Tests for planning page requests from feed metadata. Malformed bodies are synthetic."""

from snaplake.operators.paging import build_feed_plans, build_page_requests
from snaplake.plans.inputs import TABLE_SCHEMAS
from tests.builders import day, frame
from tests.comparison import assert_same_rows


def plans_of(spark, *bodies):
    rows = [
        {"run_at": day(1), "feed_id": feed_id, "body": body}
        for feed_id, body in enumerate(bodies)
    ]
    return build_feed_plans(frame(spark, rows, TABLE_SCHEMAS["bronze_metadata"]))


def test_page_requests_cover_total_record_count(spark):
    plans_df = plans_of(
        spark,
        '{"total": 0}',
        '{"total": 1}',
        '{"total": 200, "per_page": 50}',
        '{"total": "0201"}',
    )
    assert_same_rows(
        build_page_requests(plans_df).drop("run_at"),
        [
            (1, 1, 200, "id:asc", 1),
            (2, 1, 200, "id:asc", 200),
            (3, 1, 200, "id:asc", 200),
            (3, 2, 200, "id:asc", 1),
        ],
    )


def test_total_must_be_non_negative_integer_or_digit_string(spark):
    invalid_totals = [
        "-1",
        "2.5",
        "true",
        "null",
        '""',
        '"1e3"',
        '" 5"',
        '"5\\n"',
        '"٥"',
        "[5]",
        '"' + "9" * 30 + '"',
    ]
    invalid_bodies = [
        "",
        "<html>",
        '{"total": 5',
        '{"total": 5} x',
        '[{"total": 5}]',
        '{"Total": 5}',
        '{"a": {"total": 5}}',
    ]
    plans_df = plans_of(
        spark, *invalid_bodies, *(f'{{"total": {total}}}' for total in invalid_totals)
    )
    assert_same_rows(
        plans_df.select("total", "planned_pages").distinct(), [(None, None)]
    )


def test_large_feed_is_planned_without_gaps(spark):
    requests_df = build_page_requests(plans_of(spark, '{"total": 5000001}'))
    totals = requests_df.selectExpr(
        "count(*)", "count(DISTINCT page)", "max(page)", "sum(expected_records)"
    ).first()
    assert totals == (25_001, 25_001, 25_001, 5_000_001)
