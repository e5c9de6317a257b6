"""Tests that physical plans scale: few shuffles, pruned scans, and no Python UDFs or single-partition stages."""

import re

import pytest

from snaplake import BREWERIES
from snaplake.operators.marts import live_counts
from snaplake.operators.merge import merge
from snaplake.operators.paging import build_feed_plans, build_page_requests
from snaplake.operators.snapshots import get_first_run
from snaplake.plans import discover_queries
from snaplake.plans.inputs import load_first_snapshot, load_table
from snaplake.sources.recorded import RecordedSource
from tests.comparison import get_final_plan

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin|SinglePartition"
)


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_merge_uses_one_join_and_one_shuffle_per_side(spark, small_tables):
    snapshot_df, run_at = load_first_snapshot(spark, small_tables)
    plan = get_final_plan(
        merge(
            snapshot_df,
            load_table(spark, small_tables, "silver_breweries"),
            BREWERIES,
            run_at,
        )
    )
    assert (plan.count("Join"), count_shuffles(plan)) == (1, 2)
    assert "EqualTo(run_at," in plan
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)


def test_live_counts_prunes_columns_and_pushes_down_filter(spark, small_tables):
    plan = get_final_plan(
        live_counts(load_table(spark, small_tables, "silver_breweries"), ["state"])
    )
    assert get_scanned_columns(plan) == [{"state", "deleted_at"}]
    assert "PushedFilters: [IsNull(deleted_at)]" in plan


def test_absence_spells_scans_only_key_and_run_timestamp(spark, small_tables):
    assert get_scanned_columns(
        get_final_plan(discover_queries()["absence_spells"](spark, small_tables))
    ) == [{"run_at", "id"}]


def test_fetch_pushes_page_range_down_to_response_log(spark, small_tables):
    responses_df = load_table(spark, small_tables, "api_responses")
    requests_df = build_page_requests(
        build_feed_plans(load_table(spark, small_tables, "bronze_metadata")),
        first=2,
        last=7,
    )
    fetched_df = RecordedSource(responses_df).fetch(
        get_first_run(responses_df), requests_df, "pages"
    )
    assert "GreaterThanOrEqual(page,2), LessThanOrEqual(page,7)" in get_final_plan(
        fetched_df
    )


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("absence_spells", 1),
        ("approx_field_cardinality", 1),
        ("field_change_log", 1),
        ("gold_count_history", 3),
        ("group_transitions", 2),
        ("late_record_corrections", 1),
        ("lookup_by_key_set", 1),
        ("monthly_listing_flow", 2),
        ("null_quality_checks", 1),
        ("observed_schema", 2),
        ("page_shift_audit", 2),
    ],
)
def test_queries_stay_within_shuffle_limit(spark, small_tables, name, most_shuffles):
    plan = get_final_plan(discover_queries()[name](spark, small_tables))
    assert count_shuffles(plan) <= most_shuffles
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
