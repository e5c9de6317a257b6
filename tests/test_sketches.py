"""Tests that sketch estimates stay within their stated error bounds, using DuckDB for the exact results."""

from datetime import timedelta

import pytest

from snaplake import BREWERIES
from snaplake.operators.bloom import BloomFilter
from snaplake.operators.sketches import (
    find_frequent_values,
    build_key_sketches,
    estimate_rolling_distinct,
)
from snaplake.plans import sketches
from tests.builders import day, listing, make_records_df
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_field_cardinalities_are_within_tolerance(spark, tables):
    sql_template = "SELECT run_at, '{0}', count({0}), count(DISTINCT {0}) FROM snapshot_records GROUP BY run_at"
    exact = (
        connect(tables)
        .sql(" UNION ALL ".join(map(sql_template.format, BREWERIES.names)))
        .fetchall()
    )
    expected = {
        (run_at, name): (
            non_null_count,
            approx_count(distinct_count) if non_null_count else 0,
        )
        for run_at, name, non_null_count, distinct_count in exact
    }
    assert {
        row[:2]: row[2:]
        for row in sketches.approx_field_cardinality(spark, tables).collect()
    } == expected


def test_weekly_distinct_ids_are_within_tolerance(spark, tables):
    exact = connect(tables).sql("""
        SELECT run_at, state, count(*), (
            SELECT count(DISTINCT id) FROM snapshot_records week
            WHERE week.state IS NOT DISTINCT FROM run.state
                AND week.run_at <= run.run_at AND week.run_at > run.run_at - INTERVAL 168 HOURS
        )
        FROM snapshot_records run WHERE id IS NOT NULL GROUP BY run_at, state
    """)
    expected = {
        (run_at, state): (row_count, approx_count(distinct_count))
        for run_at, state, row_count, distinct_count in exact.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in sketches.approx_weekly_distinct_ids(spark, tables).collect()
    } == expected


def test_rolling_window_excludes_lower_bound(spark):
    sketches_df = build_key_sketches(
        make_records_df(spark, [listing(1)], [listing(2)], [listing(3)]), "id", "state"
    )
    estimates_df = estimate_rolling_distinct(
        sketches_df, "state", timedelta(days=2)
    ).select("run_at", "distinct_estimate")
    assert_same_rows(estimates_df, [(day(1), 1), (day(2), 2), (day(3), 2)])


def test_age_quantiles_are_within_tolerance(spark, tables):
    exact = connect(tables).sql("""
        SELECT state, list(DATE '2024-03-01' - updated_at::DATE) FROM silver_breweries
        WHERE deleted_at IS NULL AND updated_at IS NOT NULL GROUP BY state
    """)
    ages_by_state = dict(exact.fetchall())
    for state, row_count, *estimates in sketches.approx_record_age_quantiles(
        spark, tables
    ).collect():
        ages = ages_by_state.pop(state)
        assert row_count == len(ages) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in ages
            assert sum(age < estimate for age in ages) <= (quantile + 0.01) * row_count
            assert sum(age <= estimate for age in ages) >= (quantile - 0.01) * row_count
    assert not ages_by_state


def test_frequent_value_counts_are_within_tolerance(spark, tables):
    result_rows = sketches.approx_frequent_values(spark, tables).collect()
    for name in ("name", "phone", "website_url", "city", "state"):
        exact = connect(tables).sql(
            f"SELECT {name}, count(*) FROM snapshot_records WHERE {name} NOT NULL GROUP BY 1"
        )
        counts = dict(exact.fetchall())
        tolerance = 0.001 * sum(counts.values())
        estimates = {
            row.field_value: row.count_estimate
            for row in result_rows
            if row.field_name == name
        }
        assert {
            value for value, count in counts.items() if count >= 2 * tolerance
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                counts[value] >= tolerance
                and abs(estimate - counts[value]) <= tolerance
            )


def test_finds_frequent_value_when_cardinality_far_exceeds_counter_count(spark):
    phone_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1100 = 1 THEN 'rarer' ELSE string(id) END AS phone"
    (frequent_row,) = find_frequent_values(
        spark.range(500_000).selectExpr(phone_expr), ["phone"], min_share=0.0015
    ).collect()
    assert frequent_row == ("phone", "", pytest.approx(1_000, abs=150))


def test_new_key_screen_has_no_false_negatives(spark, tables):
    exact = connect(tables).sql("""
        SELECT DISTINCT id, id IN (SELECT id FROM silver_breweries WHERE id IS NOT NULL) FROM snapshot_records
        WHERE id IS NOT NULL AND run_at = (SELECT max(run_at) FROM snapshot_records)
    """)
    is_stored = dict(exact.fetchall())
    maybe_stored = dict(sketches.approx_new_key_screen(spark, tables).collect())
    false_positive_flags = [
        maybe_stored[key] for key in is_stored if not is_stored[key]
    ]
    assert maybe_stored.keys() == is_stored.keys()
    assert all(maybe_stored[key] for key in is_stored if is_stored[key])
    assert sum(false_positive_flags) <= max(3, 0.02 * len(false_positive_flags))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom_filter = BloomFilter.build(spark.range(100_000), ["id"])
    assert bloom_filter.bits.count() * 64 < 3 * 100_000
    assert (
        100_000
        <= bloom_filter.screen(spark.range(200_000), "maybe").filter("maybe").count()
        < 100_100
    )
