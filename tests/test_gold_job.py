"""Tests for publishing gold counts and exporting live (non-deleted) rows."""

import json
from pathlib import Path

import pytest

from snaplake import BREWERIES
from snaplake.jobs import gold, silver
from snaplake.jobs.export import export_pages
from snaplake.operators.merge import match
from tests.builders import (
    day,
    listing,
    live,
    make_snapshot_df,
    make_stored_df,
    tombstone,
    uuid,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def published(spark, lake):
    rows = [
        live(1, state=None),
        live(2, state="b"),
        live(3, state="B"),
        live(None, state="b"),
        tombstone(4),
    ]
    lake.silver.replace(make_stored_df(spark, *rows))
    gold.publish(lake)
    return lake


def test_each_gold_table_is_one_file_and_report_sorts_nulls_last(published):
    assert [
        len(published.gold(mart).read().inputFiles())
        for mart in published.settings.marts
    ] == [1, 1]
    assert published.gold("location").read().columns == ["state", "total_count"]
    assert gold.sort_by_group_columns(
        published.gold("location").read(), ["state"]
    ).collect() == [("B", 1), ("b", 2), (None, 1)]
    assert gold.report(published).collect() == [
        ("brewery_type", "micro", 4, 1),
        ("location", "B", 1, 1),
        ("location", "b", 2, 2),
        ("location", None, 1, 3),
    ]


def test_publish_is_skipped_only_when_silver_is_unchanged(spark, published):
    assert gold.publish(published, skip_unchanged=True) == []
    published.silver.replace(make_stored_df(spark, live(1)))
    assert gold.publish(published, skip_unchanged=True) == ["location", "brewery_type"]
    assert_same_rows(
        gold.counts(published), [("location", "North", 1), ("brewery_type", "micro", 1)]
    )


def test_apply_changes_is_idempotent_and_drops_empty_groups(spark, published):
    snapshot_df = make_snapshot_df(
        spark, listing(1, state=None), listing(2, state=None), listing(4), listing(5)
    )
    matches = match(snapshot_df, published.silver.read(), BREWERIES)
    for _ in range(2):
        gold.apply_changes(published, matches, day(1))
    assert ("location", "b", 2, 0, 2, 0) in gold.read_applied_deltas(
        published, day(1)
    ).collect()
    expected = [
        ("location", None, 2),
        ("location", "North", 2),
        ("brewery_type", "micro", 4),
    ]
    assert_same_rows(gold.counts(published), expected)


def test_apply_changes_skips_changes_covered_by_full_recompute(spark, published):
    snapshot_df = make_snapshot_df(spark, listing(5))
    matches = match(snapshot_df, published.silver.read(), BREWERIES)
    silver.merge_snapshot(published, snapshot_df, day(1))
    gold.publish(published)
    gold.apply_changes(published, matches, day(1))
    assert_same_rows(
        gold.counts(published), [("location", "North", 1), ("brewery_type", "micro", 1)]
    )


def test_export_paginates_live_records_by_id(spark, tmp_path):
    records = [
        listing(i, name=f'"{i}"\né', latitude=i / 7) for i in (0, 1, 1, 2, 3, 4, 5)
    ]
    stored_df = make_stored_df(
        spark,
        *(live(None, **record) for record in reversed(records)),
        tombstone(9),
        live(None),
    )
    page_index_df = export_pages(
        stored_df, BREWERIES, str(tmp_path), per_page=2, pages_per_file=3
    )
    files = sorted(Path(tmp_path, "pages").glob("*/*.txt"))
    pages = [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert [file.parent.name for file in files] == ["first_page=1", "first_page=4"]
    assert pages == [records[start : start + 2] for start in range(0, 7, 2)]
    assert json.loads(Path(tmp_path, "metadata.json").read_text())["total"] == 7
    assert page_index_df.filter("page = 2").first() == (2, 2, uuid(1), uuid(2))
