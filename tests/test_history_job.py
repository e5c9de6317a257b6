"""Tests for incremental updates to the history table."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from snaplake import BREWERIES
from snaplake.jobs import history
from snaplake.operators.history import versions
from snaplake.operators.snapshots import RunCalendar
from tests.builders import (
    Interruption,
    day,
    with_commit_failure,
    listing,
    make_records_df,
)
from tests.comparison import assert_same_rows, get_final_plan

RUNS = [
    [listing(1), listing(2), listing(3, name=None)],
    [listing(1), listing(2, name="early"), listing(2, name=""), listing(3, name=None)],
    [listing(1), listing(2), listing(4)],
    [listing(None)],
    [listing(3, name=None), listing(2)],
]


@pytest.mark.parametrize(
    "steps", [(1, 2, 3, 4, 5), (0, 2, 2, 5)], ids=["daily", "irregular"]
)
def test_incremental_history_matches_full_recompute(spark, lake, steps):
    added_counts = [
        history.record_versions(lake, make_records_df(spark, *RUNS[:num_runs]))
        for num_runs in steps
    ]
    assert sum(added_counts) == len(RUNS)
    records = make_records_df(spark, *RUNS)
    assert_same_rows(
        history.get_history_table(lake).read(),
        versions(records, BREWERIES, RunCalendar.of(records)),
    )


def test_closed_versions_are_not_rewritten(spark, lake):
    history.record_versions(lake, make_records_df(spark, *RUNS[:2]))
    files_before = set(history.get_history_table(lake).read().inputFiles())
    history.record_versions(lake, make_records_df(spark, *RUNS[:3]))
    retained_files = files_before & set(
        history.get_history_table(lake).read().inputFiles()
    )
    assert [Path(path).parent.name for path in retained_files] == [
        "valid_to=20240303-000000"
    ]


def test_closed_partitions_are_pruned_even_after_failed_commit(
    spark, lake, monkeypatch
):
    history.record_versions(lake, make_records_df(spark, *RUNS[:3]))
    for closed_file in Path(history.get_history_table(lake).root).glob(
        "*/valid_to=2*/*.parquet"
    ):
        # Corrupt the file so that any attempt to read it fails.
        closed_file.write_bytes(b"not parquet at all")
    with pytest.raises(Interruption):
        history.record_versions(
            with_commit_failure(lake, "silver/versions"), make_records_df(spark, *RUNS)
        )
    monkeypatch.setattr(
        history, "continue_versions", spy := Mock(wraps=history.continue_versions)
    )
    history.record_versions(lake, make_records_df(spark, *RUNS))
    assert re.search(
        r"PartitionFilters: \[[^]]*valid_to", get_final_plan(spy.call_args.args[0])
    )
    assert_same_rows(
        history.get_history_table(lake).read(valid_to=[None]).select("version_no"),
        [(2,), (4,)],
    )


def test_read_records_as_of_returns_point_in_time_snapshot(spark, lake):
    history.record_versions(lake, make_records_df(spark, *RUNS))
    for day_number, records in enumerate([[], *RUNS, RUNS[-1]]):
        snapshot = {record["id"]: record.values() for record in records if record["id"]}
        assert_same_rows(
            history.read_records_as_of(lake, day(day_number)), snapshot.values()
        )
