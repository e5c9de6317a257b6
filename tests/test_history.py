"""Tests for snapshot history operators, checked against a sequential pure-Python reference merge."""

from hypothesis import given, settings
from hypothesis import strategies as st

from snaplake import BREWERIES
from snaplake.operators import history
from snaplake.operators.merge import merge
from snaplake.operators.snapshots import RunCalendar, build_snapshot
from tests import brute_force
from tests.builders import day, listing, live, make_records_df, make_stored_df, uuid
from tests.comparison import assert_same_rows

keys = st.sampled_from([None, 1, 2, 3, 4])
names = st.sampled_from([None, "", "A"])
timestamp_strategy = st.sampled_from([None, day(-1), day(0)])
snapshot_strategy = st.lists(
    st.builds(listing, keys, name=names), min_size=1, max_size=6
)
snapshot_series_strategy = st.lists(snapshot_strategy, min_size=2, max_size=6)
tables = st.lists(
    st.builds(
        live,
        keys,
        name=names,
        created_at=timestamp_strategy,
        updated_at=timestamp_strategy,
        deleted_at=timestamp_strategy,
    ),
    max_size=8,
)

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def make_calendar(runs):
    return RunCalendar(tuple(day(run_number) for run_number in range(1, len(runs) + 1)))


@hypothesis_settings
@given(records=snapshot_strategy, table=tables)
def test_single_merge_matches_reference(spark, records, table):
    snapshot = build_snapshot(make_records_df(spark, records), BREWERIES)
    merged = merge(snapshot, make_stored_df(spark, *table), BREWERIES, day(1)).drop(
        "change_type"
    )
    assert_same_rows(
        merged,
        [row.values() for row in brute_force.reference_merge(table, records, day(1))],
    )


@hypothesis_settings
@given(runs=snapshot_series_strategy, table=tables)
def test_replay_matches_sequential_merges(spark, runs, table):
    replayed = history.replay_snapshots(
        make_records_df(spark, *runs),
        make_stored_df(spark, *table),
        BREWERIES,
        make_calendar(runs),
    )
    for run_number, records in enumerate(runs, 1):
        table = brute_force.reference_merge(table, records, day(run_number))
    assert_same_rows(replayed.drop("missed_runs"), [row.values() for row in table])


@hypothesis_settings
@given(runs=snapshot_series_strategy)
def test_change_events_reconstruct_every_snapshot(spark, runs):
    events = history.change_events(
        make_records_df(spark, *runs), BREWERIES, make_calendar(runs)
    ).collect()
    names_by_id = {}
    for run_number, records in enumerate(runs, 1):
        for event in (event for event in events if event.run_at == day(run_number)):
            if event.change_type == "deleted":
                del names_by_id[event.id]
            else:
                assert (event.id, event.name) not in names_by_id.items()
                names_by_id[event.id] = event.name
        assert names_by_id == {
            record["id"]: record["name"] for record in records if record["id"]
        }


def test_grace_period_tolerates_single_missed_run(spark):
    runs = [[listing(1), listing(2), listing(3)], [listing(3)], [listing(1)]]
    replayed = history.replay_snapshots(
        make_records_df(spark, *runs),
        make_stored_df(spark),
        BREWERIES,
        make_calendar(runs),
        delete_after=2,
    )
    assert_same_rows(
        replayed.select("id", "updated_at", "deleted_at", "missed_runs"),
        [
            (uuid(1), day(1), None, 0),
            (uuid(2), day(3), day(3), 2),
            (uuid(3), day(1), None, 1),
        ],
    )


def test_version_is_closed_when_record_changes_or_is_missing(spark):
    old = listing(1, name="A")
    new = listing(1, name="B")
    runs = [[old], [old], [new], [listing(None)], [new]]
    records = make_records_df(spark, *runs)
    calendar = make_calendar(runs)
    assert_same_rows(
        history.versions(records, BREWERIES, calendar).select(
            "version_no", "name", "valid_from", "valid_to"
        ),
        [(1, "A", day(1), day(3)), (2, "B", day(3), day(4)), (3, "B", day(5), None)],
    )
    assert_same_rows(
        history.find_absence_periods(records, BREWERIES.keys, calendar),
        [(uuid(1), 1, day(4), day(5), 1)],
    )
