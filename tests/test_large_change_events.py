"""Tests that the change event stream captures every change while shuffling few unchanged records."""

import random
from collections import Counter

import pytest

from snaplake import BREWERIES
from snaplake.functions.times import timestamp_ntz_lit
from snaplake.operators import sieve, skew
from snaplake.streaming import records
from snaplake.streaming.batches import MicroBatch
from tests.builders import day, listing, make_records_df
from tests.comparison import assert_same_rows
from tests.traffic import BULK_BYTES, bulky, measure_shuffle_bytes


def apply_in_batches_of_four_runs(lake, records_df, num_batches):
    for batch_id in range(num_batches):
        batch_df = records_df.filter(
            records_df.run_at.between(
                timestamp_ntz_lit(day(4 * batch_id + 1)),
                timestamp_ntz_lit(day(4 * batch_id + 4)),
            )
        )
        records.append_events(lake, MicroBatch("change_events", batch_id, batch_df))


def reference_events(runs):
    last_seen, event_counts = {}, Counter()
    for run_number, run in enumerate(runs, 1):
        for key, record in {
            record["id"]: record for record in run if record["id"]
        }.items():
            previous, last_seen[key] = last_seen.get(key), record
            if record != previous:
                event_counts[key] += 1
                changed_fields = previous and ",".join(
                    name for name in BREWERIES.payload if record[name] != previous[name]
                )
                yield day(run_number), key, event_counts[key], (
                    "updated" if previous else "new"
                ), changed_fields


def test_unchanged_records_are_shuffled_only_when_first_seen(spark, lake):
    unchanged_records = [listing(number, name=bulky(number)) for number in range(200)]
    runs = [
        [*unchanged_records, listing(200, name=f"Name {number}")] for number in range(8)
    ]
    records_df = make_records_df(spark, *runs)
    assert (
        measure_shuffle_bytes(
            spark, lambda: apply_in_batches_of_four_runs(lake, records_df, 2)
        )
        < 1.5 * 200 * BULK_BYTES
    )
    assert_same_rows(records.read_emitted_events(lake), reference_events(runs))


@pytest.mark.parametrize(
    ("blocks", "hot_key_rows"), [(sieve.MAX_BLOCKS, skew.HOT_KEY_ROWS), (1, 7)]
)
def test_events_match_reference_with_duplicates_gaps_and_reverted_changes(
    spark, lake, monkeypatch, blocks, hot_key_rows
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    rng, keys = random.Random(0), [None, *range(200)]
    variants = [
        {"address_1": "A"},
        {"address_2": "A"},
        {"address_1": ""},
        {"latitude": 0.0},
        *[{}] * 20,
    ]
    runs = [
        [listing(rng.choice(keys), **rng.choice(variants)) for _ in range(200)]
        for _ in range(12)
    ]
    apply_in_batches_of_four_runs(lake, make_records_df(spark, *runs), 3)
    assert_same_rows(records.read_emitted_events(lake), reference_events(runs))
    assert lake.table(records.LAST_SEEN_TABLE).read().count() == 200
