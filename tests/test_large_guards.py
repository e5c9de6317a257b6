"""Tests for null checks on the large-table code path."""

import pytest

from snaplake import Lake
from snaplake.errors import NullValuesError
from snaplake.jobs import silver
from snaplake.settings import Settings
from tests.builders import day, listing, live, make_records_df, make_stored_df
from tests.traffic import BULK_BYTES, bulky, measure_shuffle_bytes


@pytest.mark.usefixtures("no_small_tables")
def test_counts_nulls_in_all_deduplicated_records_without_full_shuffle(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Settings(never_null=["name"]))
    names = [None, *map(bulky, range(1, 200))]
    lake.silver.replace(
        make_stored_df(
            spark, *(live(number, name=name) for number, name in enumerate(names))
        )
    )
    incoming_records = [
        listing(1, name=None),
        *(listing(n, name=name) for n, name in enumerate(names)),
        listing(2, name=None),
    ]

    def assert_merge_rejected():
        with pytest.raises(NullValuesError, match="name is null in 2 of 200 records"):
            silver.merge_snapshot(
                lake, make_records_df(spark, incoming_records), day(1), ["record_id"]
            )

    assert measure_shuffle_bytes(spark, assert_merge_rejected) < 0.2 * 200 * BULK_BYTES
