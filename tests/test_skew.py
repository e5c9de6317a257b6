"""Tests that skew handling for hot keys in joins and windows does not change the results."""

import pytest
from pyspark.sql.functions import count

from snaplake.operators import skew
from snaplake.operators.snapshots import get_latest_per_key, get_latest_per_key_and_slot
from snaplake.session import create_local_df
from tests.comparison import assert_same_rows, get_final_plan


@pytest.fixture
def lopsided(spark):
    keys = ["hot"] * 9 + ["unmatched hot"] * 5 + [None] * 6 + ["both", "left"]
    return create_local_df(
        spark,
        [(key, index % 2, index) for index, key in enumerate(keys)],
        "key string, slot int, row int",
    )


def test_hot_key_filter_matches_keys_with_a_third_of_rows(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert_same_rows(
        df.filter(skew.build_hot_key_filter(df, ["key"])).distinct(), [(-1,), (None,)]
    )
    assert skew.build_hot_key_filter(df.filter("key > 0"), ["key"]) is None


@pytest.mark.usefixtures("low_hot_key_threshold")
@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_skew_aware_outer_join_matches_plain_join(
    spark, lopsided, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    lookup_df = create_local_df(
        spark, [("hot", 1), ("both", 2), ("right", 3)], "key string, value int"
    )
    joined_df = skew.skew_aware_outer_join(lopsided, lookup_df, ["key"])
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", "full_outer"))
    assert "BroadcastHashJoin" in get_final_plan(joined_df)


@pytest.mark.usefixtures("low_hot_key_threshold")
def test_pre_aggregating_hot_keys_preserves_latest_rows(lopsided):
    expected_df = get_latest_per_key(lopsided, ["key", "slot"], ["row"])
    assert_same_rows(
        get_latest_per_key_and_slot(lopsided, ["key"], ["slot"], ["row"]), expected_df
    )


def test_aqe_splits_skewed_partition_in_lookup_against_aggregate(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = skew.lookup(
        skewed_df, skewed_df.groupBy("key").agg(count("*").alias("copies")), ["key"]
    )
    assert "skew=true" in get_final_plan(joined_df)
