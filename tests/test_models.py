"""Tests for the ML models, with prediction quality evaluated on held-out rows."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from snaplake import BREWERIES
from snaplake.models import brewery_type
from snaplake.models.brewery_type import predict_types
from snaplake.models.common import is_held_out
from snaplake.models.delisting import predict_delisting_risk
from snaplake.models.feed_anomalies import score_anomalies, compute_feed_metrics
from snaplake.models.state import fit_state_model, predict_states
from snaplake.operators.snapshots import RunCalendar
from snaplake.plans import predictions
from snaplake.plans.inputs import load_table
from tests.brute_force import roc_auc
from tests.builders import day, listing, make_records_df, make_snapshot_df
from tests.comparison import assert_same_rows


@pytest.fixture(params=["medium_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_type_model_beats_majority_class_baseline(spark, tables):
    rows = (
        predictions.predict_brewery_type(spark, tables)
        .dropna(subset="known_type")
        .collect()
    )
    ((_, majority_count),) = Counter(row.known_type for row in rows).most_common(1)
    assert sum(
        row.known_type == row.predicted_type for row in rows
    ) >= majority_count + 0.10 * len(rows)


def test_type_model_supports_high_cardinality_labels(spark):
    names = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)][
        :300
    ]
    df = make_snapshot_df(
        spark,
        *(
            listing(n, name=f"{name} Brewing", brewery_type=name)
            for n, name in enumerate(names)
        ),
    )
    predicted = predict_types(df, df).select("brewery_type", "predicted_type")
    assert_same_rows(predicted, zip(names, names))


def test_scoring_adds_tasks_to_keep_task_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(brewery_type, "SCORES_PER_TASK", 40)
    labels = ["micro", "nano", "large", "brewpub"] * 50
    df = make_snapshot_df(
        spark,
        *(
            listing(n, name=f"{label} Brewing", brewery_type=label)
            for n, label in enumerate(labels)
        ),
    )
    predicted = predict_types(df, df).withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [(row.brewery_type, row.predicted_type) for row in predicted],
        zip(labels, labels),
    )
    assert max(Counter(row.task for row in predicted).values()) <= 25


def test_states_are_predicted_from_coordinates(spark, tables):
    rows = (
        predictions.predict_missing_state(spark, tables)
        .dropna(subset="known_state")
        .collect()
    )
    assert sum(row.known_state == row.predicted_state for row in rows) >= 0.85 * len(
        rows
    )


def test_state_model_has_no_global_grid_cell(spark):
    distant_records = [
        listing(sign + 1, state=str(sign), latitude=sign * 60.0, longitude=sign * 120.0)
        for sign in (-1, 1)
    ]
    assert (
        fit_state_model(make_snapshot_df(spark, *distant_records), "state")
        .cells.filter("confidence < 0.5")
        .isEmpty()
    )


def test_delisted_breweries_get_higher_risk_scores(spark, tables):
    scored = (
        predictions.predict_delisting(spark, tables)
        .select("delisted", "risk")
        .collect()
    )
    assert all(0 <= risk <= 1 for _, risk in scored)
    assert roc_auc(scored) >= 0.60


def test_true_duplicates_get_higher_match_scores(spark, tables):
    scored = (
        predictions.duplicate_match_model(spark, tables)
        .select("same_brewery", "match_score")
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scored)
    assert roc_auc(pair for pair in scored if pair.same_brewery is not None) >= 0.80


def test_held_out_labels_do_not_leak_into_type_predictions(
    spark, medium_tables, tmp_path
):
    masked_label = when(is_held_out(col("id")), "hidden").otherwise(col("brewery_type"))
    records = load_table(spark, medium_tables, "snapshot_records").withColumn(
        "brewery_type", masked_label
    )
    records.write.parquet(str(tmp_path / "snapshot_records.parquet"))
    masked, original = (
        predictions.predict_brewery_type(spark, str(data_dir))
        for data_dir in (tmp_path, medium_tables)
    )
    assert_same_rows(masked.drop("known_type"), original.drop("known_type"))


def test_match_scores_ignore_held_out_labels_and_pair_order(
    spark, medium_tables, tmp_path
):
    flipped_label = col("same_brewery") != is_held_out(least("left_id", "right_id"))
    review_overrides = {
        "left_id": col("right_id"),
        "right_id": col("left_id"),
        "same_brewery": flipped_label,
    }
    for table, column_overrides in (
        ("match_reviews", review_overrides),
        ("silver_breweries", {}),
    ):
        load_table(spark, medium_tables, table).withColumns(
            column_overrides
        ).write.parquet(str(tmp_path / f"{table}.parquet"))

    def compute_match_scores(data_dir):
        return dict(
            predictions.duplicate_match_model(spark, str(data_dir))
            .drop("same_brewery")
            .collect()
        )

    assert compute_match_scores(tmp_path) == pytest.approx(
        compute_match_scores(medium_tables)
    )


def test_models_handle_small_or_empty_training_sets(spark):
    test_df = make_snapshot_df(
        spark, listing(1, name=None, latitude=-80.0, longitude=-170.0)
    )
    distant_df = make_snapshot_df(spark, listing(2, latitude=80.0, longitude=170.0))
    for train_df, expected_type, expected_state in (
        (distant_df, "micro", "North"),
        (distant_df.limit(0), None, None),
    ):
        assert predict_types(train_df, test_df).first().predicted_type == expected_type
        assert (
            predict_states(fit_state_model(train_df, "state"), test_df)
            .first()
            .predicted_state
            == expected_state
        )
        assert (
            0
            < predict_delisting_risk(
                train_df.withColumn("delisted", lit(False)), test_df
            )
            .first()
            .risk
            < 1
        )


def test_alerts_only_on_runs_deviating_from_feed_baseline(spark):
    baseline_records = [listing(number, phone="5550100200") for number in range(200)]
    stable_feed = [listing(number, feed_id=2) for number in range(200, 220)]
    incidents = {
        5: baseline_records[:60],
        8: [{**record, "phone": None} for record in baseline_records],
        11: [],
    }
    records = make_records_df(
        spark,
        *(
            incidents.get(run_number, baseline_records) + stable_feed
            for run_number in range(1, 12)
        ),
    )
    calendar = RunCalendar.of(records)
    scores = score_anomalies(
        compute_feed_metrics(records, BREWERIES, calendar), calendar
    ).collect()
    assert len(scores) == 22
    # The run after an incident also triggers an alert because it reverts the change.
    assert {(row.feed_id, row.run_at) for row in scores if row.alert} == {
        (1, day(n)) for n in (5, 6, 8, 9, 11)
    }
