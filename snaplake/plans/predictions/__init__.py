"""Models trained on the brewery directory. Each also predicts on a 25% holdout set for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, nullif

from snaplake.functions.geo import has_valid_location
from snaplake.models.brewery_type import CONTACT_FIELDS, predict_types
from snaplake.models.common import is_held_out
from snaplake.models.delisting import predict_delisting_risk
from snaplake.models.feed_anomalies import score_anomalies, compute_feed_metrics
from snaplake.models.matching import predict_match_scores, build_pair_features
from snaplake.models.state import fit_state_model, predict_states
from snaplake.operators.coordinates import COORDINATE_COLUMNS
from snaplake.operators.snapshots import get_last_run, filter_by_run
from snaplake.plans.inputs import (
    load_first_snapshot,
    load_retained_runs,
    load_last_snapshot,
    load_table,
)
from snaplake.schema import BREWERIES
from snaplake.sources.scratch import materialize


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for listings whose ``brewery_type`` is null, which gold counts in the null group.

    Name tokens such as "brewpub" or "taproom" carry most of the signal.
    """
    listings = materialize(
        load_last_snapshot(spark, data_dir, "name", "brewery_type", *CONTACT_FIELDS)
    )
    held_out = is_held_out(col("id"))
    predictions = predict_types(
        listings.filter(~held_out),
        listings.filter(held_out | col("brewery_type").isNull()),
    )
    return predictions.select(
        "id", col("brewery_type").alias("known_type"), "predicted_type"
    )


def predict_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state, and therefore the partition and gold group, of geocoded listings that have none.

    The coordinates are the only features. An empty string is treated as a missing state.
    """
    geocoded = load_last_snapshot(spark, data_dir, "state", *COORDINATE_COLUMNS).filter(
        has_valid_location()
    )
    listings = materialize(
        geocoded.select(
            "id", *COORDINATE_COLUMNS, nullif("state", lit("")).alias("known_state")
        )
    )
    held_out = is_held_out(col("id"))
    model = fit_state_model(listings.filter(~held_out), "known_state")
    return predict_states(
        model, listings.filter(held_out | col("known_state").isNull())
    ).drop(*COORDINATE_COLUMNS)


def predict_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely a brewery in the oldest snapshot is to be missing from the latest.

    ``risk`` uses features from the oldest record only; ``delisted`` is the actual outcome.
    """
    records = load_table(spark, data_dir, "snapshot_records")
    first_snapshot, _ = load_first_snapshot(
        spark, data_dir, "brewery_type", *CONTACT_FIELDS
    )
    latest_ids = (
        filter_by_run(records, get_last_run(records))
        .select("id", lit(False).alias("delisted"))
        .distinct()
    )
    listings = materialize(
        first_snapshot.join(latest_ids, "id", "left").fillna({"delisted": True})
    )
    held_out = is_held_out(col("id"))
    return predict_delisting_risk(
        listings.filter(~held_out), listings.filter(held_out)
    ).select("id", "delisted", "risk")


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unreviewed candidate duplicate pairs with a model trained on the reviewed pairs.

    ``match_score`` is the estimated probability that both listings are the same brewery, regardless of their order.
    """
    reviews = load_table(spark, data_dir, "match_reviews")
    silver_rows = load_table(spark, data_dir, "silver_breweries")
    pairs = materialize(build_pair_features(reviews, silver_rows))
    to_score = is_held_out(least("left_id", "right_id")) | col("same_brewery").isNull()
    scored = predict_match_scores(pairs.filter(~to_score), pairs.filter(to_score))
    return scored.select("review_id", "same_brewery", "match_score")


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs in which a feed's volume, null rates or churn deviate from its historical baseline.

    Each feed and run reports its most anomalous ``metric``, with the observed and expected values. The first few runs
    have too little history for a ``score``.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return score_anomalies(compute_feed_metrics(records, BREWERIES, calendar), calendar)
