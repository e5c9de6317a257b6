"""Entity matching: predict whether two listings refer to the same brewery, training on reviewed pairs."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    exp,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_substr,
    size,
    struct,
    try_divide,
    when,
)

from snaplake.functions.geo import distance_m, has_valid_location
from snaplake.functions.text import normalize_phone, normalize_text_or_null, words
from snaplake.models.common import fit_predict_probability
from snaplake.operators.skew import lookup

_TEXT_FIELDS = ("name", "street", "city", "postal_code", "website_url", "brewery_type")
_FUZZY_MATCH_FIELDS = ("name", "street")
_EXACT_MATCH_FIELDS = (
    "house_number",
    "city",
    "postal_code",
    "phone",
    "website_url",
    "brewery_type",
)
_NEARBY_M = 500.0


def build_pair_features(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a ``similarities`` feature array to the ``(left_id, right_id)`` pairs whose ids both exist in ``listings``.

    All features are symmetric, so the order of the ids in a pair does not matter.
    """
    profile = struct(
        *(normalize_text_or_null(name).alias(name) for name in _TEXT_FIELDS),
        regexp_substr("street", lit("[0-9]+")).alias("house_number"),
        normalize_phone("phone").alias("phone"),
        when(has_valid_location(), struct("latitude", "longitude")).alias("position"),
    )
    profiles = listings.filter(col("id").isNotNull()).groupBy("id").agg(F.max(profile))
    enriched_pairs = pairs
    for side in ("left", "right"):
        enriched_pairs = lookup(
            enriched_pairs, profiles.toDF(f"{side}_id", side), [f"{side}_id"], "inner"
        )
    similarities = array(*_compute_similarities(col("left"), col("right")))
    return enriched_pairs.select(*pairs.columns, similarities.alias("similarities"))


def predict_match_scores(examples: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``match_score`` probability to ``df``, training on ``examples`` with ``same_brewery`` as the label.

    Both inputs need the ``similarities`` column from ``build_pair_features``.
    """
    features = array_to_vector("similarities").alias("features")
    labeled = examples.select(features, col("same_brewery").alias("label"))
    return fit_predict_probability(
        labeled, df.select("*", features), "match_score", penalty=1.0
    ).drop("features")


def _compute_similarities(left: Column, right: Column) -> list[Column]:
    """Return similarity features scaled from -1 (mismatch) to 1 (match), with 0 where either value is missing."""
    scores = [
        1
        - levenshtein(left[name], right[name])
        / greatest(length(left[name]), length(right[name]))
        for name in _FUZZY_MATCH_FIELDS
    ]
    scores += [
        (left[name] == right[name]).cast("double") for name in _EXACT_MATCH_FIELDS
    ]
    left_words = words(left["name"])
    right_words = words(right["name"])
    scores.append(
        try_divide(
            size(array_intersect(left_words, right_words)),
            size(array_union(left_words, right_words)),
        )
    )
    scores.append(exp(-distance_m(left["position"], right["position"]) / _NEARBY_M))
    return [coalesce(2 * score - 1, lit(0.0)) for score in scores]
