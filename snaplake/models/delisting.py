"""Predict the risk that a listing is removed from the source, based on its type and completeness."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, concat_ws, lit

from snaplake.functions.text import normalize_text
from snaplake.models.brewery_type import contact_presence_terms
from snaplake.models.common import fit_predict_probability

_NUM_HASH_FEATURES = 4096


def predict_delisting_risk(examples: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``risk`` probability to ``df``, training on ``examples`` with ``delisted`` as the label."""
    labeled = _with_features(examples).withColumn("label", col("delisted"))
    return fit_predict_probability(
        labeled, _with_features(df), "risk", penalty=1.0
    ).select(*df.columns, "risk")


def _with_features(df: DataFrame) -> DataFrame:
    terms = array_append(
        contact_presence_terms(),
        concat_ws(":", lit("type"), normalize_text("brewery_type")),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(df.withColumn("terms", terms))
