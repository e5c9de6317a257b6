"""Predict a brewery's type from the words in its name and which of its contact fields are populated.

The model is a naive Bayes classifier stored as a DataFrame keyed by term and type. It is trained with aggregations and
applied with a join, so neither the set of types nor the vocabulary has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    count,
    explode,
    least,
    lit,
    log,
    log1p,
    min_by,
    struct,
    trim,
    when,
    xxhash64,
)

from snaplake.functions.text import words
from snaplake.operators.skew import lookup
from snaplake.sources.scratch import materialize

CONTACT_FIELDS = ("phone", "website_url", "street", "address_2", "latitude")

# Pseudo-count added to each term, distributed across types by their priors. It limits the influence of rare words,
# which are mostly proper names, so the vocabulary needs no pruning.
_SMOOTHING = 10

# A task holds one score per row and type. Rows are repartitioned to keep each task at or below roughly this many.
SCORES_PER_TASK = 150_000


def contact_presence_terms() -> Column:
    """Return an array with one term per contact field, indicating whether the field is populated."""
    presence_flags = [trim(col(name).cast("string")) != "" for name in CONTACT_FIELDS]
    return array(
        *(
            when(is_present, f"has:{name}").otherwise(f"no:{name}")
            for name, is_present in zip(CONTACT_FIELDS, presence_flags)
        )
    )


def predict_types(examples: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to ``df``, training on the examples that have a ``brewery_type``.

    The rows of ``df`` must be distinct. The prediction is null if no example is labeled. A type that shares no term
    with a row cannot outscore the majority class, so that is the only fallback that needs to be considered.
    """
    labeled = examples.filter(col("brewery_type").isNotNull()).withColumnRenamed(
        "brewery_type", "_type"
    )
    class_counts = materialize(labeled.groupBy("_type").agg(count("*").alias("size")))
    most_common_type = min_by("_type", struct(-col("size"), "_type"))
    num_types, num_examples, majority_count, majority_type = class_counts.agg(
        count("*"), F.sum("size"), F.max("size"), most_common_type
    ).first()
    if not num_examples:
        return df.withColumn("predicted_type", lit(None).cast("string"))

    term_counts = lookup(
        labeled.select("_type", _explode_terms()).groupBy("_type", "_term").count(),
        class_counts,
        ["_type"],
        "inner",
    )
    prior = col("size") / num_examples
    lift = log1p(col("count") / (_SMOOTHING * prior)).cast("decimal(20, 12)")
    model = term_counts.select(
        "_term", "_type", prior.alias("_prior"), lift.alias("_lift")
    )

    # Common terms skew the join so that one task sees most rows. Repartition first to avoid partial aggregation there.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() * num_types // SCORES_PER_TASK,
    )
    terms = df.select("*", xxhash64(*df.columns).alias("_row"), _explode_terms())
    term_scores = lookup(terms, model, ["_term"]).repartition(num_partitions, "_row")

    # Decimal sums do not depend on summation order, which keeps predictions deterministic.
    by_row_and_type = term_scores.groupBy("_row", *df.columns, "_type", "_prior")
    scored = by_row_and_type.agg((-log("_prior") - F.sum("_lift")).alias("_cost"))
    best_candidate = F.min(when(col("_type").isNotNull(), struct("_cost", "_type")))
    fallback = struct(
        (-log(lit(majority_count / num_examples))).alias("_cost"),
        lit(majority_type).alias("_type"),
    )
    prediction = least(best_candidate, fallback)["_type"].alias("predicted_type")
    return scored.groupBy("_row", *df.columns).agg(prediction).drop("_row")


def _explode_terms() -> Column:
    """Explode a row into the distinct words of its name, plus one term encoding which contact fields are populated."""
    return explode(
        array_union(words("name"), array(array_join(contact_presence_terms(), " ")))
    ).alias("_term")
