"""Shared utilities for model training and evaluation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, right

from snaplake.session import cached


def is_held_out(key: Column) -> Column:
    """Return whether a UUID is in the deterministic 25% holdout set, which is reserved for evaluation."""
    return right(key, lit(1)).isin("0", "1", "2", "3")


def fit_predict_probability(
    examples: DataFrame, df: DataFrame, output_col: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression of the boolean ``label`` on ``features`` and add its predicted probability to ``df``.

    If the examples do not contain both classes, no model is fitted and every row gets the smoothed base rate.
    """
    with cached(
        examples.select("features", col("label").cast("double"))
    ) as training_df:
        num_examples, num_positive = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if not 0 < num_positive < num_examples:
            return df.withColumn(
                output_col, lit((num_positive + 1) / (num_examples + 2))
            )
        model = LogisticRegression(
            regParam=penalty / num_examples, standardization=False, maxIter=40, tol=1e-4
        ).fit(training_df)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
