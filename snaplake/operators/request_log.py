"""Request health metrics from the API response log, which has one row per attempt and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
)

from snaplake.operators.pages import PAGE_KEY
from snaplake.operators.paging import FEED_KEY
from snaplake.sources.http import RequestPolicy
from snaplake.sources.recorded import is_successful_attempt

ATTEMPT_KEY = (*PAGE_KEY, "attempt")

_HTTP_TOO_MANY_REQUESTS = 429


def summarise_requests(
    responses: DataFrame, max_attempts: int = RequestPolicy.max_attempts
) -> DataFrame:
    """Count requests, attempts, failed attempts (``warnings``) and failed requests (``errors``) per run and feed."""
    attempts = (
        responses.filter(col("attempt").between(1, max_attempts))
        .select(
            *ATTEMPT_KEY,
            "http_status",
            "elapsed_ms",
            when(is_successful_attempt(), octet_length("body")).alias("bytes"),
        )
        .distinct()
    )
    request_stats = attempts.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"),
        count_if(~is_successful_attempt()).alias("warnings"),
        count_if(col("http_status") == _HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.sum("bytes").alias("bytes"),
        F.max("elapsed_ms").alias("elapsed_ms"),
    )
    return request_stats.groupBy(*FEED_KEY).agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("warnings").alias("warnings"),
        F.sum("throttled").alias("throttled"),
        count_if(col("warnings") == col("attempts")).alias("errors"),
        coalesce(F.sum("bytes"), lit(0)).alias("received_bytes"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
