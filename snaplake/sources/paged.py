"""The paginated source interface used by the bronze job."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, octet_length, zeroifnull

from snaplake.functions.json_values import parse_json_array
from snaplake.operators.skew import lookup

METADATA_PAGE = 0

# Metadata requests send no pagination parameters.
METADATA_REQUEST = {"page": METADATA_PAGE, "per_page": 0, "sort_by": ""}

# "metadata" accepts any response, "pages" requires a non-empty body, and "records" requires a non-empty JSON array.
ExpectedContent = Literal["metadata", "pages", "records"]


class PagedSource(Protocol):
    """A dataset served as feeds, each with metadata (page 0) and pages of records (starting at page 1)."""

    # For rate-limited sources: the maximum number of pages fetched between commits, which bounds the work lost in a
    # crash. None if refetching is free.
    pages_per_commit: int | None

    def feeds(self, run_at: datetime) -> DataFrame:
        """Return the feeds to fetch in a run, one row per ``feed_id``."""

    def fetch(
        self,
        run_at: datetime,
        requests_df: DataFrame,
        expected_content: ExpectedContent,
    ) -> DataFrame:
        """Fetch responses for requests ``(feed_id, page, per_page, sort_by)``, with bounded retries.

        Returns ``(feed_id, page, answered, attempts, body, stops)``. Each feed's pages are requested in order, up to
        and including its stop page: the first that does not match ``expected_content``, flagged by ``stops``.
        Evaluating the result may send the requests, so callers must evaluate it only once.
        """


def fetch_until_first_stop(
    requests_df: DataFrame,
    add_responses: Callable[[DataFrame], DataFrame],
    expected_content: ExpectedContent,
) -> DataFrame:
    """Fetch from a source that resolves all requests at once, adding ``stops`` and dropping pages after a stop page.

    ``add_responses`` adds ``answered``, ``attempts`` and ``body`` to the requests. Stop pages are joined to the
    requests rather than the responses to avoid shuffling response bodies.
    """
    responses_df = add_responses(requests_df)
    columns = ("feed_id", "page", "answered", "attempts", "body")
    if expected_content == "metadata":
        return responses_df.select(*columns, lit(False).alias("stops"))
    return add_responses(
        truncate_at_first_stop(
            requests_df, responses_df.filter(~has_expected_content(expected_content))
        )
    ).select(*columns, "stops")


def has_expected_content(expected_content: ExpectedContent) -> Column:
    """Return whether a page's ``body`` matches ``expected_content``, meaning that pagination should continue."""
    content_size = (
        array_size(parse_json_array("body"))
        if expected_content == "records"
        else octet_length("body")
    )
    return zeroifnull(content_size) != 0


def truncate_at_first_stop(
    requests_df: DataFrame, missing_content_df: DataFrame
) -> DataFrame:
    """Keep each feed's requests up to and including its first page in ``missing_content_df``, flagged by ``stops``."""
    stop_pages_df = missing_content_df.groupBy("feed_id").agg(
        F.min("page").alias("stop")
    )
    truncated_df = lookup(requests_df, stop_pages_df, ["feed_id"]).filter(
        "stop IS NULL OR page <= stop"
    )
    return truncated_df.select(
        *requests_df.columns, col("page").eqNullSafe(col("stop")).alias("stops")
    )
