"""Sources that replay a log of recorded responses, to re-ingest past runs or to test without network access.

The log has one row per attempt: ``run_at``, ``feed_id``, ``page``, ``attempt``, ``http_status`` and ``body``. It may
also include the run's ``stage_try`` and the ``per_page`` and ``sort_by`` request parameters. Each replayed run filters
the log on ``run_at``, so a log with many runs should be partitioned or sorted by that column.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, min_by, struct, when

from snaplake.operators.snapshots import filter_by_run
from snaplake.settings import PER_PAGE, SORT_BY
from snaplake.sources.http import (
    MIN_ERROR_STATUS,
    HttpClient,
    RequestPolicy,
    Transport,
    assign_feeds_to_workers,
    send_requests,
)
from snaplake.sources.paged import (
    METADATA_PAGE,
    METADATA_REQUEST,
    ExpectedContent,
    truncate_at_first_stop,
    has_expected_content,
)

_REQUEST_KEY = ["feed_id", *METADATA_REQUEST]


def is_successful_attempt() -> Column:
    """Return whether a logged attempt succeeded. Connection failures have a null status and count as unsuccessful."""
    return coalesce(col("http_status") < MIN_ERROR_STATUS, lit(False))


class RecordedSource:
    """A ``PagedSource`` that returns each request's first successful attempt within a given try of the run.

    If the log omits the optional columns, they default to the first try and the default page size and sort order.
    """

    pages_per_commit: int | None = None

    def __init__(
        self,
        responses: DataFrame,
        max_attempts: int = RequestPolicy.max_attempts,
        try_no: int = 1,
    ) -> None:
        is_metadata = col("page") == METADATA_PAGE
        defaults = {"stage_try": lit(1)} | {
            name: when(is_metadata, METADATA_REQUEST[name]).otherwise(value)
            for name, value in (("per_page", PER_PAGE), ("sort_by", SORT_BY))
        }
        self._responses = responses.withColumns(
            {name: defaults[name] for name in defaults if name not in responses.columns}
        )
        self._max_attempts = max_attempts
        self._try_no = try_no

    def feeds(self, run_at: datetime) -> DataFrame:
        return filter_by_run(self._responses, run_at).select("feed_id").distinct()

    def fetch(
        self,
        run_at: datetime,
        requests_df: DataFrame,
        expected_content: ExpectedContent,
    ) -> DataFrame:
        successful_attempts_df = self._attempts(run_at, expected_content).filter(
            is_successful_attempt()
        )
        if expected_content == "metadata":
            first_success_df = _with_logged_attempts(
                requests_df,
                successful_attempts_df,
                min_by(struct("attempt", "body"), "attempt"),
            )
            responses_df = first_success_df.select(
                *_REQUEST_KEY, "logged.*", lit(False).alias("stops")
            )
        else:
            responses_df = _resolve_page_responses(
                requests_df, successful_attempts_df, expected_content
            )
        succeeded = col("attempt").isNotNull().alias("answered")
        attempt_count = coalesce("attempt", lit(self._max_attempts)).alias("attempts")
        return responses_df.select(
            "feed_id", "page", succeeded, attempt_count, "body", "stops"
        )

    def _attempts(
        self, run_at: datetime, expected_content: ExpectedContent
    ) -> DataFrame:
        """Return the logged attempts for this run, try and request type, up to the attempt limit."""
        attempts_df = filter_by_run(self._responses, run_at).filter(
            (col("stage_try") == self._try_no)
            & col("attempt").between(1, self._max_attempts)
            & (
                (col("page") == METADATA_PAGE)
                if expected_content == "metadata"
                else (col("page") > METADATA_PAGE)
            )
        )
        return attempts_df.select(*_REQUEST_KEY, "attempt", "http_status", "body")


class ReplayHttpSource(RecordedSource):
    """Runs the real HTTP client, including retries and rate limiting, against responses replayed from the log."""

    def __init__(self, responses: DataFrame, client: HttpClient) -> None:
        super().__init__(responses, client.policy.max_attempts)
        self._client = replace(
            client, connect=_make_replay_transport, log_level=logging.INFO
        )
        self.pages_per_commit = client.policy.pages_per_commit

    def fetch(
        self,
        run_at: datetime,
        requests_df: DataFrame,
        expected_content: ExpectedContent,
    ) -> DataFrame:
        all_attempts = collect_set(struct("attempt", "http_status", "body"))
        replay_requests_df = _with_logged_attempts(
            requests_df, self._attempts(run_at, expected_content), all_attempts
        )
        return send_requests(
            replay_requests_df,
            assign_feeds_to_workers(requests_df, self._client.workers),
            self._client,
            expected_content,
        )


def _with_logged_attempts(
    requests_df: DataFrame, attempts_df: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add a ``logged`` column that aggregates each request's attempts, or a single row of nulls if it has none.

    The aggregation follows the join and reuses its partitioning, so the attempts are shuffled only once.
    """
    # Force a sort-merge join: bodies compress so well that Spark might broadcast them based on their file size.
    joined_df = attempts_df.hint("merge").join(requests_df, _REQUEST_KEY, "right")
    return joined_df.groupBy(*requests_df.columns).agg(agg_expr.alias("logged"))


def _resolve_page_responses(
    requests_df: DataFrame,
    successful_attempts_df: DataFrame,
    expected_content: ExpectedContent,
) -> DataFrame:
    """Return the pages a client would request, with their first successful ``attempt``, its ``body`` and ``stops``.

    Pages and attempts are selected on a narrow projection, which then forms the build side of a hash join with the
    bodies. Tasks therefore only buffer and sort the bodies of requests with multiple successful attempts in the log.
    """
    flagged_df = successful_attempts_df.select(
        *_REQUEST_KEY,
        "attempt",
        has_expected_content(expected_content).alias("goes_on"),
    )
    first_attempt = F.min(struct("attempt", "goes_on"))
    agg_expr = struct(
        first_attempt.alias("first"), (F.count("*") > 1).alias("repeated")
    )
    outcomes_df = _with_logged_attempts(requests_df, flagged_df, agg_expr).select(
        *_REQUEST_KEY, "logged.first.*", "logged.repeated"
    )
    truncated_df = truncate_at_first_stop(
        outcomes_df, outcomes_df.filter("goes_on IS NOT TRUE")
    ).hint("shuffle_hash")
    responses_df = successful_attempts_df.join(
        truncated_df, [*_REQUEST_KEY, "attempt"], "right"
    )
    return (
        responses_df.filter("repeated")
        .dropDuplicates(_REQUEST_KEY)
        .unionByName(responses_df.filter("NOT repeated"))
    )


def _make_replay_transport(request: Mapping) -> Transport:
    entries_by_attempt = {
        entry["attempt"]: entry
        for entry in request["logged"] or []
        if entry["http_status"] is not None
    }
    attempt_counter = count(1)

    def transport(
        url: str, headers: Mapping[str, str], timeout: float
    ) -> tuple[int, str | None]:
        entry = entries_by_attempt.get(next(attempt_counter))
        if entry is None:
            raise ConnectionError(f"No response from {url}")
        return entry["http_status"], entry["body"]

    return transport


# Pickle this module by value so that the replay transport is shipped to executors along with the client.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
