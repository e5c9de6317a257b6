"""A paginated HTTP source, fetched by Spark tasks that share a global rate limit."""

from __future__ import annotations

import json
import logging
import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, desc, lit, pmod, split, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from snaplake.session import create_local_df
from snaplake.sources.paged import METADATA_PAGE, ExpectedContent

MIN_ERROR_STATUS = 400

# Number of feeds per worker to load-balance by request count. The remaining feeds are small enough to hash-partition.
_ASSIGNED_FEEDS_PER_WORKER = 250

_RESPONSE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "page": pa.int32(),
        "answered": pa.bool_(),
        "attempts": pa.int32(),
        "body": pa.string(),
        "stops": pa.bool_(),
    }
)

# Takes a URL, headers and a timeout, and returns the status code and body. Raises OSError if the connection fails.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]


@dataclass(frozen=True)
class RequestPolicy:
    """Retry, rate limit and timeout settings for source requests. Durations are in seconds."""

    max_attempts: int = 5
    retry_delay: float = 3.0
    page_pause: float = 1.0
    timeout: float = 30.0
    headers: Mapping[str, str] = field(
        default_factory=lambda: {"From": "snaplake", "Accept": "application/json"}
    )
    pages_per_commit: int = 200


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, headers=dict(headers)), timeout=timeout
        ) as response:
            return response.status or 200, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except urllib.error.HTTPError as error:
        return error.code, None
    except (HTTPException, UnicodeError, LookupError) as error:
        raise OSError(f"Broken response: {error!r}") from error


class RateLimiter:
    """Spaces requests across all workers at least ``interval`` seconds apart, without coordination between workers.

    Wall-clock time is divided into slots of one interval, assigned to workers round-robin, and a worker only sends in
    its own slots. A worker that starts late or is restarted waits for its next slot, so it never causes a burst.
    """

    def __init__(self, clock, interval: float, worker: int, workers: int) -> None:
        self._clock = clock
        self._pause = interval
        self._worker = worker
        self._workers = workers
        self._tick = -1

    def wait(self) -> None:
        if self._pause <= 0:
            return
        now = self._clock.time()
        earliest_slot = max(math.ceil(now / self._pause), self._tick + 1)
        self._tick = earliest_slot + (self._worker - earliest_slot) % self._workers
        self._clock.sleep(max(0.0, self._tick * self._pause - now))


@dataclass(frozen=True)
class HttpClient:
    """Executor-side HTTP client. The URLs may contain a ``{feed_id}`` placeholder.

    ``connect`` returns the transport for a request, and ``new_clock`` returns an object with ``time()`` and
    ``sleep()``. Every failed attempt is logged at ``log_level``.
    """

    pages_url: str
    metadata_url: str
    policy: RequestPolicy = field(default_factory=RequestPolicy)
    workers: int = 4
    connect: Callable[[Mapping], Transport] = lambda request: http_get
    new_clock: Callable = lambda: time
    log_level: int = logging.WARNING

    def url(self, request: Mapping) -> str:
        if request["page"] == METADATA_PAGE:
            return self.metadata_url.format(feed_id=request["feed_id"])
        base_url = self.pages_url.format(feed_id=request["feed_id"])
        params = {
            "page": request["page"],
            "per_page": request["per_page"],
            "sort": request["sort_by"],
        }
        return (
            base_url
            + ("&" if "?" in base_url else "?")
            + urllib.parse.urlencode(params)
        )

    def answers(
        self,
        requests: Iterable[Mapping],
        worker: int,
        expected_content: ExpectedContent = "pages",
    ) -> Iterator[dict]:
        """Send one worker's requests, which must be sorted by feed and page. Pages after a feed's stop page are skipped."""
        clock = self.new_clock()
        rate_limiter = RateLimiter(clock, self.policy.page_pause, worker, self.workers)
        stopped_feed_id = None
        for request in requests:
            if request["feed_id"] == stopped_feed_id:
                continue
            succeeded, attempts, body = self._send(request, clock, rate_limiter)
            if should_stop := not _has_expected_content(body, expected_content):
                stopped_feed_id = request["feed_id"]
            yield dict(
                zip(
                    _RESPONSE_SCHEMA.names,
                    (
                        request["feed_id"],
                        request["page"],
                        succeeded,
                        attempts,
                        body,
                        should_stop,
                    ),
                )
            )

    def answer_partition(
        self, expected_content: ExpectedContent, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for response in self.answers(
            requests, TaskContext.get().partitionId(), expected_content
        ):
            yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)

    def _send(
        self, request: Mapping, clock, rate_limiter: RateLimiter
    ) -> tuple[bool, int, str | None]:
        url = self.url(request)
        transport = self.connect(request)
        for attempt in range(1, self.policy.max_attempts + 1):
            if attempt > 1:
                clock.sleep(self.policy.retry_delay)
            rate_limiter.wait()
            try:
                status, body = transport(url, self.policy.headers, self.policy.timeout)
            except OSError as error:
                failure_reason = repr(error)
            else:
                if status < MIN_ERROR_STATUS:
                    return True, attempt, body
                failure_reason = f"status {status}"
            logging.getLogger(__name__).log(
                self.log_level,
                "Attempt %d at %s failed: %s",
                attempt,
                url,
                failure_reason,
            )
        return False, self.policy.max_attempts, None


class HttpSource:
    """A ``PagedSource`` over HTTP."""

    def __init__(
        self, spark: SparkSession, client: HttpClient, feed_ids: Sequence[int] = (0,)
    ) -> None:
        self._spark = spark
        self._client = client
        self._feed_ids = feed_ids
        self.pages_per_commit = client.policy.pages_per_commit

    def feeds(self, run_at: datetime) -> DataFrame:
        return create_local_df(
            self._spark,
            [(feed_id,) for feed_id in set(self._feed_ids)],
            "feed_id bigint",
        )

    def fetch(
        self,
        run_at: datetime,
        requests_df: DataFrame,
        expected_content: ExpectedContent,
    ) -> DataFrame:
        return send_requests(
            requests_df,
            assign_feeds_to_workers(requests_df, self._client.workers),
            self._client,
            expected_content,
        )


def assign_feeds_to_workers(requests_df: DataFrame, workers: int) -> list[list[int]]:
    """Greedily assign the largest feeds to the least-loaded workers and return the feed hashes for each worker.

    An idle worker's rate limit slots go unused, so the most heavily loaded worker determines the fetch duration.
    For the same reason, workers with no feeds are omitted.
    """
    request_counts_df = requests_df.groupBy(xxhash64("feed_id").alias("feed")).count()
    loads, assignments = [0] * max(1, workers), {}
    for feed_hash, request_count in (
        request_counts_df.orderBy(desc("count"), "feed")
        .limit(_ASSIGNED_FEEDS_PER_WORKER * len(loads))
        .collect()
    ):
        worker = loads.index(min(loads))
        loads[worker] += request_count
        assignments.setdefault(worker, []).append(feed_hash)
    return list(assignments.values())


def send_requests(
    requests_df: DataFrame,
    assignments: Sequence[Sequence[int]],
    client: HttpClient,
    expected_content: ExpectedContent,
) -> DataFrame:
    """Send requests with one worker per feed, so that a stop page ends the whole feed.

    More workers per feed would not help under a shared rate limit. ``assignments`` comes from
    ``assign_feeds_to_workers``; unassigned feeds are hash-partitioned across the same workers.
    """
    client = replace(client, workers=max(1, len(assignments)))
    feed_hash = xxhash64("feed_id")
    partition_id = pmod(feed_hash, client.workers).cast("int")
    for worker, assigned_hashes in enumerate(assignments):
        # Query planning is faster with one string literal than with hundreds of separate hash literals.
        hash_array = split(lit(",".join(map(str, assigned_hashes))), ",").cast(
            "array<bigint>"
        )
        partition_id = when(array_contains(hash_array, feed_hash), worker).otherwise(
            partition_id
        )
    partitioned_df = requests_df.repartitionById(
        client.workers, partition_id
    ).sortWithinPartitions("feed_id", "page")
    return partitioned_df.mapInArrow(
        partial(client.answer_partition, expected_content),
        from_arrow_schema(_RESPONSE_SCHEMA),
    )


def _has_expected_content(body: str | None, expected_content: ExpectedContent) -> bool:
    if expected_content != "records":
        return bool(body) or expected_content == "metadata"
    try:
        # Python accepts NaN and Infinity, which are not valid JSON; parsing them with int rejects them.
        payload = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return isinstance(payload, list) and bool(payload)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
