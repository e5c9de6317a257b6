"""Tests for the HTTP client, using stubbed responses instead of the network."""

import json
import urllib.error
import urllib.request
from collections import Counter
from itertools import pairwise
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.errors import PythonException

from snaplake.jobs import bronze
from snaplake.session import create_local_df
from snaplake.sources.http import HttpClient, HttpSource, RequestPolicy, http_get
from tests.builders import day
from tests.comparison import assert_same_rows

URL = "https://directory.example/{feed_id}"


class FakeClock:
    """A fake clock that only advances when ``sleep`` is called."""

    def __init__(self, now):
        self.now = now

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def run_client_requests(
    outcomes, *pages, worker=0, workers=1, start=0.0, latency=0.0, wanted="pages"
):
    """Request ``(feed_id, page)`` pairs; return the responses and each attempt's time, URL and headers."""
    clock = FakeClock(start)
    remaining_outcomes = iter(outcomes)
    attempts = []

    def transport(url, headers, timeout):
        attempts.append((clock.time(), url, headers))
        clock.sleep(latency)
        outcome = next(remaining_outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    client = HttpClient(
        URL,
        f"{URL}/meta",
        RequestPolicy(),
        workers,
        lambda request: transport,
        lambda: clock,
    )
    requests = [
        {"feed_id": feed_id, "page": page, "per_page": 200, "sort_by": "id:asc"}
        for feed_id, page in pages
    ]
    return list(client.answers(requests, worker, wanted)), attempts


def test_requests_include_pagination_params_and_fixed_headers():
    _, attempts = run_client_requests([(200, "{}"), (200, "[]")], (7, 0), (7, 3))
    headers = {"From": "snaplake", "Accept": "application/json"}
    assert attempts == [
        (0, "https://directory.example/7/meta", headers),
        (1, "https://directory.example/7?page=3&per_page=200&sort=id%3Aasc", headers),
    ]


def test_request_is_attempted_five_times_with_three_second_delay(caplog):
    (response,), attempts = run_client_requests(
        [(500, None), TimeoutError(), (429, "wait"), (404, None), (200, "[]")], (1, 1)
    )
    assert (response["answered"], response["attempts"], response["body"]) == (
        True,
        5,
        "[]",
    )
    assert [time for time, _, _ in attempts] == [0, 3, 6, 9, 12]
    assert [record.levelname for record in caplog.records] == ["WARNING"] * 4


def test_failed_page_stops_only_its_own_feed():
    responses, _ = run_client_requests(
        [(500, None)] * 5 + [(200, "[]")], (1, 1), (1, 2), (2, 1)
    )
    assert [(response["feed_id"], response["answered"]) for response in responses] == [
        (1, False),
        (2, True),
    ]


@pytest.mark.parametrize("body", ["", "[]", "{}", "[1] x", "[NaN]", "<html>"])
def test_page_without_records_stops_pagination_in_records_mode(body):
    responses, _ = run_client_requests(
        [(200, "[1]"), (200, body)], (1, 1), (1, 2), (1, 3), wanted="records"
    )
    assert [response["stops"] for response in responses] == [False, True]


def test_rate_limit_holds_across_retries_and_staggered_workers():
    attempt_times = []
    for worker, (start, latency) in enumerate(
        [(0.0, 0.0), (0.0, 0.1), (0.4, 5.3), (7.9, 0.0)]
    ):
        outcomes = [(429, None), (200, "[]"), (200, "[]")] * 3
        pages = [(worker, page) for page in range(1, 7)]
        _, attempts = run_client_requests(
            outcomes, *pages, worker=worker, workers=4, start=start, latency=latency
        )
        attempt_times += [time for time, _, _ in attempts]
    assert (
        len(attempt_times) == 36
        and min(later - earlier for earlier, later in pairwise(sorted(attempt_times)))
        > 0.999
    )


def test_http_get_decodes_declared_charset():
    assert http_get("data:application/json;charset=latin-1,%22Caf%E9%22", {}, 1.0) == (
        200,
        '"Café"',
    )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 503, "unavailable", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://directory.example/", {}, 1.0) == (503, None)


def test_spark_tasks_fetch_every_page_of_every_feed(spark, lake):
    def transport(url, headers, timeout):
        parsed_url = urlparse(url)
        if parsed_url.path.endswith("/meta"):
            return 200, '{"total": 450}'
        return 200, json.dumps([parsed_url.path, *parse_qs(parsed_url.query)["page"]])

    client = HttpClient(
        URL,
        f"{URL}/meta",
        RequestPolicy(page_pause=0.01),
        2,
        connect=lambda request: transport,
    )
    assert bronze.ingest(lake, HttpSource(spark, client, feed_ids=[4, 5]), day(1))
    assert_same_rows(
        lake.pages(day(1)).select("feed_id", "page", "body"),
        [
            (feed_id, page, f'["/{feed_id}", "{page}"]')
            for feed_id in (4, 5)
            for page in (1, 2, 3)
        ],
    )


def make_100_page_source(spark, call_log_path, get_page_body, **policy):
    """Build a 100-page source whose transport logs every requested URL to ``call_log_path``."""

    def transport(url, headers, timeout):
        with open(call_log_path, "a") as log_file:
            print(url, file=log_file)
        page = parse_qs(urlparse(url).query).get("page")
        return 200, get_page_body(int(page[0])) if page else '{"total": 20000}'

    client = HttpClient(
        URL,
        f"{URL}/meta",
        RequestPolicy(page_pause=0.001, **policy),
        4,
        lambda request: transport,
    )
    return HttpSource(spark, client)


def test_empty_page_stops_feed_for_all_workers_and_all_attempts_are_counted(
    spark, lake, tmp_path
):
    call_log_path = tmp_path / "calls"
    assert bronze.ingest(
        lake,
        make_100_page_source(
            spark, call_log_path, lambda page: "" if page == 2 else "[]"
        ),
        day(1),
    )
    assert len(call_log_path.read_text().splitlines()) == 3
    assert_same_rows(
        lake.landed(day(1), "report").read().select("landed_pages", "attempts"),
        [(1, 3)],
    )


def test_ingest_resumes_from_last_commit_after_crash(spark, lake, tmp_path):
    failing_source = make_100_page_source(
        spark,
        tmp_path / "first",
        lambda page: f"[{1 // (page - 90)}]",
        pages_per_commit=40,
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        bronze.ingest(lake, failing_source, day(1))
    call_log_path = tmp_path / "second"
    assert bronze.ingest(
        lake,
        make_100_page_source(
            spark, call_log_path, lambda page: "[]", pages_per_commit=40
        ),
        day(1),
    )
    assert (
        len(call_log_path.read_text().splitlines()),
        lake.pages(day(1)).count(),
    ) == (20, 100)


def fetch_feeds(spark, page_counts):
    """Fetch feeds with the given page counts on four workers; return each response's feed, page and worker."""
    rows = [
        (feed_id, page, 200, "id:asc")
        for feed_id, num_pages in page_counts.items()
        for page in range(num_pages, 0, -1)
    ]
    requests = create_local_df(
        spark, rows, "feed_id bigint, page int, per_page int, sort_by string"
    )
    client = HttpClient(
        URL,
        f"{URL}/meta",
        RequestPolicy(page_pause=0),
        4,
        lambda request: lambda *args: (200, "[]"),
    )
    responses = HttpSource(spark, client).fetch(day(1), requests, "pages")
    return responses.selectExpr(
        "feed_id", "page", "spark_partition_id() AS worker"
    ).collect()


@pytest.mark.parametrize(
    "lengths",
    [[10] * 4 + [30] * 4, [1] * 20 + [40] + [1] * 100],
    ids=["long last", "one long"],
)
def test_skewed_feeds_are_balanced_across_workers(spark, lengths):
    responses = fetch_feeds(spark, dict(enumerate(lengths)))
    assert Counter(response.worker for response in responses) == {
        0: 40,
        1: 40,
        2: 40,
        3: 40,
    }


@pytest.mark.parametrize(
    "feed_ids", [[], [2**40, -1], range(3_000)], ids=["none", "few", "many"]
)
def test_each_feed_is_fully_fetched_in_page_order_by_one_worker(spark, feed_ids):
    pages = {}
    for feed_id, page, worker in fetch_feeds(spark, dict.fromkeys(feed_ids, 3)):
        pages.setdefault((feed_id, worker), []).append(page)
    assert list(pages.values()) == [[1, 2, 3]] * len(feed_ids)
    assert {worker for _, worker in pages} == set(range(min(4, len(feed_ids))))
