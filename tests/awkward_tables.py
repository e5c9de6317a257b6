"""Generate a full set of small synthetic tables in which nearly every row is an edge case, including malformed bodies."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from snaplake.plans.inputs import TABLE_SCHEMAS
from tests.builders import (
    make_page_body,
    day,
    frame,
    listing,
    make_response,
    make_feed_responses,
    uuid,
)

IDS = [uuid(number) for number in range(24)]

# One letter in two Unicode normalisation forms, and two characters whose sort order is reversed in UTF-16.
UNICODE_SAMPLES = [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{BEER MUG}",
    "\N{FULLWIDTH COMMA}",
]

VALUE_POOLS = {
    "name": [None, "", "  ", "Hop Hall", " hop  hall", "Hop\tHall", *UNICODE_SAMPLES],
    "brewery_type": [None, "", "micro", "Micro", "closed", *UNICODE_SAMPLES],
    "state": [
        None,
        "",
        "01",
        "1",
        "NULL",
        "__HIVE_DEFAULT_PARTITION__",
        "a/b=c%20",
        "Veskamond",
        "long " * 99,
    ],
    "city": [None, "Port", "Port", "Port", "port "],
    "country": ["Isle", "Isle", " Isle", None],
    "postal_code": ["1", "1", ""],
    "street": [None, "1 Quay", "1  quay", "2 Quay"],
    "phone": [
        None,
        "000-000-0000",
        "555",
        "(555) 0100 200",
        "5550100200",
        "5550100201",
    ],
    "latitude": [None, float("nan"), 0.0, 91.0, 10.0, 10.0, 10.001, 10.002, 10.003],
    "longitude": [None, 0.0, -0.0, 180.0, -180.0, 179.999, -179.999, 179.998],
}

# Two runs start within the same second, and one falls in New York's daylight saving time gap.
SNAPSHOT_RUNS = [
    day(1),
    day(2),
    day(2) + timedelta(microseconds=1),
    day(4),
    datetime(2024, 3, 10, 2, 30),
    day(11),
]

MALFORMED_PAGES = [
    "[]",
    "<html>",
    '[{"id": ',
    "{}",
    "[] []",
    '[1, null, "x", []]',
    '[{"id": 7, "state": {"a": 1}}, {}]',
]
MALFORMED_METADATA = [
    "<html>",
    "[]",
    '{"total": -1}',
    '{"total": 1.5}',
    '{"total": " 7"}',
    '{"total": null}',
    "{}",
]


def write_tables(
    spark: SparkSession, data_dir: Path, rows_by_table: dict[str, list[dict]]
) -> str:
    for table, schema in TABLE_SCHEMAS.items():
        frame(spark, rows_by_table.get(table, []), schema).write.parquet(
            str(data_dir / f"{table}.parquet")
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    base_listings = {key: _generate_listing(rng, key) for key in IDS}
    return {
        "silver_breweries": _generate_stored_rows(rng, base_listings),
        "snapshot_records": _generate_snapshot_records(rng, base_listings),
        "key_requests": _generate_key_requests(rng),
        "api_responses": _responses(rng, base_listings),
        "match_reviews": _generate_reviews(rng),
        **_generate_landed_runs(rng, base_listings),
        "api_exchanges": _generate_request_log(rng, base_listings),
    }


def _generate_listing(rng: Random, key: str | None) -> dict:
    return listing(
        None, id=key, **{name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}
    )


def _generate_snapshot(rng: Random, base_listings: dict[str, dict]) -> list[dict]:
    """Return most of the base listings, some modified or duplicated, plus two records with a null id."""
    records = [_generate_listing(rng, None), _generate_listing(rng, None)]
    for record in base_listings.values():
        for _ in range(rng.choice([0, 1, 1, 1, 1, 3])):
            column = rng.choice(list(VALUE_POOLS))
            records.append(
                {**record, column: rng.choice(VALUE_POOLS[column])}
                if rng.random() < 0.4
                else record
            )
    return rng.sample(records, len(records))


def _generate_stored_rows(rng: Random, base_listings: dict[str, dict]) -> list[dict]:
    timestamps = [
        None,
        datetime(2022, 12, 31, 23, 59),
        datetime(2023, 9, 1),
        datetime(2024, 2, 29),
    ]
    rows = [
        {
            **record,
            "created_at": rng.choice(timestamps),
            "updated_at": rng.choice(timestamps),
        }
        | {"deleted_at": rng.choice([None, None, None, *timestamps])}
        for record in _generate_snapshot(rng, base_listings)
    ]
    return rows + rows[:4]


def _generate_snapshot_records(
    rng: Random, base_listings: dict[str, dict]
) -> list[dict]:
    rows = [
        {"run_at": run_at, **record}
        for run_at in SNAPSHOT_RUNS
        for record in _generate_snapshot(rng, base_listings)
    ]
    rows.append({"run_at": day(5), **listing(None)})
    for run_index, run_at in enumerate(SNAPSHOT_RUNS):
        rows.append(
            {
                "run_at": run_at,
                **listing(
                    100 + run_index, name="Phoenix", street="9 Ash Way", city="Port"
                ),
            }
        )
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=9),
    ]
    return [
        {
            "record_id": index,
            "feed_id": index % 2,
            "loaded_at": row["run_at"] + rng.choice(delays),
            **row,
        }
        for index, row in enumerate(rows)
    ]


def _generate_key_requests(rng: Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "id": rng.choice([None, "unknown", IDS[0].upper(), *IDS]),
            "request_kind": rng.choice(
                [
                    None,
                    "PURGE",
                    "purge",
                    "prefix",
                    "retire",
                    "retire",
                    "lookup",
                    "lookup",
                ]
            ),
            "requested_at": rng.choice([None, day(0), day(3), day(20), *SNAPSHOT_RUNS]),
        }
        for request_id in range(80)
    ]
    return rows + rows[:10]


def _generate_reviews(rng: Random) -> list[dict]:
    pairs = [rng.choices([*IDS, "unknown"], k=2) for _ in range(30)]
    return [
        {
            "review_id": review_id,
            "left_id": left,
            "right_id": right,
            "same_brewery": rng.choice([None, True, False]),
        }
        for review_id, (left, right) in enumerate(pairs)
    ]


def _generate_page_bodies(
    rng: Random, base_listings: dict[str, dict], **overrides
) -> list[str]:
    """Serialise a snapshot as two JSON pages: one with all fields, one reformatted with upper-case ids and no nulls."""
    records = [
        {**record, "latitude": 10, **overrides}
        for record in _generate_snapshot(rng, base_listings)
    ]
    sparse = [
        {name: value for name, value in record.items() if value is not None}
        for record in records[12:]
    ]
    uppercased = [
        {**record, "id": record["id"].upper()} if "id" in record else record
        for record in sparse
    ]
    return [
        make_page_body(*records[:12]),
        json.dumps(uppercased, indent=1, sort_keys=True, ensure_ascii=False),
    ]


def _generate_landed_runs(
    rng: Random, base_listings: dict[str, dict]
) -> dict[str, list[dict]]:
    bodies_by_run = {
        day(13): _generate_page_bodies(rng, base_listings, rating=4),
        day(14): _generate_page_bodies(rng, base_listings, phone=5550100200),
        day(15): _generate_page_bodies(rng, base_listings),
        day(16): [
            *_generate_page_bodies(rng, base_listings, Name=None),
            *MALFORMED_PAGES,
        ],
    }
    counts = {
        "by_state": {"Veskamond": 2, "": 1, "gone": 3, "01": "2"},
        "by_type": {"micro": 4, "closed": 1.5},
    }
    metadata = [
        (run_at, 1, json.dumps({"total": "201", **counts})) for run_at in bodies_by_run
    ]
    metadata += [
        (day(16), feed_id, body)
        for feed_id, body in enumerate(['{"total": 0}', *MALFORMED_METADATA], 2)
    ]
    metadata.append((day(14), 2, '{"total": 401}'))
    return {
        "bronze_runs": [
            {"run_at": day(n), "published_at": day(n) if n < 16 else None}
            for n in range(12, 17)
        ],
        "bronze_metadata": [
            {
                "run_at": run_at,
                "feed_id": feed_id,
                "landed_at": run_at + timedelta(minutes=1),
                "body": body,
            }
            for run_at, feed_id, body in metadata
        ],
        "bronze_pages": [
            {
                "run_at": run_at,
                "feed_id": 1,
                "page": page,
                "landed_at": run_at + timedelta(days=page - 1),
                "body": body,
            }
            for run_at in bodies_by_run
            for page, body in enumerate(bodies_by_run[run_at], 1)
        ],
    }


def _responses(rng: Random, base_listings: dict[str, dict]) -> list[dict]:
    same_second_run_at = day(18) + timedelta(milliseconds=500)
    rows = [
        *make_feed_responses(
            *_generate_page_bodies(rng, base_listings), run_at=day(18), attempt=5
        ),
        *make_feed_responses(
            "busy", "busy", run_at=day(18), attempt=2, http_status=429
        ),
        *make_feed_responses(
            None, None, run_at=day(18), http_status=None, elapsed_ms=None
        ),
        *make_feed_responses(
            *_generate_page_bodies(rng, base_listings),
            "",
            "[1]",
            run_at=same_second_run_at,
        ),
        *make_feed_responses(run_at=same_second_run_at, feed_id=2),
        *make_feed_responses(
            *_generate_page_bodies(rng, base_listings, rating=None), run_at=day(19)
        ),
        *make_feed_responses("", run_at=day(20)),
        *make_feed_responses("[]", run_at=day(20), feed_id=2, attempt=6),
        make_response(0, '{"total": 1}', day(20), feed_id=3),
        *(
            make_response(0, body, day(20), feed_id=feed_id)
            for feed_id, body in enumerate(MALFORMED_METADATA, 4)
        ),
    ]
    return rows + rows[:5]


def _generate_request_log(rng: Random, base_listings: dict[str, dict]) -> list[dict]:
    def add_request_fields(
        rows: list[dict], stage_try: int, per_page: int = 200
    ) -> list[dict]:
        pagination = {
            True: {"per_page": per_page, "sort_by": "id:asc"},
            False: {"per_page": 0, "sort_by": ""},
        }
        return [
            {**row, "stage_try": stage_try, **pagination[row["page"] > 0]}
            for row in rows
        ]

    non_null_defaults = {name: "" for name in listing(0)} | {
        "latitude": 1,
        "longitude": 1,
    }
    records = [
        {**non_null_defaults, "id": key, "state": base_listings[key]["state"]}
        for key in IDS
    ]
    valid_responses = [
        *make_feed_responses(make_page_body(*records), run_at=day(16)),
        *make_feed_responses(make_page_body(*records[:3]), run_at=day(17)),
    ]
    same_second_run_at = day(18) + timedelta(milliseconds=500)
    return [
        *add_request_fields(valid_responses + _responses(rng, base_listings), 1),
        *add_request_fields(
            make_feed_responses("[1]", "[1]", "[1]", "[1]", run_at=same_second_run_at),
            2,
            per_page=50,
        ),
        *add_request_fields(
            make_feed_responses(
                "[2]", "[2]", "[2]", "[]", run_at=same_second_run_at, attempt=3
            ),
            2,
        ),
        *add_request_fields(
            make_feed_responses(
                "[3]", "[3]", "[3]", "[3]", "[3]", run_at=same_second_run_at
            ),
            3,
        ),
        *add_request_fields(make_feed_responses("[1]", run_at=day(20), feed_id=4), 2),
        *add_request_fields(make_feed_responses(run_at=day(21)), 1),
    ]
