"""Tests for raw page parsing and schema validation. Malformed bodies are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from snaplake import BREWERIES
from snaplake.operators import drift
from snaplake.operators.pages import validate_pages, parse_pages
from tests.builders import make_page_body, listing, make_pages_df, uuid
from tests.comparison import assert_same_rows


def without(field_name, record):
    return {field: value for field, value in record.items() if field != field_name}


def drift_of(spark, *bodies):
    return drift.build_drift_report(
        parse_pages(make_pages_df(spark, *bodies), BREWERIES), BREWERIES
    )


def test_only_well_formed_json_arrays_are_readable(spark):
    malformed_bodies = [
        "",
        " ",
        "null",
        "{}",
        '"[]"',
        "[{}",
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "[{'a': 1}]",
        "[NaN]",
    ]
    validated_df = validate_pages(
        make_pages_df(spark, *malformed_bodies, " [\n]\n"), BREWERIES
    )
    expected = [(0, "unreadable_page", body) for body in malformed_bodies]
    assert_same_rows(
        validated_df.select("array_position", "verdict", "raw_text"), expected
    )


def test_element_gets_first_matching_verdict(spark):
    cases = [
        (listing(1), "ok"),
        ({"id": uuid(2), "Name": 5, "rating": [1]}, "ok"),
        (None, "not_object"),
        ([listing(3)], "not_object"),
        (json.dumps(listing(4)), "not_object"),
        ({}, "bad_id"),
        (listing(None, name=5), "bad_id"),
        (listing(None, id=uuid(5) + "\n"), "bad_id"),
        (listing(6, postal_code=12345), "bad_type"),
        (listing(7, latitude="1.5"), "bad_type"),
        (listing(8, longitude=True), "bad_type"),
        (listing(9, name={"en": "Hop"}), "bad_type"),
    ]
    validated_rows = validate_pages(
        make_pages_df(spark, make_page_body(*(element for element, _ in cases))),
        BREWERIES,
    ).collect()
    assert [row.verdict for row in validated_rows] == [verdict for _, verdict in cases]
    rejected = [json.loads(row.raw_text) for row in validated_rows if row.raw_text]
    assert rejected == [element for element, verdict in cases if verdict != "ok"]


def test_parsing_preserves_values(spark):
    name = ' Café "é"\n\U0001f37a '
    records = [
        listing(None, id=uuid(1).upper(), name=name, latitude=12, longitude=0.1 + 0.2),
        {"longitude": 1e-7, "id": uuid(2), "name": "null"},
    ]
    parsed_df = parse_pages(
        make_pages_df(spark, make_page_body(*records)), BREWERIES
    ).select("id", "name", "latitude", "longitude")
    assert parsed_df.collect() == [
        (uuid(1), name, 12.0, 0.1 + 0.2),
        (uuid(2), "null", None, 1e-7),
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_row = parse_pages(
        make_pages_df(spark, '[{"name": 1, "name": "Hop"}]'), BREWERIES
    ).first()
    assert (parsed_row.name, parsed_row.mistyped_fields) == ("Hop", [])


def test_observed_fields_are_counted_by_json_type(spark):
    pages_df = make_pages_df(
        spark,
        '[{"a": 1}, {"a": 1.5}, {"a": "1", "A": null}, 7]',
        '[{"a": 1e3, "b": [], "c": {}}]',
        "[{",
    )
    seen_once = [("a", "string"), ("A", "null"), ("b", "array"), ("c", "object")]
    expected = [
        ("a", "number", 3, 2),
        *((name, json_type, 1, 1) for name, json_type in seen_once),
    ]
    assert_same_rows(drift.profile_fields(pages_df).drop("run_at"), expected)


@pytest.mark.parametrize(
    ("bodies", "expected"),
    [
        (
            [
                make_page_body(
                    dict(reversed(listing(1).items())),
                    without("phone", listing(None, longitude=3)),
                ),
                "[]",
            ],
            [],
        ),
        (
            [
                make_page_body(
                    without("phone", listing(1)), without("phone", listing(2))
                )
            ],
            [("missing", "phone", "VARCHAR", 2)],
        ),
        (
            [make_page_body(listing(1), listing(2, rating=None))],
            [("added", "rating", None, 1)],
        ),
        (
            [make_page_body(listing(1), listing(2, latitude="1"))],
            [("type_mismatch", "latitude", "DOUBLE", 1)],
        ),
        (
            [make_page_body(listing(None, id="b-17"))],
            [("type_mismatch", "id", "UUID", 1)],
        ),
        (
            [make_page_body(listing(1), 1, 2), "<html>"],
            [("unreadable_page", None, None, 2)],
        ),
    ],
    ids=["clean", "missing", "added", "quoted number", "no uuid", "unreadable"],
)
def test_drift_is_reported_once_per_issue_and_field(spark, bodies, expected):
    assert_same_rows(drift_of(spark, *bodies).drop("run_at"), expected)


def test_single_drift_error_lists_all_violations(spark):
    report_df = drift_of(
        spark,
        make_page_body(without("phone", listing(1, rating=5, postal_code=1))),
        "<html>",
    )
    (error,) = drift.build_drift_errors(
        drift.to_violations(report_df), "somewhere"
    ).values()
    for violation in (
        "missing 'phone'",
        "added 'rating'",
        "type_mismatch 'postal_code'",
        "unreadable_page",
    ):
        assert violation in str(error)


def test_stored_columns_are_validated_by_name_and_type():
    expected = BREWERIES.stored_type()
    unchanged_fields = [
        field
        for field in reversed(expected.fields)
        if field.name not in ("deleted_at", "latitude")
    ]
    actual = (
        StructType(unchanged_fields).add("latitude", "string").add("extra", "string")
    )
    assert {
        (violation.issue, violation.field_name)
        for violation in drift.find_schema_violations(actual, expected)
    } == {
        ("added", "extra"),
        ("missing", "deleted_at"),
        ("type_mismatch", "latitude"),
    }
