"""The record schema used for parsing, validation, comparison and merging."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SPARK_TYPES = {
    "UUID": StringType(),
    "VARCHAR": StringType(),
    "DOUBLE": DoubleType(),
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
}

AUDIT_COLUMNS = ("created_at", "updated_at", "deleted_at")


@dataclass(frozen=True)
class RecordSchema:
    """A record's field names and types, in column order, and its primary key fields."""

    fields: Mapping[str, str]
    keys: tuple[str, ...]

    def __post_init__(self) -> None:
        unknown_types = sorted(set(self.fields.values()) - set(SPARK_TYPES))
        if unknown_types:
            raise ValueError(
                f"Unknown field types {unknown_types}; choose from {sorted(SPARK_TYPES)}"
            )
        invalid_names = [
            name
            for name in self.fields
            if not name.isidentifier() or name in AUDIT_COLUMNS
        ]
        if invalid_names:
            raise ValueError(
                f"Field names must be plain identifiers other than {AUDIT_COLUMNS}, unlike {invalid_names}"
            )
        if not self.keys or not set(self.keys) < set(self.fields):
            raise ValueError(
                f"The keys {self.keys} must be some, but not all, of the fields"
            )

    @property
    def names(self) -> list[str]:
        return list(self.fields)

    @property
    def payload(self) -> list[str]:
        """The non-key fields, which a merge compares and overwrites."""
        return [name for name in self.fields if name not in self.keys]

    @property
    def text_fields(self) -> list[str]:
        return [name for name in self.payload if self.fields[name] == "VARCHAR"]

    def names_of_type(self, field_type: str) -> list[str]:
        return [
            name
            for name, declared_type in self.fields.items()
            if declared_type == field_type
        ]

    def record_type(self) -> StructType:
        return StructType(
            [
                StructField(name, SPARK_TYPES[field_type])
                for name, field_type in self.fields.items()
            ]
        )

    def stored_type(self) -> StructType:
        """Return the Spark schema of the silver table: the record fields followed by the audit columns."""
        audit_fields = [StructField(name, TimestampNTZType()) for name in AUDIT_COLUMNS]
        return StructType([*self.record_type(), *audit_fields])

    def widened(self, additions: Mapping[str, str]) -> RecordSchema:
        return RecordSchema({**self.fields, **additions}, self.keys)

    def narrowed(self, payload: list[str]) -> RecordSchema:
        return RecordSchema(
            {name: self.fields[name] for name in (*self.keys, *payload)}, self.keys
        )


# Schema of a listing returned by the brewery directory API.
BREWERIES = RecordSchema(
    fields={
        "id": "UUID",
        "name": "VARCHAR",
        "brewery_type": "VARCHAR",
        "address_1": "VARCHAR",
        "address_2": "VARCHAR",
        "address_3": "VARCHAR",
        "city": "VARCHAR",
        "state_province": "VARCHAR",
        "postal_code": "VARCHAR",
        "country": "VARCHAR",
        "longitude": "DOUBLE",
        "latitude": "DOUBLE",
        "phone": "VARCHAR",
        "website_url": "VARCHAR",
        "state": "VARCHAR",
        "street": "VARCHAR",
    },
    keys=("id",),
)
