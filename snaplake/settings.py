"""Storage and source pagination settings for a lake. The defaults target the brewery directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql.types import StructField, StructType

from snaplake.schema import BREWERIES, SPARK_TYPES, RecordSchema

# Default page size and sort order for source requests.
PER_PAGE = 200
SORT_BY = "id:asc"

# Maps each gold table to the grouping columns for its active row counts.
MARTS = {"location": ("state",), "brewery_type": ("brewery_type",)}

LOCATION_LEVELS = ("country", "state", "city")

# Metadata columns that lake tables add alongside the record's fields.
_RESERVED_NAMES = {
    "run_at",
    "feed_id",
    "page",
    "array_position",
    "record_id",
    "change_type",
    "verdict",
    "reason",
    "raw_text",
    "version_no",
    "valid_from",
    "valid_to",
}


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs of a lake.

    ``allowed_additions`` maps optional fields to their types; the source may add or drop these fields without the
    run being rejected. ``marts`` maps each gold table to its grouping columns. If ``clean_text`` is set, extra
    whitespace is removed from a snapshot before comparison.

    A snapshot is not merged if it is missing more than ``max_delete_share`` of the active rows, has a null in any
    ``never_null`` field, or has only nulls in any ``never_all_null`` field.

    If ``keep_versions`` is set, a job deletes the files it wrote once none of that many latest table versions
    references them. Rollback requires two versions. If ``publish_plain`` is set, each refresh ends by exporting the
    current-state table and the gold tables to fixed paths as plain Parquet.
    """

    schema: RecordSchema = BREWERIES
    allowed_additions: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ("state",)
    marts: Mapping[str, Sequence[str]] = field(default_factory=MARTS.copy)
    per_page: int = PER_PAGE
    sort_by: str = SORT_BY
    clean_text: bool = False
    max_delete_share: float | None = None
    never_null: Sequence[str] = ()
    never_all_null: Sequence[str] = ()
    keep_versions: int | None = None
    publish_plain: bool = False

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.partition_by,
            *(column for columns in self.marts.values() for column in columns),
        }
        unknown_columns = sorted(referenced_columns - set(self.widest_schema.fields))
        if unknown_columns:
            raise ValueError(
                f"partition_by and marts name columns that are not in the schema: {unknown_columns}"
            )
        if reserved_columns := sorted(
            _RESERVED_NAMES.intersection(self.widest_schema.fields)
        ):
            raise ValueError(
                f"A lake uses these names for columns of its own: {reserved_columns}"
            )
        if self.per_page < 1:
            raise ValueError("per_page must be positive")
        if self.keep_versions is not None and self.keep_versions < 1:
            raise ValueError("keep_versions must be positive")
        if not set(self.null_checked) <= set(self.schema.payload):
            raise ValueError(
                f"never_null and never_all_null may name only the fields {self.schema.payload}"
            )
        if not 0 <= (self.max_delete_share or 0) <= 1:
            raise ValueError("max_delete_share must be between 0 and 1")

    @property
    def null_checked(self) -> list[str]:
        return list(dict.fromkeys([*self.never_null, *self.never_all_null]))

    @property
    def delete_limit(self) -> Fraction | None:
        """``max_delete_share`` as an exact fraction, so floating-point rounding cannot affect a run at the threshold."""
        return (
            None
            if self.max_delete_share is None
            else Fraction(str(self.max_delete_share))
        )

    @property
    def widest_schema(self) -> RecordSchema:
        return self.schema.widened(self.allowed_additions)

    @property
    def stored_type(self) -> StructType:
        """The schema of the current-state table: record fields, audit timestamps, then the allowed additions."""
        additional_fields = [
            StructField(name, SPARK_TYPES[type_name])
            for name, type_name in self.allowed_additions.items()
        ]
        return StructType([*self.schema.stored_type(), *additional_fields])

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object keyed by attribute name. Missing keys use their defaults."""
        values = json.loads(text)
        if "schema" in values:
            values["schema"] = RecordSchema(
                values["schema"]["fields"], tuple(values["schema"]["keys"])
            )
        return cls(**values)
