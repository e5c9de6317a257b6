"""Exceptions raised when a job rejects a run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple


class RunRejectedError(ValueError):
    """A run must not be merged. No data was changed, and a retry would fail the same way."""


class SchemaViolation(NamedTuple):
    """A single mismatch between the declared schema and a run or the silver table."""

    place: str
    issue: str
    field_name: str | None
    detail: str

    def __str__(self) -> str:
        field = "" if self.field_name is None else f" {self.field_name!r}"
        return f"{self.place}: {self.issue}{field} ({self.detail})"


class SchemaDriftError(RunRejectedError):
    """The data does not match the declared schema. ``faults`` yields all violations; ``counts`` totals them by issue.

    A source can send an unbounded number of unknown field names, so a run's violations are stored in a table at
    ``location``. ``faults`` reads that table lazily, and the message lists only the ``examples``.
    """

    def __init__(
        self,
        violations: Iterable[SchemaViolation],
        counts: Mapping[str, int] | None = None,
        examples: Iterable[SchemaViolation] | None = None,
        location: str | None = None,
    ) -> None:
        self.faults, self.location = violations, location
        self.counts = dict(
            counts or Counter(violation.issue for violation in violations)
        )
        summary = ", ".join(f"{count} {issue}" for issue, count in self.counts.items())
        location_hint = f". All faults are stored at {location}" if location else ""
        super().__init__(
            "\n  ".join(
                [
                    f"Schema check failed ({summary}){location_hint}:",
                    *map(str, examples or violations),
                ]
            )
        )


class LimitExceededError(RunRejectedError):
    """A snapshot exceeds one or more configured limits. The message lists all of them."""

    def __init__(self, reasons: Iterable[str], would_delete: int) -> None:
        super().__init__(". ".join(reasons))
        self.would_delete = would_delete


class MassDeleteError(LimitExceededError):
    """Merging a snapshot would soft-delete more active rows than the configured limit allows."""


class NullValuesError(LimitExceededError):
    """A snapshot has nulls in a non-nullable field, or only nulls in a field that must be populated."""
