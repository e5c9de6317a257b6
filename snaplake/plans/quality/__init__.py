"""Data quality checks on snapshots and on the silver table."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from snaplake.operators import quality
from snaplake.operators.marts import get_mart_columns
from snaplake.operators.merge import is_live
from snaplake.operators.pages import READ_ORDER, parse_pages
from snaplake.operators.snapshots import (
    build_snapshot,
    find_null_or_duplicate_keys,
    get_last_run,
    filter_by_run,
)
from snaplake.plans.inputs import (
    load_retained_runs,
    load_table,
    create_lake,
    load_pages_for_parsing,
    load_published_runs,
)
from snaplake.schema import BREWERIES, RecordSchema
from snaplake.settings import LOCATION_LEVELS
from snaplake.sources.scratch import materialize

# Maps each gold table to the section of the source metadata that holds the source's own counts.
METADATA_SECTIONS = {"location": "by_state", "brewery_type": "by_type"}

# Maps each field to the source field that duplicates its value.
MIRRORED_FIELDS = {"state": "state_province", "street": "address_1"}


def snapshot_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting ids per snapshot, and quarantine the rows a merge would discard.

    Identical duplicates are ``repeated`` and harmless. For ``conflicting`` duplicates, a merge keeps the last record
    read, reported as ``kept_record_id``.
    """
    violations = materialize(
        find_null_or_duplicate_keys(
            load_table(spark, data_dir, "snapshot_records"),
            BREWERIES.keys,
            ["record_id"],
        )
    )
    create_lake(spark).by_run("quarantine/records").replace(
        violations.filter(col("reason").isNotNull())
    )
    return quality.summarise_key_violations(violations, BREWERIES)


def null_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``name`` is never null and that no field is entirely null in each snapshot.

    An all-null field passes schema validation, but merging it would overwrite the column with nulls. Blank strings are
    counted separately and do not fail the check.
    """
    return quality.check_nulls(
        load_table(spark, data_dir, "snapshot_records"), BREWERIES, required=["name"]
    )


def mirrored_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``state`` and ``street`` are consistent with their mirror fields in each snapshot.

    Partitions and gold counts use only ``state``. Its ``mirror_only_rows`` are counted under null even though the
    source provides their state, and its ``conflicting_rows`` may be counted under the wrong state.
    """
    return quality.check_mirrored_fields(
        load_table(spark, data_dir, "snapshot_records"), MIRRORED_FIELDS
    )


def cosmetic_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's whitespace-only updates, which cleaning before the merge would avoid.

    Only ids present in both a run and the previous run are compared.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return quality.count_whitespace_changes(records, BREWERIES, calendar)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of grouping values that split gold counts, with the most common spelling."""
    live_rows = load_table(spark, data_dir, "silver_breweries").filter(is_live())
    return quality.find_spelling_variants(live_rows, [*LOCATION_LEVELS, "brewery_type"])


def gold_metadata_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gold counts of the latest published run with the counts in the source metadata.

    A group missing from one side counts as 0 there. A nonzero ``difference`` suggests missing pages or stale metadata.
    """
    run_at = get_last_run(load_published_runs(spark, data_dir))
    string_id_schema = RecordSchema(
        dict.fromkeys(["id", *get_mart_columns()], "VARCHAR"), ("id",)
    )
    records = parse_pages(
        filter_by_run(load_pages_for_parsing(spark, data_dir), run_at), string_id_schema
    )
    snapshot = build_snapshot(
        records.withColumn("id", lower("id")), string_id_schema, READ_ORDER
    )
    return quality.reconcile_counts(
        snapshot,
        filter_by_run(load_table(spark, data_dir, "bronze_metadata"), run_at),
        METADATA_SECTIONS,
    )


def mass_delete_guard(
    spark: SparkSession, data_dir: str, max_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Reject each snapshot that is missing more than ``max_share`` of the ids in the last accepted snapshot.

    A rejected snapshot never becomes the baseline, so an incomplete fetch does not distort the check for the next run.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return quality.check_deletion_threshold(
        records, BREWERIES.keys, calendar, max_share
    )


def late_record_corrections(
    spark: SparkSession, data_dir: str, deadline: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find late-arriving records that would change the result of a merge run at the deadline.

    A late record is reported if it survives deduplication and either adds a missing id or differs from the on-time
    record.
    """
    records, calendar = load_retained_runs(spark, data_dir)
    return quality.find_late_corrections(records, BREWERIES, calendar, deadline)
