"""Data quality checks for snapshots and the stored table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lag,
    lit,
    min_by,
    struct,
    transform,
    trim,
    when,
)

from snaplake.functions.json_values import matches_field_type, extract_json_value
from snaplake.functions.text import squeeze, normalize_text
from snaplake.operators.history import (
    run_order_window,
    payload_changed,
    missed_run_count,
    collect_runs_per_key,
    build_key_timeline,
)
from snaplake.operators.marts import MART_GROUP_KEY, Marts, explode_marts
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import (
    RunCalendar,
    has_non_null_key,
    get_latest_per_key_and_slot,
)
from snaplake.schema import RecordSchema
from snaplake.session import create_local_df, configure_session
from snaplake.settings import MARTS
from snaplake.sources.scratch import workspace

_GUARD_REPORT_SCHEMA = (
    "run_at timestamp_ntz, id_count bigint, baseline_run_at timestamp_ntz, baseline_ids bigint, "
    "missing_ids bigint, accepted boolean"
)


def check_nulls(
    records: DataFrame, schema: RecordSchema, required: Collection[str]
) -> DataFrame:
    """Count null and blank values per run and field, and assign a ``verdict``.

    The verdict is ``all_null`` if the field is null throughout the run, or ``has_nulls`` if a required field has any.
    """
    field_counts = [
        struct(
            lit(name).alias("field_name"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(
                trim(name) == "" if field_type in ("UUID", "VARCHAR") else lit(False)
            ).alias("blank_count"),
        )
        for name, field_type in schema.fields.items()
    ]
    status = (
        when(col("null_count") == col("row_count"), "all_null")
        .when(
            col("field_name").isin(list(required)) & (col("null_count") > 0),
            "has_nulls",
        )
        .otherwise("pass")
    )
    return (
        records.groupBy("run_at")
        .agg(F.count("*").alias("row_count"), array(*field_counts).alias("tallies"))
        .select("run_at", "row_count", inline("tallies"))
        .select(
            "run_at",
            "field_name",
            "row_count",
            "null_count",
            "blank_count",
            status.alias("verdict"),
        )
    )


def get_populated_fields(df: DataFrame, fields: Sequence[str]) -> list[str]:
    """Return the fields that have at least one non-null value."""
    return [
        name
        for name, count in zip(fields, df.agg(*map(F.count, fields)).first())
        if count
    ]


def check_mirrored_fields(records: DataFrame, mirrors: Mapping[str, str]) -> DataFrame:
    """Compare each field with its mirror field, per run. Each record is counted in exactly one category."""

    def build_comparison_counts(name: str, mirror_name: str) -> Column:
        field, mirror = col(name), col(mirror_name)
        is_spelling_variant = when(
            field != mirror, normalize_text(field) == normalize_text(mirror)
        )
        return struct(
            lit(name).alias("field_name"),
            lit(mirror_name).alias("mirror_name"),
            count_if(field.eqNullSafe(mirror)).alias("equal_rows"),
            count_if(is_spelling_variant).alias("respelled_rows"),
            count_if(~is_spelling_variant).alias("conflicting_rows"),
            count_if(field.isNotNull() & mirror.isNull()).alias("field_only_rows"),
            count_if(field.isNull() & mirror.isNotNull()).alias("mirror_only_rows"),
        )

    field_counts = array(*(build_comparison_counts(*pair) for pair in mirrors.items()))
    return (
        records.groupBy("run_at")
        .agg(field_counts.alias("tallies"))
        .select("run_at", inline("tallies"))
    )


def summarise_key_violations(violations: DataFrame, schema: RecordSchema) -> DataFrame:
    """Summarise ``find_null_or_duplicate_keys`` per run and key as ``null_id``, ``repeated`` or ``conflicting``."""
    issue = (
        when(~has_non_null_key(schema.keys), "null_id")
        .when(col("payload_count") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        violations.groupBy("run_at", *schema.keys)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(struct(*schema.payload)).alias("payload_count"),
            F.max(when(col("reason").isNull(), col("record_id"))).alias(
                "kept_record_id"
            ),
        )
        .select(
            "run_at",
            *schema.keys,
            issue.alias("issue"),
            "row_count",
            "payload_count",
            "kept_record_id",
        )
    )


def count_whitespace_changes(
    records: DataFrame, schema: RecordSchema, calendar: RunCalendar
) -> DataFrame:
    """For each run after the first, count keys shared with the previous run and whitespace-only vs. other changes."""

    def normalize_whitespace(payload_column: str) -> Column:
        text_values = array(
            *(f"{payload_column}.{name}" for name in schema.text_fields)
        )
        non_text_fields = [
            f"{payload_column}.{name}"
            for name in schema.payload
            if name not in schema.text_fields
        ]
        return struct(transform(text_values, squeeze), *non_text_fields)

    is_whitespace_change = when(
        payload_changed(),
        normalize_whitespace("payload") == normalize_whitespace("previous"),
    )
    counts = (
        build_key_timeline(records, schema, calendar)
        .filter(missed_run_count() == 0)
        .select("run_no", is_whitespace_change.alias("cosmetic"))
        .groupBy("run_no")
        .agg(
            F.count("*").alias("shared_ids"),
            F.count("cosmetic").alias("changed_ids"),
            count_if("cosmetic").alias("cosmetic_ids"),
            count_if(~col("cosmetic")).alias("real_ids"),
        )
    )
    later_runs = calendar.frame(records.sparkSession).filter(col("run_no") > 0)
    return later_runs.join(counts, "run_no", "left").drop("run_no").fillna(0)


def find_late_corrections(
    records: DataFrame, schema: RecordSchema, calendar: RunCalendar, deadline: timedelta
) -> DataFrame:
    """Find late-arriving records (loaded after the deadline) that ``added`` a key to a run or ``replaced`` its values.

    ``false_delete`` flags an added key that was in the previous run, which an on-time merge would have soft-deleted.
    """
    keyed_records = records.filter(has_non_null_key(schema.keys)).select(
        *schema.keys,
        calendar.number_of(col("run_at")).alias("run_no"),
        (col("loaded_at") > col("run_at") + lit(deadline)).alias("late"),
        "record_id",
        "loaded_at",
        struct(*schema.payload).alias("payload"),
    )
    # Deduplication leaves at most two rows per key and run. This order puts the late row after the on-time one, if any.
    window = run_order_window(schema.keys).orderBy("run_no", "late")
    deduplicated = get_latest_per_key_and_slot(
        keyed_records, schema.keys, ["run_no", "late"], ["record_id"]
    ).withColumn("before", lag(struct("run_no", "record_id", "payload")).over(window))
    is_added = ~col("before.run_no").eqNullSafe(col("run_no"))
    is_replaced = (col("record_id") > col("before.record_id")) & (
        col("payload") != col("before.payload")
    )
    return deduplicated.filter(col("late") & (is_added | is_replaced)).select(
        calendar.time_of(col("run_no")).alias("run_at"),
        *schema.keys,
        "record_id",
        "loaded_at",
        when(is_added, "added").otherwise("replaced").alias("correction"),
        col("before.run_no").eqNullSafe(col("run_no") - 1).alias("false_delete"),
    )


def check_deletion_threshold(
    records: DataFrame,
    keys: Sequence[str],
    calendar: RunCalendar,
    max_missing_ratio: Fraction,
) -> DataFrame:
    """Accept each run unless it is missing more than ``max_missing_ratio`` of the keys in the last accepted run.

    Each result depends on the previous one, but the records are scanned only once: keys are counted by the set of runs
    they appear in. One aggregation of those counts gives the overlap between all consecutive runs, and one more is
    needed for each baseline that is followed by a rejected run.
    """
    with workspace(records.sparkSession) as materializer:
        run_set_counts = materializer(
            collect_runs_per_key(records, keys, calendar).groupBy("runs").count()
        )
        return create_local_df(
            records.sparkSession,
            _verdicts(run_set_counts, calendar, max_missing_ratio),
            _GUARD_REPORT_SCHEMA,
        )


def _verdicts(
    run_set_counts: DataFrame, calendar: RunCalendar, max_missing_ratio: Fraction
) -> list[tuple]:
    exploded_runs = run_set_counts.withColumn("run_no", explode("runs"))

    def count_overlaps(other_run_no: Column) -> dict[int, tuple[int, int]]:
        shared_count = when(
            array_contains("runs", other_run_no), col("count")
        ).otherwise(0)
        return {
            row[0]: row[1:]
            for row in exploded_runs.groupBy("run_no")
            .agg(F.sum("count"), F.sum(shared_count))
            .collect()
        }

    previous_overlaps = count_overlaps(col("run_no") - 1)
    baseline_overlaps = {}
    baseline_run_no = -1
    baseline_run_at = None
    baseline_id_count = 0
    report = []
    for run_no, run_at in enumerate(calendar.runs):
        if run_no == baseline_run_no + 2:
            baseline_overlaps = count_overlaps(lit(baseline_run_no))
        id_count, shared_id_count = (
            previous_overlaps if run_no == baseline_run_no + 1 else baseline_overlaps
        ).get(run_no, (0, 0))
        missing_id_count = baseline_id_count - shared_id_count
        accepted = missing_id_count <= max_missing_ratio * baseline_id_count
        report.append(
            (
                run_at,
                id_count,
                baseline_run_at,
                baseline_id_count,
                missing_id_count,
                accepted,
            )
        )
        if accepted:
            baseline_run_no = run_no
            baseline_run_at = run_at
            baseline_id_count = id_count
    return report


def find_spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find each field's values that differ only in case or whitespace, along with their most common spelling."""
    spellings = (
        df.unpivot([], list(fields), "field_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", normalize_text("spelling"))
    )
    variant_groups = spellings.groupBy("field_name", "plain").agg(
        F.count("*").alias("variants"),
        F.sum("row_count").alias("group_count"),
        min_by("spelling", struct(-col("row_count"), "spelling")).alias("preferred"),
    )
    inconsistent_groups = variant_groups.filter(col("variants") > 1)
    return lookup(
        spellings, inconsistent_groups, ["field_name", "plain"], "inner"
    ).drop("plain", "variants")


def reconcile_counts(
    snapshot: DataFrame,
    metadata: DataFrame,
    sections: Mapping[str, str],
    marts: Marts = MARTS,
) -> DataFrame:
    """Compare snapshot counts with those reported by the source. ``sections`` maps each mart to its metadata object."""
    configure_session(metadata.sparkSession)
    section_columns = [
        extract_json_value("body", f".{name}", "map<string,variant>").alias(mart)
        for mart, name in sections.items()
    ]
    parsed_count = when(
        matches_field_type(col("entry"), "BIGINT"), col("entry").try_cast("bigint")
    )
    source_counts = (
        metadata.select(*section_columns)
        .unpivot([], list(sections), "mart", "entries")
        .select("mart", explode_outer("entries").alias("group_value", "entry"))
        .select(*MART_GROUP_KEY, lit(0).alias("gold"), parsed_count.alias("source"))
        .filter(col("source").isNotNull())
    )
    snapshot_counts = snapshot.select(
        explode_marts(marts), lit(1).alias("gold"), lit(0).alias("source")
    )
    return (
        snapshot_counts.unionByName(source_counts)
        .groupBy(*MART_GROUP_KEY)
        .agg(F.sum("gold").alias("gold_count"), F.sum("source").alias("source_count"))
        .withColumn("difference", col("gold_count") - col("source_count"))
    )
