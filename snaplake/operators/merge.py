"""Change data capture by comparing a full snapshot with the current-state table.

``match`` joins the two once and classifies every row. The diff, the merged table and the counts derive from its output.
Jobs match only the keys selected by ``build_change_filter``, and ``merge_filtered_rows`` upserts the resulting rows.

=========== ============== ================= ===========================================================
In snapshot In the table   ``change_type``   Effect of the merge
=========== ============== ================= ===========================================================
yes         no             ``new``           inserted; ``created_at`` and ``updated_at`` set
yes         live, equal    ``unchanged``     none
yes         live, differs  ``updated``       payload replaced, nulls too; ``updated_at`` set
yes         tombstone      ``reinserted``    payload replaced; ``updated_at`` set; ``deleted_at`` cleared
no          live           ``deleted``       payload kept; ``updated_at`` and ``deleted_at`` set
no          tombstone      ``still_deleted`` none
=========== ============== ================= ===========================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from snaplake.functions.times import timestamp_ntz_lit
from snaplake.operators.sieve import RowPrefilter, digest
from snaplake.operators.skew import skew_aware_outer_join
from snaplake.operators.snapshots import has_non_null_key
from snaplake.schema import RecordSchema
from snaplake.sources.scratch import Materializer

CHANGE_TYPES = ("new", "deleted", "reinserted", "updated")

_CHANGE_TYPE_SQL = """
    CASE
        WHEN stored IS NULL THEN 'new'
        WHEN incoming IS NULL THEN IF(deleted_at IS NULL, 'deleted', 'still_deleted')
        WHEN deleted_at IS NOT NULL THEN 'reinserted'
        ELSE IF(stored <=> incoming, 'unchanged', 'updated')
    END
"""


def is_live() -> Column:
    return col("deleted_at").isNull()


def is_change(*change_types: str) -> Column:
    """Check whether a row has one of the given change types, defaulting to all types that modify the table."""
    return col("change_type").isin(*(change_types or CHANGE_TYPES))


def pack_stored_payload(stored: DataFrame, schema: RecordSchema) -> DataFrame:
    """Pack the payload columns into the struct ``stored``, which is null after a join only if no stored row matched."""
    return stored.withColumn("stored", struct(*schema.payload)).drop(*schema.payload)


def unpack_payload(
    packed: DataFrame, schema: RecordSchema, columns: list[str]
) -> DataFrame:
    """Select ``columns``, reading payload fields from the ``payload`` struct."""
    return packed.selectExpr(
        *(
            f"payload.`{name}`" if name in schema.payload else f"`{name}`"
            for name in columns
        )
    )


def match(
    snapshot: DataFrame,
    stored: DataFrame,
    schema: RecordSchema,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Return one classified row per stored row and per new key, with the ``stored`` and ``incoming`` payloads.

    Keys must be unique in the snapshot. The table may have duplicates: each row is classified independently, and null
    keys never match. Payloads are compared with exact, null-safe equality. ``hot_keys`` are the table's skewed keys,
    if known.
    """
    incoming = snapshot.select(*schema.keys, struct(*schema.payload).alias("incoming"))
    joined = skew_aware_outer_join(
        pack_stored_payload(stored, schema), incoming, schema.keys, hot_keys
    )
    return joined.withColumn("change_type", expr(_CHANGE_TYPE_SQL))


def diff_snapshot(
    snapshot: DataFrame, stored: DataFrame, schema: RecordSchema
) -> DataFrame:
    """Return the rows that differ between snapshot and table, with the snapshot payload and a flag per change type."""
    flags = [
        is_change(change_type).alias(f"__{change_type}_record")
        for change_type in CHANGE_TYPES
    ]
    differences = match(snapshot, stored, schema).filter(~is_change("unchanged"))
    return differences.select(*schema.keys, "incoming.*", *flags, "change_type")


def apply_changes(matches: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the changes found by ``match``: set the audit timestamps and put the merged values in ``payload``."""
    merge_time = timestamp_ntz_lit(as_of)
    is_upsert = is_change("new", "updated", "reinserted")
    return matches.withColumns(
        {
            "payload": when(is_upsert, col("incoming")).otherwise(col("stored")),
            "created_at": when(is_change("new"), merge_time).otherwise(
                col("created_at")
            ),
            "updated_at": when(is_change(), merge_time).otherwise(col("updated_at")),
            "deleted_at": when(is_change("deleted"), merge_time).when(
                ~is_upsert, col("deleted_at")
            ),
        }
    )


def merge(
    snapshot: DataFrame,
    stored: DataFrame,
    schema: RecordSchema,
    as_of: datetime,
    delete_absent: bool = True,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Merge the snapshot into the table and return the result with each row's ``change_type``.

    Stored columns outside the schema are preserved, and are null in inserted rows. If ``delete_absent`` is false,
    the snapshot is treated as partial and rows missing from it are left unchanged.
    """
    matches = match(snapshot, stored, schema, hot_keys)
    if not delete_absent:
        matches = matches.replace("deleted", "unchanged", "change_type")
    return unpack_payload(
        apply_changes(matches, as_of), schema, [*stored.columns, "change_type"]
    )


def build_change_filter(
    records: DataFrame,
    stored: DataFrame,
    schema: RecordSchema,
    materializer: Materializer,
) -> RowPrefilter:
    """Build a prefilter for the keys that merging the records may change. Only hashes are shuffled to find them.

    A key is skipped if it has only tombstones, or if it has exactly one incoming record and all its stored rows are
    live and have the same digest as that record. Keys with colliding hashes are evaluated together.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(schema.record_type()[key].dataType) for key in schema.keys)
    )

    def hash_rows(df: DataFrame, row_kind: Column) -> DataFrame:
        return df.select(
            key_hash.alias("tag"), *digest(schema.names), row_kind.alias("kind")
        )

    incoming_hashes = hash_rows(
        records, when(has_non_null_key(schema.keys), "sent").otherwise("keyless")
    )
    stored_hashes = hash_rows(stored, when(is_live(), "live").otherwise("tombstone"))
    is_unchanged_sql = """
        min(high) = max(high) AND min(low) = max(low)
            AND count_if(kind = 'sent') = 1 AND count_if(kind = 'live') = greatest(count(*) - 1, 1)
        OR count_if(kind = 'tombstone') = count(*)
    """
    key_statuses = (
        incoming_hashes.union(stored_hashes)
        .groupBy("tag")
        .agg(expr(is_unchanged_sql).alias("settled"))
    )
    return RowPrefilter.of(
        key_hash, key_statuses.filter("NOT settled").select("tag"), materializer
    )


def merge_filtered_rows(
    stored: DataFrame,
    matches: DataFrame,
    schema: RecordSchema,
    as_of: datetime,
    prefilter: RowPrefilter,
) -> DataFrame:
    """Replace the stored rows selected by the prefilter with their merged versions, and insert the new keys."""
    return prefilter.others(stored).unionByName(
        unpack_payload(apply_changes(matches, as_of), schema, stored.columns)
    )


def moves(changes: DataFrame, schema: RecordSchema, column: str) -> DataFrame:
    """Return the old (``step`` -1) and new (``step`` 1) values of ``column`` for each changed row."""
    is_payload_column = column in schema.payload
    old_value, new_value = (
        col(side)[column] if is_payload_column else col(column)
        for side in ("stored", "incoming")
    )
    exploded_values = posexplode(
        array(old_value, when(is_change("deleted"), old_value).otherwise(new_value))
    ).alias("enters", column)
    deltas = changes.select("change_type", exploded_values).filter(
        (col("enters") == 1) | ~is_change("new")
    )
    return deltas.select(column, (2 * col("enters") - 1).alias("step"))


def plan_partition_actions(
    stored: DataFrame, changes: DataFrame, schema: RecordSchema, partition_column: str
) -> DataFrame:
    """Return each partition's row count before and after the changes, and the required ``partition_action``."""
    rows_before = count_if(col("step").isNull())
    rows_after = rows_before + zeroifnull(F.sum("step"))
    action = (
        when(rows_before == 0, "created")
        .when(rows_after == 0, "removed")
        .when(count("step") > 0, "rewritten")
    )
    combined = stored.select(partition_column).unionByName(
        moves(changes, schema, partition_column), allowMissingColumns=True
    )
    return combined.groupBy(partition_column).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        action.otherwise("untouched").alias("partition_action"),
    )
