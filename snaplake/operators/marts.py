"""Live row counts: the gold tables and the reports built on them.

Reports that cover several gold tables at once have the columns ``mart`` and ``group_value``. Rows are grouped by exact
value, and null forms its own group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    lag,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    to_json,
    trunc,
    when,
    year,
)

from snaplake.operators.history import (
    deduplicate_per_run,
    payload_changed,
    build_key_timeline,
)
from snaplake.operators.merge import is_change, is_live
from snaplake.operators.ordering import get_top_n_per_group
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import RunCalendar
from snaplake.schema import RecordSchema
from snaplake.settings import MARTS

Marts = Mapping[str, Sequence[str]]

MART_GROUP_KEY = ("mart", "group_value")


def get_mart_columns(marts: Marts = MARTS) -> list[str]:
    """Return the distinct grouping columns of all marts."""
    return list(
        dict.fromkeys(column for columns in marts.values() for column in columns)
    )


def group_value(columns: Sequence[str], struct_name: str | None = None) -> Column:
    """Format a group key as a string, or a JSON array if composite. ``struct_name`` is the columns' parent struct."""
    values = [
        (col(struct_name)[name] if struct_name else col(name)).cast("string")
        for name in columns
    ]
    return values[0] if len(values) == 1 else to_json(array(*values))


def explode_marts(marts: Marts = MARTS) -> Column:
    """Generate one ``(mart, group_value)`` row per mart, so that all marts can be aggregated in a single pass."""
    groups = [
        struct(lit(mart).alias("mart"), group_value(columns).alias("group_value"))
        for mart, columns in marts.items()
    ]
    return inline(array(*groups))


def live_counts(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        stored.filter(is_live()).groupBy(*columns).agg(count("*").alias("total_count"))
    )


def sum_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate counts to a coarser grain."""
    return counts.groupBy(*columns).agg(F.sum("total_count").alias("total_count"))


def compute_count_deltas(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert classified merge rows to deltas: ``step`` is 1 when a live row enters a group and -1 when it leaves."""

    def group_key(payload_column: str) -> Column:
        return struct(*(col(payload_column)[name].alias(name) for name in columns))

    old_group = when(is_change("updated", "deleted"), group_key("stored"))
    new_group = when(is_change("updated", "new", "reinserted"), group_key("incoming"))
    return (
        matches.filter(~old_group.eqNullSafe(new_group))
        .select(posexplode(array(old_group, new_group)).alias("enters", "group"))
        .filter(col("group").isNotNull())
        .select("group.*", (2 * col("enters") - 1).alias("step"))
    )


def count_group_movements(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the live rows that enter (``rows_in``) and leave (``rows_out``) each group."""
    rows_in = count_if(col("step") > 0)
    rows_out = count_if(col("step") < 0)
    return (
        compute_count_deltas(matches, columns)
        .groupBy(*columns)
        .agg(rows_in.alias("rows_in"), rows_out.alias("rows_out"))
    )


def apply_group_movements(
    counts: DataFrame, movements: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply the output of ``count_group_movements`` to a gold table and return each group's count before and after."""
    count_before, rows_in, rows_out = (
        coalesce(F.sum(name), lit(0)) for name in ("total_count", "rows_in", "rows_out")
    )
    return (
        counts.unionByName(movements, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(
            count_before.alias("count_before"),
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
            (count_before + rows_in - rows_out).alias("count_after"),
        )
    )


def build_count_history(
    records: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    marts: Marts = MARTS,
) -> DataFrame:
    """Return each group's count in every run (0 if it has no rows) and the change from the previous run."""
    groups = deduplicate_per_run(
        records, schema.narrowed(get_mart_columns(marts)), calendar
    ).select("run_no", "payload.*")
    counts = (
        groups.select("run_no", explode_marts(marts))
        .groupBy(*MART_GROUP_KEY, "run_no")
        .count()
    )

    # To fill gaps, expand each row over the runs up to the group's next row. The first row also covers earlier runs.
    window = Window.partitionBy(*MART_GROUP_KEY).orderBy("run_no")
    span_start = when(lag("run_no").over(window).isNull(), 0).otherwise(col("run_no"))
    spans = counts.withColumn(
        "span",
        sequence(span_start, lead("run_no", default=len(calendar)).over(window) - 1),
    )
    gap_filled = spans.withColumn("covered", explode("span")).select(
        *MART_GROUP_KEY,
        col("covered").alias("run_no"),
        when(col("covered") == col("run_no"), col("count"))
        .otherwise(0)
        .alias("total_count"),
    )
    count_change = col("total_count") - lag("total_count").over(window)
    run_at = calendar.time_of(col("run_no"))
    return gap_filled.select(
        run_at.alias("run_at"),
        *MART_GROUP_KEY,
        "total_count",
        count_change.alias("count_change"),
    )


def count_group_transitions(
    records: DataFrame,
    schema: RecordSchema,
    calendar: RunCalendar,
    marts: Marts = MARTS,
) -> DataFrame:
    """Count group transitions between a key's successive appearances, with distinct key counts and the latest run."""
    transitions = [
        struct(
            lit(mart).alias("mart"),
            group_value(columns, "previous").alias("from_value"),
            group_value(columns, "payload").alias("to_value"),
        )
        for mart, columns in marts.items()
    ]
    return (
        build_key_timeline(records, schema.narrowed(get_mart_columns(marts)), calendar)
        .filter(payload_changed())
        .select(*schema.keys, "run_no", inline(array(*transitions)))
        .filter(~col("from_value").eqNullSafe(col("to_value")))
        .groupBy("mart", "from_value", "to_value")
        .agg(
            count("*").alias("moves"),
            count_distinct(*schema.keys).alias("moved_keys"),
            calendar.time_of(F.max("run_no")).alias("last_run_at"),
        )
    )


def rollup_by_level(
    stored: DataFrame, levels: Sequence[str], split_by: str
) -> DataFrame:
    """Roll up live row counts to every level of a hierarchy, with and without a breakdown by ``split_by``.

    ``level`` and ``is_split`` distinguish subtotal nulls from nulls in the data. Rows are pre-aggregated to the finest
    grain, so the grouping sets expand only those counts.
    """
    grain = [*levels, split_by]
    grouping_sets = [
        [*levels[:depth], *split]
        for depth in range(len(levels) + 1)
        for split in ([], [split_by])
    ]
    depth = len(levels) - sum(grouping(name) for name in levels)
    return (
        live_counts(stored, grain)
        .groupingSets(grouping_sets, *grain)
        .agg(
            lit(["all", *levels])[depth].alias("level"),
            (grouping(split_by) == 0).alias("is_split"),
            F.sum("total_count").alias("total_count"),
        )
        .select("level", "is_split", *grain, "total_count")
    )


def get_top_members(
    stored: DataFrame, group_columns: Sequence[str], member_column: str, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` non-null ``member_column`` values by live row count, with their ``share``."""
    counts = live_counts(stored, [*group_columns, member_column])
    totals = sum_counts(counts, group_columns).withColumnRenamed(
        "total_count", "group_count"
    )
    # Rank nulls last instead of filtering them out first, so that both branches share one scan and one shuffle.
    order = [col(member_column).isNull(), desc("total_count"), member_column]
    top_members = get_top_n_per_group(counts, group_columns, order, limit).filter(
        col(member_column).isNotNull()
    )
    share = col("total_count") / col("group_count")
    return lookup(top_members, totals, group_columns, "inner").select(
        *group_columns, "rank", member_column, "total_count", share.alias("share")
    )


def compute_monthly_flow(stored: DataFrame, column: str) -> DataFrame:
    """Count rows ``added`` and ``removed`` per group and month by audit timestamp, with the running total ``listed``.

    Months with no activity are filled in between each group's first and last active month.
    """
    event_months = array(
        *(
            trunc(col(audit_column).cast("date"), "month")
            for audit_column in ("created_at", "deleted_at")
        )
    )
    counts = (
        stored.filter(col("created_at").isNotNull())
        .select(column, posexplode(event_months).alias("leaves", "month"))
        .filter(col("month").isNotNull())
        .groupBy(column, "month")
        .agg(
            count_if(col("leaves") == 0).alias("added"),
            count_if(col("leaves") == 1).alias("removed"),
        )
    )
    window = Window.partitionBy(column).orderBy("month")
    month_no = year("month") * 12 + month("month")
    spans = counts.withColumns(
        {
            "listed": F.sum(col("added") - col("removed")).over(window),
            "quiet_months": coalesce(
                lead(month_no).over(window) - month_no - 1, lit(0)
            ),
        }
    )
    return spans.withColumn("later", explode(sequence(lit(0), "quiet_months"))).select(
        column,
        add_months("month", "later").alias("month_start"),
        *(
            when(col("later") == 0, col(name)).otherwise(0).alias(name)
            for name in ("added", "removed")
        ),
        "listed",
    )
