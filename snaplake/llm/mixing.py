"""Curriculum-based source mixing with weights that change during training, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from snaplake.llm.columns import (
    disable_broadcast,
    pack_documents,
    let,
    unpack_documents,
    word_count,
)
from snaplake.operators.ordering import add_global_row_number
from snaplake.operators.skew import lookup
from snaplake.sources.scratch import Materializer, materialize, workspace


@dataclass(frozen=True)
class Mixture:
    """The per-document allocation and training order of a data mixture."""

    # One row per document, with its ``size``, its source's ``source_size`` and ``target``, the number of words
    # ``taken`` and its ``first_position`` in the sequence, if any.
    shares: DataFrame
    # One row per use of a document, with a zero-based ``epoch``, range-partitioned and sorted by ``position`` (0 to 1).
    sequence: DataFrame


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    with_text: bool = True,
) -> Mixture:
    """Sample, repeat and order documents so that each ``source`` follows its weight schedule.

    ``schedule`` gives each ``source`` its ``weights`` at evenly spaced points from the start to the end of training,
    interpolated linearly. The budget, ``budget_share`` of all words, is split in proportion to each schedule's integral.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.

    Each source's documents are shuffled by ``seed`` and repeated in that order every epoch. A document is used if its
    midpoint falls within the target, so a source misses its target by at most half a document. Its position is the
    training time at which the source's cumulative demand reaches that midpoint.

    A null source is treated like any other. Sources without a schedule are not sampled, and null or negative weights
    count as 0. Documents without words are never used. Duplicate rows count as separate documents. Results are
    deterministic regardless of input partitioning. Set ``with_text`` to false to omit the text and avoid copying it.
    """
    shuffle_key = xxhash64(lit(seed), "doc_rank", "text_hash")
    packed_docs = pack_documents(docs).withColumns(
        {
            "size": word_count(col("text")),
            "draw": shuffle_key,
            "serial": monotonically_increasing_id(),
        }
    )
    if not with_text:
        packed_docs = packed_docs.drop("text")
        docs = docs.drop("text")
    packed_docs = materialize(packed_docs)
    doc_sizes = packed_docs.select(
        "serial", col("rest.source").alias("source"), "size", "draw"
    )

    with workspace(docs.sparkSession) as save:
        sources = _compute_source_targets(
            doc_sizes, schedule, budget_share, max_epochs, save
        )
        with_targets = lookup(
            _with_offsets(doc_sizes, save), sources, ["source"], "inner"
        )
        midpoint = col("offset") + col("size") / 2
        epoch_midpoints = array(
            *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
        )
        selected_midpoints = F.filter(
            epoch_midpoints,
            lambda offset: (col("size") > 0) & (offset <= col("target")),
        )
        positions = transform(
            selected_midpoints, lambda offset: _time_at_share(offset / col("target"))
        ).alias("positions")
        plan = materialize(
            with_targets.select("serial", "source_size", "target", positions)
        )

    planned_docs = packed_docs.join(disable_broadcast(plan), "serial")
    share_columns = {name: col(name) for name in ("size", "source_size", "target")}
    share_columns |= {
        "taken": col("size") * size("positions"),
        "first_position": get("positions", 0),
    }
    ordered_samples = planned_docs.select(
        "*", posexplode("positions").alias("epoch", "position")
    ).orderBy("position", "draw")
    return Mixture(
        shares=unpack_documents(planned_docs, docs, **share_columns),
        sequence=unpack_documents(
            ordered_samples, docs, epoch=col("epoch"), position=col("position")
        ),
    )


def build_ramp_schedule(docs: DataFrame, mean_weights: Sequence[float]) -> DataFrame:
    """Build a schedule whose weights start equal and ramp linearly so that they average to ``mean_weights``.

    The means are assigned round-robin to the sources in ``docs``, sorted by code point with nulls last.
    """
    numbered = add_global_row_number(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "number"
    )
    mean_weight = lit(list(map(float, mean_weights)))[
        ((col("number") - 1) % len(mean_weights)).cast("int")
    ]
    start_weight = lit(float(min(mean_weights)))
    return numbered.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    schedule: DataFrame,
    budget_share: float,
    max_epochs: int,
    save: Materializer,
) -> DataFrame:
    """Return each source's ``source_size``, ``weights``, ``demand`` (their cumulative integral) and ``target``."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = schedule.groupBy("source").agg(
        F.max("weights").cast("array<double>").alias("weights")
    )
    clamped = transform("weights", lambda weight: greatest(weight, lit(0.0)))
    knots = when(size(clamped) > 1, clamped).otherwise(
        array_repeat(zeroifnull(get(clamped, 0)), 2)
    )
    sources = lookup(source_sizes, source_weights, ["source"]).withColumn(
        "weights", knots
    )
    sources = save(sources.withColumn("demand", _cumulative_integral(col("weights"))))

    weight = element_at("demand", -1)
    cap = max_epochs * col("source_size")
    # Words per unit of weight. Each iteration caps more sources and redistributes the remaining budget.
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", least(weight * rate, cap.cast("double"))
            )
        rate = next_rate


def _cumulative_integral(weights: Column) -> Column:
    """Integrate the schedule up to each of its knots using the trapezoidal rule."""
    n_intervals = size(weights) - 1
    return aggregate(
        F.sequence(lit(1), n_intervals),
        array(lit(0.0)),
        lambda areas, i: array_append(
            areas, areas[i - 1] + (weights[i - 1] + weights[i]) / (2 * n_intervals)
        ),
    )


def _time_at_share(share: Column) -> Column:
    """Return the training time at which a source reaches ``share`` of its target. Demand is piecewise quadratic."""
    weights = col("weights")
    demand = col("demand")
    n_intervals = size(weights) - 1
    area = share * element_at(demand, -1)

    def solve_in_interval(interval: Column) -> Column:
        start_weight = weights[interval]
        slope = weights[interval + 1] - weights[interval]
        remaining_area = (area - demand[interval]) * n_intervals
        weight_at_time = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
        )
        return least(
            (interval + 2 * remaining_area / (start_weight + weight_at_time))
            / n_intervals,
            lit(1.0),
        )

    return let(
        size(F.filter(demand, lambda knot_area: knot_area < area)) - 1,
        solve_in_interval,
    )


def _with_offsets(doc_sizes: DataFrame, save: Materializer) -> DataFrame:
    """Add ``offset``, the number of words before a document in its source's shuffled order.

    A window over a whole source would put a large source in a single task. Instead, the rows are range-partitioned,
    running sums are computed within each partition, and the per-source window sees only one row per partition.
    """
    partitioned = save(
        doc_sizes.repartitionByRange("source", "draw", "serial").withColumn(
            "range", spark_partition_id()
        )
    )

    def words_before(partition_cols: Sequence[str], *order_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("size")

    partition_totals = partitioned.groupBy("source", "range").agg(
        F.sum("size").alias("size")
    )
    partition_offsets = partition_totals.select(
        "source", "range", words_before(["source"], "range").alias("start")
    )
    local_offsets = partitioned.withColumn(
        "ahead", words_before(["source", "range"], "draw", "serial")
    )
    return lookup(
        local_offsets, partition_offsets, ["source", "range"], "inner"
    ).withColumn("offset", col("start") + col("ahead"))
