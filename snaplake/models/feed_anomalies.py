"""Detect anomalous runs by scoring each feed's metrics against its historical baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from snaplake.operators.history import (
    is_missing_from_next_run,
    payload_changed,
    missed_run_count,
    build_key_timeline,
)
from snaplake.operators.snapshots import RunCalendar
from snaplake.schema import RecordSchema

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Approximate fraction of records added or removed between runs, assumed even for feeds that have been stable so far.
_BASELINE_CHURN_RATE = 0.02


def compute_feed_metrics(
    records: DataFrame, schema: RecordSchema, calendar: RunCalendar
) -> DataFrame:
    """Compute the ``value`` of each ``metric`` per feed and run, starting from the feed's first run.

    The metrics are ``volume`` (0 if the feed is missing from the run), the ``null_rate`` of every field, and the key
    churn between runs: ``arrive_rate``, ``change_rate`` and ``leave_rate``. For rates, ``base`` is the denominator.
    """
    null_counts = array(*(count_if(col(name).isNull()) for name in schema.names))
    volumes = records.groupBy(
        "feed_id", calendar.number_of(col("run_at")).alias("run_no")
    ).agg(F.count("*").alias("rows"), null_counts.alias("nulls"))
    fill_until = (
        lead("run_no", default=len(calendar)).over(
            Window.partitionBy("feed_id").orderBy("run_no")
        )
        - 1
    )
    row_count = when(col("covered") == col("run_no"), col("rows")).otherwise(0)
    gap_filled_volumes = (
        volumes.withColumn("until", fill_until)
        .withColumn("covered", explode(sequence("run_no", "until")))
        .select(
            "feed_id", col("covered").alias("run_no"), row_count.alias("rows"), "nulls"
        )
    )

    def build_metric(
        name: str, count: Column, denominator: Column | None = None
    ) -> Column:
        value = (
            count.cast("double")
            if denominator is None
            else try_divide(count, denominator)
        )
        return struct(
            lit(name).alias("metric"),
            value.alias("value"),
            lit(denominator).cast("bigint").alias("base"),
        )

    retained = col("stayed")
    added = col("arrived")
    removed = col("left")
    metrics = [
        build_metric("volume", col("rows")),
        build_metric("arrive_rate", added, added + retained),
        build_metric("change_rate", col("changed"), retained),
        build_metric("leave_rate", removed, removed + retained),
        *(
            build_metric(f"null_rate:{name}", col("nulls")[index], col("rows"))
            for index, name in enumerate(schema.names)
        ),
    ]
    run_stats = gap_filled_volumes.join(
        _compute_key_churn(records, schema, calendar), ["feed_id", "run_no"], "left"
    )
    return run_stats.select("feed_id", "run_no", inline(array(*metrics))).filter(
        col("value").isNotNull()
    )


def score_anomalies(
    metrics: DataFrame,
    calendar: RunCalendar,
    lookback_runs: int = 30,
    min_history: int = 3,
    threshold: float = 6.0,
) -> DataFrame:
    """Return the most anomalous metric per feed and run, with its robust z-score as ``score`` and an ``alert`` flag.

    The baseline is the median of the previous ``lookback_runs`` runs, so a score never depends on later runs and one
    outlier does not distort the next score. The standard deviation is floored at the sampling noise expected for a
    feed of that size. A metric is not scored until it has ``min_history`` prior values.
    """
    lookback_window = (
        Window.partitionBy("feed_id", "metric")
        .orderBy("run_no")
        .rowsBetween(-lookback_runs, -1)
    )
    expected = col("expected")
    robust_stddev = _MAD_TO_SIGMA * _array_median(
        transform("history", lambda value: F.abs(value - expected))
    )
    scored = (
        metrics.withColumn("history", collect_list("value").over(lookback_window))
        .withColumn(
            "expected",
            when(F.size("history") >= min_history, _array_median(col("history"))),
        )
        .withColumn(
            "score",
            F.abs(col("value") - expected)
            / greatest(robust_stddev, _expected_stddev()),
        )
    )
    return (
        scored.groupBy("feed_id", "run_no")
        .agg(
            F.max(when(col("metric") == "volume", col("value")))
            .cast("bigint")
            .alias("row_count"),
            F.max(
                when(
                    col("score").isNotNull(),
                    struct("score", "metric", "value", "expected"),
                )
            ).alias("worst"),
        )
        .select(
            calendar.time_of(col("run_no")).alias("run_at"),
            "feed_id",
            "row_count",
            "worst.metric",
            col("worst.value").alias("observed"),
            "worst.expected",
            "worst.score",
            coalesce(col("worst.score") > threshold, lit(False)).alias("alert"),
        )
    )


def _expected_stddev() -> Column:
    """Estimate a metric's standard deviation around ``expected`` in a healthy feed, floored at half a record.

    Churn is sampled independently in each run. Volume and null rates only vary through the few records that churn.
    """
    expected, base = col("expected"), col("base")

    def count_stddev(variance: Column) -> Column:
        return sqrt(variance + 0.25)

    binomial_variance = base * expected * (1 - expected)
    return (
        when(
            col("metric") == "volume",
            _BASELINE_CHURN_RATE * expected
            + count_stddev(_BASELINE_CHURN_RATE * expected),
        )
        .when(
            col("metric").startswith("null_rate"),
            count_stddev(2 * _BASELINE_CHURN_RATE * binomial_variance) / base,
        )
        .otherwise(
            count_stddev(greatest(binomial_variance, _BASELINE_CHURN_RATE * base))
            / base
        )
    )


def _compute_key_churn(
    records: DataFrame, schema: RecordSchema, calendar: RunCalendar
) -> DataFrame:
    """Count retained, changed, added and removed keys per feed and run, excluding the first run.

    Payloads are hashed up front so that only their digests are shuffled.
    """
    key_fields = {
        "feed_id": "BIGINT",
        **{key: schema.fields[key] for key in schema.keys},
    }
    hashed_records = records.withColumn(
        "digest", xxhash64(to_json(struct(*schema.payload)))
    )
    timeline = build_key_timeline(
        hashed_records,
        RecordSchema({**key_fields, "digest": "BIGINT"}, tuple(key_fields)),
        calendar,
    )
    current_event = (
        when(~missed_run_count().eqNullSafe(0), "arrived")
        .when(payload_changed(), "changed")
        .otherwise("same")
    )
    next_event = when(is_missing_from_next_run(calendar), "left")
    event = col("event")
    return (
        timeline.select(
            "feed_id",
            "run_no",
            posexplode(array(current_event, next_event)).alias("delay", "event"),
        )
        .groupBy("feed_id", (col("run_no") + col("delay")).alias("run_no"))
        .agg(
            count_if(event.isin("same", "changed")).alias("stayed"),
            *(
                count_if(event == name).alias(name)
                for name in ("changed", "arrived", "left")
            ),
        )
        .filter(col("run_no") > 0)
    )


def _array_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
