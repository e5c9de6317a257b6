"""Replay stored rows through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit
from pyspark.sql.streaming import StreamingQuery

from snaplake.functions.times import to_epoch_micros
from snaplake.sources.files import HadoopFileSystem
from snaplake.sources.scratch import create_temp_folder, write_partitioned

NUM_DELIVERIES = 3


class StreamInput:
    """A file source that feeds a DataFrame's rows to ``stream`` in numbered deliveries.

    Each delivery is staged in parallel up front and published with one rename, so a batch never sees a partial one.
    """

    def __init__(self, df: DataFrame, delivery_id: Column) -> None:
        spark = df.sparkSession
        self._root = create_temp_folder(spark, "inbox")
        self._files = HadoopFileSystem(spark, self._root)
        write_partitioned(
            df.withColumn("delivery", delivery_id),
            f"{self._root}/waiting",
            ["delivery"],
        )
        self._files.make_folder(f"{self._root}/arrived")
        reader = spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(f"{self._root}/arrived")

    @classmethod
    def in_time_order(cls, df: DataFrame, time_col: str) -> StreamInput:
        """Deliver rows in order, in equal ranges of ``time_col``. Equal timestamps stay together; nulls come last."""
        epoch_micros = to_epoch_micros(col(time_col))
        min_micros, max_micros = df.agg(
            *(to_epoch_micros(agg_func(time_col)) for agg_func in (F.min, F.max))
        ).first()
        bucket_width = ((max_micros or 0) - (min_micros or 0)) // NUM_DELIVERIES + 1
        return cls(
            df,
            least(
                floor((epoch_micros - (min_micros or 0)) / bucket_width),
                lit(NUM_DELIVERIES - 1),
            ),
        )

    def deliver(self, delivery_id: int) -> None:
        staging_path = f"{self._root}/waiting/delivery={delivery_id}"
        if self._files.exists(staging_path):
            self._files.move(staging_path, f"{self._root}/arrived/{delivery_id}")


def replay_stream(
    start_query: Callable[..., StreamingQuery],
    sources: Sequence[StreamInput],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Call ``start_query`` with the sources' streams and feed the resulting query one delivery per micro-batch.

    The query is stopped halfway and restarted from its checkpoint, so every replay also exercises recovery.
    """
    midpoint = (num_deliveries + 1) // 2
    for delivery_ids in (range(midpoint), range(midpoint, num_deliveries)):
        query = start_query(*(source.stream for source in sources))
        try:
            for delivery_id in delivery_ids:
                for source in sources:
                    source.deliver(delivery_id)
                query.processAllAvailable()
        finally:
            query.stop()
