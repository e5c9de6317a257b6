"""Exactly-once micro-batch writes to the lake's tables.

Spark may replay the last batch after a restart. Each table therefore commits the batch ID atomically with the data,
and a job skips any table that has already committed that batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snaplake.sources.lake import Lake
from snaplake.sources.table import Table

# Keyword arguments for ``DataStreamWriter.trigger``; None processes each batch as soon as data is available.
Trigger = Mapping[str, Any] | None


@dataclass(frozen=True)
class MicroBatch:
    stream: str
    number: int
    rows: DataFrame

    def is_new_to(self, table: Table) -> bool:
        return table.mark(self.stream, -1) < self.number

    @property
    def marks(self) -> dict[str, int]:
        """Commit metadata to pass to a table write so that it records this batch ID."""
        return {self.stream: self.number}


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Lake, MicroBatch], None],
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each batch, resuming from the lake's checkpoint for ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(lake, MicroBatch(name, batch_id, batch_df))
        lake.remove_superseded()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/streams/{name}")
        .foreachBatch(process_batch)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
