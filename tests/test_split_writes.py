"""Tests for partitioned writes of scratch tables."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from snaplake.sources.scratch import materialize
from snaplake.streaming.playback import StreamInput
from tests.comparison import assert_same_rows


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record the per-task limit on concurrent file writers for each write. At 0, a task sorts all its rows first."""
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writer_limits


def test_materialize_writes_many_partitions_without_sorting_first(spark, open_files):
    df = spark.range(0, 200, numPartitions=1).selectExpr("id", "id % 40 AS run")
    assert_same_rows(materialize(materialize(df, split_by=["run"])), df)
    assert [limit > 1 for limit in open_files] == [True, False]


def test_stream_input_writes_batches_without_sorting(spark, open_files):
    StreamInput(spark.range(9), col("id") % 3)
    assert [limit >= 3 for limit in open_files] == [True]
