"""SparkSession configuration and helper utilities."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Settings the jobs require in every session. The library applies them to existing sessions only in ``configure_session``.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-file overhead dominates the cost of small table partitions, so spread them across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Allow AQE to coalesce small partitions and split skewed partitions of cached DataFrames.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # JSON allows duplicate keys (the last value wins). By default Spark would reject the whole page.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams that never drop late rows retain state indefinitely, so the state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A raw page is about 90 KB, so the default batch size of 4,096 rows would use 370 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Python workers hold several copies of each batch of strings, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Clean up shuffle files so that a multi-step job only needs enough disk for its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

RECOMMENDED_CONF = {
    **RUNTIME_CONF,
    "spark.sql.session.timeZone": "UTC",
    # A refresh generates more classes than the default cache size of 100, so every run would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in its own session, which can only share the codegen cache if artifact isolation is off.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column costs more than building the column itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("snaplake").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Permanently apply ``RUNTIME_CONF`` to an existing session, without overriding values that are already set."""
    # By default Spark launches one task per directory during file listing.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    for key, value in (RUNTIME_CONF | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def scoped_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the context, unless the user has already set it.

    Intended for the few settings that would hurt other workloads if left in place. Other threads must not rely on it.
    """
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    configure_session(df.sparkSession)
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow gives it a known size and avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
