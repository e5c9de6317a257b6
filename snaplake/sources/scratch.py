"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from snaplake.session import configure_session, scoped_conf
from snaplake.sources.files import NO_CHECKSUM_CONF, HadoopFileSystem

Materializer = Callable[[DataFrame], DataFrame]

# Maximum number of files a task keeps open during a partitioned write, each with small buffers.
_MAX_OPEN_FILES = 16
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 256 << 10,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snaplake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for data that must outlive the application."""
    return f"{get_shared_folder(spark)}/snaplake-{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    parent = get_shared_folder(spark)
    return HadoopFileSystem(spark, parent).make_temporary_folder(
        parent, f"snaplake-{label}-"
    )


def materialize(frame: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a temporary table and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics,
    so that later joins broadcast the table only if it is small.

    A loop that filters on one run at a time would scan all runs in every iteration. Including the run column in
    ``split_by`` enables partition pruning. These columns round-trip through directory names, so they must not be strings.
    """
    return _write_and_read(
        frame, create_temp_folder(frame.sparkSession, "frame"), split_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose temporary tables are deleted when the context exits.

    Results needed afterwards must not depend on those tables, so write or ``materialize`` them inside the context.
    """
    parent = get_shared_folder(configure_session(spark))
    with HadoopFileSystem(spark, parent).passing_folder(
        parent, "snaplake-work-"
    ) as temp_dir:
        yield lambda frame: _write_and_read(frame, f"{temp_dir}/{uuid.uuid4().hex}")


def write_partitioned(frame: DataFrame, path: str, split_by: Sequence[str]) -> None:
    """Write a scratch table partitioned by the ``split_by`` columns.

    By default Spark sorts each task's rows by the partition columns, which can spill to disk. Concurrent writers avoid
    that sort; a task only sorts its remaining rows once it reaches ``_MAX_OPEN_FILES`` open files.
    """
    writer = frame.write.mode("append").options(
        compression="zstd", **_SMALL_BUFFER_OPTIONS, **NO_CHECKSUM_CONF
    )
    with scoped_conf(
        frame.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        writer.partitionBy(*split_by).parquet(path)


def _write_and_read(
    frame: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    spark = configure_session(frame.sparkSession)
    if split_by:
        write_partitioned(frame, path, split_by)
    else:
        frame.write.mode("append").options(
            compression="zstd", **NO_CHECKSUM_CONF
        ).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return materialized_df.select(*frame.columns) if split_by else materialized_df
