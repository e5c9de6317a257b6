"""Helpers for generating large test payloads and measuring a job's shuffle size."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

BULK_BYTES = 4_000

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bulky(number: int) -> str:
    """Return a synthetic hex string, seeded by ``number``, that is random enough to resist shuffle compression."""
    return random.Random(number).randbytes(BULK_BYTES // 2).hex()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``job``, with automatic broadcast joins disabled to simulate large tables."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        files = (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        )
        return {file: spark._jvm.java.io.File(str(file)).length() for file in files}

    conf_overrides = {
        _SHUFFLE_CLEANUP_CONF_KEY: "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    sizes_before = get_shuffle_file_sizes()
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        job()
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )
