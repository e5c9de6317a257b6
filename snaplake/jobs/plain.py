"""Publish copies of the silver and gold tables at fixed paths, for tools that only read plain Parquet.

Files have fixed names and each is replaced atomically. A gold table is a single file, so its update is atomic. The
silver table is replaced file by file: avoid reading it during a publish, and rerun any publish that was interrupted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from snaplake.jobs import gold, silver
from snaplake.sources.files import NO_CHECKSUM_CONF
from snaplake.sources.lake import Lake

PUBLISHED_VERSIONS_FILE = "published/_versions.json"


def silver_path(lake: Lake) -> str:
    return f"{lake.root}/published/silver"


def gold_path(lake: Lake, mart: str) -> str:
    return f"{lake.root}/published/{mart}.parquet"


def publish(lake: Lake) -> bool:
    """Update the published copies if they are stale, and return whether they were rewritten."""
    gold.refresh_stale_marts(lake)
    versions = {
        "silver": lake.silver.version_number(),
        "gold": {
            mart: lake.gold(mart).version_number() for mart in lake.settings.marts
        },
    }
    if lake.marker(PUBLISHED_VERSIONS_FILE) == versions:
        return False
    _publish_part_files(lake, silver.read_current_rows(lake), silver_path(lake))
    for mart in lake.settings.marts:
        _publish_file(lake, lake.gold(mart).read(), gold_path(lake, mart))
    lake.set_marker(PUBLISHED_VERSIONS_FILE, **versions)
    return True


def _publish_part_files(lake: Lake, df: DataFrame, output_dir: str) -> None:
    lake.files.make_folder(output_dir)
    part_paths = (
        f"{output_dir}/part-{index:05d}.parquet" for index in itertools.count()
    )
    with _stage_files(lake, df) as staged_paths:
        for staged_path, part_path in zip(staged_paths, part_paths):
            lake.files.move(staged_path, part_path, replace=True)
    # Overwrite leftover part files from an earlier, larger publish with zero-row files.
    for part_path in itertools.takewhile(lake.files.exists, part_paths):
        _publish_file(lake, df.limit(0), part_path)


def _publish_file(lake: Lake, df: DataFrame, path: str) -> None:
    with _stage_files(lake, df.coalesce(1)) as (staged_path,):
        lake.files.move(staged_path, path, replace=True)


@contextmanager
def _stage_files(lake: Lake, df: DataFrame) -> Iterator[list[str]]:
    """Stage ``df`` in a hidden directory and yield the file paths. Using the same file system allows renaming them."""
    with lake.files.passing_folder(f"{lake.root}/published", "_draft-") as staging_dir:
        df.write.mode("append").options(**NO_CHECKSUM_CONF).parquet(staging_dir)
        yield [f"{staging_dir}/{name}" for name in lake.files.names_in(staging_dir)]
