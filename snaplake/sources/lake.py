"""Lake storage layout: all tables live under one root, on any file system that Spark can access.

::

    bronze/<yyyyMMdd-HHmmss>/{metadata,pages}           raw source responses, retained for every run
    bronze/<yyyyMMdd-HHmmss>/{report,faults,quarantine} feed outcomes, run rejection reasons, quarantined data
    bronze/last_run_metadata.json                       pointer to the latest published run
    silver/current_values                               current-state table
    gold/<mart>                                         active row counts
    published/silver, published/<mart>.parquet          plain Parquet exports of silver and gold, for other tools
    quarantine/<name>, logs/<name>                      quarantined rows and job logs
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snaplake.functions.times import RUN_DIR_FORMAT
from snaplake.settings import Settings
from snaplake.sources.files import HadoopFileSystem
from snaplake.sources.table import Table

POINTER_PATH = "bronze/last_run_metadata.json"
SILVER_TABLE = "silver/current_values"

_TABLE_LAYERS = ("archive", "bronze", "gold", "logs", "quarantine", "silver")


class Lake:
    """Provides access to the tables under ``root``. Job progress is always read from storage.

    The ``before_commit`` hook is called with the name of a table or marker file just before a change to it becomes
    visible. It can validate the new state or report progress; raising an exception aborts the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings | None = None,
        before_commit: Callable[[str], None] = lambda name: None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings or Settings()
        self.files = HadoopFileSystem(spark, self.root)
        self._before_commit = before_commit
        self._tables: dict[str, Table] = {}

    def table(
        self, name: str, partition_by: Sequence[str] = (), clustered: bool = False
    ) -> Table:
        """Return the table at a path relative to the root. The first call for a name sets its partitioning and clustering."""
        if name not in self._tables:
            before_commit = partial(self._before_commit, name)
            self._tables[name] = Table(
                self.spark,
                f"{self.root}/{name}",
                partition_by,
                before_commit,
                clustered,
            )
        return self._tables[name]

    @property
    def silver(self) -> Table:
        return self.table(SILVER_TABLE, self.settings.partition_by)

    def gold(self, mart: str) -> Table:
        return self.table(f"gold/{mart}")

    def by_run(self, name: str, clustered: bool = False) -> Table:
        """Return a table partitioned by ``run_at``, so that a rerun can overwrite only its own partition."""
        return self.table(name, ["run_at"], clustered)

    def landed(self, run_at: datetime, table_name: str) -> Table:
        """Return a table in a run's bronze directory, such as ``metadata`` or ``pages``."""
        return self.table(f"bronze/{get_run_directory(run_at)}/{table_name}")

    def pages(self, run_at: datetime) -> DataFrame:
        """Return a run's ingested pages, excluding the rows that record where feeds stopped."""
        pages_df = self.landed(run_at, "pages").read()
        return (
            pages_df.filter("stop IS NULL") if "stop" in pages_df.columns else pages_df
        )

    def stored_tables(self) -> Iterator[Table]:
        """Discover all tables under the root by scanning storage, regardless of which job wrote them. For reading only."""
        pending_dirs = [f"{self.root}/{layer}" for layer in _TABLE_LAYERS]
        while pending_dirs:
            directory = pending_dirs.pop()
            if (table := Table(self.spark, directory)).exists():
                yield table
            else:
                pending_dirs += filter(
                    self.files.is_folder,
                    (f"{directory}/{name}" for name in self.files.names_in(directory)),
                )

    def remove_superseded(self) -> list[str]:
        """Apply ``keep_versions`` retention to data written through this instance and return the deleted directories."""
        if (keep_versions := self.settings.keep_versions) is None:
            return []
        return [
            directory
            for table in list(self._tables.values())
            for directory in table.remove_superseded(keep_versions)
        ]

    def marker(self, name: str) -> dict[str, Any] | None:
        """Read a JSON marker file under the root, or return None if it does not exist."""
        path = f"{self.root}/{name}"
        return (
            json.loads(self.files.read_text(path)) if self.files.exists(path) else None
        )

    def set_marker(self, name: str, **values: Any) -> None:
        self._before_commit(name)
        self.files.write_text(f"{self.root}/{name}", json.dumps(values), replace=True)

    def published_run(self) -> datetime | None:
        """Return the timestamp of the latest published run, or None if no run has been published."""
        if (pointer := self.marker(POINTER_PATH)) is None:
            return None
        timestamp, _, microseconds = pointer["last_run_directory"].partition("/")
        return datetime.strptime(timestamp, RUN_DIR_FORMAT).replace(
            microsecond=int(microseconds or 0)
        )

    def publish(self, run_at: datetime) -> None:
        """Advance the pointer to a fully ingested run. The pointer never moves to an earlier run."""
        published_run_at = self.published_run()
        if published_run_at is None or published_run_at < run_at:
            self.set_marker(POINTER_PATH, last_run_directory=get_run_directory(run_at))


def get_run_directory(run_at: datetime) -> str:
    """Return a run's directory under ``bronze``. A microsecond subdirectory separates runs within the same second."""
    directory = run_at.strftime(RUN_DIR_FORMAT)
    return f"{directory}/{run_at.microsecond:06d}" if run_at.microsecond else directory
