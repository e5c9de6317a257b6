"""Versioned Parquet tables. Each commit writes a new directory and then records it in a small version file.

::

    <root>/_versions/0000000002.json            lists the directories in the current version
    <root>/write=2-5f1c0e9a/state=Veskamond/part-....parquet

An interrupted write leaves the previous version readable, and a job may read the table it is overwriting. A job can
delete the superseded directories it wrote itself; ``unused_folders`` lists the rest for a retention policy.
Only one writer at a time is supported. If two writes overlap, the slower one fails with a version number conflict.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit, split
from pyspark.sql.types import DataType, StringType, StructField, StructType

from snaplake.functions.folders import NULL_PARTITION_DIR, partition_dir_name
from snaplake.operators.skew import lookup
from snaplake.session import create_local_df, configure_session, scoped_conf
from snaplake.sources.files import NO_CHECKSUM_CONF, HadoopFileSystem

_WRITE_FOLDER_PATTERN = re.compile(r"write=(?P<number>[0-9]+)-[0-9a-f]{8}")

# A change that affects more top-level partitions than this rewrites the whole table instead of collecting their names.
MAX_NAMED_PARTITIONS = 10_000

# Rows retained by an update skip the shuffle unless their file is smaller than this. Each update then adds a file to
# the partition for the changed rows, so all rows are periodically shuffled to compact them into a few files again.
SMALL_FILE_BYTES = 32 * 1024
VERSIONS_PER_COMPACTION = 20


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. ``marks`` track job progress and are committed atomically with the data.

    The data is stored either in ``folders`` under the table root or at an external ``adopted`` path.
    """

    number: int
    columns: dict[str, Any]
    partition_by: list[str]
    folders: list[str]
    marks: dict[str, Any]
    adopted: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def stored_as(self, column: str) -> str:
        return _exact(column) if column in self.partition_by else column

    def restore_columns(self, scan_df: DataFrame) -> DataFrame:
        """Map the physical file columns back to the table's logical column names and order."""
        return scan_df.selectExpr(
            *(f"`{self.stored_as(name)}` AS `{name}`" for name in self.schema.names)
        )


def is_internal_column(column: str) -> bool:
    """Return whether a column is job-internal bookkeeping, which is not part of the schema and other jobs may drop."""
    return column.startswith("_")


def _exact(column: str) -> str:
    """Return the name of the data column that stores the exact partition value, since directory names can be lossy."""
    return f"{column}_exact"


def _build_partition_filter(
    column: str, data_type: DataType, values: Sequence[Any]
) -> Column:
    """Build a filter for the given partition values: on directory names for partition pruning, then on exact values."""
    literals = [
        lit(None if value is None else str(value)).cast(data_type) for value in values
    ]
    dir_filter = coalesce(column, lit(NULL_PARTITION_DIR)).isin(
        [partition_dir_name(value, data_type) for value in literals]
    )
    exact_col = col(_exact(column))
    return dir_filter & (
        exact_col.isin(literals) | (exact_col.isNull() & lit(None in values))
    )


class Table:
    """A versioned table under ``root``. ``before_commit`` runs after new files are written but before they are visible.

    Rows are shuffled by the partition columns before a write, unless ``clustered`` declares that they already are.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        before_commit: Callable[[], None] = lambda: None,
        clustered: bool = False,
    ) -> None:
        self.spark = configure_session(spark)
        self.root = root
        self.partition_by = list(partition_by)
        self._before_commit = before_commit
        self._clustered = clustered
        self._files = HadoopFileSystem(spark, root)
        self._known: Version | None = None
        self._written_here: set[str] = set()
        self._listed: tuple[Version, DataFrame] | None = None

    def version(self) -> Version | None:
        """Return the current version, or None if there are no commits. Only the first call lists the version files."""
        if self._known is None:
            file_names = self._files.names_in(f"{self.root}/_versions")
            self._known = (
                self._read_version(int(file_names[-1].removesuffix(".json")))
                if file_names
                else None
            )
        while self._known and self._files.exists(
            self._version_file(self._known.number + 1)
        ):
            self._known = self._read_version(self._known.number + 1)
        return self._known

    def version_number(self) -> int:
        """Return the current version number (1-based), or 0 if there are no commits."""
        version = self.version()
        return version.number if version else 0

    def exists(self) -> bool:
        return self.version() is not None

    def mark(self, name: str, default: Any = None) -> Any:
        version = self.version()
        return version.marks.get(name, default) if version else default

    def time_mark(self, name: str) -> datetime:
        """Parse a mark as an ISO timestamp, returning ``datetime.min`` if it was never set."""
        return datetime.fromisoformat(self.mark(name, datetime.min.isoformat()))

    def read(self, **partition_filters: Sequence[Any]) -> DataFrame:
        """Read the current version. ``read(state=["A", None])`` scans only the partitions that can hold those values."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self.root}")
        if not set(partition_filters) <= set(version.partition_by):
            raise ValueError(
                f"{self.root} is partitioned by {version.partition_by}, not by {list(partition_filters)}"
            )
        df = self._scan(version)
        for column, values in partition_filters.items():
            df = df.filter(
                _build_partition_filter(column, version.schema[column].dataType, values)
            )
        return version.restore_columns(df)

    def read_or_empty(
        self, schema: StructType | str, **partition_filters: Sequence[Any]
    ) -> DataFrame:
        return (
            self.read(**partition_filters)
            if self.exists()
            else create_local_df(self.spark, [], schema)
        )

    def adopt(self, path: str) -> None:
        """Initialize the table from an existing Parquet file or directory, which is never copied or modified."""
        if self.exists():
            raise FileExistsError(f"{self.root} already holds a table")
        with scoped_conf(
            self.spark,
            "spark.sql.sources.partitionColumnTypeInference.enabled",
            "false",
        ):
            schema_json = self.spark.read.parquet(path).schema.jsonValue()
        self._publish(
            Version(
                1,
                schema_json,
                partition_by=[],
                folders=[],
                marks={},
                adopted=self._files.qualified(path),
            )
        )

    def replace(self, df: DataFrame, **marks: Any) -> None:
        """Overwrite the whole table with ``df``."""
        previous = self.version()
        self._commit(previous, df, [self._write(previous, df)], marks)

    def append(self, df: DataFrame, **marks: Any) -> None:
        previous = self._compatible_version(df)
        existing_folders = previous.folders if previous else []
        self._commit(
            previous, df, [*existing_folders, self._write(previous, df)], marks
        )

    def replace_partitions(
        self, df: DataFrame, covering: DataFrame | None = None, **marks: Any
    ) -> None:
        """Overwrite the top-level partitions present in ``df``, leaving the files of all other partitions untouched.

        Partitions whose values occur in ``covering`` are also overwritten, so they are dropped if they get no rows.
        """
        previous = self._compatible_version(df)
        target_partitions = (
            self._partition_names(covering)
            if previous and covering is not None
            else set()
        )
        if target_partitions is None:
            column = self.partition_by[0]
            partition_values_df = (
                df.select(column).union(covering.select(column)).distinct()
            )
            retained_df = lookup(
                self.read(), partition_values_df, [column], "left_anti"
            )
            self.replace(df.unionByName(retained_df, allowMissingColumns=True), **marks)
            return
        new_folder = self._write(previous, df)
        _, retained_folders = self._split_folders(
            previous,
            target_partitions.union(self._files.names_in(f"{self.root}/{new_folder}")),
        )
        self._commit(previous, df, [*retained_folders, new_folder], marks)

    def update_partitions(
        self,
        covering: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        retain_filter: Callable[[DataFrame], DataFrame] | None = None,
        **marks: Any,
    ) -> None:
        """Apply ``transform`` to the top-level partitions whose values occur in ``covering``, reading no others.

        ``transform`` may add rows to any of those partitions, but must leave rows of other partitions unchanged: a
        table without the expected partitioning, such as an adopted one, is passed to it in full.

        If ``transform`` only drops rows and adds rows from another source, ``retain_filter`` can supply just the
        dropping step. Larger files then go through that instead, and are rewritten without a shuffle by the tasks that
        read them. Added rows that fall outside the target partitions are assumed to be stored already.
        """
        previous = self.version()
        is_partitioned = (
            previous
            and previous.partition_by
            and previous.partition_by == self.partition_by
        )
        target_partitions = self._partition_names(covering) if is_partitioned else None
        if target_partitions is None:
            self.replace(transform(self.read()), **marks)
        elif target_partitions:
            affected_folders, retained_folders = self._split_folders(
                previous, target_partitions
            )
            # Pruning the file listing of the whole version is faster than listing the affected directories again.
            dir_names = split(
                lit("/".join(folder.rpartition("=")[2] for folder in affected_folders)),
                "/",
            )
            is_affected = array_contains(
                dir_names, coalesce(self.partition_by[0], lit(NULL_PARTITION_DIR))
            )
            scan_df = self._scan(previous).filter(is_affected)
            unshuffled_df = None
            if retain_filter and previous.number % VERSIONS_PER_COMPACTION:
                is_small = (
                    scan_df.metadataColumn("_metadata")["file_size"] < SMALL_FILE_BYTES
                )
                scan_df, unshuffled_df = scan_df.filter(is_small), retain_filter(
                    previous.restore_columns(scan_df.filter(~is_small))
                )
            updated_df = transform(previous.restore_columns(scan_df))
            base_version = self._compatible_version(updated_df)
            new_folder = self._write(
                previous,
                updated_df,
                unshuffled_df,
                only=target_partitions if retain_filter else (),
            )
            self._commit(
                base_version, updated_df, [*retained_folders, new_folder], marks
            )

    def restore(self, number: int, **marks: Any) -> None:
        """Restore an earlier version as a new commit. No data is copied, so retention must not have deleted its files."""
        current = self.version()
        target = self._read_version(number)
        for folder in target.folders:
            if not self._files.exists(f"{self.root}/{folder}"):
                raise FileNotFoundError(
                    f"Version {number} of {self.root} has lost its folder {folder}"
                )
        self._publish(
            replace(target, number=current.number + 1, marks={**current.marks, **marks})
        )

    def folders(self) -> list[str]:
        """Return the data paths of the current version."""
        version = self.version()
        if version and version.adopted:
            return [version.adopted]
        return (
            [f"{self.root}/{folder}" for folder in version.folders] if version else []
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories from old versions and interrupted writes that the last ``keep_versions`` do not reference.

        Directories for the next version are excluded because they may still be being written. Adopted files and
        anything that does not exactly match the naming pattern of a table write are also excluded.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        latest_version = self.version_number()
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        referenced = {
            folder
            for number in retained_versions
            for folder in self._read_version(number).folders
        }
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for write_folder in self._files.names_in(self.root):
            if write_folder in partially_referenced:
                partitions = (
                    name
                    for name in self._files.names_in(f"{self.root}/{write_folder}")
                    if "=" in name
                )
                candidates += [f"{write_folder}/{name}" for name in partitions]
            elif (match := _WRITE_FOLDER_PATTERN.fullmatch(write_folder)) and int(
                match["number"]
            ) <= latest_version:
                candidates.append(write_folder)
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in referenced
        ]

    def remove_superseded(self, keep_versions: int = 1) -> list[str]:
        """Delete the ``unused_folders`` that were written by this instance, and return their paths."""
        owned_folders = [
            folder
            for folder in self.unused_folders(keep_versions)
            if folder in self._written_here
        ]
        for folder in owned_folders:
            self._files.remove(folder)
        return owned_folders

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"

    def _read_version(self, number: int) -> Version:
        return Version(**json.loads(self._files.read_text(self._version_file(number))))

    def _scan(self, version: Version) -> DataFrame:
        """Return a DataFrame over a version's files. They are immutable, so the file listing is cached."""
        if self._listed is None or self._listed[0] != version:
            self._listed = version, self._open(version)
        return self._listed[1]

    def _open(self, version: Version) -> DataFrame:
        if version.adopted:
            return self.spark.read.schema(version.schema).parquet(version.adopted)
        fields = [
            StructField(version.stored_as(field.name), field.dataType)
            for field in version.schema
        ]
        fields += [
            StructField(name, StringType()) for name in ("write", *version.partition_by)
        ]
        reader = self.spark.read.schema(StructType(fields)).option(
            "basePath", self.root
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in version.folders))

    def _partition_names(self, df: DataFrame) -> set[str] | None:
        """Return the top-level partition directory names for ``df``, or None if there are too many to collect."""
        column = self.partition_by[0]
        names_df = (
            df.select(column)
            .distinct()
            .select(partition_dir_name(col(column), df.schema[column].dataType))
        )
        rows = (
            names_df.toDF("name")
            .orderBy("name")
            .limit(MAX_NAMED_PARTITIONS + 1)
            .collect()
        )
        return (
            {f"{column}={name}" for (name,) in rows}
            if len(rows) <= MAX_NAMED_PARTITIONS
            else None
        )

    def _split_folders(
        self, version: Version | None, partition_names: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split a version's top-level partition directories into those in ``partition_names`` and the rest."""
        matched, unmatched = [], []
        for folder in version.folders if version else []:
            write_folder, _, partition = folder.partition("/")
            for name in (
                [partition]
                if partition
                else self._files.names_in(f"{self.root}/{write_folder}")
            ):
                (matched if name in partition_names else unmatched).append(
                    f"{write_folder}/{name}"
                )
        return matched, unmatched

    def _compatible_version(self, df: DataFrame) -> Version | None:
        """Return the current version after checking ``df`` is compatible. New columns read as null in older files."""
        version = self.version()
        if version is None:
            return None
        if version.adopted:
            raise ValueError(
                f"{self.root} still consists of adopted files; replace it as a whole first"
            )
        required_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in version.schema
            if not is_internal_column(field.name)
        }
        if version.partition_by != self.partition_by or not required_dtypes <= set(
            df.dtypes
        ):
            raise ValueError(
                f"The rows do not have the columns and partitioning of {self.root}"
            )
        return version

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Convert to the storage layout: directory names in the partition columns, exact values in extra columns."""
        exact_cols = {_exact(column): col(column) for column in self.partition_by}
        dir_name_cols = {
            column: partition_dir_name(col(column), df.schema[column].dataType)
            for column in self.partition_by
        }
        return df.withColumns({**exact_cols, **dir_name_cols})

    def _write(
        self,
        previous: Version | None,
        df: DataFrame,
        unshuffled_df: DataFrame | None = None,
        only: Collection[str] = (),
    ) -> str:
        """Write ``df``, limited to the ``only`` top-level partitions if given. ``unshuffled_df`` skips the shuffle."""
        folder = (
            f"write={previous.number + 1 if previous else 1}-{uuid.uuid4().hex[:8]}"
        )
        path = f"{self.root}/{folder}"
        output_df = self._laid_out(df)
        if only:
            quoted_names = ", ".join(
                f"'{name.partition('=')[2]}'" for name in sorted(only)
            )
            output_df = output_df.filter(
                f"`{self.partition_by[0]}` IN ({quoted_names})"
            )
        if self.partition_by and not self._clustered:
            # Rebalancing splits a large partition across many tasks and writes a small one to a single file.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if unshuffled_df is not None:
            output_df = self._laid_out(unshuffled_df).unionByName(output_df)
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        output_df.write.options(compression=codec, **NO_CHECKSUM_CONF).partitionBy(
            *self.partition_by
        ).parquet(path)
        partitions = self._files.names_in(path) if self.partition_by else []
        self._written_here.update([path, *(f"{path}/{name}" for name in partitions)])
        return folder

    def _commit(
        self,
        previous: Version | None,
        df: DataFrame,
        folders: list[str],
        marks: dict[str, Any],
    ) -> None:
        version = Version(
            number=previous.number + 1 if previous else 1,
            columns=df.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=folders,
            marks={**(previous.marks if previous else {}), **marks},
        )
        self._publish(version)

    def _publish(self, version: Version) -> None:
        self._before_commit()
        self._files.write_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
