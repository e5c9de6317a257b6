"""Read a current-state table written by DuckDB as partitioned Parquet, to import its history into a lake.

Spark cannot infer the UUID type, decodes non-ASCII directory names incorrectly, and fails on empty partition values.
The files are therefore read without partition discovery, and partition values are parsed from the file paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    url_decode,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from snaplake.functions.folders import NULL_PARTITION_DIR
from snaplake.settings import Settings

_UUID_GROUPS_PATTERN = "(.{8})(.{4})(.{4})(.{4})(.{12})"


def read_duckdb_table(
    spark: SparkSession,
    path: str,
    settings: Settings,
    null_partition_dir: str = NULL_PARTITION_DIR,
) -> DataFrame:
    """Read the table at ``path``, which must match the schema and partitioning in ``settings``.

    ``null_partition_dir`` is the writer's placeholder for a null partition value; some DuckDB versions use ``NULL``.
    """
    uuid_columns = [
        name
        for name in settings.widest_schema.names_of_type("UUID")
        if name not in settings.partition_by
    ]
    physical_fields = [
        StructField(field.name, BinaryType()) if field.name in uuid_columns else field
        for field in settings.stored_type
    ]

    def decode_column(field: StructField) -> Column:
        if field.name in settings.partition_by:
            return nullif(
                _decode_partition_value(field.name), lit(null_partition_dir)
            ).cast(field.dataType)
        if field.name in uuid_columns:
            return regexp_replace(
                lower(F.hex(field.name)), _UUID_GROUPS_PATTERN, "$1-$2-$3-$4-$5"
            )
        return col(field.name)

    raw_df = (
        spark.read.schema(StructType(physical_fields))
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
    return raw_df.select(
        *(decode_column(field).alias(field.name) for field in settings.stored_type)
    )


def _decode_partition_value(column: str) -> Column:
    """Extract a partition value from the file path. It is percent-encoded twice: by the writer, then in Spark's URI."""
    encoded = regexp_extract("_metadata.file_path", f".*/{column}=([^/]*)/", 1)
    return url_decode(url_decode(encoded))
