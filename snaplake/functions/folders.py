"""Partition directory names that are safe for any value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    md5,
    regexp_replace,
    substring,
    translate,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9]([A-Za-z0-9 .-]{0,62}[A-Za-z0-9])?\z"


def partition_dir_name(value: Column, data_type: DataType) -> Column:
    """Return a partition value's directory name: the value if it is safe, otherwise a sanitized prefix and a hash.

    By default, Spark reads ``''`` back as null, fails on a value equal to its null partition marker, and exceeds
    the file system's name length limit on long strings. Timestamps are formatted like ``20240318-000006``.
    """
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        text = translate(text, " -:", "-")
    prefix = regexp_replace(substring(text, 1, 24), "[^A-Za-z0-9]", "_")
    dir_name = when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(
        concat(prefix, lit("~"), md5(text))
    )
    return coalesce(dir_name, lit(NULL_PARTITION_DIR))
