"""Shared helpers for word splitting, document keys, and adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from snaplake.session import configure_session

# ``bytes.split()`` splits on exactly the characters this pattern excludes, so Python tasks use it instead.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Document join key that handles null and duplicate ids. Rows with the same id and text count as one document.
DOCUMENT_KEY = ["doc_rank", "text_hash"]

MAX_DOC_RANK = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. Single spaces are not matched, which avoids most copying."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def doc_rank() -> Column:
    """Return ``doc_id`` as a sort key with nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_RANK))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` and a non-null ``text``, nesting other columns in ``rest`` to avoid collisions."""
    configure_session(docs.sparkSession)
    other_cols = F.struct(
        *(_quoted_col(name) for name in docs.columns if name.lower() != "text")
    )
    text = text_or_empty()
    return docs.select(
        doc_rank().alias("doc_rank"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        other_cols.alias("rest"),
    )


def unpack_documents(
    packed_df: DataFrame, original_df: DataFrame, /, **result_cols: Column
) -> DataFrame:
    """Reverse ``pack_documents``: restore ``original_df``'s columns in order, then add or replace ``result_cols``."""
    restored_cols = [
        col("text") if name.lower() == "text" else col("rest")[name].alias(name)
        for name in original_df.columns
    ]
    cols_by_name = dict(zip(map(str.lower, original_df.columns), restored_cols))
    cols_by_name.update(
        {name: column.alias(name) for name, column in result_cols.items()}
    )
    return packed_df.select(*cols_by_name.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast a corpus-scale table based on its compressed size."""
    return df.hint("merge")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even with downstream filters."""
    configure_session(df.sparkSession)
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_cols = [
        _quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, inline(array(struct)))


def make_text_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a row-level function as an Arrow UDF. The function takes the text, then any extra column values."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts, *extra_cols):
        rows = zip(
            to_python_strings(texts), *(column.to_pylist() for column in extra_cols)
        )
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(process_batch, spark_type)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
