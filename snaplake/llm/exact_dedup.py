"""Exact deduplication by skew-safe combining, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from snaplake.llm.columns import (
    disable_broadcast,
    pack_documents,
    collapse_whitespace,
    unpack_documents,
)
from snaplake.operators.skew import lookup
from snaplake.sources.scratch import materialize


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group the documents whose texts are identical once each run of white space is one space.

    Returns every row, with ``keep_id`` (the smallest id in its group), ``group_size``, ``kept`` and the ``digest`` of
    its normalised text. Exactly one row of a group is ``kept``, also where rows repeat or share that id. Null and
    empty texts form one group and come back empty. ``keep_id`` is null only if no row of the group has an id.

    A row that is alone with its digest has no copy. The others are combined in three stages, each of which compares
    the full content, so that a collision of digests never merges two texts. A group of any size reaches one task as
    at most ``salts`` rows.
    """
    content = collapse_whitespace(col("text"))
    rows = pack_documents(docs).withColumn("digest", digest(content))
    repeated = disable_broadcast(
        materialize(rows.groupBy("digest").count().filter("count > 1").select("digest"))
    )

    alone = lookup(rows, repeated, ["digest"], "left_anti").withColumns(
        {
            "keep_id": col("rest.doc_id"),
            "group_size": lit(1).cast("bigint"),
            "kept": lit(True),
        }
    )
    # Once written, the serial tells repeated rows apart in every later read.
    sharing = materialize(
        lookup(rows, repeated, ["digest"], "left_semi").withColumn(
            "serial", monotonically_increasing_id()
        )
    ).withColumn("content", content)
    winners = disable_broadcast(materialize(_select_canonical_docs(sharing, salts)))
    grouped = lookup(sharing, winners, ["digest", "content"], "inner").withColumns(
        {"keep_id": col("winner.doc_id"), "kept": col("serial") == col("winner.serial")}
    )

    results = {name: col(name) for name in ("keep_id", "group_size", "kept", "digest")}
    return unpack_documents(alone, docs, **results).union(
        unpack_documents(grouped, docs, **results)
    )


def _select_canonical_docs(rows: DataFrame, salts: int) -> DataFrame:
    """The ``winner`` and ``group_size`` of each content.

    The map side of the first aggregation deduplicates each partition, and its reduce side merges the salted groups.
    The second combines the winners of the salts. The salt follows from the row, so a retried task deals alike.
    """
    candidate = struct(
        "doc_rank", "text_hash", "serial", col("rest.doc_id").alias("doc_id")
    )
    salt = pmod(xxhash64("serial"), lit(salts)).alias("salt")
    salted = rows.groupBy("digest", salt, "content").agg(
        F.min(candidate).alias("winner"), count("*").alias("rows")
    )
    return salted.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"), F.sum("rows").alias("group_size")
    )
