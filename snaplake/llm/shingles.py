"""Document shingle sets, with a cheap prefilter that rules out most documents as near-duplicate candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from snaplake.llm.columns import (
    DOCUMENT_KEY,
    disable_broadcast,
    make_text_udf,
    to_python_strings,
    expand_struct,
)
from snaplake.llm.grams import hash_ngrams
from snaplake.sources.scratch import Materializer

# Number of shingles a task sorts at a time, on both the map and reduce sides of the shuffle.
BLOCK_SHINGLES = 1_000_000

_BYTES_PER_WORD = 5
_SHINGLE_BUCKET_SCHEMA = "stretch bigint, once binary, owners binary, repeated binary"


def hash_shingles(text: str, length: int) -> np.ndarray:
    """Return the sorted distinct hashes of ASCII-lowercased ``length``-word shingles. Shorter texts yield one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.sort(hash_ngrams(words, min(length, len(words))))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def build_shingle_sets(
    packed_docs: DataFrame, length: int, percent: int, save: Materializer
) -> DataFrame:
    """Return each packed document's key, ``doc_id``, ``n_shingles``, ``shingles`` and their ``digest``.

    The last two are null if the document is guaranteed to share less than ``percent`` of its shingles with the rest of
    the corpus. In a typical corpus this avoids writing or shuffling most sets in full.
    """

    def build_shingle_set(text: str, n_exclusive: int | None) -> tuple:
        shingles = hash_shingles(text, length)
        if not len(shingles) or 100 * (
            len(shingles) - (n_exclusive or 0)
        ) < percent * len(shingles):
            return len(shingles), None, None
        return len(shingles), xxhash.xxh3_128_digest(shingles), shingles.view(np.int64)

    # Sampling twice the required exclusive fraction prunes any document whose shingles are about half exclusive or more.
    exclusive_counts = save(
        _count_exclusive_shingles(
            packed_docs, length, share=min(1.0, 2 * (101 - percent) / 100)
        )
    )
    with_counts = packed_docs.select(*DOCUMENT_KEY, "rest.doc_id", "text").join(
        disable_broadcast(exclusive_counts), "text_hash", "left"
    )
    shingle_set = make_text_udf(
        build_shingle_set, "n_shingles bigint, digest binary, shingles array<bigint>"
    )("text", "n_private")
    return expand_struct(with_counts, shingle_set).drop("text", "n_private")


def _count_exclusive_shingles(
    packed_docs: DataFrame, length: int, share: float
) -> DataFrame:
    """For each ``text_hash``, compute ``n_private``, a lower bound on the number of shingles found in no other row.

    The first ``share`` of the hash space is split into range buckets that each fit in a task. Shingles are packed and
    truncated to 32 bits for the shuffle; collisions can only lower the count. A shingle that repeats within a block is
    shuffled once and without owners, so even one that occurs in every document adds a single entry per block.
    """
    spark = packed_docs.sparkSession
    estimated_shingles = (
        share
        * (packed_docs.select(F.sum(octet_length("text"))).first()[0] or 0)
        / _BYTES_PER_WORD
    )
    n_buckets = max(
        math.ceil(estimated_shingles / BLOCK_SHINGLES),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    width = max_hash // np.uint64(n_buckets) + np.uint64(1)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, shingle_sets, n_buffered = [], [], 0
        for batch in batches:
            for owner, text in zip(
                batch["text_hash"].to_pylist(), to_python_strings(batch["text"])
            ):
                shingles = hash_shingles(text, length)
                if len(shingles := shingles[shingles <= max_hash]):
                    owners.append(owner)
                    shingle_sets.append(shingles)
                    n_buffered += len(shingles)
                if n_buffered >= BLOCK_SHINGLES:
                    yield _bucket_by_hash_range(owners, shingle_sets, width)
                    owners, shingle_sets, n_buffered = [], [], 0
        if n_buffered:
            yield _bucket_by_hash_range(owners, shingle_sets, width)

    bucketed = packed_docs.select("text_hash", "text").mapInArrow(
        bucket_shingles, _SHINGLE_BUCKET_SCHEMA
    )
    partial_counts = bucketed.groupBy("stretch").applyInArrow(
        _count_exclusive_in_bucket, "text_hash bigint, n_private bigint"
    )
    return partial_counts.groupBy("text_hash").agg(
        F.sum("n_private").alias("n_private")
    )


def _bucket_by_hash_range(
    owners: list[int], shingle_sets: list[np.ndarray], width: np.uint64
) -> pa.RecordBatch:
    """Pack a block of shingle sets into one row per non-empty hash range bucket."""
    hashes, hash_owners, is_exclusive = _find_unique_with_owners(
        np.concatenate(shingle_sets),
        np.repeat(np.array(owners, np.int64), list(map(len, shingle_sets))),
    )
    bucket_ids, starts = np.unique(
        (hashes // width).astype(np.int64), return_index=True
    )
    buckets = list(
        zip(
            *(
                np.split(column, starts[1:])
                for column in (hashes.astype(np.uint32), hash_owners, is_exclusive)
            )
        )
    )
    return pa.record_batch(
        {
            "stretch": bucket_ids,
            "once": [
                bucket_hashes[exclusive].tobytes()
                for bucket_hashes, _, exclusive in buckets
            ],
            "owners": [
                bucket_owners[exclusive].tobytes()
                for _, bucket_owners, exclusive in buckets
            ],
            "repeated": [
                bucket_hashes[~exclusive].tobytes()
                for bucket_hashes, _, exclusive in buckets
            ],
        }
    )


def _count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
    once, owners, repeated = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in (
            ("once", np.uint32),
            ("owners", np.int64),
            ("repeated", np.uint32),
        )
    )
    # Add repeated shingles twice so that they are never exclusive and their zero-padded owners are never counted.
    _, hash_owners, is_exclusive = _find_unique_with_owners(
        np.concatenate([once, repeated, repeated]),
        np.pad(owners, (0, 2 * len(repeated))),
    )
    return pa.table(
        dict(
            zip(
                ("text_hash", "n_private"),
                np.unique(hash_owners[is_exclusive], return_counts=True),
            )
        )
    )


def _find_unique_with_owners(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, one owner for each, and a mask of the values that occur exactly once."""
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return (
        values[starts],
        owners[order[starts]],
        np.diff(starts, append=len(values)) == 1,
    )
