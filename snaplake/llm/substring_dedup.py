"""Exact substring deduplication across documents, using winnowing and seed-and-extend matching.

Each sliding window of words has an anchor: the n-gram within it that has the lowest hash (Schleimer, Wilkerson and
Aiken, 2003). Identical windows have the same anchor at the same offset, and adjacent windows usually share an anchor,
so joining on anchors finds every duplicate from a small fraction of the positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_set,
    concat_ws,
    inline,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from snaplake.llm.columns import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    disable_broadcast,
    pack_documents,
    let,
    make_text_udf,
    unpack_documents,
    expand_struct,
)
from snaplake.llm.grams import hash_ngrams
from snaplake.sources.scratch import Materializer, materialize, workspace

# A seed is an ``anchor`` hash at word offset ``at``, shared by the windows starting at offsets ``first`` to ``last``.
_SEED_SCHEMA = "anchor: bigint, at: int, first: int, last: int"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also appear in a document with a smaller ``doc_id``.

    Words are compared without normalization, and duplicates are detected on the original input, before any removal.
    Returns every row with the deduplicated ``text``, the original ``n_words``, ``n_removed``, and ``repeats``: the
    maximal removed spans, as zero-based word offsets with an exclusive ``end``. Whitespace after a span is removed too.

    Null text is returned as an empty string. Rows with the same id are not deduplicated against each other. A row with
    a null id is deduplicated against every document that has an id. ``anchor_words`` only affects performance.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("An anchor must have between one word and min_words")
    packed_docs = pack_documents(docs)
    with workspace(docs.sparkSession) as save:
        seeds = save(_find_shared_seeds(packed_docs, min_words, anchor_words, save))
        extended_seeds = save(_extend_seeds(seeds, min_words, save))
        matches = extended_seeds.filter(
            ~col("earliest") & (col("end") - col("start") >= min_words)
        )
        spans = matches.select(*DOCUMENT_KEY, "start", "end").union(
            _find_residual_repeats(extended_seeds, min_words, save)
        )
        spans = materialize(
            spans.groupBy(*DOCUMENT_KEY).agg(
                collect_set(array("start", "end")).alias("spans")
            )
        )
    docs_with_spans = packed_docs.join(disable_broadcast(spans), DOCUMENT_KEY, "left")
    deduplicated = expand_struct(
        docs_with_spans, make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", "spans")
    )
    return unpack_documents(
        deduplicated,
        docs,
        **{name: col(name) for name in ("n_words", "n_removed", "repeats")},
    )


def _find_shared_seeds(
    packed_docs: DataFrame, min_words: int, anchor_words: int, save: Materializer
) -> DataFrame:
    """Return the seeds whose anchor occurs in multiple documents, with their context in ``before`` and ``onward``."""
    winnow_udf = make_text_udf(
        lambda text: _winnow(text, min_words, anchor_words),
        f"array<struct<{_SEED_SCHEMA}>>",
    )
    seeds = save(packed_docs.select(*DOCUMENT_KEY, inline(winnow_udf("text"))))
    rank_bounds = seeds.groupBy("anchor").agg(
        F.min("doc_rank").alias("lowest"), F.max("doc_rank").alias("highest")
    )
    shared_seeds = seeds.join(
        save(rank_bounds.filter("lowest < highest").drop("highest")), "anchor"
    )
    seed_struct = struct(
        "anchor",
        "at",
        "first",
        "last",
        (col("doc_rank") == col("lowest")).alias("earliest"),
    )
    seeds_by_doc = save(
        shared_seeds.groupBy(*DOCUMENT_KEY).agg(collect_set(seed_struct).alias("seeds"))
    )

    def add_context(text: str, doc_seeds: list[dict]) -> list[dict]:
        words = text.encode().split()
        for seed in doc_seeds:
            seed["before"] = b" ".join(words[seed["first"] : seed["at"]])
            seed["onward"] = b" ".join(words[seed["at"] : seed["last"] + min_words])
        return doc_seeds

    context_udf = make_text_udf(
        add_context,
        f"array<struct<{_SEED_SCHEMA}, earliest: boolean, before: string, onward: string>>",
    )
    return packed_docs.join(disable_broadcast(seeds_by_doc), DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(context_udf("text", "seeds"))
    )


def _winnow(
    text: str, min_words: int, anchor_words: int
) -> list[tuple[int, int, int, int]]:
    words = text.encode().split()
    if len(words) < min_words:
        return []
    hashes = hash_ngrams(words, anchor_words).view(np.int64)
    # Pack the offset into the low 32 bits, so a window's minimum also gives its position and the leftmost wins ties.
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    target_width = min_words - anchor_words + 1
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    offsets, first, window_counts = np.unique(
        minima & 0xFFFFFFFF, return_index=True, return_counts=True
    )
    return list(
        zip(
            hashes[offsets].tolist(),
            offsets.tolist(),
            first.tolist(),
            (first + window_counts - 1).tolist(),
        )
    )


def _extend_seeds(seeds: DataFrame, min_words: int, save: Materializer) -> DataFrame:
    """Extend each seed in both directions against its anchor's earliest seed, giving a ``start`` to ``end`` match.

    Comparing against one reference seed keeps the work linear, however many documents share a passage. Any windows of
    a seed that its match does not cover are listed in ``strays``, each with a content hash.
    """
    earliest_seed = F.min(struct("text_hash", "at", "before", "onward")).alias(
        "partner"
    )
    reference_seeds = save(
        seeds.filter("earliest").groupBy("anchor").agg(earliest_seed)
    )
    anchor_offset, first, last, start, end = map(
        col, ("at", "first", "last", "start", "end")
    )

    def count_matching_words(side: str, reverse: bool) -> Column:
        words, ref_words = (
            _split_words(col(name)) for name in (side, f"partner.{side}")
        )
        words, ref_words = (
            (F.reverse(words), F.reverse(ref_words)) if reverse else (words, ref_words)
        )
        return (
            array_position(
                zip_with(words, ref_words, lambda a, b: a.eqNullSafe(b)), False
            )
            - 1
        ).cast("int")

    before_matches, onward_matches = (
        col(side) == col(f"partner.{side}") for side in ("before", "onward")
    )
    matched = seeds.join(reference_seeds, "anchor").withColumns(
        {
            "start": when(before_matches, first).otherwise(
                anchor_offset - count_matching_words("before", reverse=True)
            ),
            "end": when(onward_matches, last + min_words).otherwise(
                anchor_offset + count_matching_words("onward", reverse=False)
            ),
        }
    )

    def hash_unmatched_windows(words: Column) -> Column:
        def hash_window(window: Column) -> Column:
            content_hash = xxhash64(F.slice(words, window - first + 1, min_words))
            return struct(window.alias("window"), content_hash.alias("content"))

        windows = F.filter(
            sequence(first, last),
            lambda window: (window < start) | (window + min_words > end),
        )
        return transform(windows, hash_window)

    is_partial_match = (start > first) | (end < last + min_words)
    unmatched_windows = when(
        is_partial_match,
        let(_split_words(concat_ws(" ", "before", "onward")), hash_unmatched_windows),
    )
    return matched.select(
        *DOCUMENT_KEY,
        "anchor",
        "earliest",
        "start",
        "end",
        unmatched_windows.alias("strays"),
    )


def _find_residual_repeats(
    extended_seeds: DataFrame, min_words: int, save: Materializer
) -> DataFrame:
    """Find duplicates not involving an anchor's earliest seed. Unmatched windows can only equal each other."""
    unmatched_windows = extended_seeds.select(*DOCUMENT_KEY, "anchor", inline("strays"))
    rank_bounds = unmatched_windows.groupBy("anchor", "content").agg(
        F.min("doc_rank").alias("lowest"), F.max("doc_rank").alias("highest")
    )
    duplicates = unmatched_windows.join(
        save(rank_bounds.filter("lowest < highest")), ["anchor", "content"]
    ).filter("doc_rank > lowest")
    return duplicates.select(*DOCUMENT_KEY, "window", col("window") + min_words)


def _split_words(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _remove_spans(text: str, spans: list[list[int]] | None) -> tuple:
    if not spans:
        return text, len(text.encode().split()), 0, []
    word_starts = [
        *(match.start() for match in re.finditer(WORD_PATTERN, text)),
        len(text),
    ]
    merged_spans = _merge_spans(spans)
    boundaries = [
        0,
        *(word_starts[word_index] for span in merged_spans for word_index in span),
        len(text),
    ]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(word_starts) - 1,
        sum(end - start for start, end in merged_spans),
        merged_spans,
    )


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
