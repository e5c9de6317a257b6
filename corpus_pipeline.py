"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output, and the directory of input tables. All stages except the
last preserve their input columns, so extra columns pass through unchanged regardless of their names. Empty input
produces empty output, and null text is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from snaplake.llm import bpe
from snaplake.llm.columns import pack_documents, text_or_empty, unpack_documents
from snaplake.llm.jaccard_join import drop_near_duplicates
from snaplake.llm.line_dedup import dedup_lines
from snaplake.llm.mixing import mix_sources, build_ramp_schedule
from snaplake.llm.quality import score_quality
from snaplake.llm.queries import (
    SOURCE_WEIGHTS,
    build_line_model,
    load_table,
    load_multilingual_vocabulary,
)
from snaplake.sources.scratch import materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or boilerplate-heavy documents. Duplicate rows get the same result."""
    scored_df = score_quality(_pack_columns(docs), build_line_model(spark, sf_dir))
    return unpack_documents(scored_df.filter("kept"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no words left.

    ``n_chars`` is recomputed from the new text. Duplicate rows keep the same lines; the next stage deduplicates them.
    """
    deduped_df = dedup_lines(_pack_columns(docs)).filter(
        "n_exact_lines + n_near_lines < n_lines"
    )
    length_columns = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return unpack_documents(deduped_df, docs, **length_columns)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents to the target source weights, in training order. Null counts as a source."""
    return unpack_documents(
        mix_sources(
            _pack_columns(docs, "source"), build_ramp_schedule(docs, SOURCE_WEIGHTS)
        ).sequence,
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and whether its text round-trips."""
    decoded_df = bpe.round_trip(
        docs.select("doc_id", "source", "text"), load_multilingual_vocabulary()
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    round_trips = (col("decoded_text") == text_or_empty()).alias("round_trips")
    return decoded_df.select("doc_id", "source", "token_ids", n_tokens, round_trips)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with workspace(spark) as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's input columns, plus a ``rest`` struct that protects the originals from name collisions."""
    return pack_documents(docs).select(
        "text", "rest", *(f"rest.{name}" for name in ("doc_id", *required_columns))
    )
