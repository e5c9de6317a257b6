"""Queries that apply each operator to a full table in a data directory, with the signature ``(spark, data_dir)``.

Large values are reported as digests. Queries that can be expressed in SQL have an equivalent file of the same name.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, length, sha2, size, trim

from snaplake.llm import bpe
from snaplake.llm.columns import collapse_whitespace
from snaplake.llm.crf import LinearChainCRF
from snaplake.llm.exact_dedup import mark_exact_duplicates
from snaplake.llm.html_text import extract_main_text
from snaplake.llm.jaccard_join import group_near_duplicates
from snaplake.llm.line_dedup import dedup_lines
from snaplake.llm.mixing import mix_sources, build_ramp_schedule
from snaplake.llm.quality import PRIOR_MODEL, fit_line_model, score_quality
from snaplake.llm.substring_dedup import remove_repeated_passages
from snaplake.llm.surrogates import pseudonymize_pii
from snaplake.session import configure_session
from snaplake.sources.files import HadoopFileSystem

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
}

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Mean weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

# Config key for the pseudonymization secret. The default is public, so use it for testing only.
SECRET_SETTING = "spark.snaplake.surrogates.secret"
TRIAL_SECRET = "trial"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def build_line_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Fit the line model to the labelled documents in ``data_dir``, or return the prior model if there are no labels."""
    if not HadoopFileSystem(spark, data_dir).exists(f"{data_dir}/labels.parquet"):
        return PRIOR_MODEL
    return fit_line_model(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, content share and ``kept`` flag."""
    return score_quality(
        _load_texts(spark, data_dir), build_line_model(spark, data_dir)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "content_share"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        _load_texts(spark, data_dir), load_multilingual_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line, and report how many were removed from each document."""
    return dedup_lines(_load_texts(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected, directly or transitively, by at least 80% Jaccard similarity on five-word shingles."""
    return group_near_duplicates(_load_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return the removed word count and a digest of the rest."""
    deduplicated = remove_repeated_passages(_load_texts(spark, data_dir))
    normalized_text = trim(collapse_whitespace(col("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, and report the number and kinds of replacements."""
    pseudonymized = pseudonymize_pii(
        _load_texts(spark, data_dir), spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    )
    kinds = array_join(col("surrogates.kind"), ",").alias("kinds")
    return pseudonymized.select(
        "doc_id", "text", size("surrogates").cast("bigint").alias("n_replaced"), kinds
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept from its group of exact duplicates."""
    marked = mark_exact_duplicates(_load_texts(spark, data_dir))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture the same size as the corpus."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixture = mix_sources(
        docs, build_ramp_schedule(docs, SOURCE_WEIGHTS), with_text=False
    )
    return mixture.shares.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256_of_ids(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each list, encoded as little-endian unsigned 32-bit integers."""
    ids = id_lists.values.to_numpy().astype("<u4")
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.string(),
    )
