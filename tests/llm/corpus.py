"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snaplake.llm.columns import WORD_PATTERN
from snaplake.session import create_local_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "rest doc_rank text_hash serial content line key node item count size draw kind spans odd.name".split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def generate_sentence(seed: int, num_words: int) -> str:
    """Generate a sentence of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in that it for was with".split())
        return "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "stu", "vé", "dor", "pla", "né", "ti"], k=3
            )
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize() + "."


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, null ids, a duplicate row, and one id with two texts."""
    texts = [None, "", " \t\n\r\n", "Ünïcödé 😀 漢字", generate_sentence(900, 20_000)]
    duplicate_id = first_id + len(texts)
    return [
        *enumerate(texts, first_id),
        *[(duplicate_id, generate_sentence(901, 60))] * 2,
        (duplicate_id, generate_sentence(902, 60)),
        (None, generate_sentence(901, 60)),
        (None, generate_sentence(903, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each of ``INTERNAL_COLUMN_NAMES`` and ``extra_names``, with its own name as the value."""
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names])
    )


def assert_passed_through(rows: Sequence, *excluded: str) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in excluded
    )


def write_corpus(docs_df: DataFrame, data_dir) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
