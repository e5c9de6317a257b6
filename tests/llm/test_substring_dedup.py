import random

import pytest

from snaplake.llm import queries
from snaplake.llm.substring_dedup import remove_repeated_passages
from snaplake.plans import get_equivalent_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_sentence,
    rank,
    extract_words,
)

REFERENCE_SQL = get_equivalent_sql(queries.repeated_passages)


def brute_force_substring_dedup(rows, ngram_size):
    def extract_ngrams(text):
        words = extract_words(text)
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    for doc_id, text in rows:
        seen_ngrams = {
            ngram
            for other_id, other_text in rows
            if rank(other_id) < rank(doc_id)
            for ngram in extract_ngrams(other_text)
        }
        removed_positions = {
            i + offset
            for i, ngram in enumerate(extract_ngrams(text))
            if ngram in seen_ngrams
            for offset in range(ngram_size)
        }
        yield doc_id, " ".join(
            word
            for i, word in enumerate(extract_words(text))
            if i not in removed_positions
        ), len(removed_positions)


def test_query_matches_sql_on_sample_documents(spark, medium_tables):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_tables), REFERENCE_SQL, medium_tables
    )


def test_query_matches_sql_at_threshold_and_on_edge_cases(spark, tmp_path):
    passage = generate_sentence(1, 120).split()
    spans = [(30, 79), (20, 80), (0, 120), (30, 80), (31, 80), (60, 120)]
    texts = [
        f"{generate_sentence(n, 9)} {' '.join(passage[start:end])}\n{generate_sentence(-n, 9)}"
        for n, (start, end) in enumerate(spans, 2)
    ]
    texts += [
        f"{generate_sentence(20, 60)} {generate_sentence(20, 60)}",
        "la " * 49,
        "la " * 200,
        "la " * 70 + "di",
    ]
    corpus_dir = corpus.write_corpus(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]), tmp_path
    )
    assert_matches_sql(
        queries.repeated_passages(spark, corpus_dir), REFERENCE_SQL, corpus_dir
    )


@pytest.mark.parametrize("anchor_words", [1, 4, 9])
def test_two_word_vocabulary_matches_brute_force_for_any_anchor_size(
    spark, anchor_words
):
    rng = random.Random(anchor_words)
    ids = [None, *range(25)]
    rows = [
        (rng.choice(ids), " ".join(rng.choices("aB", k=rng.randint(0, 40))))
        for _ in range(40)
    ]
    result = remove_repeated_passages(documents(spark, rows), 9, anchor_words).collect()
    actual = [
        (row.doc_id, " ".join(extract_words(row.text)), row.n_removed) for row in result
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, 9))


def test_removes_maximal_repeats_and_preserves_whitespace_and_other_columns(spark):
    docs_df = documents(
        spark, [(1, "a b c d"), (2, "c d e f"), (3, " x\ta b\nc d e f  y\n\nz ")]
    )
    rows = (
        remove_repeated_passages(corpus.with_clashing_columns(docs_df, "n_words"), 3, 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a b c d", "c d e f", " x\ty\n\nz "]
    assert [tuple(repeat) for repeat in rows[2].repeats] == [(1, 7)]
    corpus.assert_passed_through(rows)
