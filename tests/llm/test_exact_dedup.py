from pyspark.sql.functions import lit

from snaplake.llm import queries
from snaplake.llm.exact_dedup import mark_exact_duplicates
from snaplake.plans import get_equivalent_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    write_corpus,
    assert_passed_through,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

WHITESPACE_VARIANTS = [
    (5, "a b"),
    (3, "a \t\n b"),
    (4, "a\x0bb"),
    (6, " a b"),
    (7, "a b"),
    (8, "A b"),
    (9, "\ra  b"),
]


def test_query_matches_sql_on_sample_documents(spark, small_tables):
    assert_matches_sql(
        queries.exact_copies(spark, small_tables),
        get_equivalent_sql(queries.exact_copies),
        small_tables,
    )


def test_query_matches_sql_on_edge_cases_and_hot_key(spark, tmp_path):
    hot_key_rows = [(doc_id, "the same") for doc_id in range(100, 400)]
    data_dir = write_corpus(
        documents(spark, WHITESPACE_VARIANTS + hot_key_rows + make_edge_case_rows()),
        tmp_path,
    )
    assert_matches_sql(
        queries.exact_copies(spark, data_dir),
        get_equivalent_sql(queries.exact_copies),
        data_dir,
    )


def test_handles_hash_collisions_and_preserves_extra_columns(spark):
    docs_df = with_clashing_columns(documents(spark, WHITESPACE_VARIANTS), "KEPT")
    rows = mark_exact_duplicates(
        docs_df, salts=2, digest=lambda content: lit("same")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.keep_id, row.kept) for row in rows],
        [
            (3, 3, True),
            (4, 3, False),
            (5, 3, False),
            (6, 6, True),
            (7, 7, True),
            (8, 8, True),
            (9, 6, False),
        ],
    )
    assert_same_rows([(row.doc_id, row.text) for row in rows], WHITESPACE_VARIANTS)
    assert_passed_through(rows)
