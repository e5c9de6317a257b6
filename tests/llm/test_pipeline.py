import pytest

import corpus_pipeline
from snaplake.llm import bpe, queries
from snaplake.session import create_local_df
from snaplake.sources.scratch import materialize
from tests.llm.corpus import (
    write_corpus,
    assert_passed_through,
    make_edge_case_rows,
    generate_sentence,
    with_clashing_columns,
)

QUERIES = [
    queries.quality_verdicts,
    queries.token_round_trip,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.page_texts,
    queries.surrogate_texts,
    queries.exact_copies,
    queries.source_mixture,
    corpus_pipeline.run,
]


def test_each_stage_produces_expected_rows_including_edge_cases(spark, tmp_path):
    footer = generate_sentence(0, 12)
    texts = {
        1: f"{generate_sentence(1, 100)}\n{footer}",
        2: f"{generate_sentence(2, 100)}\n{footer}!",
        3: generate_sentence(1, 100),
        4: f"{generate_sentence(2, 100)} And a few more words.",
        5: " | ".join(generate_sentence(5, 100).split()),
    }
    rows = [
        (*row, None, "rare" if row[0] == 1 else None, None)
        for row in [*texts.items(), *make_edge_case_rows()]
    ]
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, queries.TABLE_SCHEMAS["documents"]),
        "kept",
        "n_lines",
        "position",
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert_passed_through(docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = docs_df.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id or 0 for row in stage_outputs[stage_name])

    assert get_doc_ids("quality_rules") == [0, 0, 1, 2, 3, 4, 1004, 1005, 1005, 1005]
    assert get_doc_ids("line_dedup") == [0, 1, 2, 4, 1004, 1005, 1005, 1005]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if footer in row.text
    ] == [1]
    assert get_doc_ids("ngram_jaccard_join") == [0, 1, 2, 1004, 1005, 1005]
    assert get_doc_ids("source_mixing").count(1) == 3 and get_doc_ids(
        "source_mixing"
    ) == get_doc_ids("byte_level_bpe")
    assert all(
        row.kept == "kept" and row.position == "position"
        for row in stage_outputs["source_mixing"]
    )
    decoder = bpe.Decoder(queries.load_multilingual_vocabulary())
    decoded = [
        "".join(decoder.stream([row.token_ids]))
        for row in stage_outputs["byte_level_bpe"]
    ]
    assert sorted(decoded) == sorted(row.text for row in stage_outputs["source_mixing"])


def test_pipeline_tokenises_sample_documents_end_to_end(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert len(rows) > 100 and all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    for table in ("labels", "pages"):
        create_local_df(spark, [], queries.TABLE_SCHEMAS[table]).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert (
        query(
            spark,
            write_corpus(
                create_local_df(spark, [], queries.TABLE_SCHEMAS["documents"]), tmp_path
            ),
        ).collect()
        == []
    )
