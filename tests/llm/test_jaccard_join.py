import random

from snaplake.llm import queries, shingles, tiles
from snaplake.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from snaplake.plans import get_equivalent_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    write_corpus,
    assert_passed_through,
    documents,
    make_edge_case_rows,
    generate_sentence,
    with_clashing_columns,
)

REFERENCE_SQL = get_equivalent_sql(queries.near_duplicate_groups)


def generate_near_duplicates(rng, seed, num_variants):
    """Derive texts from one another by a few word edits, so that many pairs lie near the similarity threshold."""
    texts = [generate_sentence(seed, rng.randint(30, 120)).split()]
    for _ in range(num_variants):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "Y"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, num_variants * 2 // 3)]


def test_query_matches_sql_on_sample_documents(spark, medium_tables):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_tables),
        REFERENCE_SQL,
        medium_tables,
    )


def test_query_matches_sql_on_borderline_duplicates_and_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 3)
    monkeypatch.setattr(shingles, "BLOCK_SHINGLES", 200)
    rng = random.Random(0)
    texts = [
        text for seed in range(8) for text in generate_near_duplicates(rng, seed, 60)
    ]
    texts += [
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "2 3 4 5 6 7 8",
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]), tmp_path
    )
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir), REFERENCE_SQL, data_dir
    )


def test_custom_parameters_match_brute_force_when_all_words_are_frequent(spark):
    rng = random.Random(1)
    word_sets = [set(rng.sample(range(28), rng.randint(4, 12))) for _ in range(250)]
    labels = list(range(len(word_sets)))
    for i, words in enumerate(word_sets):
        for j in (
            j
            for j in range(i)
            if 2 * len(words & word_sets[j]) >= len(words | word_sets[j])
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    assert 20 < len(set(labels)) < 230
    docs_df = documents(
        spark,
        [(doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(word_sets)],
    )
    grouped_df = group_near_duplicates(docs_df, percent=50, length=1, fragment_bits=1)
    assert_same_rows(
        grouped_df, zip(range(len(word_sets)), map(len, word_sets), labels)
    )


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [
        (2, generate_sentence(1, 100)),
        (1, f"{generate_sentence(1, 100)} More."),
        *make_edge_case_rows(),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "component_id")
    ).collect()
    duplicates = {(2, generate_sentence(1, 100)), (None, generate_sentence(901, 60))}
    assert_same_rows(
        [(row.doc_id, row.text) for row in deduplicated],
        {(row[0], row[1] or "") for row in rows} - duplicates,
    )
    assert_passed_through(deduplicated)
