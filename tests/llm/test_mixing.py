import random
from collections import Counter, defaultdict

import pytest

from snaplake.llm import queries
from snaplake.llm.mixing import mix_sources
from snaplake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    write_corpus,
    assert_passed_through,
    make_edge_case_rows,
    with_clashing_columns,
    extract_words,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * rate > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * rate for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def test_each_source_is_within_half_a_document_of_capped_target(spark, tmp_path):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None, "rare"], [60, 10, 10, 6, 4, 8, 1], k=600
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 200), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [
        (5000, None, "wordless")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))

    mixed = queries.source_mixture(
        spark, write_corpus(create_local_df(spark, rows, DOCS_SCHEMA), tmp_path)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in mixed],
        [(row[0], len(extract_words(row[1]))) for row in rows],
    )
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in mixed if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1, 2, 3} and len(epochs) <= 2


def test_sequence_follows_weight_schedules_and_is_deterministic(spark):
    weights = {
        "falling": [2.0, 0.0],
        "rising": [None, 2.0],
        "late": [0.0, -1.0, 4.0],
        None: [1.0],
    }
    rows = [
        (doc_id, "a b c", source)
        for doc_id in range(200)
        for source in [*weights, "unscheduled"]
    ]
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, DOCS_SCHEMA), "position"
    )
    schedule_df = create_local_df(spark, list(weights.items()), SCHEDULE_SCHEMA)
    sequence = mix_sources(docs_df, schedule_df, budget_share=1.28).sequence.collect()

    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )
    counts_by_quarter = defaultdict(lambda: [0] * 4)
    for row in sequence:
        counts_by_quarter[row.source][int(4 * row.position)] += 1
    assert counts_by_quarter == {
        "falling": [140, 100, 60, 20],
        "rising": [20, 60, 100, 140],
        "late": [0, 0, 80, 240],
        None: [80, 80, 80, 80],
    }
    assert [row.epoch for row in sequence if row.source == "rising"] == [0] * 200 + [
        1
    ] * 120
    assert_passed_through(sequence)
    assert_same_rows(
        mix_sources(docs_df.repartition(7), schedule_df, budget_share=1.28).sequence,
        sequence,
    )
