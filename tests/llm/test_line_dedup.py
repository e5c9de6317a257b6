import random

import pytest
from pyspark.sql.functions import col, least, levenshtein, lit

from snaplake.llm import tiles
from snaplake.llm.edit_distance import bounded_edit_distance
from snaplake.llm.line_dedup import dedup_lines
from snaplake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    generate_sentence,
    with_clashing_columns,
    extract_words,
)


def apply_random_edits(rng, line, num_edits, alphabet="abé😀 "):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left, right, max_edits):
    prefix_length = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and max_edits):
        return len(left + right) <= max_edits
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(rows, max_edits, min_length):
    seen_lines = []
    for doc_id, text in sorted(rows):
        output_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            candidates = (
                other
                for other in seen_lines
                if min(len(line), len(other)) >= min_length
            )
            is_exact_dup = line in seen_lines
            is_near_dup = (
                bool(extract_words(line))
                and not is_exact_dup
                and any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in candidates
                )
            )
            output_lines += [] if is_exact_dup or is_near_dup else [line]
            if extract_words(line):
                seen_lines.append(line)
                counts = [
                    counts[0] + 1,
                    counts[1] + is_exact_dup,
                    counts[2] + is_near_dup,
                ]
        yield doc_id, "\n".join(output_lines), *counts


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 3, 8, 20, 150])))
        for _ in range(1500)
    ]
    pairs = [
        sorted([line, apply_random_edits(rng, line, rng.randint(0, 7))], key=len)
        for line in lines
    ]
    distance = bounded_edit_distance(col("longer"), col("shorter"), limit)
    is_correct = distance.eqNullSafe(
        least(levenshtein("longer", "shorter"), lit(limit + 1))
    )
    assert (
        create_local_df(spark, pairs, "shorter string, longer string")
        .filter(~is_correct)
        .collect()
        == []
    )


@pytest.mark.parametrize("max_edits, min_length", [(2, 20), (3, 1)])
def test_dedup_lines_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, max_edits, min_length
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 3)
    rng = random.Random(max_edits)
    base_lines = [
        "",
        " ",
        "ab",
        "a" * 25,
        *(
            generate_sentence(seed, 30)[:length]
            for seed, length in enumerate([19, 21, 40, 130])
        ),
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
                for _ in range(8)
            ),
        )
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    expected = list(brute_force_line_dedup(rows, max_edits, min_length))
    assert sum(row[4] for row in expected) > 50
    assert_same_rows(
        dedup_lines(documents(spark, rows), max_edits, min_length), expected
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    long_text = generate_sentence(900, 20_000)
    docs_df = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (2000, f"x{long_text}x\nown")]),
        "n_lines",
    )
    rows = dedup_lines(docs_df).collect()
    expected = [
        (
            doc_id,
            "" if (doc_id, text) == (None, generate_sentence(901, 60)) else text or "",
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.text) for row in rows], [*expected, (2000, "own")]
    )
    assert_passed_through(rows)
