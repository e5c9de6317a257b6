import itertools
import re
from collections import Counter

import numpy as np
import pytest

from snaplake.llm import queries
from snaplake.llm.crf import LinearChainCRF, fit_crf
from snaplake.llm.quality import PRIOR_MODEL, fit_line_model, score_quality
from snaplake.session import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    generate_sentence,
    with_clashing_columns,
    extract_words,
)

NAV_MENU = "Home | News | Sport | Weather | Contact | Imprint"


def score_all_labellings(model, features):
    return {
        labels: features @ model.emission @ labels
        + sum(model.transition[pair] for pair in zip(labels, labels[1:]))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


def reference_metrics(text):
    words = extract_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = sum(
        any(counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7])
def test_viterbi_and_forward_backward_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(20):
        model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        features = rng.normal(size=(length, 3))
        scores = score_all_labellings(model, features)
        assert tuple(model.decode(features)) == max(scores, key=scores.get)

        weights = np.exp(list(scores.values()))
        padded = np.pad(features, ((0, 2), (0, 0)))[None]
        mask = (np.arange(length + 2) < length)[None]
        marginals, transition_counts = model.marginals(padded, mask)
        assert marginals[0, :length] == pytest.approx(
            weights @ np.array(list(scores)) / weights.sum()
        )
        assert transition_counts.sum() == pytest.approx(length - 1)


def test_fit_crf_learns_emissions_and_transitions():
    rng = np.random.default_rng(0)
    labels = [np.repeat(rng.integers(0, 2, 3), 6) for _ in range(200)]
    sequences = [
        np.column_stack([np.ones(len(y)), y + rng.normal(0, 0.6, len(y))])
        for y in labels
    ]
    model = fit_crf(
        sequences[:100], labels[:100], LinearChainCRF(np.zeros(2), np.zeros((2, 2)))
    )
    crf_accuracy = np.mean(
        [model.decode(x) == y for x, y in zip(sequences[100:], labels[100:])]
    )
    baseline_accuracy = np.mean(
        [(x[:, 1] > 0.5) == y for x, y in zip(sequences[100:], labels[100:])]
    )
    assert crf_accuracy > 0.9 > baseline_accuracy


def test_metrics_match_brute_force_and_other_columns_pass_through(spark):
    texts = [
        "a b c a b c d",
        "x\n\nx\n \n \nx \nx",
        "#1 <b>&</b> 5% $ * |",
        "la " * 80,
        generate_sentence(1, 49),
        generate_sentence(1, 50),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]), "kept", "N_WORDS"
    )
    rows = score_quality(docs_df).collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    for row in rows:
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == reference_metrics(row.text)
        assert row.kept == (not row.base_failed)
    assert_passed_through(rows)


def test_content_ratio_determines_whether_document_is_kept(spark):
    all_caps_line = " ".join(
        f"{word}!!" for word in generate_sentence(3, 60).upper().split()
    )
    rows = [
        (1, f"{NAV_MENU}\n\n{generate_sentence(1, 40)}\n{generate_sentence(2, 40)}"),
        (2, f"{generate_sentence(1, 20)}\n{all_caps_line}\n{NAV_MENU}"),
    ]
    mostly_prose, mostly_boilerplate = (
        score_quality(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (mostly_prose.kept, mostly_prose.boilerplate_lines) == (True, [0])
    assert (
        mostly_boilerplate.kept,
        mostly_boilerplate.base_failed,
        mostly_boilerplate.boilerplate_lines,
    ) == (False, False, [1, 2])


def test_fitted_model_classifies_held_out_documents(spark, large_tables):
    docs_df, labels_df = (
        queries.load_table(spark, large_tables, table)
        for table in ("documents", "labels")
    )
    model = fit_line_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), sample_size=1000
    )
    assert not np.allclose(model.emission, PRIOR_MODEL.emission)
    held_out_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_single_class_or_missing_labels_fall_back_to_prior(spark):
    labels_df = create_local_df(
        spark,
        [(1000, 0), (1005, 1), (1005, 1), (None, 0), (1004, None)],
        queries.TABLE_SCHEMAS["labels"],
    )
    assert (
        fit_line_model(documents(spark, make_edge_case_rows()), labels_df)
        is PRIOR_MODEL
    )
