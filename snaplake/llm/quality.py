"""Quality filtering by content share, using a linear-chain CRF to label each line as content or boilerplate."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, xxhash64

from snaplake.llm.columns import make_text_udf, expand_struct
from snaplake.llm.crf import LinearChainCRF, fit_crf
from snaplake.llm.stop_words import STOP_WORDS
from snaplake.session import configure_session

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": -0.5,
    "log_words": 0.7,
    "stop_word_share": 4.0,
    "ends_sentence": 1.0,
    "symbols_per_word": -9.0,
    "exclamations_per_word": -4.0,
    "capital_share": -5.0,
    "digit_share": -4.0,
    "stutter_share": -8.0,
    "repeats_earlier_line": -2.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Long documents are split into training chains of at most this many lines to bound the size of each sampled row.
MAX_CHAIN_LINES = 24

_SYMBOLS = b"#*$%&|<>"
_UPPERCASE_LETTERS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.?!"”。？！।')

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, boilerplate_lines array<int>"
)


def score_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    min_content_share: float = 0.7,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for every document, without a shuffle.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). A document is ``base_failed`` if it has too few words or too many
    repeated ones. Otherwise it is kept if its ``content_share``, the fraction of its words in lines labelled as content,
    is at least ``min_content_share``. ``boilerplate_lines`` lists the zero-based numbers of the other lines.

    Blank lines are not labelled. Null or empty text scores 0 on every metric and fails. Scoring uses only the text, so
    duplicate rows get the same result and nulls in other columns have no effect.
    """
    with_metrics = expand_struct(
        docs,
        make_text_udf(lambda text: _compute_metrics(text, model), _METRICS_SCHEMA)(
            "text"
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    has_enough_content = col("content_share") >= min_content_share
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & has_enough_content}
    )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 2000
) -> LinearChainCRF:
    """Fit the line model to ``labels`` (``doc_id``, ``quality`` 0 or 1), starting from ``PRIOR_MODEL``.

    Lines inherit their document's label. Training uses at most ``sample_size`` chains from at most ``sample_size``
    documents, sampled by hash so that the fit is deterministic. Null labels are ignored, and conflicting labels resolve
    to the lowest. Returns the prior model unless the sample contains both classes.
    """
    configure_session(docs.sparkSession)
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    chains = explode(
        make_text_udf(_build_training_chains, "array<array<array<double>>>")("text")
    ).alias("chain")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "good", chains)
    )
    sample = examples.orderBy(xxhash64("doc_id", "chain")).limit(sample_size).collect()
    if len({row.good for row in sample}) < 2:
        return PRIOR_MODEL
    line_labels = [[row.good] * len(row.chain) for row in sample]
    return fit_crf([np.array(row.chain) for row in sample], line_labels, PRIOR_MODEL)


class _FeaturizedLines:
    """The line numbers, words and feature vectors of a text's non-blank lines."""

    def __init__(self, data: bytes) -> None:
        self.numbers = []
        self.words = []
        feature_rows = []
        seen = set()
        for line_no, line in enumerate(data.split(b"\n")):
            if words := line.split():
                self.numbers.append(line_no)
                self.words.append(words)
                feature_rows.append(_extract_line_features(line, words, line in seen))
                seen.add(line)
        self.repeats = len(feature_rows) - len(seen)
        self.features = np.array(feature_rows, dtype=float).reshape(
            -1, len(PRIOR_WEIGHTS)
        )


def _extract_line_features(
    line: bytes, words: list[bytes], is_duplicate: bool
) -> tuple[float, ...]:
    """Return the line's feature values in ``PRIOR_WEIGHTS`` order."""
    n_words = len(words)
    return (
        1.0,
        math.log(min(n_words, 50)),
        sum(map(_STOP_WORDS.__contains__, words)) / n_words,
        words[-1].endswith(_SENTENCE_ENDS),
        min(_count_bytes(line, _SYMBOLS) / n_words, 1.0),
        min(line.count(b"!") / n_words, 1.0),
        _count_bytes(line, _UPPERCASE_LETTERS) / len(line),
        _count_bytes(line, _DIGITS) / len(line),
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        is_duplicate,
    )


def _build_training_chains(text: str) -> list[list[list[float]]]:
    feature_rows = _FeaturizedLines(text.encode()).features.tolist()
    return [
        feature_rows[start : start + MAX_CHAIN_LINES]
        for start in range(0, len(feature_rows), MAX_CHAIN_LINES)
    ]


def _compute_metrics(text: str, model: LinearChainCRF) -> tuple:
    data = text.encode()
    lines = _FeaturizedLines(data)
    content_mask = model.decode(lines.features)
    words = [word for line in lines.words for word in line]
    n_content_words = sum(
        len(line) for line, is_content in zip(lines.words, content_mask) if is_content
    )
    return (
        len(words),
        len(text) - _count_bytes(data, string.whitespace.encode()),
        _count_bytes(data, _SYMBOLS),
        lines.repeats,
        _count_repeated_words(words),
        n_content_words / max(len(words), 1),
        [
            line_no
            for line_no, is_content in zip(lines.numbers, content_mask)
            if not is_content
        ],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def _count_bytes(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))
