"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_get,
    bitwise_not,
    get,
    least,
    left,
    lit,
    right,
    shiftright,
    size,
    split,
    struct,
    substring,
    when,
)

from snaplake.llm.columns import let

# The band of 2 * limit + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_LIMIT = 30


def bounded_edit_distance(longer: Column, shorter: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``limit + 1``. ``longer`` must not be shorter."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"The limit must lie between 0 and {MAX_LIMIT}")

    def trim_to_chars(text: Column, prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = substring(
            text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
        )
        return array_remove(split(trimmed, ""), "")

    def strip_common_affixes(prefix_len: Column) -> Column:
        return let(
            _common_affix_length(
                right, longer, shorter, F.length(shorter) - prefix_len
            ),
            lambda suffix_len: array(
                trim_to_chars(longer, prefix_len, suffix_len),
                trim_to_chars(shorter, prefix_len, suffix_len),
            ),
        )

    # Strip the common prefix and suffix: they do not affect the distance and make up most of two similar lines.
    trimmed_pair = let(
        _common_affix_length(left, longer, shorter, F.length(shorter)),
        strip_common_affixes,
    )
    return least(
        let(trimmed_pair, lambda pair: _banded_edit_distance(pair[0], pair[1], limit)),
        lit(limit + 1),
    )


def _common_affix_length(
    get_affix: Callable[[Column, Column], Column],
    text_a: Column,
    text_b: Column,
    max_length: Column,
) -> Column:
    """Find the length of the common prefix or suffix of two strings by binary search, up to ``max_length``."""

    def search(bound: Column) -> Column:
        def extend_match(length: Column, step: Column) -> Column:
            is_match = (length + step <= bound) & (
                get_affix(text_a, length + step) == get_affix(text_b, length + step)
            )
            return when(is_match, length + step).otherwise(length)

        return aggregate(
            lit([1 << power for power in range(30, -1, -1)]), lit(0), extend_match
        )

    return let(max_length, search)


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, limit: int
) -> Column:
    """Compute the edit distance of two character arrays column by column, storing the band as 64-bit vectors.

    In zero-based column ``j``, bit ``t`` represents row ``j - limit + t``. ``up`` and ``down`` flag the cells with a
    vertical delta of +1 and -1. ``distance`` tracks the diagonal that ends in the last cell. It never decreases, so
    the remaining columns are skipped once it exceeds the limit.
    """
    width = 2 * limit + 1
    band_mask = lit((1 << width) - 1).cast("bigint")
    length_diff = size(row_chars) - size(column_chars)

    def make_state(index: Column, up: Column, down: Column, distance: Column) -> Column:
        return struct(
            index.alias("at"),
            up.alias("up"),
            down.alias("down"),
            distance.alias("distance"),
        )

    def process_column(state: Column, char: Column) -> Column:
        up = state["up"]
        down = state["down"]
        top_row = state["at"] - limit
        match_bits = (
            when(get(row_chars, top_row + bit) == char, 1 << bit).otherwise(0)
            for bit in range(width)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
            return (
                carry_bits.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(band_mask)
            )

        def advance_state(diagonal_zero: Column) -> Column:
            horizontal_pos = down.bitwiseOR(bitwise_not(diagonal_zero.bitwiseOR(up)))
            horizontal_neg = diagonal_zero.bitwiseAND(up)
            shifted_diagonal_zero = shiftright(diagonal_zero, 1)
            return make_state(
                state["at"] + 1,
                horizontal_neg.bitwiseOR(
                    bitwise_not(shifted_diagonal_zero.bitwiseOR(horizontal_pos))
                ).bitwiseAND(band_mask),
                shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - bit_get(diagonal_zero, length_diff + limit),
            )

        diagonal_zero = let(
            reduce(operator.add, match_bits, lit(0).cast("bigint")),
            compute_diagonal_zero,
        )
        return when(state["distance"] > limit, state).otherwise(
            let(diagonal_zero, advance_state)
        )

    initial_state = make_state(
        lit(0), band_mask - ((1 << limit) - 1), lit(0).cast("bigint"), length_diff
    )
    return aggregate(
        column_chars, initial_state, process_column, lambda state: state["distance"]
    )
