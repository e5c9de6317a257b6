"""Text normalization. Only U+0020 counts as a space; tabs, line breaks and non-breaking spaces are content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

_MIN_PHONE_DIGITS = 7


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " {2,}", " ")


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse consecutive spaces."""
    return lower(squeeze(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply ``normalize_text``, returning null if the text is empty after trimming."""
    return when(trim(text) != "", normalize_text(text))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders (too few digits or all zeros)."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when((length(digits) >= _MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits)


def words(text: Column | str) -> Column:
    """Tokenize text in any Unicode script into lowercase words. Null yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
