"""PII entity types, with their detection patterns, mention normalization and surrogate generation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    element_at,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from snaplake.llm.columns import let
from snaplake.llm.names import GENDERED_ENDINGS

# Replacement characters for each character class. Vowels map to vowels so that names stay pronounceable.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{IsArabic}": "بتجدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזלמנסרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华",
    r"\p{L}": "bcdfghklmnprstvz",
}
_IPV4_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP_PATTERN = r"\p{XDigit}{1,4}"


def redrawn(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a seeded random character of the same class, preserving punctuation."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(when(char.rlike(pattern), chars) for pattern, chars in alphabets.items()),
            char,
        )
        return let(
            alphabet,
            lambda chars: substring(
                chars, _seeded_index(seed, index, length(chars)) + 1, 1
            ),
        )

    return array_join(transform(array_remove(split(value, ""), ""), replace_char), "")


def poured(mention: Column, surrogate: Column) -> Column:
    """Apply the mention's format and case to the surrogate's letters and digits, appending any extra characters."""

    def apply_format(surrogate_chars: Column) -> Column:
        def append_char(acc: Column, char: Column) -> Column:
            is_alnum = char.rlike(r"[\p{L}\p{N}]")
            replacement = substring(surrogate_chars, acc["used"] + 1, 1)
            output_char = (
                when(char.rlike(r"\p{Lu}"), upper(replacement))
                .when(is_alnum, replacement)
                .otherwise(char)
            )
            return make_state(
                concat(acc["text"], output_char), acc["used"] + is_alnum.cast("int")
            )

        def append_remainder(acc: Column) -> Column:
            return concat(acc["text"], substr(surrogate_chars, acc["used"] + 1))

        return aggregate(
            split(mention, ""),
            make_state(lit(""), lit(0)),
            append_char,
            append_remainder,
        )

    def make_state(text: Column, num_used: Column) -> Column:
        return struct(text.alias("text"), num_used.alias("used"))

    return let(_normalize_mention(surrogate), apply_format)


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. Mentions with the same ``identity`` refer to one entity and share a surrogate."""

    name: str
    pattern: str
    identity: Callable[[Column], Column]
    # Maps (identity, seed) to a candidate surrogate in the same format.
    propose: Callable[[Column, Column], Column]
    # Maps (mention, surrogate) to the replacement text.
    render: Callable[[Column, Column], Column] = poured


def _normalize_mention(mention: Column) -> Column:
    return lower(regexp_replace(mention, r"[^\p{L}\p{N}]", ""))


def _seeded_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _make_affix_preserving_generator(
    head: str = "", tail: str = ""
) -> Callable[[Column, Column], Column]:
    """Return a surrogate generator that preserves the prefix matching ``head`` and the suffix matching ``tail``."""

    def generate_surrogate(identity: Column, seed: Column) -> Column:
        prefix, middle, suffix = (
            regexp_extract(identity, f"^({head})(.+?)({tail})$", group)
            for group in (1, 2, 3)
        )
        return concat(prefix, redrawn(middle, seed), suffix)

    return generate_surrogate


def _normalize_phone_mention(mention: Column) -> Column:
    """Keep only the digits and the plus sign of a country code. The North American ``+1`` is dropped."""
    return regexp_replace(mention, r"^\+1|[^+\d]", "")


def _format_phone(mention: Column, surrogate: Column) -> Column:
    return concat(
        regexp_extract(mention, r"^\+1", 0),
        poured(regexp_replace(mention, r"^\+1", ""), surrogate),
    )


def _generate_card_number(identity: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number with the same length and network (first digit)."""

    def append_check_digit(payload: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        total = aggregate(
            transform(split(reverse(payload), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    return let(
        _make_affix_preserving_generator(head=".")(
            left(identity, length(identity) - 1), seed
        ),
        append_check_digit,
    )


def _generate_iban(identity: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country and format, and valid check digits."""
    country = left(identity, lit(2))

    def add_check_digits(account: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_remainder
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(redrawn(substr(identity, lit(5)), seed), add_check_digits)


def _generate_ipv4_address(identity: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address, preserving the number of digits in each octet."""

    def generate_octet(octet: Column, index: Column) -> Column:
        min_value, num_choices = (
            element_at(lit(by_width), length(octet))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_index(seed, index, num_choices)).cast("string")

    return array_join(transform(split(identity, r"\."), generate_octet), ".")


def _generate_ipv6_address(identity: Column, seed: Column) -> Column:
    return redrawn(identity, seed, {r"\d": "0123456789", "[a-f]": "abcdef"})


def _normalize_surname(mention: Column) -> Column:
    """Normalize to the lowercase masculine form, so family members still share a surname after pseudonymization."""
    name = lower(mention)
    for feminine, masculine in GENDERED_ENDINGS.items():
        name = regexp_replace(name, f"(?<=.){feminine}$", masculine)
    return name


def _format_surname(mention: Column, surrogate: Column) -> Column:
    feminine_forms = (
        when(
            lower(mention).rlike(f".{feminine}$"),
            regexp_replace(surrogate, f"{masculine}$", feminine),
        )
        for feminine, masculine in GENDERED_ENDINGS.items()
    )
    return poured(mention, coalesce(*feminine_forms, surrogate))


# Entity types detectable by format alone. If two match at the same position, the first listed takes precedence.
FORMATTED_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        lower,
        _make_affix_preserving_generator(tail=r"\.[^.]+"),
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        _normalize_mention,
        _generate_iban,
    ),
    # Detection skips the Luhn check because a mistyped card number is still sensitive.
    EntityKind(
        "card",
        r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _normalize_mention,
        _generate_card_number,
    ),
    EntityKind(
        "ipv4",
        rf"(?<!\d\.)(?:{_IPV4_OCTET_PATTERN}\.){{3}}{_IPV4_OCTET_PATTERN}(?!\.\d)",
        lower,
        _generate_ipv4_address,
    ),
    EntityKind(
        "ipv6",
        f"(?:{_HEX_GROUP_PATTERN}:){{7}}{_HEX_GROUP_PATTERN}|(?:{_HEX_GROUP_PATTERN}:){{2,6}}(?::{_HEX_GROUP_PATTERN}){{1,5}}",
        lower,
        _generate_ipv6_address,
    ),
    EntityKind("national_id", r"\d{3}-\d{2}-\d{4}", _normalize_mention, redrawn),
    EntityKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?(?:\d|\(\d{1,4}\))){7,12}",
        _normalize_phone_mention,
        _make_affix_preserving_generator(head=r"\+\d\d|"),
        _format_phone,
    ),
)

SURNAME = EntityKind(
    "surname",
    r"\p{Lu}['’]?\p{L}{1,30}(?:-\p{Lu}\p{L}{1,30})?",
    _normalize_surname,
    _make_affix_preserving_generator(tail="|".join([*GENDERED_ENDINGS.values(), ""])),
    _format_surname,
)
