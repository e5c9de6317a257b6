"""Replacing personal data by keyed, realistic stand-ins, in built-in functions only."""

from __future__ import annotations

import hashlib
import hmac
import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    try_element_at,
    upper,
    when,
    zip_with,
)

from snaplake.llm.columns import (
    DOCUMENT_KEY,
    disable_broadcast,
    pack_documents,
    let,
    unpack_documents,
)
from snaplake.llm.entities import FORMATTED_KINDS, SURNAME, EntityKind, redrawn
from snaplake.llm.names import GIVEN_NAMES, TITLES
from snaplake.sources.scratch import Materializer, materialize, workspace

GIVEN_NAME_KIND = "given_name"

# After so many collisions a format counts as used up, and each further try is one character longer.
TRIES_IN_FORMAT = 8

_GENERATED_KINDS = (*FORMATTED_KINDS, SURNAME)
_ALL_GIVEN_NAMES = sorted(name for names in GIVEN_NAMES.values() for name in names)
_STARTS = r"(?<![\p{L}\p{N}])"
_ENDS = r"(?![\p{L}\p{N}])"
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)}) "
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
# A surname after titles or given names, with the titles outside the group. The first test is there for speed.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{L}}{{1,12}}+\.? \p{{Lu}}){_STARTS}(?:(?:{_TITLE_PATTERN}){{1,3}}|(?={_GIVEN_NAME_PATTERN}))"
    rf"((?:{_GIVEN_NAME_PATTERN}){{0,3}}(?:\p{{Lu}}\. )?{SURNAME.pattern}){_ENDS}"
)


def pseudonymize_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the names, addresses and numbers of people in ``text`` by surrogates that ``secret`` decides.

    Found are e-mail and IP addresses, phone, card, account and national id numbers, and names that begin with a title
    or a known given name. The parts of such a name are also replaced wherever else they stand in that document.

    A surrogate has the kind, script, case and layout of the mention, and the gender of a name. Across the corpus, all
    mentions of one entity get one surrogate, however they are written, and different entities get different ones.
    Given names are swapped among each other; no other surrogate equals an entity that was found.

    Returns every row, with ``surrogates``: the ``kind`` and new ``value`` of each mention, in order. A text without
    personal data is unchanged, and a null one comes back empty. The result does not depend on ids or partitioning.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    # Plans are logged, so they hold a key that is derived for this purpose and not the secret itself.
    key = hmac.new(secret.encode(), b"surrogates", hashlib.sha256).hexdigest()
    rows = pack_documents(docs)
    pattern = _build_mention_pattern(col("text"))

    with workspace(docs.sparkSession) as save:
        found = posexplode(regexp_extract_all("text", pattern, 0)).alias(
            "number", "mention"
        )
        mentions = rows.select(*DOCUMENT_KEY, found).withColumn(
            "kind", _classify_mention(col("mention"))
        )
        mentions = save(
            mentions.withColumn(
                "entity", _dispatch_by_kind(lambda kind: kind.identity(col("mention")))
            )
        )
        entities = save(
            mentions.select("kind", "entity")
            .filter(col("kind") != GIVEN_NAME_KIND)
            .distinct()
        )

        assigned = mentions.distinct().join(
            _assign_surrogates(entities, key, save), ["kind", "entity"], "left"
        )
        drawn = _dispatch_by_kind(
            lambda kind: kind.render(col("mention"), col("surrogate"))
        )
        rendered = assigned.withColumn(
            "value", coalesce(drawn, _permute_given_name(col("mention"), key))
        )
        in_order = sort_array(
            collect_list(struct("number", struct("kind", "value").alias("surrogate")))
        )
        replacements = materialize(
            rendered.groupBy(*DOCUMENT_KEY).agg(
                in_order["surrogate"].alias("surrogates")
            )
        )

    pieces = zip_with(
        split("text", pattern),
        "surrogates",
        lambda kept, new: concat_ws("", kept, new["value"]),
    )
    return unpack_documents(
        rows.join(disable_broadcast(replacements), DOCUMENT_KEY, "left"),
        docs,
        text=when(col("surrogates").isNull(), col("text")).otherwise(
            array_join(pieces, "")
        ),
        surrogates=coalesce("surrogates", array()),
    )


def _build_mention_pattern(text: Column) -> Column:
    """A pattern for all mentions in this text: the formatted kinds, and each word of the names that it introduces."""
    persons = array_join(regexp_extract_all(text, lit(_PERSON_PATTERN), 1), " ")
    words = let(persons, lambda names: concat_ws(" ", names, upper(names)))
    # In descending order, a double name comes before its first half.
    name_words = sort_array(
        array_distinct(regexp_extract_all(words, lit(SURNAME.pattern), 0)), asc=False
    )
    formats = lit("|".join(kind.pattern for kind in FORMATTED_KINDS))
    return concat(
        lit(f"{_STARTS}(?:"), concat_ws("|", formats, name_words), lit(f"){_ENDS}")
    )


def _classify_mention(mention: Column) -> Column:
    formatted = (
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in FORMATTED_KINDS
    )
    is_given = lower(mention).rlike(f"^(?:{'|'.join(_ALL_GIVEN_NAMES).lower()})$")
    return coalesce(*formatted, when(is_given, GIVEN_NAME_KIND).otherwise(SURNAME.name))


def _dispatch_by_kind(value_of: Callable[[EntityKind], Column]) -> Column:
    """The value for the row's ``kind``; null for a given name."""
    return coalesce(
        *(when(col("kind") == kind.name, value_of(kind)) for kind in _GENERATED_KINDS)
    )


def _assign_surrogates(entities: DataFrame, key: str, save: Materializer) -> DataFrame:
    """Give each entity a ``surrogate`` that is neither a real entity nor another's surrogate.

    In each round, every entity that is still waiting proposes one. A free proposal goes to the smallest entity that
    made it. Collisions are rare, so the rounds after the first are tiny.
    """
    seed = sha2(concat_ws("\n", lit(key), "kind", "attempt", "entity"), 256)
    padding = repeat(
        right("entity", lit(1)), greatest(col("attempt") - TRIES_IN_FORMAT, lit(0))
    )
    in_format = _dispatch_by_kind(lambda kind: kind.propose(col("entity"), col("seed")))
    proposal = concat(in_format, redrawn(padding, reverse("seed")))
    as_identity = _dispatch_by_kind(lambda kind: kind.identity(col("proposal"))).alias(
        "surrogate"
    )

    waiting = entities
    taken = entities.toDF("kind", "surrogate")
    rounds = []
    for attempt in itertools.count(1):
        seeded = waiting.withColumn("attempt", lit(attempt)).withColumn("seed", seed)
        proposals = save(
            seeded.withColumn("proposal", proposal).select(
                "kind", "entity", as_identity
            )
        )
        free = proposals.join(taken, ["kind", "surrogate"], "left_anti")
        rounds.append(
            save(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")))
        )
        if rounds[-1].count() == proposals.count():
            return reduce(DataFrame.union, rounds)
        taken = taken.union(rounds[-1].drop("entity"))
        waiting = proposals.drop("surrogate").join(
            rounds[-1], ["kind", "entity"], "left_anti"
        )


def _permute_given_name(mention: Column, key: str) -> Column:
    """The next name of the same script and gender in a cycle that the key shuffles, so no two names get the same."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hashlib.sha256(f"{key}{name}".encode()).digest()
        )
        successors.update(zip(map(str.lower, cycle), [*cycle[1:], cycle[0]]))
    table = str_to_map(
        lit(",".join(f"{name}:{successor}" for name, successor in successors.items()))
    )
    swapped = try_element_at(table, lower(mention))
    return when(mention == upper(mention), upper(swapped)).otherwise(swapped)
