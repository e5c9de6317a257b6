"""Removing lines that repeat an earlier line, exactly or nearly, in built-in functions only.

Similar lines are found by a partition-based join (Li, Deng, Wang and Feng, 2011). Cut into one segment more than there
may be edits, a line keeps at least one segment intact, and the two lengths tell where the other line must hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    bit_count,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from snaplake.llm.columns import (
    DOCUMENT_KEY,
    disable_broadcast,
    pack_documents,
    let,
    unpack_documents,
)
from snaplake.llm.edit_distance import bounded_edit_distance
from snaplake.llm.tiles import tiled_join
from snaplake.sources.scratch import Materializer, materialize, workspace


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """Remove from ``text`` every line that is within ``max_edits`` of an earlier line anywhere in the corpus.

    Lines are ordered by ``doc_id`` and then by their place, and are judged against the input, not against what is
    left. A line of under ``min_length`` characters matches only an identical one, and lines without a word always stay.

    Returns every row, with ``n_lines`` (those with a word), ``n_exact_lines`` (removed as identical to an earlier one)
    and ``n_near_lines`` (the other removed ones). A null text comes back empty. Rows equal in id and text are one
    document and get the same result; other rows with one id are ordered by a hash of their texts.
    """
    rows = pack_documents(docs)
    with workspace(docs.sparkSession) as save:
        occurrences = rows.select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        first = F.min(struct(*DOCUMENT_KEY, "line_no")).alias("first")
        distinct = occurrences.filter(_has_word(col("line"))).groupBy("line").agg(first)
        lines = save(distinct.withColumn("line_id", monotonically_increasing_id()))

        links = find_similar_line_pairs(lines, max_edits, min_length, save)
        later = links.select(
            greatest("longer.first", "shorter.first").alias("first"),
            lit(True).alias("near"),
        )
        # Listing the lines that stay needs no word about the many repeats of a common line.
        marks = (
            lines.select("first", lit(False).alias("near"))
            .union(later.distinct())
            .select("first.*", "near")
        )
        firsts, nears = (
            collect_list(when(col("near") == flag, col("line_no")))
            for flag in (False, True)
        )
        verdicts = materialize(
            marks.groupBy(*DOCUMENT_KEY).agg(
                array_except(firsts, nears).alias("stay"), size(nears).alias("n_near")
            )
        )

    judged = rows.join(disable_broadcast(verdicts), DOCUMENT_KEY, "left").withColumn(
        "lines", split("text", "\n")
    )
    stay = coalesce("stay", array().cast("array<int>"))
    n_near = zeroifnull("n_near").cast("bigint")
    blank = array_compact(
        transform("lines", lambda line, number: when(~_has_word(line), number))
    )
    remaining = transform(
        sort_array(concat(stay, blank)), lambda number: col("lines")[number]
    )
    n_lines = size(F.filter("lines", _has_word)).cast("bigint")
    return unpack_documents(
        judged,
        docs,
        text=array_join(remaining, "\n"),
        n_lines=n_lines,
        n_exact_lines=n_lines - size(stay) - n_near,
        n_near_lines=n_near,
    )


def find_similar_line_pairs(
    lines: DataFrame, max_edits: int, min_length: int, save: Materializer
) -> DataFrame:
    """Every pair of the distinct ``lines`` (``line_id``, ``line``, ...) within ``max_edits``, both of ``min_length``.

    Returns the two rows as ``longer`` and ``shorter``, and their ``distance``. Most lines share no segment with any
    other, which a first join on bare hashes shows. Only the others get a sketch, which rules out most of the pairs
    that share a segment before the texts are brought together.
    """
    eligible = lines.withColumn("length", F.length("line")).filter(
        col("length") >= min_length
    )
    suspects = eligible.join(
        disable_broadcast(save(_find_candidate_line_ids(eligible, max_edits))),
        "line_id",
        "left_semi",
    )
    suspects = save(suspects.withColumn("sketch", _bigram_parities(col("line"))))

    def may_match(probe: Column, entry: Column) -> Column:
        gap = probe["length"] - entry["length"]
        one_way = (gap > 0) | ((gap == 0) & (probe["line_id"] > entry["line_id"]))
        # A substitution changes the count of at most four bigrams, and an insertion that of three.
        return one_way & (
            bit_count(probe["sketch"].bitwiseXOR(entry["sketch"]))
            <= 4 * max_edits - gap
        )

    item = struct("line_id", "length", "sketch").alias("item")
    probes, index = (
        keys(suspects, max_edits).select("key", item)
        for keys in (_build_probe_keys, _build_segment_keys)
    )
    candidates = tiled_join(probes, index, may_match, save)
    pairs = (
        candidates.select("probe.line_id", "entry.line_id")
        .toDF("longer_id", "shorter_id")
        .distinct()
    )
    for side in ("longer", "shorter"):
        texts = suspects.select(
            col("line_id").alias(f"{side}_id"), struct(*lines.columns).alias(side)
        )
        pairs = pairs.join(texts, f"{side}_id")
    distance = bounded_edit_distance(col("longer.line"), col("shorter.line"), max_edits)
    measured = pairs.select(
        "longer", "shorter", explode(array(distance)).alias("distance")
    )
    return measured.filter(col("distance") <= max_edits)


def _find_candidate_line_ids(lines: DataFrame, max_edits: int) -> DataFrame:
    """The ids of the lines that hit a segment of another, or are hit. A bucket is reduced to one row, not paired."""
    segments = _build_segment_keys(lines, max_edits)
    buckets = segments.groupBy("key").agg(
        F.min("line_id").alias("lowest"), (count("*") > 1).alias("shared")
    )
    hits = _build_probe_keys(lines, max_edits).join(buckets, "key")
    # Every line probes its own segments too, so the members of a shared bucket all report themselves.
    foreign = hits.filter(col("shared") | (col("lowest") != col("line_id")))
    return foreign.select(
        explode(array("line_id", "lowest")).alias("line_id")
    ).distinct()


def _build_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """A row with a ``key`` for each segment of a line."""
    return _explode_keys(
        lines, (_key(max_edits, 0, number, 0) for number in range(max_edits + 1))
    )


def _build_probe_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """A row with a ``key`` for each substring of a line that may be the intact segment of a line that is no longer."""
    return _explode_keys(
        lines, (_key(max_edits, *probe) for probe in _generate_probes(max_edits))
    )


def _explode_keys(lines: DataFrame, keys: Iterable[Column]) -> DataFrame:
    """At a fixed width per character, a substring is found without reading the line from its start."""
    return lines.withColumn("code_points", encode("line", "UTF-32")).withColumn(
        "key", explode(array(*keys))
    )


def _generate_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Each gap in length, segment and shift to try.

    Among the intact segments there is one with no more edits than segments on either side of it.
    """
    for gap in range(max_edits + 1):
        for number in range(max_edits + 1):
            behind = max_edits - number
            for shift in range(
                max(-number, gap - behind), min(number, gap + behind) + 1
            ):
                yield gap, number, shift


def _key(max_edits: int, gap: int, number: int, shift: int) -> Column:
    """The key under which a line shorter by ``gap`` files its segment ``number``, were it here moved by ``shift``."""
    length = (col("length") - gap).cast("bigint")
    start, end = (
        floor(length * border / (max_edits + 1)).cast("int")
        for border in (number, number + 1)
    )
    return xxhash64(
        length,
        lit(number),
        substring("code_points", 4 * (start + shift) + 1, 4 * (end - start)),
    )


def _bigram_parities(line: Column) -> Column:
    """64 bits, each telling whether an odd number of the line's bigrams hash to it."""

    def bit_of(one: Column, following: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), F.hash(one, following))

    bits = let(
        split(line, ""),
        lambda chars: zip_with(chars, F.slice(chars, 2, size(chars)), bit_of),
    )
    return aggregate(
        bits, lit(0).cast("bigint"), lambda parities, bit: parities.bitwiseXOR(bit)
    )


def _has_word(line: Column) -> Column:
    return btrim(line, lit(" \t\x0b\x0c\r")) != ""
