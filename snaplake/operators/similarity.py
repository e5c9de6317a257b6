"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

If two strings are at most k edits apart and the shorter is split into k + 1 segments, one segment appears unchanged in
the longer at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Business names share segments, such
as "brewing company", so one split is not enough. With that segment removed, the remainders are still at most k edits
apart, so a large bucket can be split recursively until it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from snaplake.operators.skew import lookup
from snaplake.sources.scratch import materialize

# A bucket is compared directly once either side has at most this many strings.
SMALL_BUCKET = 16

# Rows with the same text, and strings in one bucket, are paired in tiles of this size to spread pairs across tasks.
TILE_ROWS = 1_000

# At or above this length, it is faster to strip the common prefix and suffix before computing the edit distance.
_LONG_TEXT_THRESHOLD = 500


def find_similar_pairs(
    df: DataFrame, key: str, block_columns: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Return ``(left, right, distance)`` for all key pairs in a block whose texts are at most ``max_edits`` apart.

    ``df`` must have one row per key. Each pair has left < right. The search runs over distinct texts, and keys are
    joined back only for the matches.
    """
    entry = struct(struct(*block_columns).alias("block"), col(text).alias("text"))
    keyed_entries = df.select(col(key).alias("key"), entry.alias("entry"))
    tile_count = ceil(count("*") / TILE_ROWS).alias("tiles")
    distinct_entries = materialize(
        keyed_entries.groupBy("entry").agg(tile_count, (count("*") > 1).alias("shared"))
    )
    item = struct("entry", "tiles")
    exact_matches = distinct_entries.filter("shared").select(
        item.alias("a"), item.alias("b"), lit(0).alias("distance")
    )
    matches = _find_similar_texts(
        distinct_entries.select(item.alias("item")), max_edits
    ).unionByName(exact_matches)
    return _expand_to_key_pairs(matches, keyed_entries, distinct_entries)


def _expand_to_key_pairs(
    matches: DataFrame, keyed_entries: DataFrame, distinct_entries: DataFrame
) -> DataFrame:
    """Expand matching texts into key pairs, one pair of tiles at a time."""
    tiled_keys = lookup(
        keyed_entries, distinct_entries.filter(col("tiles") > 1), ["entry"]
    ).select(
        "key", "entry", pmod(xxhash64("key"), coalesce("tiles", lit(1))).alias("tile")
    )
    keys_by_tile = tiled_keys.groupBy("entry", "tile").agg(
        collect_list("key").alias("keys")
    )
    for side in ("a", "b"):
        exploded = matches.withColumn(
            "tile", explode(sequence(lit(0), col(f"{side}.tiles") - 1))
        )
        joined = exploded.withColumn("entry", col(f"{side}.entry")).join(
            keys_by_tile, ["entry", "tile"]
        )
        matches = joined.withColumn(side, col("keys")).select("a", "b", "distance")
    return (
        matches.withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter((col("distance") > 0) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("left"), greatest("a", "b").alias("right"), "distance"
        )
    )


def _find_similar_texts(items: DataFrame, max_edits: int) -> DataFrame:
    """Return unique ``(a, b, distance)`` pairs of different texts in the same block within ``max_edits``.

    Each bucket has a *short* side, whose remainder (``rest``) has exactly ``width`` characters, and a *long* side with
    up to ``max_edits`` more. Every text starts on both sides.
    """
    side_specs = [(True, 0)] + [
        (False, extra_length) for extra_length in range(max_edits + 1)
    ]
    side_columns = inline(
        array(
            *(
                struct(lit(is_short).alias("short"), lit(n).alias("surplus"))
                for is_short, n in side_specs
            )
        )
    )
    width = length("item.entry.text") - col("surplus")
    pending = items.select("item", side_columns).select(
        "item",
        "short",
        xxhash64("item.entry.block", width).alias("bucket"),
        col("item.entry.text").alias("rest"),
        width.alias("width"),
    )
    leaf_buckets = []
    while True:
        min_side_count = least(count_if("short"), count_if(~col("short")))
        # Once the remainder has at most max_edits characters, nearly every pair in the bucket is a match.
        needs_split = (min_side_count > SMALL_BUCKET) & (F.min("width") > max_edits)
        # Those buckets, and buckets with only one large side, are compared in tiles instead of being split.
        bucket_stats = pending.groupBy("bucket").agg(
            when(min_side_count > 0, needs_split).alias("crowded"),
            ceil(count_if("short") / TILE_ROWS).alias("a_tiles"),
            ceil(count_if(~col("short")) / TILE_ROWS).alias("b_tiles"),
        )
        with_stats = materialize(
            lookup(
                pending,
                bucket_stats.filter(col("crowded").isNotNull()),
                ["bucket"],
                "inner",
            )
        )
        leaf_buckets.append(with_stats.filter(~col("crowded")))
        if with_stats.filter("crowded").isEmpty():
            break
        pending = _split_large_buckets(
            _strip_common_affixes(with_stats.filter("crowded")), max_edits
        )
    return _compare_small_buckets(
        reduce(DataFrame.unionByName, leaf_buckets), max_edits
    )


def _compare_small_buckets(small_buckets: DataFrame, max_edits: int) -> DataFrame:
    """Join the two sides of each small bucket, filtering on the short remainders before comparing the full texts."""
    short_side = _replicate_across_tiles(small_buckets.filter("short"), "a", "b")
    long_side = _replicate_across_tiles(small_buckets.filter("NOT short"), "b", "a")
    a = col("a.entry.text")
    b = col("b.entry.text")
    # Break ties on the full texts, because their remainders can sort differently in different buckets.
    is_ordered = (length("a_rest") < length("b_rest")) | (a < b)
    same_block = col("a.entry.block") == col("b.entry.block")
    is_candidate = (
        is_ordered & same_block & (levenshtein("a_rest", "b_rest", max_edits) >= 0)
    )
    candidates = (
        short_side.join(long_side, ["bucket", "a_tile", "b_tile"])
        .filter(is_candidate)
        .select("a", "b")
        .distinct()
    )
    # The generator blocks predicate pushdown, so the expensive distance is computed only once per pair.
    distance = explode(array(_bounded_edit_distance(a, b, max_edits)))
    return candidates.withColumn("distance", distance).filter(col("distance") > 0)


def _replicate_across_tiles(side: DataFrame, alias: str, other_alias: str) -> DataFrame:
    """Hash each row to a tile on its own side of the bucket and replicate it for every tile on the other side."""
    return side.selectExpr(
        "bucket",
        f"item AS {alias}",
        f"rest AS {alias}_rest",
        f"pmod(xxhash64(item), {alias}_tiles) AS {alias}_tile",
        f"explode(sequence(0, {other_alias}_tiles - 1)) AS {other_alias}_tile",
    )


def _bounded_edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the edit distance, or -1 if it exceeds ``max_edits``.

    Spark takes quadratic time even with a threshold, so the common prefix and suffix of long texts are stripped first.
    """
    prefix_length = _common_prefix_length(shorter, longer)
    affix_length = least(
        prefix_length + _common_prefix_length(reverse(shorter), reverse(longer)),
        length(shorter),
    )
    stripped_texts = [
        substr(text, prefix_length + 1, length(text) - affix_length)
        for text in (shorter, longer)
    ]
    is_long = length(shorter) >= _LONG_TEXT_THRESHOLD
    return when(is_long, levenshtein(*stripped_texts, max_edits)).otherwise(
        levenshtein(shorter, longer, max_edits)
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(char_matches, False), False).cast("int") - 1


def _strip_common_affixes(large_buckets: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all remainders in a bucket.

    This preserves edit distances, and segments from a common affix would only duplicate the bucket, not split it.
    """

    def bucket_prefix_length(text: Column) -> Column:
        return least(_common_prefix_length(F.min(text), F.max(text)), F.min("width"))

    prefix_length = bucket_prefix_length(col("rest"))
    suffix_length = least(
        bucket_prefix_length(reverse("rest")), F.min("width") - prefix_length
    )
    affix_lengths = large_buckets.groupBy("bucket").agg(
        prefix_length.alias("head"), (prefix_length + suffix_length).alias("shared")
    )
    stripped_text = substr("rest", col("head") + 1, length("rest") - col("shared"))
    width = col("width") - col("shared")
    return lookup(large_buckets, affix_lengths, ["bucket"], "inner").withColumns(
        {"rest": stripped_text, "width": width}
    )


def _split_large_buckets(large_buckets: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to one sub-bucket per candidate segment and remove that segment from its remainder.

    Some unchanged segment i has at most i edits before it and at most ``max_edits - i`` after it, which bounds how
    far it can shift in the longer text.
    """
    segment_shifts = [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment_columns = inline(
        array(
            *(
                struct(lit(i).alias("piece"), lit(offset).alias("shift"))
                for i, offset in segment_shifts
            )
        )
    )
    segment, shift, width, remainder = (
        col(name) for name in ("piece", "shift", "width", "rest")
    )
    start, end = (
        floor(width * index / (max_edits + 1)).cast("int") + shift
        for index in (segment, segment + 1)
    )
    is_valid_shift = when(col("short"), shift == 0).otherwise(
        F.abs(length(remainder) - width - shift) <= max_edits - segment
    )
    return (
        large_buckets.select("*", segment_columns)
        .filter(is_valid_shift & (start >= 0) & (end <= length(remainder)))
        .select(
            "item",
            "short",
            xxhash64(
                "bucket", segment, substr(remainder, start + 1, end - start)
            ).alias("bucket"),
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
            (width - (end - start)).alias("width"),
        )
    )
