"""Exact Jaccard self-join on word shingles using vertical partitioning (based on Rong et al., 2017).

The shingle hash space is split into fragments. Each pair's overlap is computed per fragment and then summed, so no
task needs both full sets. Candidate pairs are pruned with filters that produce no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from snaplake.llm.columns import (
    DOCUMENT_KEY,
    disable_broadcast,
    pack_documents,
    unpack_documents,
)
from snaplake.llm.shingles import build_shingle_sets
from snaplake.llm.tiles import tiled_join
from snaplake.operators.graph import connected_components
from snaplake.operators.skew import lookup
from snaplake.sources.scratch import Materializer, materialize, workspace

_SKETCH_WORDS = 4


def group_near_duplicates(
    docs: DataFrame, percent: int = 80, length: int = 5, fragment_bits: int = 3
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct ``length``-word shingles after ASCII lowercasing; a shorter document
    yields a single shingle. Shingles are compared by 64-bit hash. Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` for every row. ``component_id`` is the smallest id in the group, and is null only if all ids are.

    Null or empty text has no shingles and matches nothing. Matching uses only the text, so duplicate rows share a
    group, while different texts with the same id may not.
    """
    return _assign_groups(docs, percent, length, fragment_bits).select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, length: int = 5, fragment_bits: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, breaking ties deterministically.

    Rows with the same id and text are deduplicated even if they have no words. Null text is returned as an empty string.
    """
    leaders = (
        _assign_groups(docs, percent, length, fragment_bits)
        .select("leader.doc_rank", "leader.text_hash")
        .distinct()
    )
    dedup_aggs = first("text").alias("text"), min_by("rest", to_json("rest")).alias(
        "rest"
    )
    distinct_docs = pack_documents(docs).groupBy(*DOCUMENT_KEY).agg(*dedup_aggs)
    return unpack_documents(
        distinct_docs.join(disable_broadcast(leaders), DOCUMENT_KEY), docs
    )


def _assign_groups(
    docs: DataFrame, percent: int, length: int, fragment_bits: int
) -> DataFrame:
    """Label each row with its group's ``leader``. Documents with identical shingle sets are joined as a single node."""
    if not 0 < percent <= 100 or length < 1 or fragment_bits < 1:
        raise ValueError(
            "The percentage must lie between 1 and 100, and the length and the bits must be positive"
        )
    doc_ref = struct(*DOCUMENT_KEY, "doc_id")
    with workspace(docs.sparkSession) as save:
        shingle_sets = save(
            build_shingle_sets(pack_documents(docs), length, percent, save)
        )
        candidates = shingle_sets.filter("digest IS NOT NULL")
        singletons = shingle_sets.filter("digest IS NULL")
        nodes = candidates.groupBy("digest").agg(
            F.min(doc_ref).alias("first"), first("shingles").alias("shingles")
        )
        nodes = save(nodes.withColumn("node", monotonically_increasing_id()))

        join = _PrefixFilterJoin(
            save(_profiles(nodes, percent, save)), percent, fragment_bits, save
        )
        labelled = save(_attach_components(nodes.drop("shingles"), join.components()))
        leaders = labelled.groupBy("component").agg(F.min("first").alias("leader"))
        digest_leaders = lookup(labelled, leaders, ["component"], "inner").select(
            "digest", "leader"
        )
        columns = ["doc_id", "n_shingles", "leader"]
        return materialize(
            candidates.join(digest_leaders, "digest")
            .select(*columns)
            .union(singletons.withColumn("leader", doc_ref).select(*columns))
        )


def _profiles(nodes: DataFrame, percent: int, save: Materializer) -> DataFrame:
    """Return the nodes that share enough shingles to match, with their ``size`` and ``shared`` shingles, rarest first.

    ``centrality`` is the mean number of nodes per shingle. Each ``sketch`` bit is the parity of the shared shingles
    that hash to it, so the Hamming distance of two sketches is a lower bound on their sets' symmetric difference.
    """
    postings = nodes.select(
        "node", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = save(postings.groupBy("shingle").count().filter("count > 1"))
    bit_index = pmod("shingle", lit(64 * _SKETCH_WORDS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    sketch = (
        bit_xor(when(shiftright(bit_index, 6) == word, bit_mask).otherwise(0))
        for word in range(_SKETCH_WORDS)
    )
    by_node = postings.join(frequencies, "shingle").groupBy(
        "node", col("size").cast("bigint").alias("size")
    )
    profiles = by_node.agg(
        sort_array(collect_list(struct("count", "shingle")))["shingle"].alias("shared"),
        (F.sum("count") / first("size")).alias("centrality"),
        array(*sketch).alias("sketch"),
    )
    return profiles.filter(
        100 * F.size("shared").cast("bigint") >= percent * col("size")
    )


def _attach_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node's own id."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


class _PrefixFilterJoin:
    """Finds the connected components of the similarity graph over node profiles.

    Two similar sets always share a shingle in their rarest-first prefixes. Pairing all nodes that share a prefix
    shingle would be quadratic within a group of near duplicates, so each node is first compared only with the
    shingle's most central node (the hub), which connects most of a group. A second pass verifies only the pairs that
    could still merge two components.
    """

    def __init__(
        self, profiles: DataFrame, percent: int, fragment_bits: int, save: Materializer
    ) -> None:
        self._profiles = profiles
        self._percent = percent
        self._fragment_bits = fragment_bits
        self._save = save

    def components(self) -> DataFrame:
        prefixes = self._prefixes(self._profiles.withColumn("component", col("node")))
        hubs = self._save(
            prefixes.groupBy("shingle").agg(
                F.max(struct("centrality", "item"))["item"].alias("hub")
            )
        )
        hub_pairs = prefixes.join(hubs, "shingle").filter(
            self._may_link(col("item"), col("hub"))
        )
        initial_components = self._save(
            connected_components(self._links(hub_pairs.select("item.node", "hub.node")))
        )

        cross_edges = self._links(self._across(initial_components, hubs))
        for side in ("a", "b"):
            cross_edges = _attach_components(
                cross_edges.withColumnRenamed(side, "node"), initial_components
            ).withColumnRenamed("component", side)
            cross_edges = cross_edges.drop("node")
        members = _attach_components(
            self._profiles.select("node"), initial_components
        ).toDF("member", "node")
        return _attach_components(members, connected_components(cross_edges)).select(
            col("member").alias("node"), "component"
        )

    def _prefixes(self, profiles: DataFrame) -> DataFrame:
        """Return one row per prefix shingle, i.e. each one that could be the rarest a node shares with a match."""
        n_shared = F.size("shared").cast("bigint")
        prefix = F.slice(
            "shared",
            1,
            (n_shared - ceil(col("size") * self._percent / 100) + 1).cast("int"),
        )
        exploded = profiles.select(
            "*",
            n_shared.alias("n_shared"),
            posexplode(prefix).alias("rarer", "shingle"),
        )
        remaining = (col("n_shared") - col("rarer")).alias("remaining")
        item = struct("node", "component", "size", "n_shared", remaining, "sketch")
        return exploded.select("shingle", "centrality", item.alias("item"))

    def _across(self, components: DataFrame, hubs: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs. Nodes in a shingle's hub component are not paired with each other."""
        hub_components = _attach_components(
            hubs.select("shingle", "hub.node"), components
        ).select("shingle", "component")
        prefixes = self._prefixes(_attach_components(self._profiles, components)).join(
            hub_components, "shingle"
        )
        prefixes = prefixes.withColumn(
            "with_hub", col("item.component") == col("component")
        )
        cross_shingles = self._save(
            prefixes.filter(~col("with_hub")).select("shingle").distinct()
        )
        prefixes = self._save(
            prefixes.join(cross_shingles, "shingle").select(
                "shingle", "item", "with_hub"
            )
        )

        # Only the smaller set of a pair is indexed. Matching a larger set takes more overlap, so its prefix is shorter.
        size = col("item.size")
        indexed = prefixes.filter(self._enough(col("item.remaining"), size, size))
        index = indexed.select(xxhash64("shingle", "with_hub").alias("key"), "item")
        probe_flags = when(col("with_hub"), lit([False])).otherwise(lit([False, True]))
        probe_keys = explode(
            transform(probe_flags, lambda with_hub: xxhash64("shingle", with_hub))
        )

        def may_match(probe: Column, entry: Column) -> Column:
            probe_is_larger = struct(probe["size"], probe["node"]) > struct(
                entry["size"], entry["node"]
            )
            return probe_is_larger & self._may_link(probe, entry)

        pairs = tiled_join(
            prefixes.select(probe_keys.alias("key"), "item"),
            index,
            may_match,
            self._save,
        )
        return pairs.select("probe.node", "entry.node")

    def _may_link(self, left: Column, right: Column) -> Column:
        """Check whether nodes in different components could match, assuming this is their rarest common shingle."""
        word_indices = range(_SKETCH_WORDS)
        hamming_distance = sum(
            bit_count(left["sketch"][word].bitwiseXOR(right["sketch"][word]))
            for word in word_indices
        )
        max_overlap = least(
            left["remaining"],
            right["remaining"],
            (left["n_shared"] + right["n_shared"] - hamming_distance) / 2,
        )
        return (left["component"] != right["component"]) & self._enough(
            max_overlap, left["size"], right["size"]
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` whose overlap, summed across fragments, meets the similarity threshold."""
        low_bits = 64 - self._fragment_bits

        def build_segment(fragment: int) -> Column:
            return F.filter(
                "shared",
                lambda shingle: shiftrightunsigned(shingle, low_bits) == fragment,
            )

        exploded = posexplode(
            array(*map(build_segment, range(1 << self._fragment_bits)))
        )
        segments = self._profiles.select(
            "node", "size", exploded.alias("fragment", "segment")
        ).filter(F.size("segment") > 0)
        left, right = (
            segments.toDF(side, f"{side}_size", "fragment", f"{side}_segment")
            for side in ("a", "b")
        )
        partial_overlaps = (
            pairs.toDF("a", "b")
            .distinct()
            .join(left, "a")
            .join(right, ["b", "fragment"])
        )
        partial_overlaps = partial_overlaps.withColumn(
            "overlap", F.size(array_intersect("a_segment", "b_segment"))
        )
        total_overlaps = partial_overlaps.groupBy("a", "b", "a_size", "b_size").agg(
            F.sum("overlap").alias("overlap")
        )
        return total_overlaps.filter(
            self._enough(*map(col, ("overlap", "a_size", "b_size")))
        ).select("a", "b")

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self._percent * (size + other_size - overlap)
