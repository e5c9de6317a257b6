"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from snaplake.operators.skew import lookup
from snaplake.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` connected by edges ``(a, b)`` with its ``component``, identified by its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into whichever of itself and its
    neighbours has the lowest hash. Each iteration shrinks the graph by a constant factor regardless of topology, so the
    total cost is a small multiple of the first iteration. Skew from high-degree nodes is handled by partial aggregation
    and a splittable join.
    """
    label_mappings = []
    edges_df = materialize(_simplify_edges(edges_df))
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _choose_contraction_labels(edges_df, len(label_mappings))
        )
        label_mappings.append(mapping_df)
        edges_df = materialize(
            _simplify_edges(
                _relabel(_relabel(edges_df, "a", mapping_df), "b", mapping_df)
            )
        )
    if not label_mappings:
        return edges_df.toDF("node", "component")

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    labels_df = label_mappings.pop()
    while label_mappings:
        labels_df = _relabel(label_mappings.pop(), "label", labels_df)
    labels_df = materialize(labels_df)
    component_ids_df = labels_df.groupBy("label").agg(F.min("node").alias("component"))
    return lookup(labels_df, component_ids_df, ["label"], "inner").select(
        "node", "component"
    )


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and the number of ``hops`` to it, given the ``(node, parent)`` edges of a forest.

    Uses pointer jumping: each iteration moves a node to its ancestor's ancestor, doubling the distance covered.
    """
    ancestors_df = edges_df.select(
        "node", col("parent").alias("root"), lit(1).alias("hops")
    )
    max_hops = 1
    while not ancestors_df.filter(col("hops") == max_hops).isEmpty():
        next_ancestors_df = ancestors_df.select(
            col("node").alias("root"), struct("root", "hops").alias("onward")
        )
        ancestors_df = materialize(
            lookup(ancestors_df, next_ancestors_df, ["root"]).select(
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            )
        )
        max_hops *= 2
    return ancestors_df


def _choose_contraction_labels(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours.

    Hashing alone would only halve a star graph per iteration, so even iterations merge each leaf into its neighbour.
    """
    hashed_endpoints = [
        struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    directed_edges = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("other"))
            for src, dst in ("ab", "ba")
        )
    )
    grouped_by_node = edges_df.select(
        inline(directed_edges), least(*hashed_endpoints).alias("drawn")
    ).groupBy("node")
    is_pruned_leaf = (count("*") == 1) & lit(iteration % 2 == 0)
    return grouped_by_node.agg(
        when(is_pruned_leaf, F.min("other"))
        .otherwise(F.min("drawn")["node"])
        .alias("label")
    )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.filter(col("a") != col("b")).distinct()


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels_df.select(
        col("node").alias(column), col("label").alias("_label")
    )
    return (
        lookup(df, mapping_df, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
