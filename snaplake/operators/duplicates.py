"""Entity resolution for breweries: find duplicate listings within a snapshot and id changes across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    to_json,
    when,
)

from snaplake.functions.text import normalize_phone, normalize_text_or_null
from snaplake.operators.graph import connected_components, find_roots
from snaplake.operators.history import is_missing_from_next_run, build_key_timeline
from snaplake.operators.similarity import find_similar_pairs
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import RunCalendar, has_non_null_key
from snaplake.schema import BREWERIES
from snaplake.sources.scratch import materialize

POSTAL_AREA_COLUMNS = ("country", "city", "postal_code")
ADDRESS_COLUMNS = (*POSTAL_AREA_COLUMNS, "street")
IDENTITY_COLUMNS = ("name", "street", "city")


def find_similar_names(snapshot_df: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return listing pairs in the same postal area with names within ``max_edits``, ignoring case and extra spaces."""
    fields = ("name", *POSTAL_AREA_COLUMNS)
    normalized_df = materialize(
        snapshot_df.select(
            "id", *(normalize_text_or_null(name).alias(name) for name in fields)
        )
    ).dropna()
    return find_similar_pairs(
        normalized_df, "id", POSTAL_AREA_COLUMNS, "name", max_edits
    ).toDF("left_id", "right_id", "name_distance")


def cluster_by_contact(snapshot_df: DataFrame) -> DataFrame:
    """Cluster listings connected by a shared phone number or address, returning each one's cluster id and size.

    Each listing is linked only to the smallest id with the same contact, so the edge count is linear rather than
    quadratic in the number of listings that share it.
    """
    normalized_df = snapshot_df.select(
        "id",
        "phone",
        *(normalize_text_or_null(name).alias(name) for name in ADDRESS_COLUMNS),
    )
    address = when(has_non_null_key(ADDRESS_COLUMNS), to_json(array(*ADDRESS_COLUMNS)))
    valid_contacts = array_compact(array(normalize_phone("phone"), address))
    listings_df = materialize(
        normalized_df.select("id", valid_contacts.alias("contacts"))
    )
    contacts_df = listings_df.select("id", explode("contacts").alias("contact"))
    contact_stats_df = contacts_df.groupBy("contact").agg(
        F.min("id").alias("first_id"), count("*").alias("holders")
    )
    edges_df = lookup(
        contacts_df, contact_stats_df.filter(col("holders") > 1), ["contact"], "inner"
    ).select("id", "first_id")

    members_df = connected_components(edges_df.toDF("a", "b")).toDF("id", "cluster_id")
    sizes_df = members_df.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return listings_df.join(
        lookup(members_df, sizes_df, ["cluster_id"], "inner"), "id", "left"
    ).select(
        "id",
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_id_successors(records_df: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return each id that replaced another, with its ``predecessor_id`` and the ``original_id`` of the chain.

    An id replaces another if it first appears in the run where the other disappears, both have the same name, street
    and city, and the match is one-to-one.
    """
    added_run_no = when(col("previous").isNull() & (col("run_no") > 0), col("run_no"))
    removed_run_no = when(is_missing_from_next_run(calendar), col("run_no") + 1)
    events_df = (
        build_key_timeline(
            records_df, BREWERIES.narrowed(list(IDENTITY_COLUMNS)), calendar
        )
        .select(
            "id",
            "payload.*",
            posexplode(array(added_run_no, removed_run_no)).alias("leaves", "run_no"),
        )
        .dropna()
    )
    added_id, removed_id = (
        when(col("leaves") == position, col("id")) for position in (0, 1)
    )
    id_changes_df = materialize(
        events_df.groupBy("run_no", *IDENTITY_COLUMNS)
        .agg(
            F.min(added_id).alias("node"),
            F.min(removed_id).alias("parent"),
            ((count(added_id) == 1) & (count(removed_id) == 1)).alias("unrivalled"),
        )
        .filter("unrivalled")
        .select("node", "parent", calendar.time_of(col("run_no")).alias("run_at"))
    )
    lineage_df = id_changes_df.join(find_roots(id_changes_df), "node").select(
        "node", "run_at", "parent", "root", "hops"
    )
    return lineage_df.toDF("id", "run_at", "predecessor_id", "original_id", "hops")
