"""Queries that detect duplicate listings of the same brewery, which inflate counts or fragment its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators.duplicates import (
    ADDRESS_COLUMNS,
    POSTAL_AREA_COLUMNS,
    cluster_by_contact,
    find_similar_names,
    find_id_successors,
)
from snaplake.plans.inputs import load_retained_runs, load_last_snapshot


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings in the same postal area whose names are at most two edits apart, for review.

    Matching ignores case and extra whitespace but is accent-sensitive. The search is exact, with no false negatives.
    """
    return find_similar_names(
        load_last_snapshot(spark, data_dir, "name", *POSTAL_AREA_COLUMNS)
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that are linked, directly or transitively, by a shared phone number or address.

    Each cluster is identified by its smallest id. Placeholder phone numbers and incomplete addresses are ignored.
    """
    return cluster_by_contact(
        load_last_snapshot(spark, data_dir, "phone", *ADDRESS_COLUMNS)
    )


def id_succession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace breweries that the source deleted and recreated under a new id back to their original id.

    A merge sees each id change as one delete and one insert. ``hops`` is the number of preceding ids.
    """
    return find_id_successors(*load_retained_runs(spark, data_dir))
