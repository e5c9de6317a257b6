"""Export live rows in the source's paginated JSON format."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, to_json

from snaplake.operators.merge import is_live
from snaplake.operators.ordering import add_global_row_number
from snaplake.operators.snapshots import has_non_null_key
from snaplake.schema import RecordSchema
from snaplake.settings import PER_PAGE
from snaplake.sources.files import HadoopFileSystem

# About 20 MB per file when pages are full.
PAGES_PER_FILE = 250


def export_pages(
    stored_df: DataFrame,
    schema: RecordSchema,
    output_dir: str,
    per_page: int = PER_PAGE,
    pages_per_file: int = PAGES_PER_FILE,
) -> DataFrame:
    """Write live rows as pages, sorted by key, to the new directory ``output_dir``; return each page's key range.

    The file in ``pages/first_page=N`` holds consecutive pages starting at N, one JSON array per line;
    ``pages_per_file=1`` writes one file per page. ``metadata.json`` is written last and marks the export as complete.
    """
    live_df = stored_df.filter(is_live() & has_non_null_key(schema.keys)).select(
        *schema.names
    )
    paged_df = add_global_row_number(live_df, schema.keys, "_position").selectExpr(
        "*", f"(_position - 1) DIV {per_page} + 1 AS _page"
    )
    _build_page_bodies(paged_df, schema, pages_per_file).write.partitionBy(
        "first_page"
    ).text(f"{output_dir}/pages")

    metadata = {
        "total": paged_df.count(),
        "per_page": per_page,
        "pages_per_file": pages_per_file,
    }
    HadoopFileSystem(stored_df.sparkSession, output_dir).write_text(
        f"{output_dir}/metadata.json", json.dumps(metadata)
    )
    return paged_df.groupBy(col("_page").alias("page")).agg(
        count("*").cast("int").alias("record_count"),
        F.min(schema.keys[0]).alias("first_id"),
        F.max(schema.keys[0]).alias("last_id"),
    )


def _build_page_bodies(
    paged_df: DataFrame, schema: RecordSchema, pages_per_file: int
) -> DataFrame:
    """Serialize each page as a JSON array. Repartitioning by output file first means only one shuffle is needed."""
    first_page = col("_page") - (col("_page") - 1) % pages_per_file
    sorted_records = sort_array(
        collect_list(struct("_position", struct(*schema.names).alias("record")))
    )
    return (
        paged_df.withColumn("first_page", first_page)
        .repartition("first_page")
        .groupBy("first_page", "_page")
        .agg(
            to_json(sorted_records["record"], {"ignoreNullFields": "false"}).alias(
                "body"
            )
        )
        .sortWithinPartitions("first_page", "_page")
        .select("first_page", "body")
    )
