"""Plan a run's pagination and audit the resulting pages and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from snaplake.functions.json_values import parse_reported_total, parse_json_array
from snaplake.operators.pages import PAGE_KEY
from snaplake.operators.skew import lookup
from snaplake.session import configure_session
from snaplake.settings import PER_PAGE, SORT_BY

FEED_KEY = ("run_at", "feed_id")

_PAGES_PER_BLOCK = 10_000


def build_feed_plans(metadata: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Add ``total`` and ``planned_pages`` to the metadata rows; both are null if the body has no valid total."""
    configure_session(metadata.sparkSession)
    page_count = expr(f"total DIV {per_page} + CAST(total % {per_page} > 0 AS BIGINT)")
    return metadata.withColumn("total", parse_reported_total("body")).withColumn(
        "planned_pages", page_count
    )


def build_page_requests(
    plans: DataFrame,
    per_page: int = PER_PAGE,
    sort_by: str = SORT_BY,
    first: int = 1,
    last: int | None = None,
) -> DataFrame:
    """Build one request per planned page from ``first`` to ``last``, with its expected record count.

    Large feeds are split into blocks, which are repartitioned across the cluster before being exploded into pages.
    """
    last_page_sql = "planned_pages" if last is None else f"least(planned_pages, {last})"
    blocks = plans.filter(f"planned_pages >= {first}").selectExpr(
        *FEED_KEY,
        "total",
        f"{last_page_sql} AS final",
        f"explode(sequence({first}, {last_page_sql}, {_PAGES_PER_BLOCK})) AS block",
    )
    if last is None or last - first >= _PAGES_PER_BLOCK:
        blocks = blocks.repartition(
            plans.sparkSession.sparkContext.defaultParallelism, *FEED_KEY, "block"
        )
    pages = blocks.selectExpr(
        "*",
        f"explode(sequence(block, least(final, block + {_PAGES_PER_BLOCK - 1}))) AS page",
    )
    requests = pages.withColumn("sort_by", lit(sort_by)).selectExpr(
        *FEED_KEY,
        "CAST(page AS INT) AS page",
        f"{per_page} AS per_page",
        "sort_by",
        f"CAST(least(total - (page - 1) * {per_page}, {per_page}) AS INT) AS expected_records",
    )
    # This filter removes no rows, but Spark pushes it down to the scan of any table joined with the requests.
    return (
        requests if last is None else requests.filter(col("page").between(first, last))
    )


def flag_landed_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a ``landed`` flag indicating whether each requested page exists. Page bodies are not read."""
    landed = pages.select(*PAGE_KEY, lit(True).alias("landed"))
    return requests.join(landed, list(PAGE_KEY), "left").fillna({"landed": False})


def is_planned_page() -> Column:
    return col("page").between(1, col("planned_pages"))


def run_completeness(
    metadata: DataFrame, pages: DataFrame, per_page: int = PER_PAGE
) -> DataFrame:
    """Compare each run's expected counts from the metadata with its landed counts, and flag it as ``publishable``.

    A run is publishable if every feed has a valid total, every planned page is a non-empty array, and there is at least
    one record. Missing pages are derived from the counts, so the plan is never exploded into pages.
    """
    plans = build_feed_plans(metadata, per_page).select(
        *FEED_KEY, "total", "planned_pages"
    )
    expected_counts = plans.groupBy("run_at").agg(
        count("*").alias("feeds"),
        count_if(col("total").isNull()).alias("bad_feeds"),
        F.sum("planned_pages").alias("planned_pages"),
        F.sum("total").alias("announced_records"),
    )
    page_sizes = pages.select(
        *PAGE_KEY,
        coalesce(array_size(parse_json_array("body")), lit(0)).alias("records"),
    )
    landed_counts = (
        lookup(page_sizes, plans, FEED_KEY, "inner")
        .filter(is_planned_page())
        .groupBy("run_at")
        .agg(
            count("*").alias("landed_pages"),
            count_if(col("records") == 0).alias("unusable_pages"),
            F.sum("records").alias("landed_records"),
        )
    )
    missing_pages = col("planned_pages") - col("landed_pages")
    is_complete = col("bad_feeds") + missing_pages + col("unusable_pages") == 0
    return (
        expected_counts.join(landed_counts, "run_at", "left")
        .fillna(0)
        .select(
            "run_at",
            "feeds",
            "bad_feeds",
            "planned_pages",
            missing_pages.alias("missing_pages"),
            "unusable_pages",
            "announced_records",
            "landed_records",
            (is_complete & (col("announced_records") > 0)).alias("publishable"),
        )
    )


def find_page_overlaps(pages: DataFrame, key: str = "id") -> DataFrame:
    """Return each readable page's id range and its overlap with the previous page.

    An overlap means that records were added to the source while it was being read. Each page is parsed once, and its
    ids are emitted under two grouping keys: its own page number and the next.
    """
    configure_session(pages.sparkSession)

    def extract_id(element: Column) -> Column:
        value = try_variant_get(element, f"$.{key}", "variant")
        return when(schema_of_variant(value) == "STRING", lower(value.cast("string")))

    ids_by_page = pages.select(
        *PAGE_KEY, transform(parse_json_array("body"), extract_id).alias("listed")
    )
    page_pairs = (
        ids_by_page.withColumn("step", explode(lit([0, 1])))
        .groupBy(*FEED_KEY, (col("page").cast("bigint") + col("step")).alias("page"))
        .agg(
            F.max(when(col("step") == 0, col("listed"))).alias("own"),
            F.max(when(col("step") == 1, col("listed"))).alias("previous"),
        )
    )
    distinct_ids = array_distinct(array_compact("own"))
    return page_pairs.filter(col("own").isNotNull()).select(
        *FEED_KEY,
        col("page").cast("int"),
        array_size("own").alias("record_count"),
        array_size(distinct_ids).alias("distinct_ids"),
        array_min("own").alias("min_id"),
        array_max("own").alias("max_id"),
        coalesce(array_size(array_intersect(distinct_ids, "previous")), lit(0)).alias(
            "repeated_ids"
        ),
        coalesce(array_min("own") <= array_max("previous"), lit(False)).alias(
            "overlaps_previous"
        ),
    )
