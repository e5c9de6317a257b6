"""A paginated source backed by JSON files downloaded by another tool."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from snaplake.session import create_local_df
from snaplake.sources.paged import (
    METADATA_PAGE,
    ExpectedContent,
    fetch_until_first_stop,
)

# Default file names in a brewery directory download; %d is the page number.
METADATA_FILE = "breweries_metadata.json"
PAGE_FILE_TEMPLATE = "breweries_page_%d.json"


class PageFileSource:
    """A single-feed ``PagedSource`` that reads a directory containing one metadata file and one file per page.

    A missing or empty file counts as a failed request, so an incomplete download is never published.
    """

    pages_per_commit = None

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        metadata_file: str = METADATA_FILE,
        page_file_template: str = PAGE_FILE_TEMPLATE,
    ) -> None:
        self._spark, self._folder = spark, directory
        self._metadata_file = metadata_file
        self._page_file = page_file_template

    def feeds(self, run_at: datetime) -> DataFrame:
        return create_local_df(self._spark, [(0,)], "feed_id bigint")

    def fetch(
        self,
        run_at: datetime,
        requests_df: DataFrame,
        expected_content: ExpectedContent,
    ) -> DataFrame:
        files_df = self._spark.read.text(self._folder, wholetext=True).select(
            "_metadata.file_name", "value"
        )
        page_file_name = format_string(self._page_file, "page")
        file_name = when(col("page") == METADATA_PAGE, self._metadata_file).otherwise(
            page_file_name
        )
        response_columns = {
            "answered": col("value").isNotNull(),
            "attempts": lit(1),
            "body": col("value"),
        }

        def add_responses(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("file_name", file_name)
                .join(files_df, "file_name", "left")
                .withColumns(response_columns)
            )

        return fetch_until_first_stop(requests_df, add_responses, expected_content)
