"""File-based page source, for running the fetch job without the web source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    regexp_extract,
    when,
)

from veilmart.errors import MissingTableError
from veilmart.operators.joins import salted_join
from veilmart.sources.responses import MAX_ATTEMPTS
from veilmart.storage.files import path_exists


@dataclass(frozen=True)
class SavedPageSource:
    """Reads each page's response body from ``page-<number>.json`` in a folder."""

    folder: str

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Serve the planned ``requests`` from files; return a log in the ``api_responses`` schema.

        Retrying would give the same result, so every response is logged as the final attempt. A
        page whose file is missing or malformed is therefore dead-lettered.
        """
        spark = requests.sparkSession
        if not path_exists(spark, self.folder):
            raise MissingTableError(f"there are no saved pages at {self.folder}")
        files = spark.read.text(
            self.folder, wholetext=True, pathGlobFilter="page-*.json"
        )
        page_no = regexp_extract(
            "_metadata.file_name", r"\Apage-(0|[1-9][0-9]*)\.json\z", 1
        )
        pages = files.select(
            page_no.try_cast("long").alias("page_no"), col("value").alias("body")
        )
        # Salt the join: every run requests page 0, which becomes a hot key with many runs.
        responses = salted_join(
            requests, pages, ["page_no"], "left", spread_by="run_id"
        )
        return responses.select(
            "run_id",
            col("page_no").cast("int"),
            lit(MAX_ATTEMPTS).alias("attempt"),
            current_timestamp().alias("requested_at"),
            lit(0).alias("elapsed_ms"),
            when(isnull("body"), 404).otherwise(200).alias("http_status"),
            "body",
        )
