"""Parse the response log, resolve retries and select the records to land for each run.

A response is usable if its HTTP status is 2xx and its body is a JSON object with a ``data`` array.
The status and code inside the body are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from veilmart.functions.json import json_integer, parse_object
from veilmart.functions.numbers import sum_or_zero
from veilmart.operators.quota import fill_quota
from veilmart.sources.runs import valid_runs
from veilmart.sources.schemas import DETAILS, struct
from veilmart.sources.web import RetryPolicy

PAGE_KEY = ["run_id", "page_no"]
REQUEST_KEY = [*PAGE_KEY, "attempt"]
MAX_ATTEMPTS = RetryPolicy().attempts

# Which record fields to parse. The id stays a variant until it is validated as an integer.
EMPTY_SCHEMA = struct()
ID_ONLY_SCHEMA = struct(id=VariantType())
FULL_RECORD_SCHEMA = struct(ID_ONLY_SCHEMA, DETAILS)

# Cumulative record counts are computed in blocks of 2**12 pages.
_PAGE_BLOCK_BITS = 12


def is_success() -> Column:
    """Return whether the response has a 2xx status."""
    return isnotnull("http_status") & col("http_status").between(200, 299)


def envelope(record_schema: DataType = EMPTY_SCHEMA) -> Column:
    """Parse the body's ``code`` and ``data``; null unless the body is one complete JSON object."""
    return parse_object(
        col("body"), struct(code=VariantType(), data=ArrayType(record_schema))
    )


def parse_usable_data(record_schema: DataType = EMPTY_SCHEMA) -> Column:
    """Return the ``data`` array of a usable response, else null. Non-2xx bodies are not parsed."""
    return when(is_success(), envelope(record_schema)["data"])


def classify_failure() -> Column:
    """Return the failure type of a response, assuming that it is not usable."""
    status_error = when(isnull("http_status"), "timeout").when(
        ~is_success(), "http_error"
    )
    return status_error.otherwise("bad_body")


def parse_response_log(
    responses: DataFrame, record_schema: DataType = EMPTY_SCHEMA, *keep: str
) -> DataFrame:
    """Replace each body with its parsed ``data`` and the ``error`` that applies if that is null.

    ``records`` is the size of ``data``. ``entry`` is a unique row id, even across duplicates, and
    is only safe to use as a join key once the result is materialized.
    """
    parsed = responses.select(
        *REQUEST_KEY,
        "requested_at",
        "elapsed_ms",
        monotonically_increasing_id().alias("entry"),
        parse_usable_data(record_schema).alias("data"),
        classify_failure().alias("error"),
        *keep,
    )
    return parsed.withColumn("records", array_size("data"))


def page_outcomes(log: DataFrame) -> DataFrame:
    """Return the effective attempt, outcome and elapsed time for each page of a parsed log.

    The effective attempt is the first usable one, or the last if none is usable. A page is
    ``fetched``, ``failed`` once its retries are exhausted, or otherwise ``unfinished``. Rows are
    deduplicated first, so each window partition holds only a page's few attempts.
    """
    grouped_attempts = log.groupBy(*REQUEST_KEY, "elapsed_ms", "error", "records")
    usable_attempt = when(isnotnull("records"), col("attempt"))
    relevant_attempts = (
        grouped_attempts.agg(F.min("entry").alias("entry"))
        .withColumn(
            "first_usable", F.min(usable_attempt).over(Window.partitionBy(*PAGE_KEY))
        )
        .filter(isnull("first_usable") | (col("attempt") <= col("first_usable")))
    )
    is_fetched = F.max("records").isNotNull()
    last_attempt = F.max("attempt")
    outcome = when(is_fetched, "fetched").when(last_attempt >= MAX_ATTEMPTS, "failed")
    return relevant_attempts.groupBy(*PAGE_KEY).agg(
        last_attempt.alias("attempts"),
        outcome.otherwise("unfinished").alias("outcome"),
        F.max("records").alias("records"),
        when(~is_fetched, max_by("error", "attempt")).alias("error"),
        sum_or_zero(col("elapsed_ms")).alias("elapsed_ms"),
        max_by("entry", "attempt").alias("entry"),
    )


def select_pages_to_land(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Select the responses that contain each valid run's first ``total`` records.

    ``taken`` is the number of records to land from each response. Later pages make up for failed or
    short ones. Only per-page record counts are needed.
    """
    quotas = valid_runs(runs).select("run_id", col("total").alias("quota"))
    non_empty_pages = outcomes.filter(col("records") > 0)
    allocations = fill_quota(
        non_empty_pages.select(*PAGE_KEY, "entry", "records"),
        group=["run_id"],
        order=["page_no"],
        block=shiftright("page_no", _PAGE_BLOCK_BITS),
        size=col("records"),
        set_quota=lambda blocks: blocks.join(quotas, "run_id"),
    )
    return allocations.select("entry", "ahead", col("taken").cast("int"))


def select_records_to_land(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the records allocated by ``select_pages_to_land``.

    ``log`` must be the materialized log that ``pages`` was derived from. Each record has its page,
    ``requested_at``, its position ``pos`` in the page, and its ``number`` in the run.
    """
    data_slice = F.slice("data", 1, col("taken"))
    records = explode_records(
        log.join(pages, "entry"), data_slice, *PAGE_KEY, "requested_at", "ahead"
    )
    return records.withColumn("number", col("ahead") + col("pos")).drop("ahead")


def explode_records(log: DataFrame, data: Column, *keep: str) -> DataFrame:
    """Explode ``data`` into one row per record, with the ``keep`` columns, ``pos`` and its fields.

    Pass the parsing expression directly. Given a named array column, Spark adds a filter before the
    explode and would parse every body three times.
    """
    exploded = log.select(*keep, posexplode(data).alias("pos", "record"))
    return exploded.select(*keep, "pos", "record.*").withColumn(
        "id", json_integer(col("id"))
    )
