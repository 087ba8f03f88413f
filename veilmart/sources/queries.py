"""Queries over the runs, pages and responses in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from veilmart.sources import audits
from veilmart.sources.dataset import read_table, read_tables
from veilmart.sources.landing import land_runs, write_page_outcomes
from veilmart.sources.runs import validate_options, build_page_requests
from veilmart.storage import Workspace


def validate_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each run's options and report the first invalid option.

    One row per run. ``error`` names the invalid option, checked in the order total, gender, batch
    size. Valid runs get a page count in ``pages``.
    """
    return validate_options(read_table(spark, data_dir, "fetch_runs"))


def plan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the page requests for every valid run.

    One row per request. The last page still requests a full batch; ``wanted`` is the number of
    records that the run needs from it.
    """
    return build_page_requests(read_table(spark, data_dir, "fetch_runs"))


def page_fetch_outcomes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return each page's outcome under the retry policy, and dead-letter the failed pages.

    One row per logged page: ``fetched``, ``failed`` after three attempts, or ``unfinished``, with
    the elapsed time through the attempt that determined the outcome.
    """
    workspace = workspace or Workspace.fresh(spark, "pages")
    responses = read_table(spark, data_dir, "api_responses")
    return write_page_outcomes(workspace, responses)


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a restarted run still has to fetch.

    One row per planned page without a usable response. ``reason`` indicates whether the page was
    never requested, was interrupted or exhausted its retries.
    """
    runs, responses = read_tables(spark, data_dir, "fetch_runs", "api_responses")
    missing = audits.find_missing_pages(runs, responses)
    return missing.select(
        "run_id", "page_no", "gender", "quantity", "attempts_made", "reason"
    )


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retry success rate and elapsed time for each failure type.

    One row per attempt number and result of the previous attempt. Use it to judge whether the last
    retry is worth the delay.
    """
    return audits.summarize_retries(read_table(spark, data_dir, "api_responses"))


def response_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by HTTP status and envelope to expose malformed bodies and silent errors.

    The fetch job only checks the HTTP status and the ``data`` array, so investigate any row that is
    ``accepted`` despite an error in ``envelope_code``.
    """
    return audits.count_responses_by_envelope(
        read_table(spark, data_dir, "api_responses")
    )


def run_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and delivered counts for each run.

    One row per valid run, including runs with no data. ``shortfall`` counts the records missing due
    to failed or short pages, and ``distinct_ids`` counts the persons left after deduplication.
    """
    runs, responses = read_tables(spark, data_dir, "fetch_runs", "api_responses")
    return audits.summarize_run_delivery(runs, responses)


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types sent by the source with the declared schema.

    One row per field and JSON type. Landing drops unknown fields and reads missing ones as null, so
    a renamed field is only visible here: the new name is not ``declared``, the old is ``absent``.
    """
    return audits.detect_schema_drift(read_table(spark, data_dir, "api_responses"))


def land_raw_persons(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Land every run's records as Parquet, skipping failed attempts, and read them back.

    One unmasked row per record kept by a valid run, with its page and its position ``pos`` in that
    page. An id that is not a JSON integer lands as null.
    """
    workspace = workspace or Workspace.fresh(spark, "landing")
    runs, responses = read_tables(spark, data_dir, "fetch_runs", "api_responses")
    return land_runs(workspace, runs, responses)
