"""Land the unmasked records of all runs as Parquet, and dead-letter the pages that failed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from veilmart.sources.responses import (
    PAGE_KEY,
    FULL_RECORD_SCHEMA,
    select_pages_to_land,
    select_records_to_land,
    page_outcomes,
    parse_response_log,
)
from veilmart.sources.runs import validate_options
from veilmart.sources.schemas import LANDED
from veilmart.storage import Table, Workspace, materialize, scratch_scope

logger = logging.getLogger(__name__)

LANDING_TABLES = ("dead_letters", "landed", "run_status")
FAILED_STATUSES = ("bad_options", "no_data", "load_failed", "key_conflict")


def write_page_outcomes(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Write and return each page's outcome. Permanently failed pages go to ``dead_letters``."""
    outcomes = page_outcomes(parse_response_log(responses)).drop("entry")
    outcomes = workspace.table("page_outcomes").replace(outcomes)
    _write_dead_letters(workspace, outcomes.filter(col("outcome") == "failed"))
    return outcomes


def extract_records(
    workspace: Workspace, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Extract the records to land for valid runs; see ``select_records_to_land``.

    Call this inside a ``scratch_scope``. Each body is parsed once, on the map side, and is never
    shuffled. Attempt selection, deduplication and quotas use the record counts from that same
    parse, so the counts match the landed data. A page goes to ``dead_letters`` if every attempt
    failed or if its last response could not be parsed.
    """
    log = materialize(parse_response_log(responses, FULL_RECORD_SCHEMA), "parsed")
    outcomes = materialize(page_outcomes(log), "outcomes")
    is_dead_letter = (col("outcome") == "failed") | (col("error") == "bad_body")
    _write_dead_letters(workspace, outcomes.filter(is_dead_letter))
    return select_records_to_land(log, select_pages_to_land(outcomes, runs))


def land_records(
    workspace: Workspace, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Overwrite the ``landed`` table with the records extracted for valid runs and return them."""
    with scratch_scope():
        return workspace.table("landed", LANDED).replace(
            extract_records(workspace, runs, responses)
        )


def land_runs(workspace: Workspace, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Land and return the records, and write each run's status to ``run_status``."""
    landed = land_records(workspace, runs, responses)
    record_counts = landed.groupBy("run_id").agg(F.count("*").alias("records"))
    write_run_statuses(
        workspace.table("run_status"), get_landing_status(runs, record_counts)
    )
    return landed


def get_landing_status(
    runs: DataFrame, record_counts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Classify runs as ``bad_options``, ``no_data`` or ``landed`` by options and record count."""
    status = when(isnotnull("error"), "bad_options").when(isnull("records"), "no_data")
    return (
        validate_options(runs)
        .join(record_counts, "run_id", "left")
        .select(
            "run_id",
            status.otherwise("landed").alias("status"),
            col("error").alias("reason"),
            coalesce("records", lit(0)).alias("records"),
            *keep,
        )
    )


def write_run_statuses(table: Table, statuses: DataFrame) -> DataFrame:
    """Overwrite ``table`` with the run statuses, log failure counts and return the stored rows."""
    counts = [
        count_if(col("status") == status).alias(status) for status in FAILED_STATUSES
    ]
    stored = table.replace(statuses.observe(observation := Observation(), *counts))
    for status, count in observation.get.items():
        if count:
            logger.warning("%d runs failed with %s; see %s", count, status, table.path)
    return stored


def _write_dead_letters(workspace: Workspace, pages: DataFrame) -> None:
    table = workspace.table("dead_letters")
    observation = Observation()
    dead_letters = pages.select(*PAGE_KEY, "attempts", "error")
    table.replace(dead_letters.observe(observation, F.count("*").alias("pages")))
    if count := observation.get["pages"]:
        logger.warning(
            "%d pages failed every attempt or cannot be read; see %s", count, table.path
        )
