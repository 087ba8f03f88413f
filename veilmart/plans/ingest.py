"""Ingestion of independent runs: validate options, fetch pages, then land, mask and insert records.

Each run loads as if into its own empty table, so persons are keyed by (``run_id``, ``id``).
To load multiple runs into one shared table, see ``accumulate``.
"""

from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, bool_or, col, count, lit, when

from veilmart.load.masking import expand_compact_persons, to_compact_persons
from veilmart.load.screening import exceeds_32_bits, load_error_conditions
from veilmart.operators.dedupe import first_per_key
from veilmart.operators.joins import salted_join
from veilmart.operators.reshape import matching_labels
from veilmart.operators.skew import hot_keys_from_counts
from veilmart.sources.landing import (
    land_records,
    get_landing_status,
    write_run_statuses,
)
from veilmart.sources.runs import build_page_requests
from veilmart.sources.schemas import API_RESPONSES, LONG, PERSONS, struct
from veilmart.storage import Table, Workspace
from veilmart.storage.keys import find_existing_keys

RUN_KEY = ["run_id", "id"]
ALREADY_STORED = "id_already_stored"


class PageSource(Protocol):
    """A source of API pages, such as ``WebSource`` or ``SavedPageSource``."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Execute the requests and return a response log with the ``api_responses`` schema."""


def run_persons(workspace: Workspace) -> Table:
    """Return the table of masked person records for all runs."""
    return workspace.table("run_persons", struct(struct(run_id=LONG), PERSONS), RUN_KEY)


def fetch(workspace: Workspace, runs: DataFrame, source: PageSource) -> DataFrame:
    """Fetch all pages for the valid runs, overwrite ``responses`` with the log, and return it."""
    return workspace.table("responses", API_RESPONSES).replace(
        source.fetch(build_page_requests(runs))
    )


def ingest(
    workspace: Workspace,
    runs: DataFrame,
    responses: DataFrame,
    as_of: date,
    narrow_ids: bool = False,
) -> DataFrame:
    """Land all runs and insert the first record per run and ID. Each run is all-or-nothing.

    A run is rejected if a record has a missing ID or an unparseable birthday, if one of its keys
    already exists, or, with ``narrow_ids``, if an ID does not fit in 32 bits. Returns the contents
    of ``run_status``, where each run is ``loaded``, or is ``bad_options``, ``no_data`` or
    ``load_failed`` with the ``reason``.
    """
    table = run_persons(workspace)
    landed = land_records(workspace, runs, responses)
    statuses = validate_runs(runs, landed, narrow_ids)
    if table.exists():
        conflicts = find_existing_keys(
            table.read(), landed.select(RUN_KEY).distinct(), RUN_KEY
        )
        statuses = reject_conflicting_runs(statuses, conflicts, "load_failed")
    statuses = write_run_statuses(workspace.table("run_status"), statuses)

    records = to_compact_persons(landed, as_of, "run_id", "page_no", "pos")
    rejected = statuses.filter(col("status") == "load_failed").select("run_id")
    hot = hot_keys_from_counts(statuses, ["run_id"], "records")
    accepted = salted_join(
        records, rejected, ["run_id"], "left_anti", spread_by="page_no", hot=hot
    )
    # Runs with null or existing IDs were already rejected, so the key needs no further validation.
    table.swap(
        [],
        expand_compact_persons(
            first_per_key(accepted, RUN_KEY, ["page_no", "pos"]), "run_id"
        ),
    )
    return statuses


def validate_runs(
    runs: DataFrame, landed: DataFrame, narrow_ids: bool = False
) -> DataFrame:
    """Return each run's ``status``, ``reason`` and ``records``, assuming an empty target table."""
    checks = load_error_conditions()
    if narrow_ids:
        checks["id_too_large"] = exceeds_32_bits(col("id"))
    failed_checks = matching_labels(
        {name: bool_or(checks[name]) for name in sorted(checks)}
    )
    run_stats = landed.groupBy("run_id").agg(
        count("*").alias("records"), array_join(failed_checks, ", ").alias("faults")
    )
    statuses = get_landing_status(runs, run_stats, keep=["faults"]).replace(
        "landed", "loaded", "status"
    )
    return _reject_runs(
        statuses, col("faults") != "", "load_failed", col("faults")
    ).drop("faults")


def reject_conflicting_runs(
    statuses: DataFrame, conflicts: DataFrame, status: str
) -> DataFrame:
    """Assign ``status`` to otherwise valid runs that appear in ``conflicts``."""
    conflict_flags = conflicts.select("run_id", lit(True).alias("conflict")).distinct()
    joined = statuses.join(conflict_flags, "run_id", "left")
    return _reject_runs(joined, col("conflict"), status, lit(ALREADY_STORED)).drop(
        "conflict"
    )


def _reject_runs(
    statuses: DataFrame, condition: Column, status: str, reason: Column
) -> DataFrame:
    should_reject = condition & (col("status") == "loaded")
    return statuses.withColumns(
        {
            "status": when(should_reject, status).otherwise(col("status")),
            "reason": when(should_reject, reason).otherwise(col("reason")),
        }
    )
