"""Incremental ingestion of runs into the landing and persons tables shared by all stages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from veilmart.errors import EmptyInputError, InvalidOptionsError, LoadValidationError
from veilmart.load.persons import append_new, landing_table, persons_table
from veilmart.operators.claims import resolve_claims_in_order
from veilmart.operators.joins import salted_join
from veilmart.operators.running import with_prefix_sum
from veilmart.operators.skew import hot_keys_from_counts
from veilmart.plans.ingest import PageSource, reject_conflicting_runs, validate_runs
from veilmart.sources.landing import extract_records, write_run_statuses
from veilmart.sources.runs import RunOptions, build_page_requests
from veilmart.sources.schemas import LONG, TEXT, struct
from veilmart.storage import Table, Workspace, materialize, scratch_scope
from veilmart.storage.changes import filter_by_keys

RUN_ORDER = ["started_at", "run_id"]

# Maps each failure status to the exception and message raised for a single run.
_FAILURES = {
    "bad_options": (InvalidOptionsError, "an option is not valid"),
    "no_data": (EmptyInputError, "the source delivered no records"),
    "load_failed": (LoadValidationError, "nothing was inserted"),
    "key_conflict": (LoadValidationError, "nothing was inserted"),
}


def run_log(workspace: Workspace) -> Table:
    """Return the table that records the outcome of every run."""
    schema = struct(
        run_id=LONG,
        status=TEXT,
        landed=LONG,
        inserted=LONG,
        persons_after=LONG,
        reason=TEXT,
    )
    return workspace.table("run_log", schema)


def accumulate(
    workspace: Workspace,
    runs: DataFrame,
    responses: DataFrame,
    as_of: date,
    narrow_ids: bool = False,
) -> DataFrame:
    """Append runs to ``raw_persons`` and ``persons`` in start order, and return their log entries.

    Each valid run lands as one load and is inserted all-or-nothing. In addition to the checks in
    ``ingest``, a run fails with ``key_conflict`` if any of its IDs already exists, including IDs
    inserted by earlier runs in the same batch.

    The job is idempotent: each step skips completed work, so rerunning with the same runs resumes
    after an interruption and is otherwise a no-op.
    """
    log = run_log(workspace).create()
    with scratch_scope():
        landed = _land_pending_runs(workspace, runs, responses)
        pending = runs.join(log.read(), "run_id", "left_anti")
        statuses = _resolve_run_statuses(
            pending, landed, persons_table(workspace).create().read(), narrow_ids
        )
        log.append(write_run_statuses(workspace.table("run_status"), statuses))

        outcomes = log.read().join(runs, "run_id", "left_semi")
        loaded = outcomes.filter(col("status") == "loaded").select("run_id")
        hot = hot_keys_from_counts(outcomes, ["run_id"], "landed")
        accepted = salted_join(
            landed, loaded, ["run_id"], "left_semi", spread_by="seq", hot=hot
        )
        append_new(workspace, accepted, as_of)
    return outcomes


def accumulate_run(
    workspace: Workspace,
    options: RunOptions,
    source: PageSource,
    as_of: date,
    narrow_ids: bool = False,
) -> int:
    """Fetch and append a single run, and return its landed record count. Raises if it fails."""
    logged_ids = run_log(workspace).create().read().select("run_id")
    used_ids = logged_ids.union(
        landing_table(workspace).create().read().select("load_id")
    )
    runs = options.as_runs(
        workspace.spark, run_id=(used_ids.agg(F.max("run_id")).first()[0] or 0) + 1
    )
    with scratch_scope():
        responses = materialize(source.fetch(build_page_requests(runs)), "responses")
        outcome = accumulate(workspace, runs, responses, as_of, narrow_ids).first()
    if outcome["status"] in _FAILURES:
        error_cls, message = _FAILURES[outcome["status"]]
        raise error_cls(
            f"{message}: {outcome['reason']}" if outcome["reason"] else message
        )
    return outcome["landed"]


def _land_pending_runs(
    workspace: Workspace, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Land pending runs, and return all landed records from the lowest ID in ``runs`` onward."""
    table = landing_table(workspace).create()
    min_run_id = runs.agg(F.min("run_id")).first()[0]

    def read_recent_loads() -> DataFrame:
        return (
            table.read()
            .filter(col("load_id") >= min_run_id)
            .withColumn("run_id", col("load_id"))
        )

    pending = runs.join(
        read_recent_loads().select("run_id").distinct(), "run_id", "left_anti"
    )
    records = extract_records(workspace, pending, responses)
    counts = materialize(
        records.groupBy("run_id").count().join(runs, "run_id"), "loads"
    )
    offsets = with_prefix_sum(counts, RUN_ORDER, "count", "start").select(
        "run_id", "start"
    )
    hot = hot_keys_from_counts(counts, ["run_id"], "count")

    next_seq = (table.read().agg(F.max("seq")).first()[0] or 0) + 1
    numbered = salted_join(records, offsets, ["run_id"], spread_by="number", hot=hot)
    numbered = numbered.withColumn("seq", col("start") + col("number") + next_seq)
    table.append(
        numbered.withColumnsRenamed({"run_id": "load_id", "requested_at": "fetched_at"})
    )
    return read_recent_loads()


def _resolve_run_statuses(
    runs: DataFrame, landed: DataFrame, persons: DataFrame, narrow_ids: bool
) -> DataFrame:
    statuses = validate_runs(runs, landed, narrow_ids).join(
        runs.select(RUN_ORDER), "run_id"
    )
    statuses = materialize(statuses, "screened")
    valid_runs = statuses.filter(col("status") == "loaded").select(RUN_ORDER)
    hot = hot_keys_from_counts(statuses, ["run_id"], "records")
    ids = landed.select("run_id", "id").distinct()
    claims = materialize(
        salted_join(ids, valid_runs, ["run_id"], spread_by="id", hot=hot), "claims"
    )

    existing_ids = filter_by_keys(
        persons.select("id"), claims.select("id").distinct(), ["id"]
    )
    accepted = resolve_claims_in_order(
        claims, "run_id", "id", "started_at", existing_ids
    )
    conflicts = valid_runs.join(accepted, "run_id", "left_anti")
    statuses = reject_conflicting_runs(statuses, conflicts, "key_conflict")
    counts = (
        claims.groupBy("run_id")
        .agg(count("*").alias("inserted"))
        .join(accepted, "run_id")
    )
    outcomes = materialize(
        statuses.join(counts, "run_id", "left").fillna(0, "inserted"), "decided"
    )

    persons_after = col("before") + col("inserted") + persons.count()
    cumulative = with_prefix_sum(outcomes, RUN_ORDER, "inserted", "before")
    landed_count = col("records").alias("landed")
    return cumulative.select(
        "run_id",
        "status",
        landed_count,
        "inserted",
        persons_after.alias("persons_after"),
        "reason",
    )
