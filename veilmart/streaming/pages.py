"""Streaming jobs that ingest records from API responses and track each run's progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from veilmart.sources.responses import (
    MAX_ATTEMPTS,
    REQUEST_KEY,
    FULL_RECORD_SCHEMA,
    parse_response_log,
    explode_records,
    parse_usable_data,
)
from veilmart.sources.runs import valid_runs
from veilmart.sources.schemas import (
    API_RESPONSES,
    INT,
    LONG,
    RECORD,
    TEXT,
    TIMESTAMP,
    struct,
)
from veilmart.storage import Table, Workspace, materialize, scratch_scope
from veilmart.storage.changes import filter_by_keys, put
from veilmart.streaming.batches import start

# Each run's pages are tracked in bitmaps, with 2**6 pages per word.
_WORD_BITS = 6


def streamed_records(workspace: Workspace) -> Table:
    """Return the table of deduplicated records from all usable responses."""
    schema = struct(struct(run_id=LONG, page_no=INT, attempt=INT, pos=INT), RECORD)
    return workspace.table("streamed_records", schema).create()


def unusable_responses(workspace: Workspace) -> Table:
    """Return the dead-letter table, holding each unusable response in full with its ``error``."""
    return workspace.table(
        "unusable_responses", struct(API_RESPONSES, error=TEXT)
    ).create()


def land_pages(
    workspace: Workspace, responses: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Explode responses into ``streamed_records``, routing failures to ``unusable_responses``."""
    records_table = streamed_records(workspace)
    dead_letter_table = unusable_responses(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Parse each body once, before any shuffle. Keep the raw body only if it is unusable.
            parsed = parse_response_log(
                batch, FULL_RECORD_SCHEMA, "http_status", "body"
            )
            is_unusable = isnull("records")
            parsed = materialize(
                parsed.withColumn("body", when(is_unusable, col("body"))), "parsed"
            )
            new_responses = _deduplicate_new_requests(
                parsed.filter(~is_unusable), records_table
            )
            records_table.append(
                explode_records(new_responses, col("data"), *REQUEST_KEY)
            )
            dead_letter_table.append(
                _deduplicate_new_requests(parsed.filter(is_unusable), dead_letter_table)
            )

    return start(workspace, "land_pages", responses, write_batch, trigger_interval)


def run_progress(workspace: Workspace) -> Table:
    """Return the table of each run's ``state``: ``running``, ``complete`` or ``ended_with_gaps``."""
    schema = struct(
        run_id=LONG,
        pages_planned=LONG,
        pages_fetched=LONG,
        pages_failed=LONG,
        last_request_at=TIMESTAMP,
        state=TEXT,
    )
    return workspace.table("run_progress", schema, key=["run_id"]).create()


def track_runs(
    workspace: Workspace,
    responses: DataFrame,
    runs: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``run_progress`` up to date, upserting only the runs with responses in each batch.

    Page status is stored as bitmaps in ``page_bits``. Setting a bit is idempotent, so duplicate
    rows and replayed batches need no deduplication.
    """
    schema = struct(
        run_id=LONG, word=INT, fetched=LONG, spent=LONG, requested_at=TIMESTAMP
    )
    bitmap_table = workspace.table("page_bits", schema, key=["run_id", "word"]).create()
    progress_table = run_progress(workspace)

    def set_page_bit_if(condition: Column) -> Column:
        bitmask = call_function(
            "shiftleft", lit(1).cast("long"), pmod("page_no", 2**_WORD_BITS)
        )
        return when(condition, bitmask).otherwise(0)

    page_bits = responses.select(
        "run_id",
        shiftright("page_no", _WORD_BITS).alias("word"),
        set_page_bit_if(parse_usable_data().isNotNull()).alias("fetched"),
        set_page_bit_if(col("attempt") >= MAX_ATTEMPTS).alias("spent"),
        "requested_at",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            incoming = materialize(_merge_bitmaps(batch), "bits")
            existing = filter_by_keys(
                bitmap_table.read(), incoming.select("run_id").distinct(), ["run_id"]
            )
            merged = materialize(_merge_bitmaps(existing.unionByName(incoming)), "bits")
            put(bitmap_table, merged)
            put(
                progress_table, materialize(_compute_run_states(merged, runs), "states")
            )

    return start(workspace, "track_runs", page_bits, write_batch, trigger_interval)


def _deduplicate_new_requests(response_log: DataFrame, table: Table) -> DataFrame:
    """Return one row of a materialized response log for each request not already in the table."""
    first_entries = materialize(
        response_log.groupBy(*REQUEST_KEY).agg(F.min("entry").alias("entry")),
        "requests",
    )
    existing_keys = filter_by_keys(
        table.read().select(*REQUEST_KEY), first_entries, REQUEST_KEY
    ).distinct()
    return response_log.join(
        first_entries.join(existing_keys, REQUEST_KEY, "left_anti"),
        "entry",
        "left_semi",
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("run_id", "word").agg(
        bit_or("fetched").alias("fetched"),
        bit_or("spent").alias("spent"),
        F.max("requested_at").alias("requested_at"),
    )


def _compute_run_states(bitmaps: DataFrame, runs: DataFrame) -> DataFrame:
    failed_bits = col("spent").bitwiseAND(bitwise_not("fetched"))
    page_counts = bitmaps.groupBy("run_id").agg(
        F.sum(bit_count("fetched")).alias("pages_fetched"),
        F.sum(bit_count(failed_bits)).alias("pages_failed"),
        F.max("requested_at").alias("last_request_at"),
    )
    planned_counts = valid_runs(runs).select(
        "run_id", col("pages").alias("pages_planned")
    )
    planned, fetched, failed = map(
        col, ("pages_planned", "pages_fetched", "pages_failed")
    )
    state = (
        when(fetched >= planned, "complete")
        .when(fetched + failed >= planned, "ended_with_gaps")
        .otherwise("running")
    )
    return page_counts.join(planned_counts, "run_id").withColumn("state", state)
