"""Streaming jobs that load raw records into masked tables. Masking runs before any shuffle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from veilmart.load.masking import expand_compact_persons, to_compact_persons
from veilmart.load.persons import RECENCY_COLUMNS, live_persons, newer_than_stored
from veilmart.load.screening import is_loadable, load_error_conditions
from veilmart.operators.dedupe import first_per_key, last_per_key
from veilmart.operators.joins import salted_join
from veilmart.operators.reshape import first_matching_label
from veilmart.operators.skew import hot_keys_from_counts
from veilmart.sources.schemas import LONG, PERSONS, TEXT, struct
from veilmart.storage import Table, Workspace, cached, materialize, scratch_scope
from veilmart.storage.changes import filter_by_keys, put
from veilmart.streaming.batches import start, unseen

MASKED_RECORD = struct(struct(seq=LONG), PERSONS)


def masked_records(workspace: Workspace) -> Table:
    """Return the table of all streamed records, masked and deduplicated."""
    return workspace.table("masked_records", MASKED_RECORD).create()


def mask_stream(
    workspace: Workspace,
    records: DataFrame,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Mask records and append them to ``masked_records``, deduplicating across all batches."""
    masked_table = masked_records(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with unseen(batch, masked_table, ["seq"]) as new_records:
            masked_table.append(expand_compact_persons(new_records, "seq"))

    return start(
        workspace,
        "mask",
        to_compact_persons(records, as_of, "seq"),
        write_batch,
        trigger_interval,
    )


def new_persons(workspace: Workspace) -> Table:
    """Return the table with one masked record per streamed ID that was not already stored."""
    return workspace.table("new_persons", MASKED_RECORD).create()


def set_aside(workspace: Workspace) -> Table:
    """Return the quarantine table of masked records, each with its rejection ``reason``."""
    return workspace.table("set_aside", struct(MASKED_RECORD, reason=TEXT)).create()


def load_new_ids(
    workspace: Workspace,
    records: DataFrame,
    persons: DataFrame,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the first loadable record received for each ID not in ``persons`` to ``new_persons``.

    Records that are not loadable, or whose ID is in ``persons``, are quarantined in ``set_aside``.
    """
    target_table = new_persons(workspace)
    quarantine_table = set_aside(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A null fault sorts first, so each ID's loadable records take priority over invalid ones.
        first_records = first_per_key(
            batch, ["id"], ["fault", "seq"], count("*").alias("rows")
        )
        with cached(first_records), cached(
            filter_by_keys(persons.select("id"), first_records, ["id"])
        ) as stored_ids:
            conflicts = stored_ids.withColumn("conflict", lit("id_already_stored"))
            hot_keys = hot_keys_from_counts(first_records, ["id"], "rows")
            classified = salted_join(
                batch, conflicts, ["id"], "left", spread_by="seq", hot=hot_keys
            )
            classified = classified.withColumn("reason", coalesce("fault", "conflict"))
            with unseen(
                classified.filter(isnotnull("reason")), quarantine_table, ["seq"]
            ) as rejects:
                quarantine_table.append(
                    expand_compact_persons(rejects, "seq", "reason")
                )
            existing_ids = stored_ids.unionByName(
                filter_by_keys(target_table.read().select("id"), first_records, ["id"])
            )
            new_records = first_records.filter(isnull("fault")).join(
                existing_ids, "id", "left_anti"
            )
            target_table.append(expand_compact_persons(new_records, "seq"))

    compact_records = to_compact_persons(
        records,
        as_of,
        "seq",
        first_matching_label(load_error_conditions()).alias("fault"),
    )
    return start(
        workspace, "load_new_ids", compact_records, write_batch, trigger_interval
    )


def upsert_stream(
    workspace: Workspace,
    records: DataFrame,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming records into ``live_persons``. A late record never overwrites a newer one."""
    persons_table = live_persons(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            latest = materialize(
                last_per_key(batch, ["id"], RECENCY_COLUMNS), "delivered"
            )
            changes = materialize(
                newer_than_stored(latest, persons_table).drop("replaced"), "changes"
            )
            put(persons_table, expand_compact_persons(changes, *RECENCY_COLUMNS))

    compact_records = to_compact_persons(
        records.filter(is_loadable()), as_of, *RECENCY_COLUMNS
    )
    return start(workspace, "upsert", compact_records, write_batch, trigger_interval)
