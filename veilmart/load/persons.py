"""The persons table and its load strategies: full refresh, append and upsert."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from veilmart.errors import EmptyInputError
from veilmart.load.masking import expand_compact_persons, to_compact_persons
from veilmart.load.screening import (
    find_invalid_records,
    is_loadable,
    load_error_conditions,
)
from veilmart.operators.dedupe import first_per_key, last_per_key
from veilmart.sources.schemas import LONG, PERSONS, RAW_PERSONS, TIMESTAMP, struct
from veilmart.storage import (
    Table,
    Workspace,
    leaves_only_result,
    materialize,
    scratch_scope,
)
from veilmart.storage.changes import filter_by_keys, put

# Sort key for records with the same id; greater values are more recent.
RECENCY_COLUMNS = ["fetched_at", "seq"]


def persons_table(workspace: Workspace) -> Table:
    """Return the workspace's persons table, which rejects writes with duplicate or null ids."""
    return workspace.table("persons", PERSONS, key=["id"])


def landing_table(workspace: Workspace) -> Table:
    """Return the workspace's landing table of raw, unmasked records from all loads."""
    return workspace.table("raw_persons", RAW_PERSONS)


def live_persons(
    workspace: Workspace, copy_of: str | None = None, name: str = "live_persons"
) -> Table:
    """Get or create a persons table for frequent small merges that tracks each row's source record.

    A new table is seeded from the persons at ``copy_of``. Any record supersedes a seeded row.
    """
    schema = struct(PERSONS, fetched_at=TIMESTAMP, seq=LONG)
    return workspace.table(name, schema, key=["id"]).create(copy_of)


def first_compact_persons(records: DataFrame, as_of: date, *order_by: str) -> DataFrame:
    """Return each id's first loadable record, sorted by ``order_by``, in compact masked form."""
    return first_per_key(
        to_compact_persons(records.filter(is_loadable()), as_of, *order_by),
        ["id"],
        order_by,
    )


def latest_compact_persons(records: DataFrame, as_of: date) -> DataFrame:
    """Return each id's latest loadable record in compact masked form, with ``RECENCY_COLUMNS``."""
    return last_per_key(
        to_compact_persons(records.filter(is_loadable()), as_of, *RECENCY_COLUMNS),
        ["id"],
        RECENCY_COLUMNS,
    )


def newer_than_stored(incoming: DataFrame, table: Table) -> DataFrame:
    """Return incoming rows newer than their row in a live table, with that row as ``replaced``."""
    existing = filter_by_keys(table.read(), incoming, ["id"]).select(
        "id", F.struct("*").alias("replaced")
    )
    existing_recency = F.struct(*[f"replaced.{name}" for name in RECENCY_COLUMNS])
    return incoming.join(existing, "id", "left").filter(
        F.struct(*RECENCY_COLUMNS) > existing_recency
    )


def load_all(workspace: Workspace, records: DataFrame, as_of: date) -> DataFrame:
    """Run ``replace_persons``, but raise on empty input, which indicates a failed delivery."""
    if records.isEmpty():
        raise EmptyInputError("there are no landed records to load")
    return replace_persons(workspace, records, as_of)


def replace_persons(workspace: Workspace, records: DataFrame, as_of: date) -> DataFrame:
    """Overwrite the persons table with each id's first loadable record, and return its rows.

    Invalid records are written to ``quarantine`` with their rejection reasons.
    """
    workspace.table("quarantine").replace(
        find_invalid_records(records, load_error_conditions())
    )
    return persons_table(workspace).replace(
        expand_compact_persons(first_compact_persons(records, as_of, "seq"))
    )


def append_new(workspace: Workspace, records: DataFrame, as_of: date) -> DataFrame:
    """Append the first loadable record for each new id, and return the appended rows.

    Existing rows are never rewritten, and the operation is idempotent.
    """
    table = persons_table(workspace).create()
    with scratch_scope():
        incoming = materialize(
            first_compact_persons(records, as_of, "seq").drop("seq"), "delivered"
        )
        # Filtering the table to the incoming ids first lets Spark broadcast a small batch.
        new_rows = incoming.join(
            filter_by_keys(table.read(), incoming, ["id"]), "id", "left_anti"
        )
        return table.swap([], expand_compact_persons(new_rows))


@leaves_only_result
def upsert(workspace: Workspace, records: DataFrame, as_of: date) -> DataFrame:
    """Upsert each id's latest loadable record into the persons table.

    Only files that contain an updated id are rewritten. Returns each incoming ``id`` with its
    ``action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    table = persons_table(workspace).create()
    values = F.struct(*PERSONS.names[1:])
    incoming = expand_compact_persons(
        materialize(latest_compact_persons(records, as_of), "delivered")
    )
    existing = filter_by_keys(table.read(), incoming, ["id"]).select(
        "id", values.alias("old")
    )
    action = when(isnull("old"), "inserted").when(col("old") == values, "unchanged")
    changes = incoming.join(existing, "id", "left")
    changes = changes.withColumn("action", action.otherwise("updated"))
    changes = materialize(changes.drop("old"), "changes")
    put(table, changes.filter(col("action") != "unchanged"))
    return changes.select("id", "action")
