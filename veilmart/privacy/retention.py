"""Retention policy: unmasked records expire and are then kept only in a masked archive."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql.functions import col

from veilmart.load.masking import expand_compact_persons, to_compact_persons
from veilmart.load.persons import landing_table
from veilmart.sources.schemas import LONG, PERSONS, TIMESTAMP, struct
from veilmart.storage import Table, Workspace, materialize, scratch_scope
from veilmart.storage.changes import delete_where, filter_by_keys

RETENTION_DAYS = 90

_LINEAGE_SCHEMA = struct(seq=LONG, load_id=LONG, fetched_at=TIMESTAMP)


def archive_table(workspace: Workspace) -> Table:
    """Return the archive table, which holds one masked row per expired record."""
    return workspace.table("archive", struct(_LINEAGE_SCHEMA, PERSONS)).create()


def expire(workspace: Workspace, as_of: date, days: int = RETENTION_DAYS) -> None:
    """Move records fetched more than ``days`` UTC days before ``as_of`` from landing to archive.

    Records are archived before they are deleted, so the job is safe to rerun after an interruption.
    """
    cutoff = datetime.combine(as_of - timedelta(days=days), time(), UTC)
    is_expired = col("fetched_at") < cutoff
    landing = landing_table(workspace)
    archive = archive_table(workspace)
    with scratch_scope():
        expired = to_compact_persons(
            landing.read().filter(is_expired), as_of, *_LINEAGE_SCHEMA.names
        )
        expired = materialize(expired.distinct(), "expired")
        to_archive = expired.join(
            filter_by_keys(archive.read(), expired, ["seq"]), "seq", "left_anti"
        )
        if not to_archive.isEmpty():
            archive.append(expand_compact_persons(to_archive, *_LINEAGE_SCHEMA.names))
    delete_where(landing, is_expired)
    workspace.warn_of_leftovers()
