"""Persisted per-country counts, updated incrementally for each batch without a full recount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from veilmart.load.masking import expand_compact_persons
from veilmart.load.persons import (
    RECENCY_COLUMNS,
    latest_compact_persons,
    live_persons,
    newer_than_stored,
)
from veilmart.models.staging import USAGE_COUNTS, stage, usage_by, compute_usage_deltas
from veilmart.settings import Settings
from veilmart.storage import Workspace, materialize, scratch_scope
from veilmart.storage.changes import put


class CountryCounts:
    """Keep the ``counted_persons`` and ``country_counts`` tables in sync.

    Each batch's changes are first saved to a write-ahead log, with the batch number and the rows
    they replace. The counts track the last batch applied and person upserts are idempotent, so an
    interrupted update can be replayed before the next batch.
    """

    def __init__(
        self, workspace: Workspace, settings: Settings, copy_of: str | None = None
    ) -> None:
        """Open the tables. On first use, run a full count of the persons at ``copy_of``."""
        self.settings = settings
        self.persons = live_persons(workspace, copy_of, name="counted_persons")
        self.pending = workspace.table("pending_changes")
        self.counts = workspace.table("country_counts")
        if not self.counts.exists():
            counts = usage_by(stage(self.persons.read()), settings, "country")
            self.counts.replace(counts.withColumn("delivery", lit(0)))

    def read(self) -> DataFrame:
        """Return ``total_users`` and ``gmail_users`` for each country with staged persons."""
        return self.counts.read().filter(col("total_users") > 0).drop("delivery")

    def apply(self, records: DataFrame) -> None:
        """Apply a batch, ignoring records that are not newer than the stored row."""
        self._catch_up()
        with scratch_scope():
            incoming = materialize(
                latest_compact_persons(records, self.settings.as_of), "delivered"
            )
            changes = newer_than_stored(incoming, self.persons)
            self.pending.replace(
                changes.withColumn("delivery", lit(self._last_counted() + 1))
            )
        self._catch_up()

    def _last_counted(self) -> int:
        return self.counts.read().agg(F.max("delivery")).first()[0] or 0

    def _catch_up(self) -> None:
        if not self.pending.exists():
            return
        changes = self.pending.read()
        unapplied = changes.filter(col("delivery") > self._last_counted())
        combined = self.counts.read().unionByName(
            compute_usage_deltas(unapplied, self.settings, "delivery")
        )
        sum_exprs = [F.sum(name).alias(name) for name in USAGE_COUNTS]
        latest_batch = F.max("delivery").alias("delivery")
        self.counts.replace(combined.groupBy("country").agg(*sum_exprs, latest_batch))
        put(self.persons, expand_compact_persons(changes, *RECENCY_COLUMNS))
        self.pending.drop()
