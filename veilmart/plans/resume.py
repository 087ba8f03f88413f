"""Ordered, checkpointed loading that can be interrupted at any point and resumed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from veilmart.load.masking import expand_compact_persons
from veilmart.load.persons import first_compact_persons
from veilmart.operators.joins import salted_join
from veilmart.sources.schemas import LONG, PERSONS, struct
from veilmart.storage import Workspace, materialize

logger = logging.getLogger(__name__)


class ResumableLoad:
    """Appends to ``loaded_persons`` in ``load_id`` order, then checkpoints in ``finished_loads``.

    Each batch of loads is a single append, so a load is never partially written. If the job stops
    between the two writes, the batch is retried. Retries are idempotent: existing ids are skipped.
    """

    def __init__(self, workspace: Workspace, as_of: date) -> None:
        self.as_of = as_of
        schema = struct(PERSONS, load_id=LONG)
        self.persons = workspace.table("loaded_persons", schema, key=["id"]).create()
        self.finished = workspace.table("finished_loads", struct(load_id=LONG)).create()

    def run(
        self, records: DataFrame, groups: int = 1, stop_after: int | None = None
    ) -> int:
        """Process pending loads, and return the number of batches processed.

        Loads are split into at most ``groups`` batches, limiting the work lost to an interruption.
        If ``stop_after`` is set, the job exits after that many batches, e.g. to fit a batch window.
        """
        finished_loads = self.finished.read()
        load_ids = records.select("load_id").distinct()
        pending_loads = materialize(
            load_ids.join(finished_loads, "load_id", "left_anti"), "pending"
        )
        load_ranges = _split_load_ranges(pending_loads, groups)[:stop_after]
        for start_id, end_id in load_ranges:
            in_range = col("load_id").between(start_id, end_id)
            self._load(records.filter(in_range), finished_loads.filter(in_range))
            self.finished.append(pending_loads.filter(in_range))
            logger.info("finished loads %d to %d", start_id, end_id)
        return len(load_ranges)

    def _load(self, records: DataFrame, finished_loads: DataFrame) -> None:
        # A range contains finished loads only if an earlier load arrived late.
        if not finished_loads.isEmpty():
            records = salted_join(
                records, finished_loads, ["load_id"], "left_anti", spread_by="seq"
            )
        deduplicated = first_compact_persons(records, self.as_of, "load_id", "seq")
        new_persons = deduplicated.join(self.persons.read(), "id", "left_anti")
        self.persons.append(expand_compact_persons(new_persons, "load_id"))


def _split_load_ranges(load_ids: DataFrame, groups: int) -> list[tuple[int, int]]:
    """Split all load ids into ascending, inclusive ranges with roughly equal numbers of loads."""
    if groups < 1:
        raise ValueError(f"groups must be at least 1, not {groups}")
    quantiles = percentile_approx("load_id", [i / groups for i in range(groups)])
    min_id, max_id, quantiles = load_ids.agg(
        F.min("load_id"), F.max("load_id"), quantiles
    ).first()
    if min_id is None:
        return []
    end_ids = sorted({max_id, *(q for q in quantiles[1:] if min_id <= q < max_id)})
    return list(zip([min_id, *(end_id + 1 for end_id in end_ids)], end_ids))
