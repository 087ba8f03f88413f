"""Helpers for starting streaming queries and writing deduplicated micro-batches idempotently."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veilmart.storage import Table, Workspace, cached
from veilmart.storage.changes import filter_by_keys


def start(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query passing each batch and its ID to ``write_batch``, which must be idempotent.

    With a ``trigger_interval``, such as ``"10 minutes"``, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", workspace.path(f"checkpoints/{name}"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def unseen(batch: DataFrame, table: Table, key: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the distinct rows of the batch whose keys are not already in the table.

    The target table serves as the deduplication state. A streaming ``dropDuplicates`` would keep
    every key in the state store indefinitely and shuffle all duplicates of a row to one task.
    """
    deduplicated = batch.distinct()
    if table.read().isEmpty():
        yield deduplicated
        return
    with cached(deduplicated):
        existing_keys = filter_by_keys(
            table.read().select(*key).distinct(), deduplicated, key
        )
        yield deduplicated.join(existing_keys, list(key), "left_anti")
