"""Connected components, each labelled with its smallest vertex id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from veilmart.llm.workers import prepare_workers
from veilmart.operators import skew
from veilmart.operators.components import connected_components
from veilmart.operators.joins import salted_join
from veilmart.storage import leaves_only_result, materialize

# Approximate upper bound on the number of edges a task holds in memory.
LINKS_PER_TASK = 500_000


@leaves_only_result
def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return each ``vertex`` and its ``component`` from a materialized edge list (``a``, ``b``).

    Each bounded-size partition of edges is first contracted to star graphs. If there are multiple
    partitions, the stars are then merged by distributed contraction in O(log n) passes.
    """
    prepare_workers(links.sparkSession)
    num_partitions = links.count() // LINKS_PER_TASK + 1
    stars = (
        links.select("a", "b")
        .repartition(num_partitions)
        .mapInArrow(_contract_to_stars, "a long, b long")
    )
    if num_partitions == 1:
        return stars.toDF("vertex", "component")

    labels = materialize(connected_components(stars), "labels")
    size = count("*").alias("size")
    components = labels.groupBy("component").agg(F.min("vertex").alias("name"), size)
    components = materialize(components, "components")
    hot_keys = skew.hot_keys_from_counts(components, ["component"], "size")
    joined = salted_join(
        labels, components, ["component"], spread_by="vertex", hot=hot_keys
    )
    return joined.select("vertex", col("name").alias("component"))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of vertices ``a`` and ``b``, using the smallest vertex as the root."""
    while True:
        a, b = roots[a], roots[b]
        unmerged = a != b
        if not unmerged.any():
            return roots
        a = a[unmerged]
        b = b[unmerged]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        vertices, vertex_idx = np.unique(
            np.concatenate(edges, axis=1).ravel(), return_inverse=True
        )
        roots = union_components(np.arange(len(vertices)), *vertex_idx.reshape(2, -1))
        yield pa.record_batch({"a": vertices, "b": vertices[roots]})
