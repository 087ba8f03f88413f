"""Cluster near-duplicate embeddings using an inverted file with product quantization (IVF-PQ).

Identical vectors collapse into one vertex. Each vertex is a member of one inverted list and a query
against the lists it probes (see ``quantizer``). Members and queries are grouped by list and label
into tiles of bounded size. Each tile selects candidates with lookup tables, verifies them by exact
cosine similarity, and emits an edge count and a component root per vertex rather than the pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    desc,
    exists,
    explode,
    first,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from veilmart.llm import arrays
from veilmart.llm.corpus import bounded_sample
from veilmart.llm.graph import smallest_reachable, union_components
from veilmart.llm.quantizer import NUM_SUBSPACES, Quantizer
from veilmart.llm.tiles import with_tiles
from veilmart.llm.workers import prepare_workers
from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.storage import leaves_only_result, materialize

COSINE = 0.98
RECALL = 0.99
# Maximum size of the training sample in scalar values: 65,536 vectors of 64 dimensions.
SAMPLE_VALUES = 2**22
VECTORS_PER_LIST = 256
# Approximate upper bounds on the number of members and queries per tile.
TILE_MEMBERS = 2048
TILE_QUERIES = 8192

_SAMPLED_PER_LIST = 16
_QUERIES_AT_ONCE = 256
_CELL = ["label", "dimensions", "list"]
_CODED = "home int, probes array<int>, codes binary, error float"
_FOUND = "vertex long, n_links long, root long"


@leaves_only_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE,
    recall: float = RECALL,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Cluster near-duplicates; return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows with the same ``label`` are linked if the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. There are no false positives, and probing targets the
    given ``recall``; 1 finds every link. The smallest id in each connected component is kept.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros, or
    has null or non-finite values. A row with a null id also has no component and is not kept.
    Vectors of different dimensions are not compared. Duplicate rows are linked to each other.
    Different vectors that share an id may be merged into one vertex with their combined links.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must be above 0 and at most 1")
    hash_cols = ("label", size("embedding"), "embedding")
    digest = struct(xxhash64(*hash_cols), xxhash64(lit(1), *hash_cols))
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("digest", when(_is_valid_embedding(), digest))
    vertices = (
        rows.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vertex"),
            F.count("*").alias("copies"),
            *[first(name).alias(name) for name in ("label", "embedding")],
        )
    )
    vertices = materialize(
        vertices.withColumn("dimensions", size("embedding")), "vectors"
    )

    matches = materialize(
        _search(vertices.drop("digest"), threshold, recall, sample_values), "links"
    )
    edge_counts = matches.groupBy("vertex").agg(F.sum("n_links").alias("n_links"))
    components = smallest_reachable(
        matches.select(col("vertex").alias("a"), col("root").alias("b"))
    )
    lookup = vertices.select("digest", "vertex", "copies")
    lookup = lookup.join(edge_counts, "vertex", "left").join(
        components, "vertex", "left"
    )

    # Give invalid rows a join key derived from their id so they do not all land in one partition.
    fallback_key = struct(xxhash64("vec_id"), lit(0).cast("long"))
    keyed = rows.select("vec_id", coalesce("digest", fallback_key).alias("digest"))
    hot_keys = skew.hot_keys_from_counts(vertices, ["digest"], "copies")
    component = coalesce("component", "vertex", "vec_id")
    return salted_join(
        keyed, lookup, ["digest"], "left", spread_by="vec_id", hot=hot_keys
    ).select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        coalesce(col("vec_id") == component, lit(False)).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda value: value != 0)


def _search(
    vertices: DataFrame, threshold: float, recall: float, sample_values: int
) -> DataFrame:
    """Return partial edge counts per vertex, each with the ``root`` of its local component."""
    quantizer = _train_quantizer(vertices, threshold, recall, sample_values)
    if quantizer is None:
        return vertices.sparkSession.createDataFrame([], _FOUND)
    prepare_workers(vertices.sparkSession)
    quantizer_bc = vertices.sparkSession.sparkContext.broadcast(quantizer)
    encoded = vertices.mapInArrow(
        lambda batches: _encode_vectors(batches, quantizer_bc.value),
        f"{vertices.schema.toDDL()}, {_CODED}",
    )
    encoded = materialize(encoded, "codes")
    tight_members = encoded.filter(
        col("home") >= quantizer.first_tight
    ).withColumnRenamed("home", "list")
    matches = _compare_in_tiles(encoded, quantizer_bc, threshold)
    has_tight_lists = quantizer.first_tight < len(quantizer.centroids)
    return (
        matches.unionByName(_count_tight_list_edges(tight_members))
        if has_tight_lists
        else matches
    )


def _train_quantizer(
    vertices: DataFrame, threshold: float, recall: float, sample_values: int
) -> Quantizer | None:
    """Train a quantizer on vectors of the most common dimension. Return None for empty input."""
    dimension_counts = vertices.groupBy("dimensions").count()
    most_common = dimension_counts.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return None
    dimensions, count = most_common
    eligible = vertices.filter(col("dimensions") == dimensions).select(
        "vertex", "embedding"
    )
    sample = bounded_sample(
        eligible, "vertex", max(64, sample_values // dimensions), count
    ).toArrow()
    unit_vectors = _normalize_vectors(sample["embedding"].combine_chunks())
    num_lists = max(
        1, min(count // VECTORS_PER_LIST, len(unit_vectors) // _SAMPLED_PER_LIST)
    )
    return Quantizer.fit(unit_vectors, num_lists, math.sqrt(2 - 2 * threshold), recall)


def _encode_vectors(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in batch["dimensions"].unique():
            same_dim_rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
            for start in range(0, same_dim_rows.num_rows, quantizer.rows_at_once):
                chunk = same_dim_rows.slice(start, quantizer.rows_at_once)
                unit_vectors = _normalize_vectors(chunk["embedding"])
                assignments, probe_mask = quantizer.route(unit_vectors)
                codes, errors = quantizer.encode(unit_vectors, assignments)
                row_idx, list_ids = np.nonzero(probe_mask)
                probes = arrays.to_list_array(
                    list_ids.astype(np.int32), row_idx, len(chunk)
                )
                yield (
                    chunk.append_column("home", pa.array(assignments, pa.int32()))
                    .append_column("probes", probes)
                    .append_column("codes", pa.array(map(bytes, codes), pa.binary()))
                    .append_column("error", pa.array(errors, pa.float32()))
                )


def _count_tight_list_edges(tight_members: DataFrame) -> DataFrame:
    """Count edges without comparing vectors: same-label members of a tight list form a clique."""
    cells = tight_members.groupBy(*_CELL).agg(
        F.sum("copies").alias("rows"), F.min("vertex").alias("root")
    )
    hot_keys = skew.hot_keys_from_counts(cells, _CELL, "rows")
    members = salted_join(tight_members, cells, _CELL, spread_by="vertex", hot=hot_keys)
    return members.select(
        "vertex", (col("rows") - col("copies")).alias("n_links"), "root"
    )


def _compare_in_tiles(
    encoded: DataFrame, quantizer_bc: Broadcast, threshold: float
) -> DataFrame:
    list_ids = explode(array_union("probes", array("home")))
    entries = encoded.withColumn("list", list_ids).withColumns(
        {
            "is_member": col("list") == col("home"),
            "is_query": array_contains("probes", col("list")),
        }
    )
    tiled = with_tiles(
        entries.drop("probes"), _CELL, lit(1), TILE_MEMBERS, TILE_QUERIES
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.combine_chunks().to_batches()[0], quantizer_bc.value, threshold
        )

    return tiled.groupBy(*_CELL, "tile").applyInArrow(compare, _FOUND)


def _compare_tile(
    tile: pa.RecordBatch, quantizer: Quantizer, threshold: float
) -> pa.Table:
    ids, copies, assignments = (
        tile[name].to_numpy() for name in ("vertex", "copies", "home")
    )
    members, queries = (
        np.flatnonzero(tile[flag].to_numpy(zero_copy_only=False))
        for flag in ("is_member", "is_query")
    )
    list_id = tile["list"][0].as_py()
    codes = arrays.flatten_bytes(tile["codes"])[0].reshape(-1, NUM_SUBSPACES)[members]
    errors = tile["error"].to_numpy()[members]
    vectors, norms = _scale_vectors(tile["embedding"])

    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        chunk = queries[start : start + _QUERIES_AT_ONCE]
        candidates = quantizer.shortlist(
            vectors[chunk] / norms[chunk, None], list_id, codes, errors
        )
        candidates &= (assignments[chunk, None] != list_id) | (
            ids[chunk, None] < ids[members]
        )
        query_mask = candidates.any(axis=1)
        member_mask = candidates.any(axis=0)
        a, b = chunk[query_mask], members[member_mask]

        similarities = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
        is_match = candidates[np.ix_(query_mask, member_mask)] & (
            similarities >= threshold
        )
        degrees[a] += is_match @ copies[b]
        degrees[b] += copies[a] @ is_match
        rows, columns = np.nonzero(is_match)
        roots = union_components(roots, a[rows], b[columns])
    return pa.table({"vertex": ids, "n_links": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )


def _scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors, norms = _scale_vectors(embeddings)
    return vectors / norms[:, None]
