"""Connected components by graph contraction, in O(log n) iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.operators.reshape import explode_rows
from veilmart.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected ``edges`` (``a``, ``b``: bigint).

    Returns ``vertex`` and ``component``, where the component ID is one of its vertices. Vertices
    with only self-loops are omitted.

    In each iteration, every vertex selects the minimum of itself and its neighbours as its leader,
    and vertices with the same leader are merged, until no edges remain. Vertices are initially
    compared by ID, which suits edges that point to a group's first member. Once an iteration fails
    to halve the edge count, they are compared by hash, so a path of ascending IDs shrinks by a
    fraction of its length per iteration rather than by a single edge.
    """
    iterations: list[tuple[DataFrame, int]] = []
    edges = materialize(_simplify_edges(edges, "a", "b"), "edges")
    use_hash = False
    while num_edges := edges.count():
        use_hash = use_hash or (bool(iterations) and 2 * num_edges > iterations[-1][1])
        leaders = materialize(
            _select_leaders(edges, seed=len(iterations) if use_hash else None),
            "leaders",
        )
        hot_vertices = (
            skew.hot_keys_from_counts(leaders, ["vertex"], "degree")
            if skew.may_have_hot_keys(num_edges)
            else []
        )
        leaders = leaders.drop("degree")
        edges = materialize(_contract_edges(edges, leaders, hot_vertices), "edges")
        iterations.append((leaders, num_edges))

    if not iterations:
        return edges.toDF("vertex", "component")
    labels = iterations.pop()[0].withColumnRenamed("leader", "component")
    for leaders, num_edges in reversed(iterations):
        hot = (
            skew.find_hot_keys(leaders, ["leader"])
            if skew.may_have_hot_keys(num_edges)
            else []
        )
        lookup = labels.withColumnRenamed("vertex", "leader")
        joined = salted_join(
            leaders, lookup, ["leader"], "left", spread_by="vertex", hot=hot
        )
        labels = joined.select(
            "vertex", coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank(vertex: str) -> Column:
        return col(vertex) if seed is None else xxhash64(lit(seed), vertex)

    a, b = col("a"), col("b")
    directed_edges = edges.select(
        explode_rows([{"vertex": a, "neighbour": b}, {"vertex": b, "neighbour": a}])
    )
    vertices = directed_edges.groupBy("vertex").agg(
        min_by("neighbour", rank("neighbour")).alias("best"), count("*").alias("degree")
    )
    leader = when(rank("best") < rank("vertex"), col("best")).otherwise(col("vertex"))
    return vertices.select("vertex", leader.alias("leader"), "degree")


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_vertices: list[int]
) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup = leaders.toDF(endpoint, f"leader_{endpoint}")
        edges = salted_join(
            edges, lookup, [endpoint], spread_by=other_endpoint, hot=hot_vertices
        )
    return _simplify_edges(edges, "leader_a", "leader_b")


def _simplify_edges(edges: DataFrame, *endpoints: str) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return ordered.filter(col("a") < col("b")).distinct()
