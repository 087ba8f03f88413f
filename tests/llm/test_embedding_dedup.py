import numpy as np
import pytest

from tests.llm.samples import (
    sort_rows,
    collect_sorted_rows,
    label_connected_components,
    with_conflicting_columns,
)
from veilmart.llm import embedding_dedup, graph
from veilmart.llm.embedding_dedup import near_duplicate_vectors
from veilmart.llm.quantizer import Quantizer

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_vector_clusters(n_clusters, dimensions=32, crowd=0):
    """Generate labelled clusters with similarities near the threshold, plus exact duplicates.

    ``crowd`` is the number of extra near-duplicates to add to the first cluster.
    """
    rng = np.random.default_rng(n_clusters)
    centroids = rng.normal(size=(n_clusters, dimensions))
    cluster_ids = np.concatenate(
        [np.repeat(np.arange(n_clusters), 4), np.zeros(crowd, int)]
    )
    noise_scale = rng.uniform(0.02, 0.2, size=(len(cluster_ids), 1))
    vectors = centroids[cluster_ids] + noise_scale * rng.normal(
        size=(len(cluster_ids), dimensions)
    )
    labels = (cluster_ids + (rng.random(len(cluster_ids)) < 0.1)) % 3
    return np.vstack([vectors, vectors[:40]]).astype(np.float32), np.append(
        labels, labels[:40]
    )


def table(spark, vectors, labels):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), EMBEDDINGS_SCHEMA)


def brute_force_duplicates(vectors, labels):
    unit_vectors = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = label_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, degree, components[n], components[n] == n)
        for n, degree in enumerate(adjacency.sum(1).tolist())
    ]


def test_default_probes_have_high_recall_and_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_LIST", 32)
    vectors, labels = generate_vector_clusters(800)
    expected = np.array([row[1] for row in brute_force_duplicates(vectors, labels)])
    result = near_duplicate_vectors(
        table(spark, vectors, labels), sample_values=32 * 1000
    )
    actual = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 1000


def test_exhaustive_probing_is_exact_across_tiles_and_dense_clusters(
    spark, monkeypatch, small_keys_are_hot
):
    monkeypatch.setattr(embedding_dedup, "TILE_MEMBERS", 20)
    monkeypatch.setattr(embedding_dedup, "TILE_QUERIES", 50)
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 500)
    vectors, labels = generate_vector_clusters(150, crowd=300)
    result = near_duplicate_vectors(table(spark, vectors, labels), recall=1)
    assert collect_sorted_rows(result, "*") == sort_rows(
        brute_force_duplicates(vectors, labels)
    )


def test_dense_cluster_gets_dedicated_inverted_list_and_skips_probing():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 32))
    vectors[::3] = vectors[0] + 0.03 * rng.normal(size=(300, 32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    index = Quantizer.fit(unit_vectors, lists=8, radius=0.2, recall=0.99)
    list_ids, probes = index.route(unit_vectors)
    assert set(list_ids[::3]) == {index.first_tight} and not probes[::3].any()

    members = unit_vectors[list_ids == 0]
    candidate_mask = index.shortlist(
        members, 0, *index.encode(members, list_ids[list_ids == 0])
    )
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.1


@pytest.mark.parametrize("element", ["float", "double"])
def test_invalid_or_incompatible_vectors_have_no_matches(spark, element):
    unit_x = [1.0, 0.0]
    nan = float("nan")
    infinity = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -infinity],
    ] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, unit_x, None),
        (31, unit_x, None),
        (32, unit_x, 1),
        (33, [1.0, 0.0, 0.0], 0),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, unit_x, 0),
        (2, [3e30, 1e28], 0),
        (2, [3e30, 1e28], 0),
        (None, unit_x, 0),
    ]
    rows += [(40, [1.0] * 40, 0), (41, [2.0] * 40, 0)]
    expected_duplicates = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, False),
    ]
    expected_duplicates += [(40, 1, 40, True), (41, 1, 40, False)]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA.replace("float", element))
    )
    assert collect_sorted_rows(near_duplicate_vectors(embeddings), "*") == sort_rows(
        expected_singletons + expected_duplicates
    )
