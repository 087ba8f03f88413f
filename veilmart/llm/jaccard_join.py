"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets are deduplicated into one vertex. Vertices are indexed by
their prefix signatures (see ``shingles``), and any two that share a signature are a candidate pair.
A cluster of near-duplicates would yield quadratically many candidates, so there are two passes:

1. Compare each vertex with the pivot (most representative vertex) of each of its buckets. This
   connects a cluster with a linear number of comparisons.
2. Compare all remaining pairs whose vertices are still in different groups. An edge within a group
   cannot change the connected components, so the result is exact.

Candidates are pruned by a size and position filter, then by a bitmap filter, and are finally
verified against the words of both texts. Pairs in a dense bucket are never enumerated: its texts
are split into bounded-size tiles, each verified in bulk and emitting at most one edge per text.
"""

import math
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from veilmart.llm.arrays import make_text_udf
from veilmart.llm.corpus import text_bytes
from veilmart.llm.graph import smallest_reachable, union_components
from veilmart.llm.shingles import (
    PROFILE_SCHEMA,
    ShingleProfiler,
    compute_frequency_levels,
    count_shared_shingles,
    shingle_set,
)
from veilmart.llm.tiles import with_tiles
from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.storage import leaves_only_result, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A bucket is dense (``crowded``) if it has more than this many vertices of similar size.
CROWD = 16
# Approximate maximum number of shingles per tile side. Each text counts as at least 200.
TILE_SHINGLES = 200_000

_POSTING = ("vertex", "size", "reach")


@leaves_only_result
def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct ``width``-word n-grams, or one shingle of all its words if it is shorter. Two documents
    match if the Jaccard similarity of their sets is at least ``threshold``, and groups are the
    connected components of the matches. Set size and equality are based on 60-bit shingle hashes.

    Null texts and texts without words match nothing. Neither do rows with a null id, which get a
    null ``component_id``. Rows that share an id are treated as one document with all their matches.
    """
    texts = _select_texts(docs)
    similarity = _as_fraction(threshold)
    profiles = _build_profiles(texts, width, similarity)
    sets = _deduplicate_sets(profiles)
    postings = _shared_postings(sets, similarity)

    pivot_pairs = _plausible(_generate_pivot_pairs(postings), sets, similarity)
    best_pivots = pivot_pairs.groupBy("a").agg(
        F.min(struct("rank", "b"))["b"].alias("b")
    )
    edges = _verified(materialize(best_pivots, "pairs"), None, texts, width, similarity)

    unresolved, hot = _find_unresolved_buckets(
        postings, smallest_reachable(edges), similarity
    )
    pairs = _plausible(
        _generate_cross_group_pairs(unresolved.filter("NOT crowded"), hot),
        sets,
        similarity,
    )
    dense_tiles = _tile_dense_buckets(unresolved.filter("crowded"))
    edges = edges.unionByName(_verified(pairs, dense_tiles, texts, width, similarity))

    groups = smallest_reachable(
        edges.unionByName(_link_exact_duplicates(profiles, sets))
    )
    return profiles.join(groups, col("doc_id") == col("vertex"), "left").select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


@leaves_only_result
def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY
) -> DataFrame:
    """Return the full similarity join as ids ``a`` and ``b``; ``copies`` flags identical sets.

    An exact duplicate is paired only with its canonical id (the smallest with the same set), as
    ``b``. Each match between canonical ids appears once, with ``a < b``. Tokenization, nulls and
    duplicate ids follow ``near_duplicate_groups``, which is much cheaper if only groups are needed.
    """
    texts = _select_texts(docs)
    similarity = _as_fraction(threshold)
    profiles = _build_profiles(texts, width, similarity)
    sets = _deduplicate_sets(profiles)

    no_groups = sets.select("vertex", col("vertex").alias("component")).limit(0)
    entries, hot = _find_unresolved_buckets(
        _shared_postings(sets, similarity), no_groups, similarity
    )
    pairs = _plausible(
        _generate_cross_group_pairs(entries.filter("NOT crowded"), hot),
        sets,
        similarity,
    )
    dense_tiles = _tile_dense_buckets(entries.filter("crowded"))
    edges = _verified(
        pairs, dense_tiles, texts, width, similarity, spanning=False
    ).distinct()
    duplicates = _link_exact_duplicates(profiles, sets).distinct()
    return edges.withColumn("copies", lit(False)).union(
        duplicates.withColumn("copies", lit(True))
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))


def _as_fraction(threshold: float) -> Fraction:
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _build_profiles(texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    if width < 1:
        raise ValueError("width must be positive")
    profiler = ShingleProfiler(
        compute_frequency_levels(texts, width), width, similarity
    )
    broadcast_profiler = texts.sparkSession.sparkContext.broadcast(profiler)
    profile_udf = make_text_udf(
        lambda chunk: broadcast_profiler.value.profiles(chunk), PROFILE_SCHEMA
    )
    profiles = texts.select("doc_id", profile_udf("data").alias("profile"))
    return materialize(profiles.select("doc_id", "profile.*"), "profiles")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one profile per distinct non-empty set, with its minimum non-null id as ``vertex``."""
    valid_profiles = profiles.filter(col("doc_id").isNotNull() & (col("size") > 0))
    sets = valid_profiles.groupBy("digest").agg(
        F.min("doc_id").alias("vertex"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in ("size", "rare", "prefix", "bitmap")],
    )
    return materialize(sets, "sets")


def _link_exact_duplicates(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    duplicated_sets = sets.filter(col("copies") > 1).select(
        "digest", "vertex", "copies"
    )
    hot = skew.hot_keys_from_counts(duplicated_sets, ["digest"], "copies")
    doc_digests = profiles.select("doc_id", "digest")
    duplicates = salted_join(
        doc_digests, duplicated_sets, ["digest"], spread_by="doc_id", hot=hot
    )
    edges = duplicates.select(col("doc_id").alias("a"), col("vertex").alias("b"))
    return materialize(edges.filter(col("a") != col("b")), "copies")


@leaves_only_result
def _shared_postings(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the postings that may have a match, each with its bucket's ``pivot`` and ``count``.

    ``reach`` is the maximum size of a matching set for which this is the first shared signature,
    since that set must lack all earlier rare shingles. The pivot is the vertex with the lowest
    fraction of rare shingles, which among near-duplicates indicates the least modified one.
    """
    numerator, denominator = similarity.as_integer_ratio()
    num_missing = least("place", "rare").cast("long")
    max_match_size = floor(
        (
            col("size").cast("long") * denominator
            - num_missing * (numerator + denominator)
        )
        / numerator
    )
    entries = sets.select("*", posexplode("prefix").alias("place", "signature"))
    rank = (col("rare") / col("size") * 1000).cast("short")
    ranked = entries.withColumns({"reach": max_match_size, "rank": rank})
    postings = ranked.select("signature", *_POSTING, "rank")

    # Most signatures occur only once, so count them first without shuffling the other columns.
    counts = materialize(
        entries.groupBy("signature").count().filter(col("count") > 1), "counts"
    )
    hot = skew.hot_keys_from_counts(counts, ["signature"], "count")
    join_on_signature = partial(
        salted_join, keys=["signature"], spread_by="vertex", hot=hot
    )
    postings = materialize(join_on_signature(postings, counts), "postings")

    buckets = postings.groupBy("signature").agg(
        F.min(struct("rank", *_POSTING)).alias("pivot"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    within_size_bounds = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    with_pivots = join_on_signature(postings, buckets).filter(within_size_bounds)
    return with_pivots.select("signature", *_POSTING, "pivot", "count")


def _generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    candidates = postings.filter(
        _passes_size_filter("pivot") & (col("vertex") != col("pivot.vertex"))
    )
    return candidates.select("vertex", "pivot.vertex", "pivot.rank").toDF(
        "a", "b", "rank"
    )


def _find_unresolved_buckets(
    postings: DataFrame, groups: DataFrame, similarity: Fraction
) -> tuple[DataFrame, list[int]]:
    """Return the entries of buckets that still span multiple groups, and their hot keys.

    Each entry has its ``group`` and an ``outside`` flag, set if that is not the pivot's group.
    """
    labelled = postings.join(groups, "vertex", "left").select(
        *("signature", "count", *_POSTING),
        coalesce("component", "vertex").alias("group"),
        col("pivot.vertex").alias("pivot"),
    )
    labelled = materialize(labelled, "grouped-postings")

    size_class = floor(log("size") / math.log(1.01 / similarity)).cast("int")
    num_size_classes = bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), size_class))
    )
    pivot_group = F.min(when(col("vertex") == col("pivot"), col("group")))
    buckets = labelled.groupBy("signature").agg(
        coalesce(pivot_group, F.min("group")).alias("main"),
        (count("*") > CROWD * num_size_classes).alias("crowded"),
        (F.min("group") != F.max("group")).alias("mixed"),
        F.max("count").alias("count"),
    )
    mixed_buckets = materialize(buckets.filter("mixed"), "mixed-buckets")
    hot = skew.hot_keys_from_counts(mixed_buckets, ["signature"], "count")
    entries = salted_join(
        labelled.drop("count"),
        mixed_buckets,
        ["signature"],
        spread_by="vertex",
        hot=hot,
    )
    entries = entries.withColumn("outside", col("group") != col("main"))
    return materialize(entries.drop("count", "mixed"), "unsettled"), hot


def _generate_cross_group_pairs(entries: DataFrame, hot: list[int]) -> DataFrame:
    """Return candidate pairs from different groups, with at least one side flagged ``outside``."""
    other = struct(*_POSTING, "group").alias("other")
    outside_entries = entries.filter("outside").select("signature", other)
    is_canonical_order = ~col("outside") | (col("group") < col("other.group"))
    joined = salted_join(
        entries, outside_entries, ["signature"], spread_by="vertex", hot=hot
    )
    endpoints = ("vertex", "other.vertex")
    pairs = joined.filter(is_canonical_order & _passes_size_filter("other"))
    return pairs.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))


def _tile_dense_buckets(entries: DataFrame) -> DataFrame | None:
    """Split dense buckets into tiles, merging those with the same pivot as they largely overlap."""
    if entries.isEmpty():
        return None
    dense_vertices = entries.groupBy("pivot", "vertex").agg(
        F.max("size").alias("size"),
        lit(True).alias("is_member"),
        F.max("outside").alias("is_query"),
    )
    weight = greatest("size", lit(200))
    dense_vertices = materialize(dense_vertices, "crowds")
    return with_tiles(dense_vertices, ["pivot"], weight, TILE_SHINGLES, TILE_SHINGLES)


def _passes_size_filter(other: str) -> Column:
    return (col(f"{other}.size") <= col("reach")) & (
        col("size") <= col(f"{other}.reach")
    )


@leaves_only_result
def _plausible(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Deduplicate pairs and drop those whose bitmap Hamming distance rules out a match."""
    numerator, denominator = similarity.as_integer_ratio()
    bitmaps = sets.select("vertex", struct("size", "bitmap"))
    with_bitmaps = _join_vertex_values(
        materialize(pairs.distinct(), "candidates"), bitmaps
    )
    total_size = col("of_a.size").cast("long") + col("of_b.size")
    distance = _hamming_distance(col("of_a.bitmap"), col("of_b.bitmap"))
    within_bound = distance * (denominator + numerator) <= total_size * (
        denominator - numerator
    )
    return with_bitmaps.filter(within_bound).select(pairs.columns)


def _hamming_distance(a: Column, b: Column) -> Column:
    """Count differing bits. A bitmap twice as long as the other is first XOR-folded in half."""
    num_words = least(size(a), size(b))

    def add_word_distance(acc: Column, index: Column) -> Column:
        upper_word = coalesce(
            get(a, index + num_words), get(b, index + num_words), lit(0)
        )
        return acc + bit_count(
            get(a, index).bitwiseXOR(get(b, index)).bitwiseXOR(upper_word)
        )

    return aggregate(
        sequence(lit(0), num_words - 1), lit(0).cast("long"), add_word_distance
    )


@leaves_only_result
def _verified(
    pairs: DataFrame,
    crowds: DataFrame | None,
    texts: DataFrame,
    width: int,
    similarity: Fraction,
    spanning: bool = True,
) -> DataFrame:
    """Return the verified edges from the materialized ``pairs`` and the tiles in ``crowds``.

    If ``spanning`` is set, each tile emits only enough edges to preserve its connected components.
    """
    pairs = pairs.select("a", "b")
    if crowds is None and pairs.isEmpty():
        return pairs

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, width, similarity, spanning)

    def are_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        # After the join, pairs with the same second text are adjacent, so one cache entry suffices.
        cached_shingle_set = lru_cache(1)(shingle_set)
        matches = []
        for text_a, text_b in zip(texts_a, texts_b):
            a = shingle_set(text_a.as_py(), width)
            b = cached_shingle_set(text_b.as_py(), width)
            overlap = len(a & b)
            matches.append(
                overlap > 0 and overlap >= similarity * (len(a) + len(b) - overlap)
            )
        return pa.array(matches, pa.bool_())

    candidate_ids = pairs.select(explode(array("a", "b")).alias("vertex"))
    if crowds is not None:
        candidate_ids = candidate_ids.union(crowds.select("vertex"))
    candidate_texts = texts.toDF("vertex", "data").join(
        candidate_ids.distinct(), "vertex", "left_semi"
    )
    candidate_texts = materialize(candidate_texts.distinct(), "texts")

    is_similar = arrow_udf(are_similar, "boolean")("of_a", "of_b")
    edges = (
        _join_vertex_values(pairs, candidate_texts).filter(is_similar).select("a", "b")
    )
    if crowds is None:
        return edges
    tiles = crowds.join(candidate_texts, "vertex").groupBy("pivot", "tile")
    return edges.union(tiles.applyInArrow(find_tile_edges, "a long, b long"))


def _find_edges_in_tile(
    tile: pa.Table, width: int, similarity: Fraction, spanning: bool
) -> pa.Table:
    numerator, denominator = similarity.as_integer_ratio()
    queries, members = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_query", "is_member")
    )
    sizes, overlaps = count_shared_shingles(
        tile["data"].to_pylist(), width, queries, members
    )
    union_sizes = sizes[queries, None] + sizes[members] - overlaps
    rows, columns = np.nonzero(
        (overlaps > 0) & (overlaps * denominator >= union_sizes * numerator)
    )
    ids = tile["vertex"].to_numpy()
    a = queries[rows]
    b = members[columns]
    a, b = (
        (ids, ids[union_components(np.arange(len(ids)), a, b)])
        if spanning
        else (ids[a], ids[b])
    )
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).filter(a != b)


def _join_vertex_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join (vertex, value) rows to both sides of materialized pairs, as ``of_a`` and ``of_b``."""
    hot_vertices = []
    if skew.may_have_hot_keys(pairs.count()):
        degrees = (
            pairs.select(explode(array("a", "b")).alias("end")).groupBy("end").count()
        )
        hot_vertices = skew.hot_keys_from_counts(degrees, ["end"], "count")
    for key, other_key in (("a", "b"), ("b", "a")):
        pairs = salted_join(
            pairs,
            values.toDF(key, f"of_{key}"),
            [key],
            spread_by=other_key,
            hot=hot_vertices,
        )
    return pairs
