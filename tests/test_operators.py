"""Operator tests against pure Python references on skewed data (one key has a third of the rows)."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from tests.compare import find_connected_components, collect_sorted_tuples
from veilmart.operators import bloom
from veilmart.operators.components import connected_components
from veilmart.operators.dedupe import first_per_key, last_per_key
from veilmart.operators.joins import join_null_safe, salted_join
from veilmart.operators.quota import fill_quota
from veilmart.operators.ranking import collect_top_n, filter_top_ranks
from veilmart.operators.running import with_prefix_max
from veilmart.operators.skew import find_hot_keys, is_hot, hot_keys_from_counts
from veilmart.operators.versions import build_scd2_versions


def make_skewed_df(spark, num_rows):
    row_id = col("id")
    key = when(row_id % 3 == 0, -7).when(row_id % 10 != 1, row_id % (num_rows // 5))
    return spark.range(num_rows).select(key.alias("key"), row_id.alias("n"))


def test_only_the_skewed_key_is_detected_as_hot(spark):
    skewed_df = make_skewed_df(spark, 150_000)
    for hot_keys in (
        find_hot_keys(skewed_df, ["key"]),
        hot_keys_from_counts(skewed_df.groupBy("key").count(), ["key"], "count"),
    ):
        assert collect_sorted_tuples(
            skewed_df.filter(is_hot(["key"], hot_keys)).select("key").distinct()
        ) == [(-7,)]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_keys_are_hot, how, null_safe):
    skewed_df = make_skewed_df(spark, 300)
    lookup_df = spark.createDataFrame(
        [(-7, "hot"), (2, "cold"), (None, "null")], "key long, v string"
    )
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    if null_safe:
        unsalted_df = join_null_safe(skewed_df, lookup_df, ["key"], how)
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], how, spread_by="n", null_safe=null_safe
    )
    assert salted_df.columns == unsalted_df.columns
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(unsalted_df)


def test_salting_distributes_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = make_skewed_df(spark, 150_000)
    joined_df = salted_join(
        skewed_df, spark.range(100).toDF("key"), ["key"], "left", spread_by="n"
    )
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter("key = -7")
    partition_sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 10_000


def test_first_and_last_per_key_preserve_entire_rows(spark):
    rows = [
        (1, 2, "b"),
        (1, 1, None),
        (1, 1, None),
        (1, 3, "a"),
        (None, 5, "x"),
        (None, 4, "y"),
    ]
    rows = spark.createDataFrame(rows, "key long, n long, value string")
    first_rows_df = first_per_key(rows, ["key"], ["n"], count("*").alias("rows"))
    assert collect_sorted_tuples(first_rows_df) == [(1, 1, None, 4), (None, 4, "y", 2)]
    assert collect_sorted_tuples(last_per_key(rows, ["key"], ["n"])) == [
        (1, 3, "a"),
        (None, 5, "x"),
    ]


def test_top_ranks_keeps_ties_and_top_n_breaks_ties(spark):
    counts = [("b", 5), (None, 5), ("a", 5), ("c", 4), ("d", 3), ("e", 2), ("f", None)]
    counts_df = spark.createDataFrame(counts, "label string, n long").withColumn(
        "group", lit("x")
    )
    expected = [("a", 1), ("b", 1), ("c", 2), ("d", 3), (None, 1)]
    for group_cols in ([], ["group"]):
        assert (
            collect_sorted_tuples(
                filter_top_ranks(counts_df, "n", 3, group_cols), "label", "rank"
            )
            == expected
        )
        assert filter_top_ranks(counts_df, "n", 10, group_cols).count() == 6
        top_entries = collect_top_n(counts_df, "label", "n", 4, group_cols).first().top
        assert [entry.label for entry in top_entries] == ["a", "b", None, "c"]


def test_quotas_are_filled_in_order_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([7, None, rng.randrange(20)]), n, rng.randrange(4))
        for n in range(300)
    ]
    quota_used, expected = Counter(), []
    for group, n, size in rows:
        if allocated := min(size, 25 - quota_used[group]):
            expected.append((n, allocated))
        quota_used[group] += allocated
    allocated_df = fill_quota(
        spark.createDataFrame(rows, "group long, n long, size long"),
        group=["group"],
        order=["n"],
        block=shiftright("n", 4),
        size=col("size"),
        set_quota=lambda groups_df: groups_df.withColumn("quota", lit(25)),
    )
    assert collect_sorted_tuples(allocated_df, "n", "taken") == expected


@pytest.mark.parametrize("states", [["a"], ["a"] * 30 + ["b"], ["a", "b", None]])
def test_scd2_versions_are_merged_across_slices(spark, small_keys_are_hot, states):
    rng = random.Random(2)
    keys = [7] * 20 + [9] * 10 + list(range(30))
    events = [
        (rng.choice(keys), rng.randrange(20), n, rng.choice(states)) for n in range(600)
    ]
    expected = []
    for key, key_events in groupby(sorted(events), key=lambda event: event[0]):
        state_runs = [
            list(run) for _, run in groupby(key_events, key=lambda event: event[3])
        ]
        end_times = [run[0][1] for run in state_runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(state_runs, end_times), start=1):
            expected.append((key, version, run[0][3], run[0][1], end_time, len(run)))
    events_with_duplicates = events + events[:50] + events[:1] * 200
    events_df = spark.createDataFrame(
        events_with_duplicates, "key long, time long, n long, value string"
    )
    assert (
        collect_sorted_tuples(
            build_scd2_versions(events_df, "key", "time", "n", ["value"])
        )
        == expected
    )


def test_prefix_max_propagates_across_blocks_at_every_level(spark):
    rng = random.Random(3)
    unique_positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 14, 32, 50, 63)
        for _ in range(60)
    }
    positions = sorted(unique_positions)
    values = [rng.randrange(index + 1) for index in range(len(positions))]
    df = spark.createDataFrame(
        list(zip(positions, values)), "position long, value long"
    )
    expected = list(zip(positions, [None, *accumulate(values, max)]))
    assert (
        collect_sorted_tuples(
            with_prefix_max(df, "position", "value", "high"), "position", "high"
        )
        == expected
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1)],
        [(n, n + 1) for n in range(300)] + [(-5, -6), (-6, -5)],
        [(0, n) for n in range(1, 99)] + [(n, n * 7 % 300) for n in range(90, 200)],
    ],
    ids=["loop", "chain", "hub"],
)
def test_connected_components_match_union_find(spark, small_keys_are_hot, edges):
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members_by_component = {}
    for vertex, component in labels_df.collect():
        members_by_component.setdefault(component, []).append(vertex)
    assert all(
        component in members for component, members in members_by_component.items()
    )
    expected = find_connected_components((a, b) for a, b in edges if a != b)
    assert sorted(map(sorted, members_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-20_000, 20_000).select(
        (col("id") * 2**40).alias("key"), "id"
    )
    word_count = bloom.required_word_count(20_000)
    bloom_filter = bloom.build_filter(keys_df.filter("id % 2 = 0"), "key", word_count)
    probed_df = bloom.probe_filter(keys_df, "key", bloom_filter, word_count, "maybe")
    hits_by_membership = dict(
        probed_df.groupBy(col("id") % 2 == 0).agg(count_if("maybe")).collect()
    )
    assert hits_by_membership[True] == 20_000
    assert hits_by_membership[False] < 200
