import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import queries
from veilmart.llm.sharding import ShardTree, assign_shards, write_shards

NUM_KEYS = 30_000


def get_shard_assignments(spark, tree):
    assigned_df = tree.place(spark.range(NUM_KEYS), "id", "shard").orderBy("id")
    return assigned_df.toArrow()["shard"].to_pylist()


def assert_proportional_to_weights(shards, weights):
    counts = Counter(shards)
    total_weight = sum(weights.values())
    assert counts.keys() == weights.keys()
    for shard, weight in weights.items():
        expected = NUM_KEYS * weight / total_weight
        assert abs(counts[shard] - expected) <= 4.5 * expected**0.5


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("count", [1, 4, 11, 12, 17, 25])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, count):
    before = get_shard_assignments(spark, ShardTree(count))
    after = get_shard_assignments(spark, ShardTree(count).grown())
    assert all(new in (old, count) for old, new in zip(before, after))
    assert_proportional_to_weights(before, dict.fromkeys(range(count), 1))
    assert_proportional_to_weights(after, dict.fromkeys(range(count + 1), 1))


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    before = get_shard_assignments(spark, ShardTree(24))
    after = get_shard_assignments(spark, ShardTree(24, weights={5: 3}))
    assert_proportional_to_weights(after, dict.fromkeys(range(24), 1) | {5: 3})
    for old, new in set(zip(before, after)) - {(shard, shard) for shard in range(24)}:
        subtree_size = next(size for size in (12, 4, 1) if old // size != new // size)
        assert new // subtree_size == 5 // subtree_size


def test_retiring_shards_reassigns_only_their_rows(spark):
    retired = frozenset({2, 12, 13, 14, 15})
    before = get_shard_assignments(spark, ShardTree(24))
    after = get_shard_assignments(spark, ShardTree(24, retired=retired))
    assert all(old == new or old in retired for old, new in zip(before, after))
    assert_proportional_to_weights(after, dict.fromkeys(set(range(24)) - retired, 1))


def test_edge_case_rows_get_sizes_checksums_and_slots_without_python_udfs(
    spark, dataset
):
    rows = make_edge_case_rows() + [(doc_id, "same") for doc_id in range(500)]
    assigned_df = queries.shard_placement(
        spark, dataset(documents=documents(spark, rows))
    )
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    actual = assigned_df.collect()
    assert sort_rows(tuple(row)[:4] for row in actual) == sort_rows(expected)
    assert all(row.grown_shard in (row.shard, 24) for row in actual)
    assert_contiguous_slots(actual)
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan
    )


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    output_dir = str(tmp_path / "shards")
    write_shards(assign_shards(docs, ShardTree(3)), output_dir, rows_per_file=2)
    written_df = spark.read.parquet(output_dir)
    assert collect_sorted_rows(written_df, "row.*") == collect_sorted_rows(docs, "*")
    assert_contiguous_slots(written_df.select("shard", "slot").collect())


@pytest.mark.parametrize(
    "bad", [{"shards": 0}, {"weights": {0: 0}}, {"retired": frozenset({0})}]
)
def test_rejects_tree_without_usable_shards(bad):
    with pytest.raises(ValueError):
        ShardTree(**{"shards": 1} | bad)
