"""Assign documents to shards by weighted rendezvous hashing over a region/rack/shard tree.

At each level, every child draws an exponential arrival time from a hash of the key, with its weight
as the rate, and the earliest is selected (CRUSH; Weil et al., 2006). Draws are independent, so a
weight change only moves rows into or out of the subtrees whose weight changed.

In a standard tree, adding a shard increases the weight of its rack and region, which also moves
rows to the existing shards there. Here, vacant shard positions keep their weight, and a subtree
with vacancies is delayed by the gap between its earliest active position and its earliest position
overall. The exponential distribution is memoryless, so each shard's selection probability remains
exactly proportional to its weight. Adding a shard only moves rows into that shard, and retiring one
only moves its own rows.

Placement uses only column expressions and needs no lookup table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from veilmart.llm.numbering import with_shuffled_offsets

_SHARD, _RACK, _REGION = range(3)


@dataclass(frozen=True)
class ShardTree:
    """Topology of shards 0 to ``shards - 1``, assigned to racks and regions in id order.

    Each shard has weight 1 unless overridden in ``weights``. Shards in ``retired`` receive no rows.
    """

    shards: int
    shards_per_rack: int = 4
    racks_per_region: int = 3
    weights: Mapping[int, float] = field(default_factory=dict)
    retired: frozenset[int] = frozenset()

    def __post_init__(self) -> None:
        if min(self.shards, self.shards_per_rack, self.racks_per_region) < 1:
            raise ValueError(
                "a tree needs at least one shard, shard per rack and rack per region"
            )
        if min(self.weights.values(), default=1) <= 0:
            raise ValueError("weights must be positive; retire a shard to empty it")
        if all(shard in self.retired for shard in range(self.shards)):
            raise ValueError("at least one shard must be in use")

    def grown(self, extra_shards: int = 1) -> ShardTree:
        """Return a tree with additional shards. Rows move only to the new shards."""
        return replace(self, shards=self.shards + extra_shards)

    def place(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the shard id for each row's ``key_col``. Null keys are valid."""
        num_regions = -(-self.shards // self._span(_REGION))
        df = df.withColumn(output_col, lit(0))
        for level, fanout in (
            (_REGION, num_regions),
            (_RACK, self.racks_per_region),
            (_SHARD, self.shards_per_rack),
        ):
            children = [col(output_col) * fanout + i for i in range(fanout)]
            delays = self._lags(key_col, level)
            arrival_times = [
                self._draw(key_col, level, node) + _lookup_node_value(node, delays, 0.0)
                for node in children
            ]
            earliest = array_min(arrays_zip(array(*arrival_times), array(*children)))
            # Keep this non-nullable, or a join on it would copy the whole expression into a filter.
            df = df.withColumn(output_col, coalesce(earliest["1"], lit(0)))
        return df

    def region_and_rack(self, shard_col: str) -> list[Column]:
        """Return a shard's ``region`` and ``rack`` columns. Rack ids are unique across regions."""
        return [
            floor(col(shard_col) / self._span(level)).cast("int").alias(name)
            for name, level in (("region", _REGION), ("rack", _RACK))
        ]

    def _span(self, level: int) -> int:
        """Return the number of shard positions under a node at ``level``."""
        return (1, self.shards_per_rack, self.shards_per_rack * self.racks_per_region)[
            level
        ]

    def _draw(self, key_col: str, level: int, node: Column) -> Column:
        """Return a node's arrival time, assuming all of its shard positions are active."""
        capacity = self._span(level)
        weights: dict[int, float] = {}
        for shard, weight in sorted(self.weights.items()):
            weights[shard // capacity] = (
                weights.get(shard // capacity, capacity) + weight - 1
            )
        rate = _lookup_node_value(
            node, {node_id: lit(w) for node_id, w in weights.items()}, float(capacity)
        )
        hash_bits = shiftrightunsigned(xxhash64(key_col, lit(level), node), 12)
        return -log((hash_bits + 0.5) / 2.0**52) / rate

    def _lags(self, key_col: str, level: int) -> dict[int, Column]:
        """Map each node with vacancies to the delay between it and its earliest active shard."""
        capacity = self._span(level)
        infinity = lit(float("inf"))
        unallocated = range(
            self.shards, self.shards + -self.shards % self._span(_REGION)
        )
        vacant = {*self.retired, *unallocated}
        if level == _SHARD:
            return dict.fromkeys(vacant, infinity)

        child_delays = self._lags(key_col, level - 1)
        fanout = capacity // self._span(level - 1)
        delays = {}
        for node in {shard // capacity for shard in vacant}:
            if vacant.issuperset(range(node * capacity, (node + 1) * capacity)):
                delays[node] = infinity
                continue
            children = range(node * fanout, (node + 1) * fanout)
            draws = [self._draw(key_col, level - 1, lit(child)) for child in children]
            delayed_draws = [
                draw + child_delays.get(child, 0.0)
                for child, draw in zip(children, draws)
            ]
            delays[node] = array_min(array(*delayed_draws)) - array_min(array(*draws))
        return delays


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Return each row as a ``row`` struct with its ``region``, ``rack``, ``shard`` and ``slot``.

    The shard depends only on the key and the tree. Slots number a shard's rows consecutively from
    0 in a deterministic pseudorandom order. Rows with equal or null keys share a shard and get
    adjacent slots in unspecified order.
    """
    keyed = df.select(struct("*").alias("row"), col(key_col).alias("key"))
    sharded = tree.place(keyed, "key", "shard")
    sort_hash = xxhash64("key", lit("slot"))
    numbered = with_shuffled_offsets(
        sharded, "shard", sort_hash, ["key"], lit(1), "slot"
    )
    return numbered.select("row", *tree.region_and_rack("shard"), "shard", "slot")


def write_shards(
    assignments: DataFrame, folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a new Parquet dataset partitioned by shard, with consecutive slots in each file."""
    partition_cols = ["region", "rack", "shard"]
    repartitioned = assignments.repartition("shard", floor(col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions(
        *partition_cols, "slot"
    ).write.partitionBy(*partition_cols)
    writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)


def _lookup_node_value(
    node: Column, overrides: Mapping[int, Column], default: float
) -> Column:
    """Build a CASE expression that returns the node's override, or ``default`` if it has none."""
    case_expr = when(lit(False), default)
    for node_id in sorted(overrides):
        case_expr = case_expr.when(node == node_id, overrides[node_id])
    return case_expr.otherwise(default)
