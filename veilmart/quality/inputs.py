"""Define and validate the constraints that jobs assume for their input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from veilmart.functions.numbers import sum_or_zero
from veilmart.operators.reshape import any_of, union_by_name


@dataclass(frozen=True)
class TableConstraints:
    """A table's key, its other non-nullable columns, and whether exact duplicates are allowed."""

    key: tuple[str, ...]
    filled: tuple[str, ...] = ()
    copies: bool = False


TABLE_CONSTRAINTS = {
    "fetch_runs": TableConstraints(("run_id",), ("started_at",)),
    "api_responses": TableConstraints(
        ("run_id", "page_no", "attempt"), ("requested_at",), copies=True
    ),
    "raw_persons": TableConstraints(("seq",), ("load_id", "fetched_at"), copies=True),
    "persons": TableConstraints(("id",)),
    "match_labels": TableConstraints(("pair_id",), ("seq_a", "seq_b")),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("api_responses", "run_id", "fetch_runs"),
    ("match_labels", "seq_a", "raw_persons"),
    ("match_labels", "seq_b", "raw_persons"),
)

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the input tables and return one row per table and test with a ``failures`` count.

    ``not_null`` counts rows, ``unique`` counts duplicate keys, and ``copies_agree`` counts keys
    with conflicting rows. Job results are undefined if any of these three fails.
    ``known_<column>`` counts orphaned foreign key values, which the jobs ignore.
    """
    table_results = [
        _check_table_constraints(name, tables[name], spec)
        for name, spec in TABLE_CONSTRAINTS.items()
    ]
    fk_results = [
        _check_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS
    ]
    return union_by_name(table_results + fk_results).withColumn(
        "passed", col("failures") == 0
    )


def _check_table_constraints(
    name: str, df: DataFrame, spec: TableConstraints
) -> DataFrame:
    has_null = any_of(isnull(column) for column in spec.key + spec.filled)
    # Compare rows by hash to avoid shuffling payloads. JSON keeps each value tied to its column.
    row_hash = xxhash64(to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS))
    hashed_df = df.select(
        *spec.key, has_null.alias("has_null"), row_hash.alias("digest")
    )
    if spec.copies:
        key_test = "copies_agree"
        is_violation = F.min("digest") != F.max("digest")
    else:
        key_test = "unique"
        is_violation = count("*") > 1
    return (
        hashed_df.groupBy(*spec.key)
        .agg(count_if("has_null").alias("nulls"), is_violation.alias("broken"))
        .agg(
            sum_or_zero(col("nulls")).alias("not_null"),
            count_if("broken").alias(key_test),
        )
        .unpivot(
            lit(name).alias("table_name"),
            ["not_null", key_test],
            "test_name",
            "failures",
        )
    )


def _check_foreign_key(
    tables: Mapping[str, DataFrame], child: str, column: str, parent: str
) -> DataFrame:
    # Either side may have hot keys; partial aggregation reduces them before the single shuffle.
    child_keys_df = tables[child].select(column, lit(False)).dropna()
    parent_keys_df = tables[parent].select(*TABLE_CONSTRAINTS[parent].key, lit(True))
    by_key = child_keys_df.union(parent_keys_df).toDF("value", "known").groupBy("value")
    orphans_df = by_key.agg(bool_or("known").alias("known")).filter(~col("known"))
    return orphans_df.agg(
        lit(child).alias("table_name"),
        lit(f"known_{column}").alias("test_name"),
        count("*").alias("failures"),
    )
