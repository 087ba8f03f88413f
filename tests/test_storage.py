"""Tests for atomic table writes and for materializing intermediate results to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql.functions import col

from tests.compare import read_all_parquet_files, collect_sorted_tuples
from veilmart.errors import LoadValidationError, MissingTableError
from veilmart.sources.dataset import read_location
from veilmart.sources.schemas import LONG, struct
from veilmart.storage import (
    changes,
    files,
    leaves_only_result,
    materialize,
    scratch_scope,
)
from veilmart.storage.keys import require_primary_key
from veilmart.storage.scratch import shared_folder

SCHEMA = struct(id=LONG, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(workspace):
    return workspace.table("things", SCHEMA, key=["id"])


@pytest.mark.parametrize("keys", [[(1, 1), (1, 1)], [(1, None)]])
def test_rejects_duplicate_or_partially_null_primary_key(rows, keys):
    with pytest.raises(LoadValidationError):
        require_primary_key(rows(*keys), SCHEMA.names)


def test_create_table_is_idempotent(table, rows):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.create().read().schema == SCHEMA
    table.append(rows((1, 10)))
    assert collect_sorted_tuples(table.create().read()) == [(1, 10)]


@pytest.mark.parametrize(
    "bad", [(1, 11), (2, 21), (None, 30)], ids=["stored", "twice", "null"]
)
def test_key_violation_rejects_entire_append(table, rows, bad):
    table.append(rows((1, 10)))
    with pytest.raises(LoadValidationError):
        table.append(rows((2, 20), bad))
    assert collect_sorted_tuples(table.read()) == [(1, 10)]


def test_failed_replace_preserves_existing_data(spark, table, rows):
    table.replace(rows((1, 10)))
    with pytest.raises(LoadValidationError):
        table.replace(rows((2, 20), (2, 21)))
    with pytest.raises(NumberFormatException):
        table.replace(
            spark.range(3).selectExpr("id", "bigint(concat('x', id)) AS value")
        )
    assert collect_sorted_tuples(table.read()) == [(1, 10)]


def test_table_is_plain_parquet_with_no_stale_rows_after_replace(
    spark, workspace, table, rows
):
    table.replace(rows((1, 10)))
    for unmanaged_file in ("things/_SUCCESS", "things/notes.txt", "notes.txt"):
        Path(workspace.path(unmanaged_file)).touch()
    table.append(rows((2, 20)))
    table.replace(table.read().selectExpr("id", "value + 1 AS value"))
    assert collect_sorted_tuples(read_all_parquet_files(spark, workspace.root)) == [
        (1, 11),
        (2, 21),
    ]
    table.drop()
    assert not table.exists() and workspace.leftovers() == []
    assert len(list(Path(workspace.root).rglob("notes.txt"))) == 2


def test_replace_backs_up_files_from_previous_run(spark, workspace, table, rows):
    rows((1, 10)).write.parquet(table.path)
    table.replace(rows((2, 20)))
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [(2, 20)]
    assert collect_sorted_tuples(spark.read.parquet(*workspace.leftovers())) == [
        (1, 10)
    ]


@pytest.mark.parametrize("halfway, expected", [(False, (1, 10)), (True, (2, 20))])
def test_interrupted_write_is_atomic(
    spark, workspace, table, rows, stop_before_publishing, halfway, expected
):
    table.replace(rows((1, 10)))
    stop_before_publishing("things", halfway)
    with pytest.raises(InterruptedError):
        table.replace(rows((2, 20)))
    assert collect_sorted_tuples(workspace.table("things").read()) == [expected]
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [expected]


def test_replace_allows_schema_change_without_declared_schema(workspace, rows):
    workspace.table("loose").replace(rows((1, 10)))
    workspace.table("loose").replace(rows((2, 20)).selectExpr("id", "true AS flag"))
    assert collect_sorted_tuples(workspace.table("loose").read()) == [(2, True)]


def test_append_to_copy_does_not_modify_original(spark, table, rows, tmp_path):
    original = tmp_path / "original"
    rows((1, 10)).write.parquet(str(original))
    original_files = sorted(original.iterdir())
    table.create(copy_of=str(original)).append(rows((2, 20)))
    assert collect_sorted_tuples(read_location(spark, table.path, SCHEMA)) == [
        (1, 10),
        (2, 20),
    ]
    assert collect_sorted_tuples(read_location(spark, str(original), SCHEMA)) == [
        (1, 10)
    ]
    assert sorted(original.iterdir()) == original_files


def test_upsert_and_delete_rewrite_only_affected_files(table, rows):
    table.append(rows((1, 10), (2, 20)))
    unaffected_files = set(table.append(rows((3, 30), (4, 40))).inputFiles())
    for _ in range(2):
        changes.put(table, rows((2, 21), (9, 90)))
    changes.delete_matching(table, rows((1, None), (7, None)), ["id"])
    changes.delete_where(table, col("value") == 90)
    assert collect_sorted_tuples(table.read()) == [(2, 21), (3, 30), (4, 40)]
    assert unaffected_files < set(table.read().inputFiles())


def test_filter_by_keys_handles_more_ranges_than_pushdown_limit(rows):
    keys = [-(2**63), -7, 0, 2**63 - 1, *(3**power for power in range(39))]
    stored = rows(*[(key, 0) for key in (*keys, 5, None)])
    matched = changes.filter_by_keys(
        stored, rows(*[(key, 1) for key in (*keys, 6, None)]), ["id"]
    )
    assert collect_sorted_tuples(matched, "id") == [(key,) for key in sorted(keys)]


def test_operator_cleans_up_intermediate_files_on_success_and_failure(spark, rows):
    intermediate_files = []

    @leaves_only_result
    def operator(should_fail):
        intermediate = materialize(rows((1, 10)), "step")
        intermediate_files.extend(intermediate.inputFiles())
        return intermediate.select("unknown" if should_fail else "id")

    with scratch_scope():
        result = operator(should_fail=False)
        with pytest.raises(AnalysisException):
            operator(should_fail=True)
        assert collect_sorted_tuples(result) == [(1,)]
        assert [files.path_exists(spark, path) for path in intermediate_files] == [
            False,
            False,
        ]
    assert not files.path_exists(spark, *result.inputFiles())


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized = materialize(rows((1, 10)), "example")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert [path.startswith(checkpoint_uri) for path in materialized.inputFiles()] == [
        True
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
