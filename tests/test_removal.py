"""Erased and expired data is really gone. All contacts are made up for the tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, explode

from tests.compare import read_all_parquet_files, collect_sorted_tuples
from tests.rows import (
    START,
    at,
    make_dataframe,
    landed,
    make_pair,
    person,
    write_dataset,
)
from veilmart.catalog import discover_queries
from veilmart.load.history import person_versions
from veilmart.operators.skew import find_hot_keys
from veilmart.privacy import erasure, queries
from veilmart.storage import scratch

SHARED_PHONE = "555 000 0000"


def make_erasure_request(request_id, id=None, email=None, phone=None):
    return dict(
        request_id=request_id, requested_at=START, id=id, email=email, phone=phone
    )


def test_erasure_matches_one_hop_and_recovers_from_interruption(
    spark, workspace, tmp_path, stop_before_publishing
):
    shared_phone_records = [
        landed(20 + n, 1, email=None, phone=SHARED_PHONE, birthday=f"199{n}-01-01")
        for n in range(6)
    ]
    erased = [
        landed(1, 7, email="orla@a.example"),
        landed(2, 7, email="orla@b.example", country="Peru"),
        landed(2, 7, email="orla@b.example", country="Peru"),
        landed(30, 1, email="orla@a.example", country="Chad"),
    ]
    retained = [
        *shared_phone_records,
        landed(3, 8, email="orla@b.example"),
        landed(31, 1),
        landed(31, 1),
    ]
    requests = [
        make_erasure_request(1, email=" Orla@A.example"),
        make_erasure_request(2, 1, phone="5550000000"),
    ]
    requests += [make_erasure_request(3, 9), make_erasure_request(4)]
    dataset = write_dataset(
        tmp_path / "dataset",
        raw_persons=erased + retained,
        persons=map(person, (1, 7, 8, 9)),
        erasure_requests=requests,
    )
    stop_before_publishing("erasure_report")
    with pytest.raises(InterruptedError):
        queries.erase_persons(spark, dataset, workspace)
    assert collect_sorted_tuples(queries.erase_persons(spark, dataset, workspace)) == [
        (1, 3, 3, 1, False),
        (2, 0, 0, 0, True),
        (3, 0, 0, 1, False),
        (4, 0, 0, 0, False),
    ]
    expected = make_dataframe(spark, "raw_persons", retained)
    assert collect_sorted_tuples(
        workspace.table("raw_persons").read()
    ) == collect_sorted_tuples(expected)
    assert collect_sorted_tuples(
        workspace.table("person_history").read()
    ) == collect_sorted_tuples(person_versions(expected))
    assert collect_sorted_tuples(
        read_all_parquet_files(spark, workspace.root, "id long").dropna().distinct()
    ) == [(1,), (8,)]


def test_erasure_handles_hot_keys_null_ids_and_duplicate_rows(
    spark, workspace, tmp_path, small_keys_are_hot
):
    shared_id_records = [
        landed(20 + n, 1, email=None, birthday=f"199{n}-01-01") for n in range(6)
    ]
    erased = [
        landed(1, None, email="orla@a.example"),
        landed(2, 7, address=None, birthday=None),
        landed(2, None, email=None),
        landed(3, 7, email=None),
        landed(3, 7, email=None),
    ]
    retained = [*shared_id_records, landed(4, None, email=None), landed(5, 8)]
    requests = [
        make_erasure_request(1, email="orla@a.example"),
        make_erasure_request(2, 7),
        make_erasure_request(2, 7),
        make_erasure_request(3, 1),
    ]
    dataset = write_dataset(
        tmp_path / "dataset",
        raw_persons=erased + retained,
        persons=map(person, (7, 7, 1, 8)),
        erasure_requests=requests,
    )
    assert collect_sorted_tuples(queries.erase_persons(spark, dataset, workspace)) == [
        (1, 1, 0, 0, False),
        (2, 2, 2, 1, False),
        (2, 2, 2, 1, False),
        (3, 0, 0, 0, True),
    ]
    expected = make_dataframe(spark, "raw_persons", retained)
    assert collect_sorted_tuples(
        workspace.table("raw_persons").read()
    ) == collect_sorted_tuples(expected)
    assert collect_sorted_tuples(
        workspace.table("person_history").read()
    ) == collect_sorted_tuples(person_versions(expected))
    assert collect_sorted_tuples(workspace.table("persons").read().select("id")) == [
        (1,),
        (8,),
    ]


def test_single_skew_probe_detects_hot_id_and_hot_contact(spark, small_keys_are_hot):
    rows = [
        landed(n, 1 if n % 2 else n, email=None, phone=SHARED_PHONE)
        for n in range(1, 41)
    ]
    records = make_dataframe(spark, "raw_persons", rows)
    contacts = records.select(
        explode(array(*erasure._contact_identifiers())).alias("value")
    ).dropna()
    hot_keys = find_hot_keys(records, ["id"]) + find_hot_keys(contacts, ["value"])
    assert len(hot_keys) == 2 and erasure._find_hot_identifiers(records) == sorted(
        hot_keys
    )


def test_expired_records_are_deleted_only_after_archiving(
    spark, workspace, tmp_path, stop_before_publishing
):
    expired = landed(1, None, fetched_at=at(92, microseconds=-1), lastname="Expired")
    retained = landed(2, 2, fetched_at=at(92))
    dataset = write_dataset(
        tmp_path / "dataset", raw_persons=[expired, expired, retained, retained]
    )
    queries.expire_landed_records(spark, dataset, workspace=workspace, days=400)
    for table in ("archive", "raw_persons"):
        stop_before_publishing(table)
        with pytest.raises(InterruptedError):
            queries.expire_landed_records(spark, dataset, workspace=workspace)
        assert workspace.table("raw_persons").read().count() == 4
    for _ in range(2):
        loads = queries.expire_landed_records(spark, dataset, workspace=workspace)
        assert collect_sorted_tuples(loads.drop("oldest_kept")) == [(1, 1, 2, 2)]
    names = (
        read_all_parquet_files(spark, workspace.root, "lastname string")
        .dropna()
        .distinct()
    )
    assert collect_sorted_tuples(names) == [("Quennell",)]


@pytest.mark.parametrize(
    "name", ["identity_clusters", "learn_duplicate_match", "learn_missing_country"]
)
def test_no_names_or_contacts_remain_in_intermediate_results(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    records = [landed(seq, 1, phone=SHARED_PHONE) for seq in range(1, 8)]
    pairs = [make_pair(1, 1, 2, True)]
    dataset = write_dataset(tmp_path / "in", raw_persons=records, match_labels=pairs)
    assert discover_queries()[name](spark, dataset).collect()
    scratch_rows = [
        pq.read_table(path).to_pylist()
        for path in Path(tmp_path, "shared").rglob("*.parquet")
    ]
    assert not any(
        pii in str(scratch_rows).lower() for pii in ("orla", "quennell", "5550000000")
    )
