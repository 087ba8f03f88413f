"""Tests for masking, quarantine, load modes, partitioning by country and identity resolution.

All contact details are synthetic.
"""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import (
    find_connected_components,
    read_distinct_records,
    collect_sorted_tuples,
)
from tests.rows import at, make_dataframe, landed, person, write_dataset
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.load import identity, queries
from veilmart.load.layout import publish_by_country, read_country
from veilmart.load.masking import mask
from veilmart.load.persons import append_new, load_all, persons_table
from veilmart.load.screening import quarantine
from veilmart.sources.dataset import read_table
from veilmart.sources.schemas import PERSONS

AS_OF = EXAMPLE_SETTINGS.as_of


def test_masking_keeps_only_age_provider_country_and_zipcode_prefix(spark):
    masked_df = mask(
        make_dataframe(spark, "raw_persons", [landed(1, 7, phone="5550100")]), AS_OF
    )
    assert [row.asDict() for row in masked_df.collect()] == [person(7)]


def test_every_record_is_either_clean_or_quarantined(spark, workspace, awkward_dir):
    quarantined_df = quarantine(
        workspace, read_table(spark, awkward_dir, "raw_persons")
    )
    output_rows = collect_sorted_tuples(quarantined_df, "seq") + collect_sorted_tuples(
        workspace.table("clean").read(), "seq"
    )
    assert sorted(seq for (seq,) in output_rows) == sorted(
        read_distinct_records(awkward_dir)
    )


def test_invalid_records_are_quarantined_before_deduplicating_by_id(spark, workspace):
    invalid_record = landed(1, 1, birthday="", country="Chad")
    records = [
        invalid_record,
        invalid_record,
        landed(3, 1),
        landed(2, 1, country="Peru"),
        landed(4, None),
    ]
    loaded_df = load_all(
        workspace, make_dataframe(spark, "raw_persons", records), AS_OF
    )
    assert collect_sorted_tuples(loaded_df, "id", "country") == [(1, "Peru")]
    quarantined_rows = collect_sorted_tuples(
        workspace.table("quarantine").read(), "seq", "reasons"
    )
    assert quarantined_rows == [(1, ["bad_birthday"]), (4, ["null_id"])]


def test_append_new_is_idempotent(spark, workspace):
    persons_table(workspace).append(
        make_dataframe(spark, "persons", [person(1, country="Chad")])
    )
    records_df = make_dataframe(spark, "raw_persons", [landed(1, 1), landed(2, 2)])
    assert collect_sorted_tuples(append_new(workspace, records_df, AS_OF), "id") == [
        (2,)
    ]
    assert append_new(workspace, records_df, AS_OF).isEmpty()
    assert collect_sorted_tuples(persons_table(workspace).read(), "id", "country") == [
        (1, "Chad"),
        (2, "Germany"),
    ]


def test_upsert_is_atomic_and_idempotent(
    spark, workspace, tmp_path, stop_before_publishing
):
    table = persons_table(workspace)
    rows_before = collect_sorted_tuples(
        table.append(make_dataframe(spark, "persons", [person(1), person(2)]))
    )
    records = [landed(1, 2, fetched_at=at(1), country=None), landed(2, 2), landed(3, 3)]
    dataset_dir = write_dataset(tmp_path / "dataset", raw_persons=records)
    stop_before_publishing("persons")
    with pytest.raises(InterruptedError):
        queries.upsert_persons(spark, dataset_dir, workspace=workspace)
    assert collect_sorted_tuples(table.read()) == rows_before

    merged_df = queries.upsert_persons(spark, dataset_dir, workspace=workspace)
    assert collect_sorted_tuples(merged_df, "id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    rerun_df = queries.upsert_persons(spark, dataset_dir, workspace=workspace)
    assert collect_sorted_tuples(rerun_df, "id", "action") == [
        (1, "kept"),
        (2, "unchanged"),
        (3, "unchanged"),
    ]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        rerun_df, *PERSONS.names
    )


def test_partitioning_by_country_round_trips(spark, workspace, awkward_dir):
    persons_df = read_table(spark, awkward_dir, "persons")
    publish_by_country(workspace, make_dataframe(spark, "persons", [person(10**9)]))
    assert collect_sorted_tuples(
        publish_by_country(workspace, persons_df)
    ) == collect_sorted_tuples(persons_df)
    for country in ("Germany", "", "049", "a/b, c", None, "Atlantis"):
        expected_df = persons_df.filter(col("country").eqNullSafe(country))
        assert collect_sorted_tuples(
            read_country(workspace, country)
        ) == collect_sorted_tuples(expected_df)


def test_content_key_is_unique_per_id_email_and_birthday(spark, data_dir):
    groups = defaultdict(list)
    for seq, row in read_distinct_records(data_dir).items():
        groups[row["id"], row["email"], row["birthday"]].append(seq)
    result = collect_sorted_tuples(queries.dedupe_by_content_key(spark, data_dir))
    expected = sorted((min(seqs), id, len(seqs)) for (id, _, _), seqs in groups.items())
    assert [(seq, id, record_count) for seq, id, _, record_count in result] == expected
    assert len({key for _, _, key, _ in result if key}) == len(groups)


def test_content_key_depends_only_on_key_fields_and_secret(spark):
    def get_person_key(records, **options):
        keyed_df = identity.assign_person_keys(
            make_dataframe(spark, "raw_persons", records), **options
        )
        return keyed_df.filter("id = 1").first().person_key

    key = get_person_key([landed(1, 1)])
    assert key == get_person_key([landed(5, 2), landed(9, 1, country="Peru")])
    assert key != get_person_key([landed(1, 1)], secret="made up for the test")


@pytest.mark.parametrize("hot", [False, True])
def test_id_collisions_count_duplicates_once_and_treat_null_as_a_value(
    spark, request, hot
):
    if hot:
        request.getfixturevalue("small_keys_are_hot")
    null_identity = dict(email=None, birthday=None)
    records = [
        *(landed(seq, 1, **null_identity) for seq in (1, 1, 4)),
        *(landed(seq, 1, load_id=2, email=None) for seq in (2, 2, 3)),
        landed(5, 1, email="", birthday=None),
        landed(5, 1, load_id=3, email="", birthday=None),
        landed(6, 1, load_id=None, **null_identity),
        landed(7, 2, load_id=None),
        landed(7, 2, load_id=None, **null_identity),
        *(landed(seq, 3, **null_identity) for seq in (8, 9)),
        landed(10, None),
        landed(11, None, **null_identity),
        landed(12, 4),
    ]
    collisions_df = identity.find_id_collisions(
        make_dataframe(spark, "raw_persons", records)
    )
    assert collect_sorted_tuples(collisions_df) == [
        (1, 6, 3, 3, 1, 3),
        (2, 2, 2, 0, 7, 1),
    ]


def extract_contact_keys(row):
    email = re.sub(
        "[A-Z]", lambda match: match[0].lower(), (row["email"] or "").strip(" ")
    )
    if all(email.partition("@")):
        yield "email", email
    if len(digits := re.sub("[^0-9]", "", row["phone"] or "")) >= 7:
        yield "phone", digits


def brute_force_clusters(records):
    edges = [
        (seq, neighbor)
        for seq, row in records.items()
        for neighbor in (seq, *extract_contact_keys(row))
    ]
    for component in find_connected_components(edges):
        members = [vertex for vertex in component if vertex in records]
        cluster_stats = (
            min(members),
            len(members),
            len({records[seq]["id"] for seq in members} - {None}),
        )
        yield from ((seq, *cluster_stats) for seq in members)


def test_clusters_match_brute_force(spark, data_dir):
    expected = sorted(brute_force_clusters(read_distinct_records(data_dir)))
    assert collect_sorted_tuples(queries.identity_clusters(spark, data_dir)) == expected


def test_long_chain_and_widely_shared_phone_form_one_cluster(spark, small_keys_are_hot):
    def make_phone(n):
        return f"555 {min(n + 1, 200) // 2:04d}"

    records = [
        landed(n, n % 7, email=f"p{n // 2}@x.example", phone=make_phone(n))
        for n in range(300)
    ]
    clusters_df = identity.contact_clusters(
        make_dataframe(spark, "raw_persons", records + records[-1:] * 150)
    )
    assert collect_sorted_tuples(clusters_df) == [(n, 0, 300, 7) for n in range(300)]
