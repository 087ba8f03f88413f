"""Tests for model views, marts with custom settings and incrementally updated counts."""

from datetime import date

import pytest

from tests.compare import collect_sorted_tuples
from tests.rows import at, make_dataframe, landed, person, write_dataset
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.load.persons import persons_table
from veilmart.models import queries
from veilmart.models.incremental import CountryCounts
from veilmart.models.marts import Marts
from veilmart.models.movements import switches_by_provider, usage_at_month_end
from veilmart.models.staging import stage, count_staged_values, usage_by
from veilmart.models.views import (
    MODEL_VIEWS,
    define_models_over,
    register_published_views,
    publish_views,
)
from veilmart.settings import Settings
from veilmart.sources.dataset import read_table, table_location


def test_views_are_replaced_when_redefined_with_new_settings(spark):
    persons = [
        person(1, 61, "gmail.com"),
        person(2, 60),
        person(3, 80, "post.example", "Peru"),
    ]
    persons = make_dataframe(spark, "persons", persons)
    define_models_over(persons, Settings())
    assert collect_sorted_tuples(spark.sql("FROM persons_email_usage")) == [
        ("Germany", 1, 2, 50.0)
    ]
    assert collect_sorted_tuples(spark.sql("FROM persons_age_groups")) == [
        ("[61-80]", 2, 1, 50.0)
    ]
    define_models_over(persons, Settings(provider="post.example", country="Peru"))
    assert collect_sorted_tuples(spark.sql("FROM persons_email_usage")) == [
        ("Peru", 1, 1, 100.0)
    ]
    assert collect_sorted_tuples(spark.sql("FROM persons_location")) == [("Peru", 1, 1)]


def test_provider_defaults_to_gmail_com(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("VEILMART_PROVIDER")
    dataset_dir = write_dataset(
        tmp_path, persons=[person(1, 30, "gmail.com"), person(2), person(3)]
    )
    assert collect_sorted_tuples(queries.persons_email_usage(spark, dataset_dir)) == [
        ("Germany", 1, 3, 33.33)
    ]


@pytest.mark.parametrize("country", ["Germany", "d'Ivoire \\ ${x}"])
def test_published_views_reflect_table_updates_in_new_session(
    spark, workspace, awkward_dir, country
):
    settings = Settings("gmail.example", country)
    reader_session = spark.newSession()
    publish_views(workspace, Settings())
    persons_table(workspace).append(
        make_dataframe(spark, "persons", [person(-99, country=country)])
    )
    publish_views(workspace, settings)
    register_published_views(reader_session, workspace.root)
    assert reader_session.table("stg_persons").count() == 1

    persons_table(workspace).append(read_table(spark, awkward_dir, "persons"))
    define_models_over(persons_table(workspace).read(), settings)
    for view in ("persons", *MODEL_VIEWS):
        assert reader_session.table(view).dtypes == spark.table(view).dtypes
        assert collect_sorted_tuples(
            reader_session.table(view)
        ) == collect_sorted_tuples(spark.table(view))


def test_location_mart_keeps_ties_and_sorts_by_user_count_descending(spark):
    countries = ["e"] * 2 + ["d"] * 3 + [None] * 5 + ["c"] * 4 + ["a"] * 5
    persons = [person(id, country=country) for id, country in enumerate(countries)]
    define_models_over(make_dataframe(spark, "persons", persons), EXAMPLE_SETTINGS)
    ranked_rows = (
        spark.table("persons_location").select("gmail_users", "rank").collect()
    )
    assert list(map(tuple, ranked_rows)) == [(5, 1), (5, 1), (4, 2), (3, 3)]


@pytest.mark.parametrize("mart", [Marts.email_usage, Marts.age_groups, Marts.location])
def test_marts_from_preaggregated_counts_match_marts_from_rows(
    spark, awkward_dir, mart
):
    persons_df = read_table(spark, awkward_dir, "persons")
    marts_from_counts = Marts.of_census(
        count_staged_values(stage(persons_df), EXAMPLE_SETTINGS), EXAMPLE_SETTINGS
    )
    assert collect_sorted_tuples(mart(marts_from_counts)) == collect_sorted_tuples(
        mart(Marts.of_persons(persons_df, EXAMPLE_SETTINGS))
    )


@pytest.mark.parametrize("table", ["country_counts", "counted_persons"])
def test_incremental_counts_match_full_recompute_after_interruption_and_retry(
    spark, workspace, tmp_path, stop_before_publishing, table
):
    dataset_dir = write_dataset(
        tmp_path, persons=[person(1), person(2, country="Chad"), person(3, 90)]
    )
    counts = CountryCounts(
        workspace, EXAMPLE_SETTINGS, table_location(dataset_dir, "persons")
    )
    updates = [
        landed(5, 2, fetched_at=at(2), country=None),
        landed(6, 3),
        landed(7, 4, email=None),
    ]
    updates = make_dataframe(spark, "raw_persons", updates)
    stop_before_publishing(table)
    with pytest.raises(InterruptedError):
        counts.apply(updates)

    counts = CountryCounts(workspace, EXAMPLE_SETTINGS)
    for batch_df in (
        updates,
        make_dataframe(spark, "raw_persons", [landed(8, 2, country="Peru")]),
    ):
        counts.apply(batch_df)
        assert collect_sorted_tuples(counts.read()) == [("Germany", 3, 2), (None, 1, 1)]
    recomputed_df = usage_by(stage(counts.persons.read()), EXAMPLE_SETTINGS, "country")
    assert collect_sorted_tuples(counts.read()) == collect_sorted_tuples(recomputed_df)


def test_month_end_usage_removes_relocated_person_from_previous_country(spark):
    records = [landed(1, 1, country="Chad"), landed(2, 1, fetched_at=at(3))]
    records += [
        landed(3, 1, fetched_at=at(40)),
        landed(4, 1, fetched_at=at(70), country="Peru"),
    ]
    assert collect_sorted_tuples(
        usage_at_month_end(
            make_dataframe(spark, "raw_persons", records), EXAMPLE_SETTINGS
        )
    ) == [
        ("Germany", date(2024, 1, 1), 1, 1, 100.0),
        ("Germany", date(2024, 3, 1), 0, 0, None),
        ("Peru", date(2024, 3, 1), 1, 1, 100.0),
    ]


def test_id_collision_is_not_counted_as_provider_switch(spark):
    records = [
        landed(1, 1),
        landed(2, 1, email=None),
        landed(4, 1, email="o@post.example"),
    ]
    records += [landed(3, 1, email="o@other.example", birthday="1950-01-01")]
    records += [
        landed(5, 1, email="i@other.example", firstname="Ines", lastname="Varga")
    ]
    assert collect_sorted_tuples(
        switches_by_provider(make_dataframe(spark, "raw_persons", records))
    ) == [
        ("gmail.example", 0, 1, -1),
        ("post.example", 1, 0, 1),
    ]


def test_repeated_provider_switches_count_once_per_person_and_direction(spark):
    records = [landed(seq, 1, email=f"orla@{host}") for seq, host in enumerate("abab")]
    switches_df = switches_by_provider(make_dataframe(spark, "raw_persons", records))
    assert collect_sorted_tuples(switches_df) == [("a", 1, 1, 0), ("b", 1, 1, 0)]
