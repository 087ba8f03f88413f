"""Compare audit queries with hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from tests.compare import collect_sorted_tuples
from tests.rows import at, body, landed, person, response, run, write_dataset
from veilmart.catalog import discover_queries

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

RUNS = [run(1, total=3), run(2, total=6), run(3, total=0)]
RESPONSES = [
    response(1, 0, None, status=None),
    *[response(1, 0, body({"id": 1}, {"id": 1, "mail": "m"}), attempt=2)] * 2,
    response(1, 1, body({"id": "x"}, {"id": 9}, code=500)),
    *[response(2, 0, "<html>", attempt) for attempt in (1, 2, 3)],
    response(2, 1, body(), status=503),
]
RECORDS = [
    *[landed(1, 1)] * 2,
    landed(2, 1, email="orla@quennell.example"),
    landed(3, None),
    landed(4, 2, birthday="1990"),
    landed(5, 50, load_id=2, fetched_at=at(40), email=None, country="49"),
    landed(6, 51, load_id=2, fetched_at=at(37), birthday="2020-01-01", firstname=" "),
]
PERSONS = [
    person(1, email_provider=None, country="Chad"),
    *[person(id) for id in range(10, 15)],
    *[person(id, age=id + 11) for id in range(20, 25)],
]

# Query name -> (filter condition, expected rows after filtering).
EXPECTED = {
    "retry_effectiveness": (
        "true",
        [
            (1, None, 4, 1, 25.0, 2, 400),
            (2, "bad_body", 1, 0, 0.0, 0, 100),
            (2, "timeout", 1, 1, 100.0, 2, 100),
            (3, "bad_body", 1, 0, 0.0, 0, 100),
        ],
    ),
    "pages_to_refetch": (
        "true",
        [
            (2, 0, "male", 2, 3, "exhausted"),
            (2, 1, "male", 2, 1, "interrupted"),
            (2, 2, "male", 2, 0, "never_requested"),
        ],
    ),
    "response_envelope_audit": (
        "true",
        [
            (200, "not_json", None, 3, 0, False),
            (200, "records", 200, 1, 2, True),
            (200, "records", 500, 1, 2, True),
            (503, "empty", 200, 1, 0, False),
            (None, "none", None, 1, 0, False),
        ],
    ),
    "run_delivery_summary": (
        "true",
        [(1, 2, 2, 4, 3, 0, 1, False), (2, 3, 0, 0, 0, 6, 0, True)],
    ),
    "record_schema_drift": (
        "field IN ('id', 'mail', 'email')",
        [
            ("email", "absent", 4, 1, True),
            ("id", "number", 3, 1, True),
            ("id", "string", 1, 1, True),
            ("mail", "string", 1, 1, False),
        ],
    ),
    "upsert_preview": (
        "unchanged = 0",
        [("country", 0, 1, 0, 0), ("email_provider", 0, 0, 1, 0)],
    ),
    "landing_delays": ("true", [(0, 5, 2), (3, 1, 1)]),
    "id_collision_audit": ("true", [(1, 2, 2, 1, 1, 1)]),
    "strict_load_check": (
        "true",
        [(1, 4, 2, 1, 0, 1, 1, False), (2, 2, 2, 0, 0, 0, 0, True)],
    ),
    "staging_funnel": (
        "true",
        [
            (1, "repeated_row", 1, 1 / 7),
            (2, "null_id", 1, 1 / 7),
            (3, "bad_birthday", 1, 1 / 7),
            (4, "duplicate_id", 1, 1 / 7),
            (5, "no_age", 0, 0.0),
            (6, "under_18", 1, 1 / 7),
            (7, "over_80", 0, 0.0),
            (8, "staged", 2, 2 / 7),
        ],
    ),
    "gmail_adoption_trend": (
        "true",
        [
            ("female", JANUARY, 1, 1, 100.0, 100.0),
            ("female", FEBRUARY, 1, 0, 0.0, 50.0),
        ],
    ),
    "quality_by_load": (
        "true",
        [
            (1, 4, 1.0, 1.0, 1.0, 1.0, 1.0, 0.75, 2 / 3),
            (2, 2, 0.5, 1.0, 1.0, 0.5, 0.5, 1.0, 1.0),
        ],
    ),
    "raw_column_profile": (
        "field IN ('firstname', 'phone', 'birthday')",
        [
            ("birthday", 6, 0, 0, 3, 4, 10),
            ("firstname", 6, 0, 1, 2, 5, 4),
            ("phone", 6, 6, 0, 0, 0, None),
        ],
    ),
    "monthly_distribution_drift": (
        "true",
        [
            ("country", FEBRUARY, 2, 4, 0.5, 1),
            ("email_provider", FEBRUARY, 2, 4, 0.5, 1),
            ("gender", FEBRUARY, 2, 4, 0.0, 0),
        ],
    ),
    "pii_leak_scan": ("true", [(2, "email_provider", "lastname", 1)]),
    "reidentification_risk": (
        "true",
        [("Chad", 1, 1, 1, 1, 1, 1.0), ("Germany", 10, 5, 1, 4, 4, 0.4)],
    ),
    "k_anonymous_release": (
        "true",
        [
            (0, "34", "Germany", "gmail.example", "10***", 6),
            (4, "[31-40]", None, None, None, 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    tables = dict(
        fetch_runs=RUNS, api_responses=RESPONSES, raw_persons=RECORDS, persons=PERSONS
    )
    return write_dataset(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, worked_dir, name):
    condition, expected = EXPECTED[name]
    assert (
        collect_sorted_tuples(
            discover_queries()[name](spark, worked_dir).filter(condition)
        )
        == expected
    )
