"""The column rules, value by value. Addresses and broken texts are made up for the tests."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, parse_json
from pyspark.sql.types import ArrayType

from tests.rows import at
from veilmart.functions import ages, formats, json, masks, numbers, periods, text
from veilmart.sources.schemas import LONG, struct

AS_OF = date(2024, 7, 1)


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key to its value. Tuple keys hold multiple arguments."""

    def assert_cases(column_fn, cases):
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        table = pa.table(
            {f"c{index}": list(values) for index, values in enumerate(zip(*rows))}
        )
        result_df = spark.createDataFrame(table).select(
            column_fn(*map(col, table.column_names))
        )
        assert dict(zip(cases, (row[0] for row in result_df.collect()))) == cases

    return assert_cases


def test_birthday_requires_valid_date_in_strict_iso_format(check):
    invalid = [
        "",
        "1990",
        "1990-1-1",
        "1990-13-01",
        "2001-02-29",
        " 1990-01-01",
        "1990-01-01\n",
    ]
    check(
        ages.birth_date,
        {"2000-02-29": date(2000, 2, 29), None: None} | dict.fromkeys(invalid),
    )
    check(
        ages.is_bad_birthday,
        {"2999-01-01": False, None: False} | dict.fromkeys(invalid, True),
    )


def test_calendar_year_age_ignores_month_and_day_unlike_exact_age(check):
    birth_dates = [
        date(1990, 7, 1),
        date(1990, 7, 2),
        date(1990, 12, 31),
        date(2030, 1, 1),
        None,
    ]
    check(
        lambda dob: ages.calendar_year_age(dob, AS_OF),
        dict(zip(birth_dates, [34, 34, 34, -6, None])),
    )
    check(
        lambda dob: ages.exact_age(dob, AS_OF),
        dict(zip(birth_dates, [34, 33, 33, -6, None])),
    )


def test_age_bucket_bounds_are_inclusive(check):
    boundaries = {
        18: "[18-20]",
        20: "[18-20]",
        21: "[21-30]",
        30: "[21-30]",
        31: "[31-40]",
    }
    boundaries |= {
        40: "[31-40]",
        41: "[41-50]",
        50: "[41-50]",
        51: "[51-60]",
        60: "[51-60]",
    }
    check(
        ages.age_bucket,
        boundaries | {61: "[61-80]", 80: "[61-80]", 17: None, 81: None, None: None},
    )


def test_stored_label_starts_at_age_and_decade_label_rounds_down(check):
    check(
        ages.stored_label,
        {34: "[34-43]", 59: "[59-68]", 60: "[60+]", -3: "[-3-6]", None: None},
    )
    check(
        ages.decade_label,
        {34: "[30-39]", 0: "[0-9]", 60: "[60+]", -3: None, None: None},
    )


def test_email_provider_is_segment_after_first_at_sign(check):
    cases = {
        "a@b": "b",
        "a@b@c": "b",
        "@x": "x",
        "a@": "",
        "a@@b": "",
        "abc": "",
        "": "",
    }
    check(masks.email_provider, cases | {"a@B.de \n": "B.de \n", None: None})


def test_masked_zipcode_keeps_first_two_code_points(check):
    cases = {"12345": "12***", "1": "1***", "": "***", None: "***", "😀😀😀": "😀😀***"}
    check(masks.masked_zipcode, cases)


@pytest.mark.parametrize(
    ("rule", "good", "bad"),
    [
        (
            formats.is_provider,
            ["a.de", "X-1.y.ORG"],
            ["", "intranet", "a.b", "a.de\n", "ü.de"],
        ),
        (formats.is_country, ["Germany", " ", "049\n", "٤٩"], ["", "049"]),
        (
            formats.is_age_label,
            ["[18-20]", "[60+]"],
            ["x[18-20]", "[18-20]\n", "9", "[61+]"],
        ),
    ],
)
def test_format_checks_require_full_match(check, rule, good, bad):
    check(rule, dict.fromkeys(good, True) | dict.fromkeys([*bad, None], False))


def test_percentages_are_rounded_half_up_exactly(check):
    pairs = [
        (count, total)
        for total in (3, 160, 800, 20_000)
        for count in range(min(total, 300))
    ]
    pairs += [(10**13 + 5 * 10**8, 10**14 // 10)]
    two_places = Decimal("0.01")
    expected = {
        (a, b): float((Decimal(100 * a) / b).quantize(two_places, ROUND_HALF_UP))
        for a, b in pairs
    }
    check(numbers.percentage, expected | {(0, 0): None})


def test_division_handles_zero_and_large_values(check):
    check(numbers.share, {(1, 4): 0.25, (0, 0): 0.0, (None, 3): 0.0})
    check(numbers.ceil_div, {(10, 4): 3, (8, 4): 2, (1, 9): 1, (2**63 - 1, 2): 2**62})


def test_percentage_and_score_formatting(check):
    check(
        numbers.percentage_text,
        {0.0: "0.0%", 12.5: "12.5%", 33.33: "33.33%", 100.0: "100.0%"},
    )
    check(
        numbers.score_text,
        {score: f"{score:.2%}" for score in (0.0, 0.85, 1 / 3, 0.12345, 1.0)},
    )


def test_normalizes_emails_and_phones_for_comparison(check):
    emails = {
        " Ab@C.de ": "ab@c.de",
        "É@C.de": "É@c.de",
        "a@@": "a@@",
        "@c.de": None,
        "a@ ": None,
    }
    check(text.comparable_email, emails | {"none": None, None: None})
    check(
        text.comparable_phone,
        {"(555) 010-0": "5550100", "123456": None, "١٢٣٤٥٦٧": None},
    )


def test_fingerprints_do_not_collide_on_ambiguous_concatenations(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        ("-", "3:abc"),
    ]
    fingerprints = spark.createDataFrame(rows).select(
        text.fingerprint(col("_1"), col("_2"))
    )
    assert len(set(fingerprints.collect())) == len(rows)


def test_day_and_month_boundaries_use_utc(check):
    end_of_january = at(31, microseconds=-1)
    check(
        periods.utc_day, {end_of_january: date(2024, 1, 31), at(31): date(2024, 2, 1)}
    )
    check(
        periods.utc_month,
        {end_of_january: date(2024, 1, 1), at(-20_000): date(1969, 3, 1)},
    )


def test_parse_object_requires_single_complete_json_object(check):
    def is_parseable(body):
        return json.parse_object(body, struct(data=ArrayType(LONG))).isNotNull()

    valid = [
        "{}",
        ' {"data":\n [1]} ',
        '{"data": "no array"}',
        '{"data": [1], "more": {"a": 1}}',
    ]
    invalid = [
        "",
        "null",
        "[{}]",
        "7",
        '{"data": [1]',
        "{} x",
        "{}{}",
        "{},{}",
        "{'data': [1]}",
        None,
    ]
    check(is_parseable, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_json_integer_accepts_only_int64_literals(check):
    invalid = ['"7"', "7.0", "7e0", "true", "null", "[7]", str(2**63)]
    cases = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(invalid)
    check(lambda value: json.json_integer(parse_json(value)), cases)
