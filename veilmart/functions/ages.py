"""Birthday parsing, age calculation and the three age bucketing schemes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, dayofmonth, lit, month, when, year

# The staging model's age buckets, with inclusive bounds.
AGE_BUCKETS = ((18, 20), (21, 30), (31, 40), (41, 50), (51, 60), (61, 80))
BUCKET_LABELS = tuple(f"[{low}-{high}]" for low, high in AGE_BUCKETS)
SENIOR_BUCKET = BUCKET_LABELS[-1]
MIN_AGE = AGE_BUCKETS[0][0]
MAX_AGE = AGE_BUCKETS[-1][1]

# All ages at or above this threshold share one stored label.
OPEN_ENDED_MIN_AGE = 60
OPEN_ENDED_LABEL = f"[{OPEN_ENDED_MIN_AGE}+]"


def birth_date(birthday: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid.

    A plain cast would also accept ``1990``, ``1990-1-1`` and surrounding whitespace.
    """
    return when(
        birthday.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), birthday.try_cast("date")
    )


def is_bad_birthday(birthday: Column) -> Column:
    """Check whether a birthday is present but unparseable. Returns false for null."""
    return birthday.isNotNull() & birth_date(birthday).isNull()


def calendar_year_age(date_of_birth: Column, as_of: date) -> Column:
    """Return the age stored at load time: the year difference, ignoring month and day."""
    return lit(as_of.year) - year(date_of_birth)


def exact_age(date_of_birth: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    is_before_birthday = (
        month(date_of_birth) * 100 + dayofmonth(date_of_birth)
        > as_of.month * 100 + as_of.day
    )
    return calendar_year_age(date_of_birth, as_of) - is_before_birthday.cast("int")


def is_staged_age(age: Column) -> Column:
    """Check whether an age is within the staging model's range."""
    return age.between(MIN_AGE, MAX_AGE)


def age_bucket(age: Column) -> Column:
    """Return the staging bucket for an age, or null if it is out of range."""
    bucket = when(age < MIN_AGE, lit(None).cast("string"))
    for (_, high), label in zip(AGE_BUCKETS, BUCKET_LABELS):
        bucket = bucket.when(age <= high, label)
    return bucket


def stored_label(age: Column) -> Column:
    """Return the load-time label: a ten-year range starting at the age (``[34-43]``) or ``[60+]``."""
    return when(age >= OPEN_ENDED_MIN_AGE, OPEN_ENDED_LABEL).otherwise(
        _format_ten_year_bucket(age)
    )


def decade_label(age: Column) -> Column:
    """Return the decade-aligned label, such as ``[30-39]`` or ``[60+]``; null for a negative age."""
    decade = _format_ten_year_bucket(age - age % 10)
    return when(age >= OPEN_ENDED_MIN_AGE, OPEN_ENDED_LABEL).when(age >= 0, decade)


def _format_ten_year_bucket(start_age: Column) -> Column:
    low = start_age.cast("string")
    high = (start_age + 9).cast("string")
    return concat(lit("["), low, lit("-"), high, lit("]"))
