"""Numeric helpers for safe division, exact rounding and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    try_divide,
    when,
)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down. Exact beyond the precision of a double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide positive integers, rounding up without overflow."""
    return floor_div(dividend - 1, divisor) + 1


def sum_or_zero(values: Column) -> Column:
    """Sum a column as a long, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0)).cast("long")


def share(part: Column, whole: Column) -> Column:
    """Return ``part / whole``, or 0 if ``whole`` is zero or either value is null."""
    return coalesce(try_divide(part, whole), lit(0.0))


def percentage(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded half up to two decimals, or null unless ``whole > 0``.

    Rounding uses integer arithmetic because a double can fall just below an exact half.
    """
    return when(whole > 0, floor_div(part * 20_000 + whole, whole * 2) / 100)


def percentage_text(value: Column) -> Column:
    """Format a percentage with one decimal, or two if needed: ``12.5%``, ``33.33%``."""
    return concat(regexp_replace(format_number(value, 2), "0$", ""), lit("%"))


def score_text(score: Column) -> Column:
    """Format a score from 0 to 1 as a percentage with two decimals: ``85.00%``."""
    return concat(format_number(score * 100, 2), lit("%"))
