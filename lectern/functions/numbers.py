"""Safe numeric parsing and division: invalid input returns null or zero instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_MAX_INT = 2**31 - 1


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing surrounding spaces."""
    return F.when(text.rlike(r"^ *+\d++ *+\z"), text.try_cast("bigint"))


def parse_positive_int(text: Column) -> Column:
    """Parse a positive 32-bit integer, also accepting forms such as ``5.0``."""
    value = parse_decimal(text)
    return F.when(
        value.between(1, _MAX_INT) & (value == F.rint(value)), value.try_cast("int")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-even to two decimals, or 0 if ``total`` is 0."""
    return F.bround(ratio_or_zero(part * 100, total), 2)


def round_for_ranking(mean: Column | str) -> Column:
    """Round a mean to nine decimals so that floating-point summation order does not affect rankings."""
    return F.round(mean, 9)
