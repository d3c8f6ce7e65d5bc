"""Numeric parsing and arithmetic helpers. Unparseable values become null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept '2f', '0x1p3' and 'NaN', so validate the text first. Possessive
# quantifiers keep matching linear on very long invalid input.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, allowing only a sign, digits, a decimal point and an exponent."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Unlike a comparison, nullif evaluates the regex match only once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer. Decimals such as '3.0' become null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def strip_currency(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def truncate_to_dollars(amount: Column) -> Column:
    """Truncate toward zero to whole dollars."""
    return amount.try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count`` - 1. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def magnitude_bucket(number: Column) -> Column:
    """Map ``number`` to a non-decreasing log-scale bucket index. Each bucket is about 1.6% wide.

    Bucket boundaries are independent of the data, so outliers do not widen them.
    """
    # The logarithm of every positive double lies between -745 and 710.
    magnitude = F.ceil((F.least(F.log(F.abs(number)), F.lit(710.0)) + 746) * 64)
    return (F.signum(number) * magnitude).cast("int")
