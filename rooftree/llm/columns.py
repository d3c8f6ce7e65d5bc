"""Column expressions for processing long arrays in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, like ``accumulate``. ``combine`` must have identity 0.

    The stride doubles with each pass. Appending to an array instead would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), x)
        )

    def scan(array: Column) -> Column:
        max_exponent = F.length(F.bin(F.size(array))) - 1
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(numbers, scan)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))
