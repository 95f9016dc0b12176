"""Exact arithmetic, so that rounded results do not depend on floating-point error or on partitioning."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullif,
    signum,
    try_divide,
)


def wide(number: Column) -> Column:
    """Cast an integer to `decimal(38,0)` so that the product of two row counts cannot overflow."""
    return number.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def sum_hundredths(col_name: str) -> Column:
    """Aggregate function: return the exact sum of a decimal column with scale 2, as an integer number of hundredths."""
    # Precision 8 is the highest at which Spark still sums decimals as plain 64-bit integers.
    return (F.sum(col(col_name).cast("decimal(8,2)")) * 100).cast("bigint")


def zero_if_null(number: Column | str) -> Column:
    return coalesce(number, lit(0))


class Ratio(NamedTuple):
    """A ratio of two integer columns. The denominator must be non-negative; the result is null when it is 0."""

    numerator: Column
    denominator: Column

    def unrounded(self) -> Column:
        return try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def rounded(self, places: int = 0, *, half_even: bool = False) -> Column:
        """Round to `places` decimal places. Ties round away from zero, or to even if `half_even` is set."""
        scaled_numerator = wide(self.numerator) * (2 * 10**places)
        denominator = wide(nullif(self.denominator, lit(0)))
        # Truncate to half-units of the last decimal place and add a quarter-unit for any remainder (a sticky bit).
        # The result rounds exactly as the true quotient does.
        quarter_units = integer_divide(scaled_numerator, denominator) * 2 + signum(
            scaled_numerator % denominator
        ).cast("int")
        return (bround if half_even else F.round)(
            quarter_units * lit(Decimal("0.25").scaleb(-places)), places
        )


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return `part` as a percentage of `total`, with ties rounded away from zero."""
    return Ratio(part * 100, total).rounded(places).cast(f"decimal(5,{places})")


def exact_decimal_mean(col_name: str) -> Ratio:
    """Aggregate function: return the exact mean of a decimal column with scale 2."""
    return Ratio(sum_hundredths(col_name), count(col_name) * 100)


def exact_integer_mean(col_name: str) -> Ratio:
    """Aggregate function: return the exact mean of an integer column."""
    return Ratio(F.sum(col_name), count(col_name))
