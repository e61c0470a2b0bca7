"""Decimal arithmetic for report metrics. Results are rounded once, half away from zero.

Spark can reduce a quotient's scale to six when the operands have high precision. Rounding it again
can change the last digit, so these functions use integer quotients and remainders instead.
Operands must be integers or decimals with a scale of at most six. A null or zero divisor yields
null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import ColumnOrName

METRIC_TYPE = DecimalType(25, 2)
PRECISE_METRIC_TYPE = DecimalType(32, 6)
SHARE_TYPE = DecimalType(16, 4)


def multiply_as_decimal(value: ColumnOrName, factor: int = 1) -> Column:
    """Multiply ``value`` by ``factor`` as a decimal, so products of counts do not overflow."""
    column = F.col(value) if isinstance(value, str) else value
    return column * Decimal(factor)


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    per: int = 1,
    result: DecimalType = METRIC_TYPE,
) -> Column:
    """Return ``per * numerator / denominator``, correctly rounded to the scale of ``result``."""
    # Truncating the exact quotient one digit past the target scale is enough to round correctly.
    scale = result.scale + 1
    dividend = multiply_as_decimal(numerator, per * 10**scale)
    quotient = F.try_divide(dividend - F.try_mod(dividend, denominator), denominator)
    return (quotient.cast("decimal(30,0)") * Decimal(1).scaleb(-scale)).cast(result)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, rounded to two decimal places."""
    return ratio(part, total, per=100)


def precise_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1
) -> Column:
    """Return ``per * numerator / denominator`` at scale 18, to compare or subtract unrounded."""
    dividend = multiply_as_decimal(numerator, per)
    remainder = F.try_mod(dividend, denominator)
    quotient = F.try_divide(dividend - remainder, denominator).cast("decimal(18,0)")
    frac = F.try_divide(multiply_as_decimal(remainder, 10**12), denominator).cast(
        "decimal(19,6)"
    )
    return quotient + frac * Decimal(1).scaleb(-12)
