"""Parsers for manually entered numbers.

Spark's casts are too permissive (they accept exponents, tabs and non-ASCII digits) and slow to
reject blanks. Each parser therefore casts only text with at least one digit and no unexpected
characters; the cast then rejects malformed or out-of-range values.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import ColumnOrName
from starmart.functions.text import as_text, is_missing, remove_substrings

MONEY = DecimalType(15, 2)
WEIGHT = DecimalType(6, 4)
CURRENCY_SYMBOL = "R$"

_INTEGER = r"\A *[+-]?\d+ *\z"
_DOT_GROUPED = r"\A\d{1,3}(?:\.\d{3})++\z"


def parse_integer(value: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer."""
    text = F.trim(value)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_grouped_integer(value: ColumnOrName, separator: str = ".") -> Column:
    """Parse an integer with thousands separators, e.g. ``52.000`` as 52000."""
    return parse_integer(remove_substrings(value, [separator]))


def parse_decimal(value: ColumnOrName, result: DecimalType) -> Column:
    """Parse a number with an optional decimal point as ``result``, rounding half away from zero."""
    text = F.trim(value)
    return F.when(_is_numeric_text(text, "."), text.try_cast(result))


def parse_money(
    value: ColumnOrName, dot_groups: bool = False, symbol: str = CURRENCY_SYMBOL
) -> Column:
    """Parse a monetary amount written as either ``R$ 2.340,75`` or ``2340.75``.

    If a comma is present, it is the decimal separator and all dots are thousands separators.
    Otherwise the dot is the decimal separator, so ``2.500`` parses as 2.50. With ``dot_groups``,
    dots followed by exactly three digits are thousands separators, so it parses as 2500.00.
    """
    raw = as_text(value)
    text = remove_substrings(value, [symbol, " "])
    is_grouped = raw.contains(",")
    if dot_groups:
        is_grouped |= text.rlike(_DOT_GROUPED)
    normalized = F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))
    amount = F.when(is_grouped, normalized).otherwise(text).try_cast(MONEY)
    return F.when(_is_numeric_text(raw, f"., {symbol}"), amount)


def is_missing_money(value: ColumnOrName, symbol: str = CURRENCY_SYMBOL) -> Column:
    """Check for an intentionally omitted amount: blank or a dash, ignoring the currency symbol."""
    return is_missing(remove_substrings(value, [symbol]))


def _is_numeric_text(text: Column, allowed_chars: str) -> Column:
    """Check that text is digits and ``allowed_chars``, with signs only before the first digit."""
    escaped_chars = re.escape(allowed_chars)
    return text.rlike(rf"\A[-+{escaped_chars}]*\d[0-9{escaped_chars}]*\z")
