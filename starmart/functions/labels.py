"""Map free text and numeric values to standard labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.text import fold, is_blank, norm
from starmart.rules import (
    LARGE,
    MEDIUM,
    NO,
    SMALL,
    UNKNOWN_LABEL,
    UNKNOWN_TIER,
    YES,
    TokenRule,
)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def classify(value: ColumnOrName, rules: Sequence[TokenRule]) -> Column:
    """Return the label of the first rule whose token occurs in the case- and accent-folded text."""
    text = fold(value)
    return first_match(
        ((text.contains(rule.token), rule.label) for rule in rules), UNKNOWN_LABEL
    )


def map_label_to_group(label: ColumnOrName, rules: Sequence[TokenRule]) -> Column:
    """Return the group that a standard label rolls up to."""
    label_to_group = {rule.label: rule.group for rule in rules}
    mapping = F.create_map(
        *(F.lit(text) for pair in label_to_group.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(mapping, label), F.lit(UNKNOWN_LABEL))


def yes_no_flag(value: ColumnOrName, yes: Sequence[str], no: Sequence[str]) -> Column:
    """Map normalized text to yes, no or unknown by exact match."""
    text = norm(value)
    return first_match([(text.isin(*yes), YES), (text.isin(*no), NO)], UNKNOWN_LABEL)


def size_band(floor_m2: Column, medium_range: tuple[int, int]) -> Column:
    """Bucket sales floor area into size bands. Both bounds of ``medium_range`` are inclusive."""
    low, high = medium_range
    bands = [
        (floor_m2 < low, SMALL),
        (floor_m2 <= high, MEDIUM),
        (floor_m2 > high, LARGE),
    ]
    return first_match(bands, UNKNOWN_LABEL)


def tier_label(value: ColumnOrName) -> Column:
    """Normalize a franchise tier for comparison. Blank values map to ``UNKNOWN_TIER``."""
    return F.when(is_blank(value), UNKNOWN_TIER).otherwise(norm(value))
