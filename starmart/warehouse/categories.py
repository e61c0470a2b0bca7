"""The category dimension, with one row per source spelling.

Facts reference spellings rather than labels, so a rule change only rewrites this small table
and leaves the fact table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import classify, map_label_to_group
from starmart.functions.text import as_text, fold
from starmart.operators.dimension import Dimension
from starmart.rules import DEFAULT_RULES, UNKNOWN_CODE, UNKNOWN_LABEL, Rules

CATEGORY_DIMENSION = Dimension(
    surrogate_key="category_key",
    natural_key="spelling_key",
    unknown_member={
        "spelling_key": UNKNOWN_CODE,
        "raw_category": UNKNOWN_CODE,
        "category": UNKNOWN_LABEL,
        "category_group": UNKNOWN_LABEL,
    },
)
CATEGORY_ATTRIBUTES = tuple(CATEGORY_DIMENSION.unknown_member)


def category_members(
    orders: DataFrame, rules: Rules = DEFAULT_RULES, count_col: str | None = None
) -> DataFrame:
    """Return one classified row per spelling in raw orders, with its most frequent raw value.

    Spellings ignore case and accents. Each distinct value is normalized and classified only once.
    If ``orders`` is pre-aggregated, ``count_col`` names the column that holds the counts.
    """
    most_frequent = F.min_by("raw_category", F.struct(-F.col("count"), "raw_category"))
    spellings = (
        orders.groupBy(as_text("category").alias("raw_category"))
        .agg(F.sum(count_col or F.lit(1)).alias("count"))
        .groupBy(fold("raw_category").alias("spelling_key"))
        .agg(most_frequent.alias("raw_category"))
    )
    return with_labels(spellings, rules)


def with_labels(spellings: DataFrame, rules: Rules) -> DataFrame:
    """Derive ``category`` and ``category_group`` from ``spelling_key``."""
    labelled = spellings.withColumn(
        "category", classify("spelling_key", rules.categories)
    )
    return labelled.withColumn(
        "category_group", map_label_to_group("category", rules.categories)
    )
