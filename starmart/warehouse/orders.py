"""What a raw order row means: every cleansed column, defined once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, partial

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    date_key,
    month_label,
    parse_date,
    parse_time,
    parse_time_day,
)
from starmart.functions.labels import (
    classify,
    first_match,
    map_label_to_group,
    yes_no_flag,
)
from starmart.functions.numbers import parse_integer, parse_money
from starmart.functions.text import (
    as_text,
    clean_name,
    fold,
    is_blank,
    norm,
    trim_spaces,
)
from starmart.operators.ranking import latest_per_key
from starmart.rules import DEFAULT_RULES, Rules

# The steps of a delivery in order, each with the raw column that dates it.
MILESTONES = {
    "intake": "intake_at",
    "picked": "picked_on",
    "invoiced": "invoiced_on",
    "dispatched": "dispatched_on",
    "delivered": "delivered_on",
}
# Each lag with the milestones at its two ends. The total is measured, not added up, so it
# survives a skipped step.
STAGES = {
    "days_to_pick": ("intake", "picked"),
    "days_to_invoice": ("picked", "invoiced"),
    "days_to_dispatch": ("invoiced", "dispatched"),
    "days_to_deliver": ("dispatched", "delivered"),
}
LAGS = {**STAGES, "days_total": ("intake", "delivered")}

# Cleansed columns that depend on a single raw column with few distinct values.
LABEL_SOURCES = {
    "spelling_key": "category",
    "category": "category",
    "category_group": "category",
    "channel": "channel",
    "discounted": "discounted",
}

# Versions of one order in the update feed are ordered by these columns.
VERSION = ("changed_at", "update_id")


def cleanse(
    orders: DataFrame, columns: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The named cleansed columns of raw order rows. Other names pass through unchanged.

    No row is dropped or merged, and only the raw columns behind the requested ones are read.
    """
    context = orders.sparkSession.sparkContext
    return orders.select(*(_cleansed_column(name, rules, context) for name in columns))


def milestone_day(milestone: str) -> Column:
    """The day on which a raw order reached a milestone; null if not yet, or unreadable."""
    read = parse_time_day if milestone == "intake" else parse_date
    return read(MILESTONES[milestone])


def filter_numbered_updates(updates: DataFrame) -> DataFrame:
    """The feed rows that name their order. The others cannot be applied to anything."""
    return updates.filter(~is_blank("order_number"))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """The newest raw row of each order in the update feed, whenever it arrived."""
    identified = filter_numbered_updates(updates).withColumn(
        "order_id", norm("order_number")
    )
    return latest_per_key(identified, ["order_id"], VERSION).drop("order_id")


@lru_cache(maxsize=256)
def _cleansed_column(name: str, rules: Rules, _context: SparkContext) -> Column:
    # A stream asks for the same expressions in every micro-batch. They live in the context's JVM.
    definitions = _column_definitions(rules)
    return definitions[name]().alias(name) if name in definitions else F.col(name)


def _lag(start: str, end: str) -> Column:
    return F.datediff(milestone_day(end), milestone_day(start))


def _last_milestone() -> Column:
    furthest_first = ("dispatched", "invoiced", "picked")
    return first_match(
        ((milestone_day(m).isNotNull(), m) for m in furthest_first), "intake"
    )


def _column_definitions(rules: Rules) -> dict[str, Callable[[], Column]]:
    category = partial(classify, "category", rules.categories)
    order_date = partial(parse_time_day, "ordered_at")
    return {
        "order_number": lambda: trim_spaces("order_number"),
        "order_id": lambda: norm("order_number"),
        "ordered_at": lambda: parse_time("ordered_at"),
        "order_date": order_date,
        "order_date_key": lambda: date_key(order_date()),
        "order_month": lambda: month_label(order_date()),
        "delivery_date_key": lambda: date_key(milestone_day("delivered")),
        "is_open": lambda: milestone_day("delivered").isNull(),
        "last_milestone": _last_milestone,
        **{
            f"{milestone}_on": partial(milestone_day, milestone)
            for milestone in MILESTONES
        },
        **{name: partial(_lag, *ends) for name, ends in LAGS.items()},
        "raw_name": lambda: as_text("store_name"),
        "cleaned_name": lambda: clean_name("store_name", rules.name_noise),
        "stated_code": lambda: norm("store_code"),
        "district": lambda: norm("district"),
        **{
            f"written_{source}": partial(as_text, source)
            for source in LABEL_SOURCES.values()
        },
        "spelling_key": lambda: fold("category"),
        "category": category,
        "category_group": lambda: map_label_to_group(category(), rules.categories),
        "channel": lambda: classify("channel", rules.channels),
        "discounted": lambda: yes_no_flag(
            "discounted", rules.yes_tokens, rules.no_tokens
        ),
        "items": lambda: parse_integer("items"),
        "net_amount": lambda: parse_money("net_amount", rules.dot_groups),
        "discount_amount": lambda: parse_money("discount_amount", rules.dot_groups),
        "gross_amount": lambda: parse_money("gross_amount", rules.dot_groups),
    }
