"""The role-playing calendar dimension for order dates and delivery dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, key_to_date, month_label
from starmart.operators.dimension import add_member
from starmart.rules import (
    DAY_NAMES,
    MONTH_NAMES,
    NO,
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    UNKNOWN_LABEL,
    YES,
    Period,
)
from starmart.warehouse.orders import cleanse

DATE_KEYS = ("order_date_key", "delivery_date_key")

_SATURDAY = 5

_UNKNOWN_DAY = {
    "date_key": UNKNOWN_KEY,
    "year_month": UNKNOWN_CODE,
    "month_name": UNKNOWN_LABEL,
    "day_name": UNKNOWN_LABEL,
    "is_weekend": UNKNOWN_CODE,
}


def covering_period(orders: DataFrame, base: Period) -> Period:
    """Extend ``base`` to cover every parseable order date and delivery date in raw orders.

    Date keys are computed rather than looked up, so a narrower calendar would leave orphaned keys.
    """
    return period_covering_keys(cleanse(orders, DATE_KEYS), base)


def period_covering_keys(facts: DataFrame, base: Period) -> Period:
    """Extend ``base`` to cover the order and delivery date keys in ``facts``."""
    return extend_period(base, *facts.agg(*date_key_bounds()).first())


def date_key_bounds() -> tuple[Column, Column]:
    """Return min and max aggregates across both date key columns, ignoring the unknown key."""
    known_keys = [F.nullif(key, F.lit(UNKNOWN_KEY)) for key in DATE_KEYS]
    return F.min(F.least(*known_keys)), F.max(F.greatest(*known_keys))


def extend_period(base: Period, min_key: int | None, max_key: int | None) -> Period:
    """Extend ``base`` to cover the given date key range, if any."""
    if min_key is None:
        return base
    return Period(
        min(key_to_date(min_key), base.first), max(key_to_date(max_key), base.last)
    )


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the calendar dimension with one row per day in ``period``, plus the unknown member."""
    dates = F.explode(F.sequence(F.lit(period.first), F.lit(period.last))).alias("date")
    day = F.col("date")
    dates_df = spark.range(0, 1, 1, 1).select(dates)
    calendar_df = dates_df.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        month_label(day).alias("year_month"),
        F.element_at(F.lit(MONTH_NAMES), F.month(day)).alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.get(F.lit(DAY_NAMES), F.weekday(day)).alias("day_name"),
        F.when(F.weekday(day) >= _SATURDAY, YES).otherwise(NO).alias("is_weekend"),
    )
    return add_member(calendar_df, _UNKNOWN_DAY)
