"""Daily periodic snapshot of undelivered orders per store, complementing the accumulating fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.figures import METRIC_TYPE
from starmart.operators.totals import sum_or_null
from starmart.warehouse.star import StagedStar

# Maps each stage of an undelivered order to the milestone that starts it.
BACKLOG_STAGES = {
    "awaiting_pick": "intake_on",
    "awaiting_invoice": "picked_on",
    "awaiting_dispatch": "invoiced_on",
    "awaiting_delivery": "dispatched_on",
}
_BACKLOG_MEASURES = [*BACKLOG_STAGES, "net_amount_sum", "net_amount_count"]
_STORE_COLUMNS = ["is_unknown", "store_code"]


def daily_backlog(star: StagedStar) -> DataFrame:
    """Return order counts by stage and total revenue for each store and day with a backlog.

    Orders are never exploded to one row per day. Each emits five deltas, which are aggregated per
    store and day and then cumulatively summed. The calendar bounds the size of each store's window.
    """
    grouped = star.with_store(_backlog_deltas(star), _STORE_COLUMNS).groupBy(
        *_STORE_COLUMNS, "day"
    )
    store_window = Window.partitionBy(*_STORE_COLUMNS).orderBy("day")
    running_totals = {
        name: F.sum(name).over(store_window) for name in _BACKLOG_MEASURES
    }
    return (
        grouped.agg(*(F.sum(name).alias(name) for name in _BACKLOG_MEASURES))
        .withColumns({"until": F.lead("day").over(store_window), **running_totals})
        .filter(F.greatest(*BACKLOG_STAGES) > 0)
        .withColumn("day", F.explode(F.sequence("day", F.date_sub("until", 1))))
        .select(
            *_STORE_COLUMNS,
            date_key("day").alias("date_key"),
            *BACKLOG_STAGES,
            sum_or_null("net_amount").cast(METRIC_TYPE).alias("backlog_revenue"),
        )
    )


def _backlog_deltas(star: StagedStar) -> DataFrame:
    """Return the net change in stage counts and backlog amounts per store name and day."""
    period = star.rules.base_calendar
    milestones = [*BACKLOG_STAGES.values(), "delivered_on"]
    start = F.greatest("intake_on", F.lit(period.first))
    end_exclusive = F.date_add(F.lit(period.last), 1)
    # A milestone counts as reached on the earliest of its own date and any later milestone's date.
    step_dates = (
        F.greatest(start, F.least(end_exclusive, *milestones[i:]))
        for i in range(len(milestones))
    )
    orders = star.facts(star.store_handle, "net_amount", *milestones).filter(
        "intake_on IS NOT NULL"
    )
    events = orders.select("*", F.posexplode(F.array(*step_dates)).alias("step", "day"))

    def get_delta(entry_step: int, exit_step: int) -> Column:
        return (F.col("step") == entry_step).cast("int") - (
            F.col("step") == exit_step
        ).cast("int")

    backlog_delta = get_delta(0, len(BACKLOG_STAGES))
    amount = F.col("net_amount")
    return events.groupBy(star.store_handle, "day").agg(
        *(
            F.sum(get_delta(i, i + 1)).alias(stage)
            for i, stage in enumerate(BACKLOG_STAGES)
        ),
        F.sum(backlog_delta.cast("tinyint") * amount).alias("net_amount_sum"),
        F.sum(backlog_delta * amount.isNotNull().cast("int")).alias("net_amount_count"),
    )
