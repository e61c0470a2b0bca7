"""Lead time reports covering each stage from order intake to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE, percent, ratio, multiply_as_decimal
from starmart.operators.dimension import join_role_playing_dimension
from starmart.operators.totals import (
    grand_total,
    having,
    mean_of,
    rank_labels,
    struct_array,
    roll_up,
    total_aggregates,
    unrounded_mean_of,
    with_overall_group,
)
from starmart.rules import LARGE, NETWORK
from starmart.session import materialize
from starmart.warehouse.orders import LAGS, STAGES
from starmart.warehouse.star import StagedStar, Star, revenue


def lead_time_overall(star: Star) -> DataFrame:
    """Return the mean days per stage and end to end, ignoring stages not yet completed."""
    return star.totals([], *LAGS).select(
        F.lit(NETWORK).alias("size_band"), *_lead_time_columns()
    )


def lead_time_by_size(star: Star) -> DataFrame:
    """Return the mean days per stage for each size band, ranked slowest first."""
    means = star.totals(["size_band"], *LAGS).select("size_band", *_lead_time_columns())
    return means.select("*", rank_labels(F.desc("avg_days_total"), "size_band"))


def bottleneck_stage(star: Star) -> DataFrame:
    """Return the slowest stage and its share of mean lead time, per size band and network-wide."""
    by_band = with_overall_group(
        star.totals(["size_band"], *LAGS), "size_band", NETWORK
    )
    # Structs compare field by field, nulls lowest: max picks the highest mean, then earliest stage.
    stages = struct_array(
        {
            "mean": unrounded_mean_of(stage),
            "earliness": -position,
            "stage": F.when(F.col(f"{stage}_count") > 0, stage),
            "stage_sum": F.col(f"{stage}_sum"),
            "stage_count": F.col(f"{stage}_count"),
        }
        for position, stage in enumerate(STAGES)
    )
    bottlenecks = roll_up(by_band, ["size_band"], LAGS).withColumn(
        "slowest", F.array_max(stages)
    )
    stage_share = percent(
        multiply_as_decimal("stage_sum") * F.col("days_total_count"),
        multiply_as_decimal("days_total_sum") * F.col("stage_count"),
    )
    return bottlenecks.select("*", "slowest.*").select(
        "size_band",
        "stage",
        mean_of("stage").alias("avg_stage_days"),
        mean_of("days_total").alias("avg_days_total"),
        stage_share.alias("stage_pct"),
    )


def dispatch_gap_by_store(star: Star, benchmark_band: str = LARGE) -> DataFrame:
    """Return each store's invoice-to-dispatch days in excess of the benchmark band's mean."""
    store_totals = star.totals(
        ["is_unknown", "store_code", "size_band"], "days_to_dispatch"
    )
    store_totals = materialize(
        store_totals.filter("NOT is_unknown AND days_to_dispatch_count > 0").selectExpr(
            "store_code",
            "size_band",
            "days_to_dispatch_sum AS days",
            "days_to_dispatch_count AS order_count",
        )
    )
    benchmark = store_totals.filter(F.col("size_band") == benchmark_band)
    with_benchmark = store_totals.withColumns(
        {
            "best_days": grand_total(benchmark, "days"),
            "best_orders": grand_total(benchmark, "order_count"),
        }
    )
    # Cross-multiply to a common denominator to keep the difference of the two means exact.
    excess = multiply_as_decimal("days") * F.col("best_orders") - multiply_as_decimal(
        "best_days"
    ) * F.col("order_count")
    return with_benchmark.withColumn(
        "excess", F.when(excess < 0, 0).otherwise(excess)
    ).select(
        "store_code",
        "size_band",
        "order_count",
        ratio("days", "order_count").alias("avg_days_to_dispatch"),
        ratio("best_days", "best_orders").alias("benchmark_days"),
        ratio(
            "excess", multiply_as_decimal("best_orders") * F.col("order_count")
        ).alias("excess_days"),
        ratio("excess", "best_orders").alias("recoverable_order_days"),
    )


def open_order_aging(star: StagedStar) -> DataFrame:
    """Summarize open order count, revenue, age and wait time by size band and last milestone."""
    milestones_latest_first = ("dispatched_on", "invoiced_on", "picked_on", "intake_on")
    grain = [star.store_handle, "last_milestone"]
    days_until_cut_off = {
        "age": F.datediff(F.lit(star.rules.cut_off), "intake_on"),
        "wait": F.datediff(
            F.lit(star.rules.cut_off), F.coalesce(*milestones_latest_first)
        ),
    }
    by_store = (
        star.facts(*grain, "is_open", "net_amount", *milestones_latest_first)
        .filter("is_open")
        .withColumns(days_until_cut_off)
        .groupBy(*grain)
        .agg(
            *total_aggregates(["net_amount", "age", "wait"]), F.max("age").alias("age")
        )
    )
    return (
        star.with_store(by_store, ["size_band"])
        .groupBy("size_band", "last_milestone")
        .agg(
            F.sum("order_count").alias("open_orders"),
            F.sum("net_amount_sum").cast(METRIC_TYPE).alias("revenue"),
            ratio(F.sum("age_sum"), F.sum("age_count")).alias("avg_age_days"),
            ratio(F.sum("wait_sum"), F.sum("wait_count")).alias("avg_wait_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def lead_time_survival(star: StagedStar) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of orders undelivered by days since intake.

    A simple mean covers only delivered orders and so understates lead time for slow stores. Here
    open orders are right-censored at their age on the cut-off date.
    """
    age_days = F.datediff(F.lit(star.rules.cut_off), "intake_on")
    per_duration = (
        star.facts("size_band", "intake_on", "days_total")
        .groupBy("size_band", F.coalesce("days_total", age_days).alias("duration_days"))
        .agg(F.count("*").alias("orders"), F.count("days_total").alias("delivered"))
    )
    valid_durations = having(per_duration, F.col("duration_days") >= 0, "orders")
    # The calendar limits the number of distinct durations, so each window partition is bounded.
    band_window = Window.partitionBy("size_band")
    at_risk = F.sum("orders").over(band_window.orderBy(F.desc("duration_days")))
    survival_rate = 1 - F.col("delivered") / F.col("at_risk")
    return (
        with_overall_group(valid_durations, "size_band", NETWORK)
        .groupBy("size_band", "duration_days")
        .agg(F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered"))
        .withColumn("at_risk", at_risk)
        .select(
            "size_band",
            "duration_days",
            "at_risk",
            "delivered",
            (F.col("orders") - F.col("delivered")).alias("censored"),
            F.product(survival_rate)
            .over(band_window.orderBy("duration_days"))
            .alias("undelivered_share"),
        )
    )


def lag_histogram(star: Star) -> DataFrame:
    """Count orders by lag and number of ``days``, per size band and network-wide."""
    lags = star.facts("size_band", *LAGS).unpivot(
        "size_band", list(LAGS), "lag_name", "days"
    )
    grain = ("size_band", "lag_name", "days")
    counts = lags.groupBy(*grain).agg(F.count("days").alias("order_count"))
    with_network = with_overall_group(
        counts.filter("order_count > 0"), "size_band", NETWORK
    )
    return roll_up(with_network, grain, [])


def lead_time_quantiles(
    star: Star, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the requested percentiles of each lag, per size band and network-wide.

    Lags are whole days, so their histogram is smaller than a quantile sketch, equally mergeable,
    and exact.
    """
    lag_window = Window.partitionBy("size_band", "lag_name")
    cumulative = lag_histogram(star).withColumns(
        {
            "reached": F.sum("order_count").over(lag_window.orderBy("days")),
            "value_count": F.sum("order_count").over(lag_window),
        }
    )

    def quantile(pct: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("value_count") * pct
        return F.min(F.when(reaches_percentile, F.col("days"))).alias(f"p{pct}")

    return cumulative.groupBy("size_band", "lag_name", "value_count").agg(
        *map(quantile, percentiles)
    )


def orders_by_date_roles(date_totals: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate orders by the month and weekend flag of their order and delivery dates.

    ``date_totals`` holds totals of ``net_amount`` and ``days_total`` per pair of date keys.
    """
    # The calendar spans two centuries at most, so it is always small enough to broadcast.
    date_lookup = F.broadcast(
        dim_date.selectExpr("date_key", "year_month AS month", "is_weekend")
    )
    for role in ("order", "delivery"):
        date_totals = join_role_playing_dimension(
            date_totals, date_lookup, "date_key", role
        )
    grain = ["order_month", "order_is_weekend", "delivery_month", "delivery_is_weekend"]
    return roll_up(date_totals, grain, ["net_amount", "days_total"]).select(
        *grain, "order_count", revenue(), mean_of("days_total").alias("avg_days_total")
    )


def _lead_time_columns() -> list[Column]:
    return [F.col("order_count"), *(mean_of(lag).alias(f"avg_{lag}") for lag in LAGS)]
