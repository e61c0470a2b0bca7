"""Infer discount thresholds and estimate the causal effect of discounts on order value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import percent
from starmart.operators.ranking import add_running_totals
from starmart.operators.totals import with_overall_group
from starmart.rules import NETWORK, NO, YES
from starmart.warehouse.star import StagedStar

# Orders are compared within log-scale bins of gross amount, with this ratio between bin edges.
SIZE_CLASS_RATIO = 1.25
# Valid range of the net-to-gross ratio. Values outside it indicate a misread amount.
PLAUSIBLE_PAID_SHARE = (0.25, 1.25)
_Z_95 = 1.96


def fit_discount_thresholds(star: StagedStar) -> DataFrame:
    """Find the gross amount threshold that best predicts a discount, per channel and network-wide.

    Every distinct amount is a candidate. Errors come from running counts over the sorted amounts.
    """
    discount_flag = F.when(F.isnotnull("gross_amount"), F.col("discounted"))
    channel_counts = (
        star.facts("channel", "gross_amount", "discounted")
        .groupBy("channel", "gross_amount")
        .agg(
            F.count_if(discount_flag == YES).alias("yes"),
            F.count_if(discount_flag == NO).alias("no"),
        )
        .filter("yes + no > 0")
    )
    candidates = (
        with_overall_group(channel_counts, "channel", NETWORK)
        .groupBy("channel", "gross_amount")
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        .withColumn("lead", F.col("yes") - F.col("no"))
    )
    # A threshold misclassifies discounted orders below it and undiscounted orders at or above it,
    # so errors = all undiscounted orders + (discounted - undiscounted) below the threshold.
    count_diff_below = (F.col("lead_so_far") - F.col("lead")).alias("lead_below")
    best_thresholds = (
        add_running_totals(
            candidates, ["channel"], "gross_amount", {"lead_so_far": "lead"}
        )
        .groupBy("channel")
        .agg(
            F.sum("yes").alias("yes"),
            F.sum("no").alias("no"),
            F.min(F.struct(count_diff_below, "gross_amount")).alias("best"),
        )
    )
    order_count = F.col("yes") + F.col("no")
    error_count = F.col("no") + F.col("best.lead_below")
    return best_thresholds.select(
        "channel",
        order_count.alias("order_count"),
        F.col("best.gross_amount").alias("threshold"),
        error_count.alias("errors"),
        F.least("yes", "no").alias("baseline_errors"),
        percent(order_count - error_count, order_count).alias("accuracy_pct"),
    )


def estimate_discount_effect(star: StagedStar) -> DataFrame:
    """Estimate the causal effect of a discount on order value, per channel and network-wide.

    Orders are stratified by channel, store size and gross amount bin. Within each stratum,
    discounted and undiscounted orders are compared on net minus gross amount. ``effect`` is the
    average treatment effect on the treated (discounted) orders. ``selection_bias`` is the part of
    the naive difference in average order value due to large orders being discounted more often.

    Orders are excluded and counted as ``inconsistent_orders`` if their amounts do not reconcile
    with the discount amount or, when that is missing, their net-to-gross ratio is implausible.

    The basket is treated as fixed. Measuring whether a discount offer makes customers order more
    would require an experiment.
    """
    gross, net = (F.col(name).cast("double") for name in ("gross_amount", "net_amount"))
    arms = {"with": YES, "without": NO}
    is_eligible = F.col("discounted").isin(YES, NO) & (gross > 0) & (net > 0)
    is_reconciled = F.col("gross_amount") - F.col("discount_amount") == F.col(
        "net_amount"
    )
    is_plausible = F.try_divide(net, gross).between(*PLAUSIBLE_PAID_SHARE)
    is_consistent = F.coalesce(is_reconciled, is_plausible)

    def build_arm_aggregates(arm: str) -> list[Column]:
        paid = F.when(
            (F.col("discounted") == arms[arm]) & is_eligible & is_consistent, net
        )
        return [
            F.count(paid).alias(f"{arm}_orders"),
            F.sum(paid).alias(f"{arm}_paid"),
            F.avg(paid - gross).alias(f"{arm}_change"),
            F.var_samp(paid - gross).alias(f"{arm}_variance"),
        ]

    amount_cols = ("gross_amount", "discount_amount", "net_amount")
    inconsistent_count = F.count_if(is_eligible & ~is_consistent).alias(
        "inconsistent_orders"
    )
    strata = (
        star.facts("channel", "size_band", "discounted", *amount_cols)
        .groupBy("channel", "size_band", F.floor(F.log(SIZE_CLASS_RATIO, gross)))
        .agg(
            *build_arm_aggregates("with"),
            *build_arm_aggregates("without"),
            inconsistent_count,
        )
        .filter("with_orders + without_orders + inconsistent_orders > 0")
    )
    weight = F.when(F.col("without_orders") > 0, F.col("with_orders")).otherwise(0)
    stratum_effect = F.col("with_change") - F.col("without_change")
    variance = sum(
        F.zeroifnull(F.try_divide(f"{arm}_variance", f"{arm}_orders")) for arm in arms
    )
    avg_order_values = [
        F.try_divide(F.sum(f"{arm}_paid"), F.sum(f"{arm}_orders")) for arm in arms
    ]
    effect = F.col("effect")
    margin = F.col("standard_error") * _Z_95
    return (
        with_overall_group(strata, "channel", NETWORK)
        .groupBy("channel")
        .agg(
            F.sum("with_orders").alias("discounted_orders"),
            F.sum("without_orders").alias("undiscounted_orders"),
            F.sum("inconsistent_orders").alias("inconsistent_orders"),
            F.sum(weight).alias("compared_orders"),
            (avg_order_values[0] - avg_order_values[1]).alias("naive_difference"),
            F.try_divide(F.sum(weight * stratum_effect), F.sum(weight)).alias("effect"),
            F.try_divide(F.sqrt(F.sum(weight**2 * variance)), F.sum(weight)).alias(
                "standard_error"
            ),
        )
        .withColumns(
            {
                "effect_low": effect - margin,
                "effect_high": effect + margin,
                "selection_bias": F.col("naive_difference") - effect,
            }
        )
    )
