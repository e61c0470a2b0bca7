"""Star schema quality checks: ranges, label domains, weights, allocation and missing measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_to_key
from starmart.functions.figures import (
    METRIC_TYPE,
    PRECISE_METRIC_TYPE,
    SHARE_TYPE,
    percent,
)
from starmart.functions.labels import first_match
from starmart.operators.totals import (
    grand_total,
    struct_array,
    roll_up,
    roll_up_segments,
    summarize,
)
from starmart.rules import UNKNOWN_KEY
from starmart.session import materialize
from starmart.warehouse.orders import LAGS
from starmart.warehouse.star import Star

LABEL_FIELDS = ("category", "category_group", "channel", "discounted")


def ranges(star: Star) -> DataFrame:
    """Return the min, max and out-of-range row counts for the order date and each lag."""
    period = star.rules.order_period
    bounds = {
        "order_date_key": (date_to_key(period.first), date_to_key(period.last)),
        **dict.fromkeys(LAGS, (0, None)),
    }
    known_date_key = F.nullif("order_date_key", F.lit(UNKNOWN_KEY))
    summary_rows = (
        {
            "measure": name,
            "checked_rows": F.count(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
            "below_rows": F.count_if(F.col(name) < low),
            "above_rows": F.count_if(F.col(name) > high),
        }
        for name, (low, high) in bounds.items()
    )
    return summarize(
        star.facts(*bounds).withColumn("order_date_key", known_date_key), summary_rows
    )


def domain_counts(star: Star) -> DataFrame:
    """Return the frequency of each standardized label and the cardinality of its field."""
    unpivoted = star.totals(LABEL_FIELDS).unpivot(
        "order_count", list(LABEL_FIELDS), "field", "label"
    )
    field_window = Window.partitionBy("field")
    return roll_up(unpivoted, ["field", "label"], []).withColumns(
        {
            "order_pct": percent(
                "order_count", F.sum("order_count").over(field_window)
            ),
            "label_count": F.count("*").over(field_window),
        }
    )


def weight_sums(links: DataFrame) -> DataFrame:
    """Sum the bridge weights per linked store. ``status`` is ok only if the sum is exactly 1."""
    total = F.col("weight_sum")
    null_count = F.col("unreadable_weights")
    failure_cases = [
        (null_count > 0, "unreadable"),
        (total < 1, "under"),
        (total > 1, "over"),
    ]
    sums = links.groupBy("link_code").agg(
        F.count("*").alias("link_count"),
        F.count_if(F.isnull("weight")).alias("unreadable_weights"),
        F.sum("weight").cast(SHARE_TYPE).alias("weight_sum"),
    )
    return sums.withColumn("status", first_match(failure_cases, "ok"))


def bridge_weights(star: Star) -> DataFrame:
    """Return :func:`weight_sums` for every store in the store register or the bridge table."""
    registered_stores = star.stores.selectExpr(
        "link_code", "true AS in_register"
    ).distinct()
    unlinked_defaults = {"link_count": 0, "unreadable_weights": 0, "status": "no_links"}
    return (
        registered_stores.filter("link_code != ''")
        .join(weight_sums(star.links), "link_code", "full")
        .fillna({"in_register": False, **unlinked_defaults})
        .withColumnRenamed("link_code", "store_code")
    )


def allocation_balance(star: Star) -> DataFrame:
    """Reconcile allocated and unallocatable revenue against the total, before any rounding."""
    store_totals = star.totals(["is_unknown", "link_code"], "net_amount")
    amount = F.col("net_amount_sum")
    is_unknown = F.col("is_unknown")
    is_unlinked = ~is_unknown & F.isnull("link_count")

    def sum_or_zero(column: Column) -> Column:
        return F.zeroifnull(F.sum(column))

    sums = store_totals.join(weight_sums(star.links), "link_code", "left").agg(
        sum_or_zero(amount).cast(METRIC_TYPE).alias("total_revenue"),
        sum_or_zero(amount * F.col("weight_sum"))
        .cast(PRECISE_METRIC_TYPE)
        .alias("allocated_revenue"),
        sum_or_zero(F.when(is_unknown, amount))
        .cast(METRIC_TYPE)
        .alias("unknown_store_revenue"),
        sum_or_zero(F.when(is_unlinked, amount))
        .cast(METRIC_TYPE)
        .alias("unlinked_revenue"),
    )
    residual = F.expr(
        "total_revenue - allocated_revenue - unknown_store_revenue - unlinked_revenue"
    )
    return sums.withColumns(
        {"difference": residual.cast(PRECISE_METRIC_TYPE), "balanced": residual == 0}
    )


def missing_by_segment(star: Star) -> DataFrame:
    """Return each measure's null rate per store and channel, with a z-score against the network."""
    measures = ["items", "net_amount"]
    totals = materialize(star.totals(["store_code", "channel"], *measures))
    order_count = F.col("order_count")
    per_measure = struct_array(
        {
            "measure": name,
            "missing_count": order_count - F.col(f"{name}_count"),
            "all_missing": F.col("all_orders") - F.col(f"all_{name}"),
        }
        for name in measures
    )
    network_counts = {
        f"all_{name}": grand_total(totals, f"{name}_count") for name in measures
    }
    null_rate = F.col("all_missing") / F.col("all_orders")
    expected = order_count * null_rate
    z_score = F.try_divide(
        F.col("missing_count") - expected, F.sqrt(expected * (1 - null_rate))
    )
    return (
        roll_up_segments(
            totals, {"store": "store_code", "channel": "channel"}, measures
        )
        .withColumns(
            {"all_orders": grand_total(totals, "order_count"), **network_counts}
        )
        .select("*", F.inline(per_measure))
        .select(
            "segment_kind",
            "segment",
            "measure",
            "order_count",
            "missing_count",
            percent("missing_count", "order_count").alias("missing_pct"),
            percent("all_missing", "all_orders").alias("network_pct"),
            z_score.alias("z_score"),
        )
    )
