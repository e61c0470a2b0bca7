"""Reports on data completeness and the bias introduced by filling nulls with zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import percent, ratio
from starmart.operators.totals import mean_of, struct_array, summarize
from starmart.rules import UNKNOWN_KEY, UNKNOWN_LABEL
from starmart.warehouse.orders import LAGS
from starmart.warehouse.star import Star


def completeness_report(star: Star) -> DataFrame:
    """Count orders missing a store, delivery, measure or label. The categories can overlap."""
    gap_conditions = {
        "undelivered": F.col("delivery_date_key") == UNKNOWN_KEY,
        "no_items": F.isnull("items"),
        "no_amount": F.isnull("net_amount"),
        "no_channel": F.col("channel") == UNKNOWN_LABEL,
        "no_flag": F.col("discounted") == UNKNOWN_LABEL,
    }
    checked_cols = ("delivery_date_key", "items", "net_amount", "channel", "discounted")
    counts = (
        F.count_if(condition).alias(name) for name, condition in gap_conditions.items()
    )
    by_store = star.facts(star.store_handle, *checked_cols).groupBy(star.store_handle)
    store_counts = star.with_store(
        by_store.agg(F.count("*").alias("orders"), *counts), ["is_unknown"]
    )
    # Business-facing labels, in display order.
    gaps = {
        "pedidos sem loja identificada (linha -1)": F.when(
            F.col("is_unknown"), F.col("orders")
        ),
        "entregas ainda nao concluidas": "undelivered",
        "pedidos sem quantidade de itens": "no_items",
        "pedidos sem valor liquido": "no_amount",
        "pedidos sem canal informado": "no_channel",
        "pedidos sem informacao de desconto": "no_flag",
    }
    summary_rows = (
        {
            "gap": gap,
            "order_count": F.zeroifnull(F.sum(count)),
            "all": F.sum("orders"),
            "rank": n,
        }
        for n, (gap, count) in enumerate(gaps.items(), start=1)
    )
    return summarize(store_counts, summary_rows).select(
        "gap",
        "order_count",
        percent("order_count", "all").alias("order_pct"),
        F.col("rank").cast("bigint").alias("rank_no"),
    )


def zero_fill_bias(star: Star) -> DataFrame:
    """Compare each measure's mean over non-null values with its mean when nulls count as zero.

    Zero-filling understates stage durations and ticket sizes.
    """
    measures = ("items", "net_amount", *LAGS)
    per_measure = struct_array(
        {
            "measure": name,
            "value_sum": F.col(f"{name}_sum"),
            "value_count": F.col(f"{name}_count"),
        }
        for name in measures
    )
    totals = star.totals([], *measures).select("order_count", F.inline(per_measure))
    return totals.select(
        "measure",
        "order_count",
        "value_count",
        mean_of("value").alias("mean_value"),
        ratio("value_sum", "order_count").alias("mean_if_zero_filled"),
    )
