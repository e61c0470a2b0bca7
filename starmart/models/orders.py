"""Predict order delivery times and impute missing order amounts.

Both models train on orders placed before ``Rules.holdout_from``, leaving later orders for
evaluation. Both log-transform the target, which makes effects multiplicative and limits the
influence of outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.effects import AdditiveModel, Factor, target_aggregates
from starmart.operators.lookup import HotKeys, Lookup
from starmart.session import materialize
from starmart.warehouse.star import StagedStar

DELIVERY_FACTORS = (
    Factor(("size_band", "category"), prior_rows=1),
    Factor(("store_code",), prior_rows=8),
)
# Unit price depends on the category and decreases with basket size. The discount flag is a proxy
# for order size, since discounts go to large orders.
PRICE_FACTORS = (
    Factor(("category",), prior_rows=1),
    Factor(("category", "basket", "discounted"), prior_rows=1),
)
LARGEST_BASKET_CLASS = 12


def predicted_delivery_days(star: StagedStar) -> DataFrame:
    """Predict the days from intake to delivery for every order in the holdout period."""
    grain = [star.store_handle, "category"]
    facts = star.facts(
        *grain, "order_number", "order_date_key", "order_date", "days_total"
    )
    is_holdout = F.col("order_date") >= star.rules.holdout_from
    days = F.col("days_total")
    target = F.when(~is_holdout & (days >= 0), F.log1p(days))
    # Fit and predict at the (store name, category) grain, so orders are joined only once.
    totals = facts.groupBy(*grain).agg(
        *target_aggregates(target), F.count_if(is_holdout).alias("later")
    )
    agg_df = materialize(star.with_store(totals, ["store_code", "size_band"]))
    model = AdditiveModel.fit_cells(agg_df, DELIVERY_FACTORS)
    join_key = F.struct(*grain).alias("cell")
    holdout_groups = agg_df.filter("later > 0").select("*", join_key)
    predicted_days = F.greatest(F.expm1("log_days"), F.lit(0.0)).alias("predicted_days")
    predictions = model.estimate(holdout_groups, "log_days").select(
        "cell", "store_code", predicted_days
    )
    orders = facts.filter(is_holdout).select(
        join_key, "order_number", "order_date_key", "days_total"
    )
    scored = Lookup(predictions, "cell").join(
        orders, hot=HotKeys(holdout_groups, "cell", "later")
    )
    output_cols = (
        "order_number",
        "order_date_key",
        "store_code",
        "days_total",
        "predicted_days",
    )
    return scored.select(*output_cols)


def estimate_amounts(star: StagedStar) -> DataFrame:
    """Estimate net amounts for orders missing one and for holdout orders with a known amount."""
    output_cols = ["category", "items", "net_amount"]
    facts = star.facts("order_number", "order_date", "discounted", *output_cols)
    cutoff = star.rules.holdout_from
    order_date = F.col("order_date")
    amount = F.col("net_amount")
    items = F.when(F.col("items") > 0, F.col("items"))
    # A missing or invalid quantity falls in the null bin, whose effect covers the whole order.
    basket_bin = F.when(items > LARGEST_BASKET_CLASS, LARGEST_BASKET_CLASS).otherwise(
        items
    )
    units = F.coalesce(items, F.lit(1))
    facts = facts.withColumn("basket", basket_bin)
    # The log of a non-positive amount is null, which excludes the order from training.
    model = AdditiveModel.fit(
        facts.filter(order_date < cutoff), F.log(amount) - F.log(units), PRICE_FACTORS
    )
    should_score = amount.isNull() | ((order_date >= cutoff) & (amount > 0))
    role = F.when(amount.isNull(), "missing").otherwise("holdout")
    inference_df = facts.filter(should_score).withColumn("role", role)
    estimate = (F.exp("log_price") * units).alias("estimated_amount")
    return model.estimate(inference_df, "log_price").select(
        "order_number", "role", *output_cols, estimate
    )
