"""Estimate revenue potential per area and the incremental revenue of an additional store."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE
from starmart.operators.ranking import add_row_numbers
from starmart.operators.totals import allocate, aggregate_totals
from starmart.session import materialize
from starmart.warehouse.star import StagedStar

# Areas at this quantile of stores per unit of demand count as fully served.
WELL_SERVED_QUANTILE = 0.9


def compute_area_potential(star: StagedStar) -> DataFrame:
    """Estimate each area's unmet demand and a new store's net new and cannibalised revenue.

    An area's supply is the sum of its link weights, in store equivalents. Revenue is fitted across
    areas with a log-log regression on supply and households. The raw coefficients are reported as
    ``fitted_elasticity`` (with its ``standard_error``) and ``household_elasticity``. The estimates
    clamp both to [0, 1], since an extra store or household should neither reduce demand nor raise
    it more than proportionally. ``elasticity`` is the clamped supply coefficient.

    Unmet demand is the predicted uplift from raising an area's supply to that of well-served areas
    with the same demand. A new dedicated store adds the uplift of one store equivalent, capped at
    the unmet demand, and takes an equal share of the area's revenue. Anything it earns above the
    uplift is cannibalised from existing stores.

    These are planning estimates, not causal effects: stores were not placed at random, and orders
    without a known district are allocated by the same weights that measure supply.
    Areas are ranked by net new revenue; those without households have no estimate.
    """
    areas = materialize(_revenue_and_supply(star))
    households = F.when(F.col("households") > 0, F.col("households"))
    supply = F.col("store_equivalents")
    revenue = F.col("current_revenue")
    means, slopes, std_error = _fit_least_squares(
        areas.select(*map(F.log, (supply, households, revenue)))
    )
    elasticity, demand_elasticity = (min(max(slope, 0.0), 1.0) for slope in slopes)
    demand = F.exp((F.log(households) - means[1]) * demand_elasticity)
    density = F.when(supply > 0, supply / demand)
    target_density = areas.agg(
        F.percentile_approx(density, WELL_SERVED_QUANTILE)
    ).first()[0]

    def predict(supply_level: Column) -> Column:
        log_revenue = (F.log(supply_level) - means[0]) * elasticity + means[2]
        return F.when(supply_level > 0, F.exp(log_revenue)).otherwise(0) * demand

    shortfall = predict(F.greatest(supply, demand * target_density)) - predict(supply)
    unmet, net_new = F.col("unmet"), F.col("net_new")
    areas = areas.withColumn("unmet", shortfall)
    areas = areas.withColumn(
        "net_new", F.least(predict(supply + 1) - predict(supply), unmet)
    )
    new_store_revenue = F.greatest((revenue + net_new) / (supply + 1), net_new)
    amounts = {
        "current_revenue": revenue,
        "potential_revenue": revenue + unmet,
        "unmet_demand": unmet,
        "new_store_revenue": new_store_revenue,
        "cannibalised_revenue": new_store_revenue - net_new,
        "net_new_revenue": net_new,
    }
    estimates = areas.select(
        "area_code",
        "households",
        supply,
        F.lit(elasticity).alias("elasticity"),
        F.lit(slopes[0]).alias("fitted_elasticity"),
        F.lit(std_error).cast("double").alias("standard_error"),
        F.lit(slopes[1]).alias("household_elasticity"),
        *(amount.cast(METRIC_TYPE).alias(name) for name, amount in amounts.items()),
    )
    return add_row_numbers(
        estimates, [F.desc("net_new_revenue"), "area_code"], "rank_no"
    )


def _fit_least_squares(df: DataFrame) -> tuple[list[float], list[float], float | None]:
    """Regress the third column on the first two.

    Returns the three column means, both slopes and the standard error of the first slope.
    """
    columns = ["first", "second", "target"]
    covariances = F.array(*(F.covar_pop(x, y) for x in columns for y in columns))
    complete_rows = df.toDF(*columns).dropna()
    summary = complete_rows.agg(
        F.count("*"), F.array(*map(F.avg, columns)), covariances
    )
    count, means, flat_cov = summary.first()
    if not count:
        return [0.0] * 3, [0.0] * 2, None
    cov_matrix = np.reshape(flat_cov, (3, 3)).round(12)
    inverse = np.linalg.pinv(cov_matrix[:2, :2])
    slopes = inverse @ cov_matrix[:2, 2]
    residual_var = max(cov_matrix[2, 2] - slopes @ cov_matrix[:2, 2], 0)
    std_error = (
        float(np.sqrt(residual_var * inverse[0, 0] / (count - 3)))
        if count > 3
        else None
    )
    return means, slopes.tolist(), std_error


def _revenue_and_supply(star: StagedStar) -> DataFrame:
    """Return revenue and supply per area.

    Revenue is attributed by delivery district when known, and allocated by link weight otherwise.
    """
    facts = star.located_facts("link_code", "net_amount")
    store_if_unlocated = F.when(F.isnull("area_code"), F.col("link_code")).alias(
        "link_code"
    )
    totals = materialize(
        aggregate_totals(facts, ["area_code", store_if_unlocated], ["net_amount"])
    )
    unlocated = totals.filter("area_code IS NULL").drop("area_code")
    allocated = allocate(
        unlocated, star.links, "link_code", ["area_code"], ["net_amount"]
    )
    area_totals = (
        totals.select("area_code", "net_amount_sum")
        .union(allocated.select("area_code", "net_amount_sum"))
        .unionByName(star.links.filter("weight > 0"), allowMissingColumns=True)
        .groupBy("area_code")
        .agg(
            F.sum("net_amount_sum").cast("double").alias("current_revenue"),
            F.sum("weight").cast("double").alias("store_equivalents"),
        )
    )
    areas = star.areas.select("area_code", "households").join(
        area_totals, "area_code", "left"
    )
    return areas.fillna(0.0, ["current_revenue", "store_equivalents"])
