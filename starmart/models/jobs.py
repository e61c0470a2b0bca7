"""Job entry points that compute estimates and suggestions from the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.models import categories, discounts, names, orders, potential, stores
from starmart.warehouse.star import StagedStar


def suggest_store_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest store for each unmatched name, within an edit distance of two."""
    return names.suggest_aliases(StagedStar.at(spark, data_dir))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every alias chain, so the list can be flattened and invalid entries removed."""
    return names.resolve_aliases(StagedStar.at(spark, data_dir).directory)


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each spelling that matches no rule or occurs only once."""
    return categories.predict_categories(StagedStar.at(spark, data_dir))


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to delivery for recent orders, using features available at order time."""
    return orders.predicted_delivery_days(StagedStar.at(spark, data_dir))


def impute_net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing net amounts, and score holdout orders so the error can be measured."""
    return orders.estimate_amounts(StagedStar.at(spark, data_dir))


def learn_discount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each channel's minimum order value for a discount and report the rule's accuracy."""
    return discounts.fit_discount_thresholds(StagedStar.at(spark, data_dir))


def discount_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of a discount on order value, controlling for order size."""
    return discounts.estimate_discount_effect(StagedStar.at(spark, data_dir))


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments, separating saturated and slow from growth candidates."""
    return stores.cluster_stores(StagedStar.at(spark, data_dir))


def estimate_area_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's unmet demand and the gain from a new store, net of cannibalization."""
    return potential.compute_area_potential(StagedStar.at(spark, data_dir))
