"""Summary table of revenue by month and category, with restatement for order corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE
from starmart.functions.text import norm
from starmart.operators.lookup import Lookup
from starmart.operators.totals import (
    aggregate_signed_totals,
    sum_or_null,
    total_columns,
)
from starmart.rules import DEFAULT_RULES, UNKNOWN_KEY, Rules
from starmart.session import materialize
from starmart.sources.tables import Table, distinct_partitions
from starmart.warehouse.orders import cleanse, get_latest_versions

_GRAIN = ["order_month", "category"]
_TOTALS = total_columns(["net_amount"])
_SOURCE_COLUMNS = ["order_number", "ordered_at", "category", "net_amount"]

# Each row stores both the initial load totals (loaded_*) and the current totals.
SCHEMA = """
    order_month string, category string,
    loaded_order_count bigint, loaded_net_amount_sum decimal(25,2), loaded_net_amount_count bigint,
    order_count bigint, net_amount_sum decimal(25,2), net_amount_count bigint, month_key int"""


class MonthlyRevenue:
    """Revenue summary table, partitioned by month so corrections rewrite only affected months."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.table = Table(spark, path, SCHEMA, partition_by=["month_key"])
        self.rules = rules

    def load_if_missing(self, orders: DataFrame) -> None:
        """Create the summary table from raw staged ``orders`` if it does not exist."""

        def build_initial_totals() -> DataFrame:
            totals = self._net_totals(orders.withColumn("sign", F.lit(1)))
            return totals.withColumns(
                {f"loaded_{name}": F.col(name) for name in _TOTALS}
            )

        self.table.create_if_missing(build_initial_totals)

    def restate(self, orders: DataFrame, updates: DataFrame) -> list[str]:
        """Apply the full update feed to the summary of ``orders``; return the rewritten partitions.

        Only superseded orders are cleansed again. Corrections are added to the initial load totals
        rather than the current totals, which makes the operation idempotent.
        """
        self.table.recover()
        existing = self.table.read()
        corrections = self._corrections(orders, updates)
        baseline = {
            f"loaded_{name}": F.zeroifnull(f"loaded_{name}") for name in _TOTALS
        }
        current = {
            name: baseline[f"loaded_{name}"] + F.zeroifnull(name) for name in _TOTALS
        }
        restated = materialize(
            existing.drop(*_TOTALS)
            .join(corrections, [*_GRAIN, "month_key"], "full")
            .withColumns({**baseline, **current})
            .filter("loaded_order_count + order_count > 0")
            .select(*existing.columns)
        )
        changed = (
            existing.union(restated)
            .groupBy(*existing.columns)
            .count()
            .filter("count = 1")
        )
        partitions = distinct_partitions(changed, self.table.partition)
        if partitions:
            self.table.rewrite(
                restated.filter(self.table.partition.isin(partitions)), partitions
            )
        return partitions

    def changes(self) -> DataFrame:
        """Return initial and current order counts and revenue, with the change in revenue."""
        revenue_delta = F.col("net_amount_sum") - F.col("loaded_net_amount_sum")
        return self.table.read().select(
            *_GRAIN,
            F.col("loaded_order_count").alias("orders_before"),
            F.col("order_count").alias("orders_after"),
            sum_or_null("loaded_net_amount").alias("revenue_before"),
            sum_or_null("net_amount").alias("revenue_after"),
            revenue_delta.cast(METRIC_TYPE).alias("revenue_change"),
        )

    def _corrections(self, orders: DataFrame, updates: DataFrame) -> DataFrame:
        """Return totals of the latest versions minus those of the staged orders they supersede."""
        order_id = norm("order_number").alias("order_id")
        latest = materialize(
            get_latest_versions(updates).select(order_id, *_SOURCE_COLUMNS)
        )
        updated_ids = Lookup(latest.select("order_id"), "order_id", stored=True)
        superseded = updated_ids.join(orders.select(order_id, *_SOURCE_COLUMNS), "semi")
        additions = latest.withColumn("sign", F.lit(1))
        return self._net_totals(
            additions.unionByName(superseded.withColumn("sign", F.lit(-1)))
        )

    def _net_totals(self, signed_orders: DataFrame) -> DataFrame:
        facts = cleanse(signed_orders, [*_GRAIN, "net_amount", "sign"], self.rules)
        month_key = F.replace("order_month", F.lit("-")).try_cast("int")
        totals = aggregate_signed_totals(facts, _GRAIN, ["net_amount"])
        return totals.withColumn("month_key", F.coalesce(month_key, F.lit(UNKNOWN_KEY)))
