"""Materialized views updated incrementally by each micro-batch of the order update feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_blank
from starmart.operators.totals import count_where, aggregate_signed_totals, sum_or_null
from starmart.rules import UNKNOWN_LABEL, YES
from starmart.session import materialize
from starmart.sources.keyed import KeyedTable
from starmart.sources.tables import Table
from starmart.streaming.changes import VERSION_KEY, signed_changes
from starmart.streaming.runner import update_running_totals, run
from starmart.warehouse.orders import VERSION, filter_numbered_updates
from starmart.warehouse.star import StagedStar


class LiveView(ABC):
    """A materialized view that stores its ``result`` table and its state under ``view_dir``.

    ``star`` supplies the rules and the static reference data: stores, aliases and store-area links.
    """

    schema: str
    # Cleansed columns required by the view. Spark cannot prune the others within the stream.
    columns: tuple[str, ...]

    def __init__(self, star: StagedStar, view_dir: str) -> None:
        self.star = star
        self.folder = view_dir
        self.result = Table(star.staging.spark, f"{view_dir}/result", self.schema)

    def follow(self, feed: DataFrame, every: str | None = None) -> DataFrame:
        """Process the stream from the last checkpoint and return the result."""
        self.result.create_if_missing()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.advance(materialize(batch_df), batch_id)

        run(self.events(feed), process_batch, self.folder, every)
        return self.result.read()

    def events(self, feed: DataFrame) -> DataFrame:
        """Return the input stream for :meth:`advance`: by default, the signed order changelog."""
        return signed_changes(
            self.star.facts_of(
                filter_numbered_updates(feed), *VERSION_KEY, *self.columns
            )
        )

    @abstractmethod
    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of events to the view. The batch may be replayed after a restart."""

    def _totals(
        self, changes: DataFrame, batch_id: int, group_cols: list[str]
    ) -> DataFrame:
        """Update and return totals per group, counting only the latest version of each order."""
        deltas = aggregate_signed_totals(changes, group_cols, ["net_amount"])
        totals = update_running_totals(
            f"{self.folder}/totals", batch_id, deltas, group_cols
        )
        non_empty_groups = totals.filter("order_count > 0")
        return non_empty_groups.withColumn("net_amount_sum", sum_or_null("net_amount"))


class DailyChannelRevenue(LiveView):
    """Orders, discounts and revenue per day and channel. Corrections can regroup an order."""

    schema = """
        order_date_key int, channel string, order_count bigint, discounted_orders bigint,
        open_orders bigint, revenue decimal(25,2)"""
    columns = ("order_date_key", "channel", "discounted", "is_open", "net_amount")

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        grain = ["order_date_key", "channel"]
        totals = self._totals(batch_df, batch_id, [*grain, "discounted", "is_open"])
        summary = totals.groupBy(*grain).agg(
            F.sum("order_count").alias("order_count"),
            count_where(F.col("discounted") == YES).alias("discounted_orders"),
            count_where(F.col("is_open")).alias("open_orders"),
            F.sum("net_amount_sum").alias("revenue"),
        )
        self.result.replace(summary)


class AreaAllocation(LiveView):
    """Order counts and weighted revenue per service area, from exact running totals per store."""

    schema = "area_code string, order_count bigint, allocated_revenue decimal(25,2)"
    columns = ("cleaned_name", "net_amount")

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = self.star.directory.attach(batch_df, ["link_code"])
        self.result.replace(
            self._totals(enriched_df, batch_id, ["link_code"])
            .join(self.star.links, "link_code")
            .groupBy("area_code")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum(F.col("net_amount_sum") * F.col("weight")).alias(
                    "allocated_revenue"
                ),
            )
        )


class StalledOrders(LiveView):
    """Open orders that have been idle for longer than the ``patience`` threshold, in event time.

    Advancing event time changes every output row, so a batch writes only its own orders and the
    maximum event time (``clock``). :meth:`read` computes the view from these on demand. ``result``
    is a snapshot of the view, written whenever the streaming query finishes.
    """

    schema = """
        order_number string, changed_at timestamp_ntz, idle_hours bigint, last_milestone string,
        net_amount decimal(15,2)"""
    columns = ("is_open", "last_milestone", "net_amount")
    patience = timedelta(hours=168)

    def __init__(self, star: StagedStar, view_dir: str) -> None:
        super().__init__(star, view_dir)
        state_schema = """
            order_id string, changed_at timestamp_ntz, is_open boolean, last_milestone string,
            net_amount decimal(15,2)"""
        self.orders = KeyedTable(
            star.staging.spark, f"{view_dir}/orders", state_schema, "order_id"
        )
        self.clock = Table(
            star.staging.spark, f"{view_dir}/clock", "changed_at timestamp_ntz"
        )

    def follow(self, feed: DataFrame, every: str | None = None) -> DataFrame:
        self.orders.create_if_missing()
        self.clock.create_if_missing()
        super().follow(feed, every)
        return self.result.replace(self.read())

    def events(self, feed: DataFrame) -> DataFrame:
        # Updates with no order number still advance event time. They get sign 0 and keep no state.
        heartbeats = feed.filter(is_blank("order_number")).select(
            "changed_at", F.lit(0).alias("sign")
        )
        return super().events(feed).unionByName(heartbeats, allowMissingColumns=True)

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.merge(batch_df.filter("sign = 1 AND order_id != ''"))
        event_times = self.clock.read().union(batch_df.select("changed_at"))
        self.clock.replace(event_times.agg(F.max("changed_at").alias("changed_at")))

    def read(self) -> DataFrame:
        """Return the stalled orders as of the last processed batch."""
        idle_time = F.col("idle")
        return (
            self.orders.read()
            .withColumn("idle", self.clock.read().scalar() - F.col("changed_at"))
            .filter(F.col("is_open") & (idle_time > F.lit(self.patience)))
            .withColumn("idle_hours", idle_time.cast("interval hour").cast("bigint"))
            .withColumnRenamed("order_id", "order_number")
            .select(*self.result.schema.names)
        )


class FeedQuality(LiveView):
    """Data quality metrics per arrival hour. Each update is counted once, even if superseded."""

    schema = """
        hour_start timestamp_ntz, update_count bigint, late_updates bigint, blank_numbers bigint,
        bad_order_times bigint, missing_items bigint, missing_amounts bigint,
        unknown_stores bigint, unclassified bigint"""
    columns = (
        "order_number",
        "order_date",
        "cleaned_name",
        "category",
        "items",
        "net_amount",
    )
    late_after = timedelta(hours=1)

    def events(self, feed: DataFrame) -> DataFrame:
        # Duplicates can arrive arbitrarily late, so the state store retains every update_id.
        updates = self.star.facts_of(feed, "received_at", *VERSION, *self.columns)
        return updates.dropDuplicates(["update_id"])

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        checks = {
            "late_updates": F.col("received_at") - F.col("changed_at")
            > F.lit(self.late_after),
            "blank_numbers": F.col("order_number") == "",
            "bad_order_times": F.isnull("order_date"),
            "missing_items": F.isnull("items"),
            "missing_amounts": F.isnull("net_amount"),
            "unknown_stores": F.col("is_unknown"),
            "unclassified": F.col("category") == UNKNOWN_LABEL,
        }
        counts = (
            F.count_if(condition).alias(name) for name, condition in checks.items()
        )
        hourly = (
            self.star.directory.attach(batch_df, ["is_unknown"])
            .groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
            .agg(F.count("*").alias("update_count"), *counts)
        )
        self.result.replace(
            update_running_totals(
                f"{self.folder}/totals", batch_id, hourly, ["hour_start"]
            )
        )
