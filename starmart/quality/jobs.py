"""Entry points that profile and validate the input tables in ``data_dir``.

Jobs that write output use ``output_dir``, by default a new directory in shared scratch storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, parse_time_day
from starmart.functions.numbers import parse_grouped_integer, parse_integer
from starmart.functions.text import trim_spaces
from starmart.quality import (
    crosswalks,
    integrity,
    profiling,
    staging_checks,
    star_checks,
)
from starmart.session import resolve_output_dir, run_concurrently
from starmart.sources.schemas import LAYOUTS, ORDERS, Layout
from starmart.sources.staging import Staging
from starmart.sources.tables import Table, publish, unsorted_writes
from starmart.warehouse.areas import (
    AREA_DIMENSION,
    area_members,
    build_bridge,
    store_links,
)
from starmart.warehouse.calendar import build_calendar
from starmart.warehouse.categories import CATEGORY_DIMENSION, category_members
from starmart.warehouse.fact import category_lookup, build_facts, store_lookup
from starmart.warehouse.star import StagedStar
from starmart.warehouse.stores import STORE_DIMENSION, store_members
from starmart.warehouse.tables import WarehouseError

FREE_TEXT_COLUMNS = ("store_name", "category", "discounted", "channel", "district")
MANY_VALUED_COLUMNS = ("store_code", "store_name", "category", "district")
QUANTITY_COLUMNS = ("items", "returned_units", "cancelled_items")
DATE_COLUMNS = ("ordered_at", "intake_at", *staging_checks.MILESTONE_DATES)


def diagnose_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an initial profile of staging: row counts, spellings, blanks and date formats."""
    diagnostics = staging_checks.diagnose_staging(Staging(spark, data_dir))
    return publish(
        diagnostics, f"{resolve_output_dir(spark, output_dir)}/source_diagnosis"
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and dash values in every column of the three staging tables."""
    staging = Staging(spark, data_dir)

    def profile_table(layout: Layout) -> DataFrame:
        missing = profiling.missing_values(staging[layout.table], layout.columns)
        return missing.select(F.lit(layout.table).alias("table_name"), "*")

    return reduce(DataFrame.union, map(profile_table, LAYOUTS))


def profile_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each free-text order column, before and after normalization."""
    return profiling.spellings(_orders(spark, data_dir), FREE_TEXT_COLUMNS)


def profile_date_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try every date format on every date column to detect silent day/month swaps."""
    return profiling.date_formats(_orders(spark, data_dir), DATE_COLUMNS)


def profile_charset_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile mojibake in order text and the spelling variants that repairing it would remove."""
    return profiling.charset_damage(_orders(spark, data_dir), FREE_TEXT_COLUMNS)


def profile_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders and revenue whose category or channel depends on rule precedence."""
    return crosswalks.rule_overlap(StagedStar.at(spark, data_dir))


def approx_profile_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per order column and month. Cheap enough for routine use."""
    month = month_label(parse_time_day("ordered_at"))
    orders = _orders(spark, data_dir)
    return profiling.estimated_spellings(orders, ORDERS.columns, month, "order_month")


def approx_frequent_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in high-cardinality order columns, such as hot store keys and blanks."""
    return profiling.frequent_values(_orders(spark, data_dir), MANY_VALUED_COLUMNS)


def label_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category, channel and discount flag to its standard label."""
    return crosswalks.label_crosswalk(StagedStar.at(spark, data_dir))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw amount exactly, also giving its value if dots are thousands separators."""
    return crosswalks.money_crosswalk(_orders(spark, data_dir))


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct order quantity; blanks and dashes are never treated as zero."""
    return crosswalks.number_crosswalk(
        _orders(spark, data_dir), QUANTITY_COLUMNS, parse_integer
    )


def parse_grouped_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct population and household count, used as the denominators of all rates."""
    staging = Staging(spark, data_dir)
    populations, households = (
        crosswalks.number_crosswalk(staging[table], [column], parse_grouped_integer)
        for table, column in (
            ("stg_store", "city_population"),
            ("stg_store_area", "households"),
        )
    )
    return populations.union(households)


def resolve_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw store name to a store, showing the intermediate cleaning steps."""
    return crosswalks.store_name_crosswalk(StagedStar.at(spark, data_dir))


def check_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spellings that match no rule, with their order count and revenue."""
    return crosswalks.unclassified_spellings(StagedStar.at(spark, data_dir))


def check_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store names still unmatched after cleaning, flagging those resolved by an alias."""
    return crosswalks.unmatched_names(StagedStar.at(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows that violate each of the model's length, not-null and key constraints."""
    return staging_checks.constraint_violations(Staging(spark, data_dir))


def check_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders in staging and the revenue they double-count."""
    return staging_checks.find_duplicate_orders(_orders(spark, data_dir))


def check_store_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between an order's source store code and the store matched by name."""
    return staging_checks.store_code_conflicts(StagedStar.at(spark, data_dir))


def check_amount_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross, discount and net to check if dots are decimal or thousands separators."""
    return staging_checks.compare_amount_formats(_orders(spark, data_dir))


def check_area_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose name, region or households differ between rows of the store-area table."""
    return staging_checks.area_attribute_conflicts(
        Staging(spark, data_dir)["stg_store_area"]
    )


def check_shared_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple stores and the revenue attributed to the matched store."""
    return staging_checks.shared_store_names(StagedStar.at(spark, data_dir))


def quarantine_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split staged orders, unchanged, into accepted and rejected; return the rejects with reasons.

    One pass writes both as partitions of ``screened_orders``: ``refused=0`` and ``refused=1``.
    """
    orders = _orders(spark, data_dir)
    is_rejected = (F.col("faulty_columns") != "").cast("int")
    flagged = staging_checks.with_faulty_columns(orders).withColumn(
        "refused", is_rejected
    )
    path = f"{resolve_output_dir(spark, output_dir)}/screened_orders"
    with unsorted_writes(spark, partitions=2):
        written = Table.shaped_like(flagged, path, partition_by=["refused"]).replace(
            flagged
        )
    staged_count, written_count = run_concurrently(spark, orders.count, written.count)
    if written_count != staged_count:
        raise WarehouseError(
            f"{staged_count} orders were staged, but {written_count} screened."
        )
    return written.filter("refused = 1").select(
        trim_spaces("order_number").alias("order_number"),
        "faulty_columns",
        F.size(F.split("faulty_columns", ",")).alias("fault_count"),
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for order dates outside the reporting period and for negative lags."""
    return star_checks.ranges(StagedStar.at(spark, data_dir))


def check_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each standard label after cleansing."""
    return star_checks.domain_counts(StagedStar.at(spark, data_dir))


def check_bridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each store's area weights sum to exactly one, so allocation preserves totals."""
    return star_checks.bridge_weights(StagedStar.at(spark, data_dir))


def reconcile_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total revenue with the amounts allocated to areas and left unallocated."""
    return star_checks.allocation_balance(StagedStar.at(spark, data_dir))


def missing_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores and channels with enough missing quantities or amounts to bias comparisons."""
    return star_checks.missing_by_segment(StagedStar.at(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load against the base calendar and count null, unknown and orphan keys."""
    staging = Staging(spark, data_dir)
    orders = staging["stg_order"]
    store_areas = staging["stg_store_area"]
    dim_store, dim_category, dim_area = run_concurrently(
        spark,
        lambda: STORE_DIMENSION.build(store_members(staging["stg_store"])),
        lambda: CATEGORY_DIMENSION.build(category_members(orders)),
        lambda: AREA_DIMENSION.build(area_members(store_areas)),
    )
    stores = store_lookup(dim_store, staging["store_aliases"])
    return integrity.foreign_keys(
        {
            "dim_date": build_calendar(spark, staging.rules.base_calendar),
            "dim_store": dim_store,
            "dim_category": dim_category,
            "dim_area": dim_area,
            "bridge_store_area": build_bridge(store_links(store_areas), dim_area),
            "fact_order": build_facts(
                orders, stores, category_lookup(dim_category), staging.rules
            ),
        }
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging(spark, data_dir)["stg_order"]
