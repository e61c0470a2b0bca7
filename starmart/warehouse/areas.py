"""The service area dimension, weighted store-area bridge and district-to-area mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import WEIGHT, parse_decimal, parse_grouped_integer
from starmart.functions.text import norm, trim_spaces
from starmart.operators.dimension import Dimension, exclude_unknown_member
from starmart.rules import UNKNOWN_CODE, UNKNOWN_LABEL

AREA_DIMENSION = Dimension(
    surrogate_key="area_key",
    natural_key="area_code",
    unknown_member={
        "area_code": UNKNOWN_CODE,
        "area_name": UNKNOWN_LABEL,
        "region": UNKNOWN_LABEL,
    },
)


def area_members(store_areas: DataFrame) -> DataFrame:
    """Return one row per area, resolving conflicting attributes by taking the maximum value."""
    return (
        store_areas.groupBy(norm("area_code").alias("area_code"))
        .agg(
            F.max(trim_spaces("area_name")).alias("area_name"),
            F.max(trim_spaces("region")).alias("region"),
            F.max(parse_grouped_integer("households")).alias("households"),
        )
        .filter("area_code != ''")
    )


def store_links(store_areas: DataFrame) -> DataFrame:
    """Return one row per store (``link_code``) and area, without rescaling the source weights."""
    return (
        store_areas.groupBy(
            norm("store_code").alias("link_code"), norm("area_code").alias("area_code")
        )
        .agg(F.max(parse_decimal("weight", WEIGHT)).alias("weight"))
        .filter("link_code != '' AND area_code != ''")
    )


def build_bridge(links: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Add ``area_key`` to the links. Stores use their natural key, which survives reloads."""
    area_keys = exclude_unknown_member(dim_area).select("area_code", "area_key")
    renamed = links.withColumnRenamed("link_code", "store_code")
    return renamed.join(area_keys, "area_code").select(
        "store_code", "area_code", "area_key", "weight"
    )


def district_areas(districts: DataFrame) -> DataFrame:
    """Map each normalized district to its area, dropping districts listed under multiple areas."""
    return (
        districts.select(
            *(norm(name).alias(name) for name in ("district", "area_code"))
        )
        .filter("district != '' AND area_code != ''")
        .groupBy("district")
        .agg(
            F.min("area_code").alias("first_area"),
            F.max("area_code").alias("last_area"),
        )
        .filter("first_area = last_area")
        .select("district", F.col("first_area").alias("area_code"))
    )
