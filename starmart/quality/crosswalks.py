"""Crosswalks from raw to cleansed values, for maintainers of the cleansing rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.figures import METRIC_TYPE
from starmart.functions.labels import classify, first_match, yes_no_flag
from starmart.functions.numbers import parse_money
from starmart.functions.text import clean_name, fold, is_missing
from starmart.operators.totals import having, struct_array, roll_up, aggregate_totals
from starmart.quality.profiling import cells, value_counts
from starmart.rules import UNKNOWN_LABEL, TokenRule
from starmart.warehouse.star import StagedStar, revenue

MONEY_COLUMNS = ("net_amount", "gross_amount", "discount_amount", "freight_amount")


def label_crosswalk(star: StagedStar) -> DataFrame:
    """Map each raw category, channel and discount flag to its standard label."""
    rules = star.rules
    labels = {
        "category": classify("raw_value", rules.categories),
        "channel": classify("raw_value", rules.channels),
        "discounted": yes_no_flag("raw_value", rules.yes_tokens, rules.no_tokens),
    }
    field = F.col("column_name")
    return value_counts(star.orders, list(labels)).select(
        field.alias("field"),
        "raw_value",
        first_match((field == name, label) for name, label in labels.items()).alias(
            "label"
        ),
        F.col("row_count").alias("order_count"),
    )


def money_crosswalk(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Parse each distinct amount with ambiguous dots as decimal and as thousands separators."""
    raw_counts = (
        cells(df, columns).groupBy(F.col("raw_value").alias("raw_text")).count()
    )
    return raw_counts.select(
        "raw_text",
        parse_money("raw_text").alias("amount"),
        parse_money("raw_text", dot_groups=True).alias("amount_if_grouped"),
        F.col("count").alias("occurrences"),
    )


def number_crosswalk(
    df: DataFrame, columns: Sequence[str], parse: Callable[[str], Column]
) -> DataFrame:
    """Map each distinct raw value per column to its parsed number and parse outcome."""
    outcomes = [(F.isnotnull("value"), "read"), (is_missing("raw_value"), "missing")]
    parsed = value_counts(df, columns).withColumn("value", parse("raw_value"))
    outcome = first_match(outcomes, "unreadable").alias("outcome")
    return parsed.select("column_name", "raw_value", "value", outcome, "row_count")


def store_name_crosswalk(star: StagedStar) -> DataFrame:
    """Map each raw store name to a store, showing the intermediate cleaned and lookup names."""
    cleaned_name = clean_name("raw_name", star.rules.name_noise)
    names = star.totals(["raw_name"]).withColumn("cleaned_name", cleaned_name)
    outcomes = [
        (F.col("cleaned_name") == "", "blank"),
        (F.col("is_unknown"), "unmatched"),
        (F.col("lookup_name") != F.col("cleaned_name"), "alias"),
    ]
    return star.directory.resolve(names, ["is_unknown", "store_code"]).select(
        "raw_name",
        "cleaned_name",
        "lookup_name",
        "store_code",
        first_match(outcomes, "direct").alias("outcome"),
        "order_count",
    )


def unmatched_names(star: StagedStar) -> DataFrame:
    """Return cleaned names with no direct store match, flagging those resolved by an alias."""
    store_names = star.stores.select(F.col("match_key").alias("cleaned_name"))
    names = having(
        star.totals(["cleaned_name"], "net_amount"), F.col("cleaned_name") != ""
    )
    unmatched = names.join(store_names, "cleaned_name", "anti")
    return star.directory.resolve(unmatched, ["is_unknown"]).select(
        "cleaned_name",
        "lookup_name",
        (~F.col("is_unknown")).alias("fixed_by_alias"),
        "order_count",
        revenue(),
    )


def unclassified_spellings(star: StagedStar) -> DataFrame:
    """Return category spellings that match no rule, with their order count and revenue."""
    variants = star.totals(["written_category"], "net_amount")
    return (
        having(
            variants,
            classify("written_category", star.rules.categories) == UNKNOWN_LABEL,
        )
        .groupBy(fold("written_category").alias("spelling_key"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("raw_variants"),
            F.sum("net_amount_sum").cast(METRIC_TYPE).alias("revenue"),
        )
    )


def rule_overlap(star: StagedStar) -> DataFrame:
    """Summarize orders that match multiple rules, where rule precedence determines the label."""
    field_rules = {"category": star.rules.categories, "channel": star.rules.channels}
    facts = star.facts(*(f"written_{name}" for name in field_rules), "net_amount")
    unpivoted = facts.toDF(*field_rules, "net_amount").unpivot(
        "net_amount", list(field_rules), "field", "text"
    )
    by_text = aggregate_totals(unpivoted, ["field", "text"], ["net_amount"])
    by_spelling = roll_up(
        by_text, ["field", fold("text").alias("spelling")], ["net_amount"]
    )
    matches = first_match(
        (F.col("field") == name, _matching_rules(F.col("spelling"), rules))
        for name, rules in field_rules.items()
    )
    return (
        by_spelling.withColumn("matches", matches)
        .groupBy(
            "field",
            F.array_join("matches.token", ",").alias("tokens"),
            F.get("matches.label", 0).alias("winning_label"),
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count_if(F.size("matches") > 1).alias("spelling_count"),
            F.sum("net_amount_sum").cast(METRIC_TYPE).alias("revenue"),
        )
        .filter("spelling_count > 0")
    )


def _matching_rules(normalized_text: Column, rules: Sequence[TokenRule]) -> Column:
    candidates = struct_array(
        {"token": rule.token, "label": rule.label} for rule in rules
    )
    return F.filter(candidates, lambda rule: normalized_text.contains(rule["token"]))
