"""Tests for models using holdout orders and synthetic data with known effects."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.models import jobs
from starmart.models.stores import reseed_empty_clusters
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Crosscheck,
    make_store_area,
    make_order,
    collect_sorted_rows,
    store,
    write_tables,
)

TRAIN_SPLIT_FILTER = "order_date < DATE '2024-02-01'"


@pytest.fixture(scope="module")
def duckdb(medium_data):
    return Crosscheck(medium_data)


def compute_relative_mae(actual, predicted, duckdb, median_sql):
    """Return the mean absolute error relative to a baseline that predicts the training median."""
    [(median,)] = duckdb.rows(median_sql)
    actual = actual.astype(float)
    return (predicted - actual).abs().mean() / (float(median) - actual).abs().mean()


def test_delivery_predictions_beat_median_baseline_on_holdout(
    spark, medium_data, duckdb
):
    result = jobs.predict_delivery_days(spark, medium_data)
    holdout_sql = f"SELECT {', '.join(result.columns[:-1])} FROM fact WHERE NOT {TRAIN_SPLIT_FILTER}"
    assert collect_sorted_rows(result.drop("predicted_days")) == duckdb.rows(
        holdout_sql
    )

    scored = result.toPandas()
    assert (
        np.isfinite(scored.predicted_days).all() and (scored.predicted_days >= 0).all()
    )
    labelled = scored[scored.days_total >= 0]
    median_sql = f"SELECT median(days_total) FROM fact WHERE {TRAIN_SPLIT_FILTER} AND days_total >= 0"
    assert (
        compute_relative_mae(
            labelled.days_total, labelled.predicted_days, duckdb, median_sql
        )
        <= 0.95
    )


def test_delivery_predictions_cover_edge_cases_and_match_for_duplicates(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        tmp_path, **{**tables, "stg_order": tables["stg_order"] * 2}
    )
    rows = collect_sorted_rows(jobs.predict_delivery_days(spark, data_dir))
    expected_orders = Crosscheck(data_dir).rows(
        f"SELECT order_number FROM fact WHERE NOT {TRAIN_SPLIT_FILTER}"
    )
    assert [row[:1] for row in rows] == expected_orders
    assert rows[0::2] == rows[1::2]
    assert all(0 <= row[-1] < np.inf for row in rows)


def test_imputed_amounts_beat_median_baseline_on_holdout(spark, medium_data, duckdb):
    scored = jobs.impute_net_amount(spark, medium_data).toPandas()
    holdout = scored[scored.role == "holdout"]
    median_sql = f"SELECT median(net_amount) FROM fact WHERE {TRAIN_SPLIT_FILTER} AND net_amount > 0"
    relative_mae = compute_relative_mae(
        holdout.net_amount, holdout.estimated_amount, duckdb, median_sql
    )
    assert relative_mae <= 0.6


def test_all_missing_amounts_are_imputed_with_positive_values(spark, awkward_data):
    result = jobs.impute_net_amount(spark, awkward_data)
    expected_sql = f"""
        SELECT order_number, if(net_amount IS NULL, 'missing', 'holdout'), category, items,
            net_amount
        FROM fact WHERE net_amount IS NULL OR (net_amount > 0 AND NOT {TRAIN_SPLIT_FILTER})"""
    assert collect_sorted_rows(result.drop("estimated_amount")) == Crosscheck(
        awkward_data
    ).rows(expected_sql)
    assert all(
        0 < estimate < np.inf
        for (estimate,) in collect_sorted_rows(result, "estimated_amount")
    )


def test_holdout_orders_do_not_leak_into_training(spark, tmp_path):
    holdout_fields = {
        "ordered_at": "02/01/2024 12:00 AM",
        "delivered_on": "2024-03-01",
        "net_amount": "999",
    }
    data_dir = write_tables(
        tmp_path, stg_order=[make_order("1"), make_order("2", **holdout_fields)]
    )
    assert jobs.predict_delivery_days(
        spark, data_dir
    ).first().predicted_days == pytest.approx(6)
    assert jobs.impute_net_amount(
        spark, data_dir
    ).first().estimated_amount == pytest.approx(100)


def test_suggested_categories_agree_with_rules_on_unseen_spellings(
    spark, medium_data, duckdb
):
    rows = collect_sorted_rows(jobs.suggest_categories(spark, medium_data))
    expected_sql = """
        SELECT spelling_key, count(*), category FROM fact WHERE trimmed(spelling_key) <> ''
        GROUP BY ALL HAVING count(*) = 1 OR category = 'Nao Informado'"""
    assert [row[:3] for row in rows] == duckdb.rows(expected_sql)
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    agreement = [
        rule == suggested
        for _, _, rule, suggested, _ in rows
        if rule != "Nao Informado"
    ]
    assert len(agreement) >= 100 and np.mean(agreement) >= 0.8


def test_suggestion_confidence_is_higher_for_typo_than_unrelated_text(spark, tmp_path):
    spellings = ["Petiscos", "Higiene", "Brinquedos"] * 2 + ["Peitscos", "Diversos"]
    data_dir = write_tables(
        tmp_path, stg_order=[make_order(category=text) for text in spellings]
    )
    unrelated, typo = (
        jobs.suggest_categories(spark, data_dir).orderBy("spelling_key").collect()
    )
    assert typo.suggested_category == "Petisco"
    assert typo.confidence > 0.5 > unrelated.confidence


def test_suggestion_is_null_without_recurring_spellings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stg_order=[make_order(category=c) for c in ("Ração", " ", None)]
    )
    assert collect_sorted_rows(jobs.suggest_categories(spark, data_dir)) == [
        ("RACAO", 1, "Racao", None, None)
    ]


def test_segmentation_includes_only_stores_with_both_features(spark, awkward_data):
    expected = Crosscheck(awkward_data).rows(
        """
        SELECT store_code, 1000 * sum(items) / city_population, avg(days_total)
        FROM fact JOIN store USING (store_code) WHERE NOT is_unknown AND city_population > 0
        GROUP BY store_code, city_population HAVING sum(items) > 0 AND count(days_total) > 0"""
    )
    actual = collect_sorted_rows(
        jobs.segment_stores(spark, awkward_data).drop("segment")
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_store_segmentation_converges_to_compact_clusters(spark, medium_data):
    stores = jobs.segment_stores(spark, medium_data).toPandas()
    points = np.column_stack([np.log(stores.items_per_thousand), stores.avg_days_total])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[stores.segment == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert np.mean(nearest_segments == stores.segment) >= 0.98
    assert ((points - centroids[stores.segment - 1]) ** 2).sum() <= (
        points**2
    ).sum() / 2


@pytest.mark.parametrize("items", [[5, 5], [1, 1, 9], [1] * 40 + [2, 3, 900]])
def test_one_segment_per_point_with_at_most_k_distinct_points(spark, tmp_path, items):
    data_dir = write_tables(
        tmp_path,
        stg_store=[store(f"S{n:02}", f"Store {n}") for n in range(len(items))],
        stg_order=[
            make_order(store_name=f"Store {n}", items=str(quantity))
            for n, quantity in enumerate(items)
        ],
    )
    stores = collect_sorted_rows(
        jobs.segment_stores(spark, data_dir), "store_code", "segment"
    )
    segments = [segment for _, segment in stores]
    assert segments == [sorted(set(items)).index(quantity) + 1 for quantity in items]


def test_empty_clusters_are_reseeded(spark):
    points = spark.sql(
        "SELECT array(double(x)) AS point FROM VALUES 0, 1, 10, 11, 30 AS t(x)"
    )
    assert sorted(reseed_empty_clusters(points, [[5.0], [900.0], [901.0]], 3)) == [
        [0.5],
        [10.5],
        [30.0],
    ]


def test_discount_effect_is_recovered_despite_selection_bias(spark, tmp_path):
    rng, orders = random.Random(6), []
    for _ in range(3000):
        gross = rng.randrange(30, 600)
        is_discounted = rng.random() < (0.9 if gross > 200 else 0.1)
        net = gross - 12 * is_discounted + rng.uniform(-3, 3)
        amounts = {"gross_amount": str(gross), "net_amount": f"{net:.2f}"}
        orders.append(make_order(discounted="S" if is_discounted else "N", **amounts))
    invalid_orders = [
        make_order(discounted="?", gross_amount="9"),
        make_order(discounted="S", gross_amount="-"),
    ]
    inconsistent_orders = [
        make_order(discounted="S", gross_amount="2340", net_amount="2.328"),
        make_order(discounted="N", gross_amount="2.340", net_amount="2340"),
        make_order(
            discounted="S", gross_amount="590", discount_amount="12", net_amount="178"
        ),
    ]
    data_dir = write_tables(
        tmp_path, stg_order=orders + invalid_orders + inconsistent_orders * 5
    )
    network = (
        jobs.discount_causal_effect(spark, data_dir).where("channel = 'REDE'").first()
    )
    assert network.inconsistent_orders == 15
    assert network.discounted_orders + network.undiscounted_orders == 3000
    assert network.naive_difference > 150
    assert -12.5 < network.effect_low < -12 < network.effect_high < -11.5


def test_area_potential_recovers_known_saturation_curve(spark, tmp_path):
    # An area with n stores has revenue 120 * sqrt(n), and demand saturates at nine stores.
    store_counts = {"ONE": 1, "FOUR": 4, "NINE": 9}
    stores = [
        (f"{area}{n}", area)
        for area, store_count in store_counts.items()
        for n in range(store_count)
    ]
    edge_case_areas = [
        make_store_area("", "EMPTY", ""),
        make_store_area("", "UNCOUNTED", "", households=""),
    ]
    data_dir = write_tables(
        tmp_path,
        stg_store=[store(code, code) for code, _ in stores],
        stg_store_area=[
            *(make_store_area(code, area, "1") for code, area in stores),
            *edge_case_areas,
        ],
        district_areas=[{"district": "FOUR", "area_code": "FOUR"}],
        stg_order=[
            make_order(
                store_name=code,
                district=area,
                net_amount=str(120 / store_counts[area] ** 0.5),
            )
            for code, area in stores
        ],
    )
    areas = {
        row.area_code: row
        for row in jobs.estimate_area_potential(spark, data_dir).collect()
    }
    assert sorted(areas, key=lambda code: areas[code].rank_no) == [
        "EMPTY",
        *store_counts,
        "UNCOUNTED",
    ]
    assert areas["UNCOUNTED"].net_new_revenue is None
    for code, store_count in {"EMPTY": 0, **store_counts}.items():
        revenue = 120 * store_count**0.5
        projected_revenue = min(120 * (store_count + 1) ** 0.5, 360)
        expected = {
            "elasticity": 0.5,
            "unmet_demand": 360 - revenue,
            "net_new_revenue": projected_revenue - revenue,
            "cannibalised_revenue": projected_revenue / (store_count + 1)
            - (projected_revenue - revenue),
        }
        actual = {name: float(areas[code][name]) for name in expected}
        assert actual == pytest.approx(expected, abs=0.01)


def test_varying_household_counts_do_not_create_spurious_supply_effect(spark, tmp_path):
    rng = random.Random(7)
    codes = [f"S{n}" for n in range(400)]
    data_dir = write_tables(
        tmp_path,
        stg_store=[store(code, code) for code in codes],
        stg_store_area=[
            make_store_area(
                code,
                code,
                f"{rng.uniform(0.1, 1):.2f}",
                str(int(10 ** rng.uniform(2, 5))),
            )
            for code in codes
        ],
        district_areas=[{"district": code, "area_code": code} for code in codes],
        stg_order=[
            make_order(district=c, net_amount=str(rng.randrange(500, 1500)))
            for c in codes
        ],
    )
    areas = jobs.estimate_area_potential(spark, data_dir).toPandas()
    assert abs(areas.fitted_elasticity[0]) < 2 * areas.standard_error[0] < 0.1
    assert areas.unmet_demand.sum() < areas.current_revenue.sum() / 20
