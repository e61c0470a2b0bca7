"""Approximate jobs stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from starmart.quality.jobs import approx_frequent_spellings, approx_profile_spellings
from starmart.reports.jobs import approx_ticket_quantiles
from tests.support import Crosscheck, collect_sorted_rows


@pytest.fixture(scope="module", params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duckdb(data_dir):
    return Crosscheck(data_dir)


def test_approx_distinct_spelling_counts_are_within_five_percent(
    spark, data_dir, duckdb
):
    exact_rows = duckdb.rows("""
        SELECT column_name, coalesce(period, 'Total'), count(*), count(DISTINCT raw_value),
            count(DISTINCT fold(raw_value))
        FROM (
            UNPIVOT (
                SELECT coalesce(strftime(read_time(ordered_at), '%Y-%m'), 'N/I') AS period,
                    coalesce(COLUMNS(*), '')
                FROM stg_order)
            ON COLUMNS(* EXCLUDE period) INTO NAME column_name VALUE raw_value)
        GROUP BY column_name, ROLLUP (period)""")
    approx_rows = collect_sorted_rows(approx_profile_spellings(spark, data_dir))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_frequent_values_match_exact_results(spark, data_dir, duckdb):
    assert collect_sorted_rows(
        approx_frequent_spellings(spark, data_dir)
    ) == duckdb.rows(
        """
        SELECT column_name, raw_value, count(*) FROM order_cell
        WHERE column_name IN ('store_code', 'store_name', 'category', 'district')
        GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM stg_order)"""
    )


def test_ticket_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir, duckdb
):
    exact_rows = duckdb.rows("""
        SELECT channel, discounted, count(*), list(net_amount ORDER BY net_amount)
        FROM fact WHERE net_amount IS NOT NULL GROUP BY ALL""")
    approx_rows = collect_sorted_rows(approx_ticket_quantiles(spark, data_dir))
    for actual, (*group, amounts) in zip(approx_rows, exact_rows, strict=True):
        assert list(actual[:3]) == group
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), actual[3:], strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (probability + 0.005) * len(amounts)
            assert bisect_right(amounts, value) >= (probability - 0.005) * len(amounts)
