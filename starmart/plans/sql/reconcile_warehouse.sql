-- A warehouse built from staging against one with the feed merged in. The feed cannot change the
-- stores, the areas or the links, and a day or a spelling decides the rest of its row.
WITH sides AS (
    SELECT *, true AS is_stored FROM fact UNION ALL SELECT *, false FROM merged_fact),
entries AS (
    SELECT 'fact_order' AS table_name, is_stored, CAST(row(
        order_number, order_date_key, delivery_date_key, store_code, category, discounted, channel,
        ordered_at, items, net_amount, days_to_pick, days_to_invoice, days_to_dispatch,
        days_to_deliver, days_total) AS VARCHAR) AS content
    FROM sides
    UNION ALL SELECT DISTINCT 'dim_category', is_stored, spelling_key FROM sides
    UNION ALL SELECT 'dim_date', is_stored, CAST(unnest(generate_series(
        least(DATE '2023-09-01', min(order_date), min(delivered_on)),
        greatest(DATE '2024-04-22', max(order_date), max(delivered_on)),
        INTERVAL 1 DAY)) AS VARCHAR)
    FROM (SELECT unnest([true, false]) AS is_stored) both_sides LEFT JOIN sides USING (is_stored)
    GROUP BY is_stored),
copies AS (
    SELECT table_name, rows_where(is_stored) AS held, rows_where(NOT is_stored) AS due
    FROM entries GROUP BY table_name, content
    UNION ALL SELECT unnest(['dim_date', 'dim_store', 'dim_category', 'dim_area']), 1, 1
    UNION ALL SELECT 'dim_store', count(*), count(*) FROM store
    UNION ALL SELECT 'dim_area', count(*), count(*) FROM area
    UNION ALL SELECT 'bridge_store_area', count(*), count(*) FROM link
    UNION ALL SELECT 'fact_order', 0, 0)
SELECT table_name, sum(held) AS stored_rows, sum(due) AS expected_rows,
    sum(greatest(due - held, 0)) AS missing_rows, sum(greatest(held - due, 0)) AS surplus_rows,
    bool_and(held = due) AS passed
FROM copies GROUP BY table_name
