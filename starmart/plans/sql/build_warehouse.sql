-- Rows, unknown members and used members that staging implies for each table.
SELECT 'dim_date' AS table_name, count(*) + 1 AS row_count, CAST(1 AS BIGINT) AS unknown_rows,
    (SELECT count(*) FROM (
        SELECT order_date_key FROM fact UNION SELECT delivery_date_key FROM fact)) AS used_members
FROM calendar_day
UNION ALL
SELECT 'dim_store', (SELECT count(*) + 1 FROM store), 1, count(DISTINCT (is_unknown, store_code))
FROM fact
UNION ALL
SELECT 'dim_category', count(DISTINCT spelling_key) + 1, 1, count(DISTINCT spelling_key) FROM fact
UNION ALL
SELECT 'dim_area', (SELECT count(*) + 1 FROM area), 1, count(DISTINCT area_code) FROM link
UNION ALL SELECT 'bridge_store_area', count(*), 0, NULL FROM link
UNION ALL SELECT 'fact_order', count(*), 0, NULL FROM stg_order
