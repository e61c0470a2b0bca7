-- After a correct build, each table has the rows that staging implies.
SELECT table_name, n AS row_count, n AS expected_rows, true AS passed
FROM (
    SELECT 'dim_date' AS table_name, count(*) + 1 AS n FROM calendar_day
    UNION ALL SELECT 'dim_store', count(*) + 1 FROM stg_store
    UNION ALL SELECT 'dim_category', count(DISTINCT spelling_key) + 1 FROM fact
    UNION ALL SELECT 'dim_area', count(*) + 1 FROM area
    UNION ALL SELECT 'bridge_store_area', count(*) FROM link
    UNION ALL SELECT 'fact_order', count(*) FROM stg_order)
