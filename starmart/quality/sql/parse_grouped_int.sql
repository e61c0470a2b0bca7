-- The number read from each distinct population and household figure.
SELECT column_name, raw_value, read_grouped(raw_value) AS "value",
    CASE WHEN "value" IS NOT NULL THEN 'read' WHEN trimmed(raw_value) IN ('', '-') THEN 'missing'
        ELSE 'unreadable' END AS outcome,
    count(*) AS row_count
FROM (
    SELECT 'city_population' AS column_name, txt(city_population) AS raw_value FROM stg_store
    UNION ALL SELECT 'households', txt(households) FROM stg_store_area)
GROUP BY column_name, raw_value
