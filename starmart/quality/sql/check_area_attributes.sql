-- The competing values of each disputed area attribute.
SELECT area_code, attribute, "value", count(*) AS row_count
FROM (
    SELECT norm(area_code) AS area_code, unnest(['area_name', 'region', 'households']) AS attribute,
        unnest([trimmed(area_name), trimmed(region),
            txt(CAST(read_grouped(households) AS VARCHAR))]) AS "value"
    FROM stg_store_area)
WHERE area_code <> '' GROUP BY area_code, attribute, "value"
QUALIFY count(*) OVER (PARTITION BY area_code, attribute) > 1
