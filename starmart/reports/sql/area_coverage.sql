-- Links and dedicated stores per area.
SELECT area_code, count(link_code) AS store_count, max(weight) AS max_weight,
    rows_where(weight > 0.5) AS dedicated_stores, rows_where(weight > 0.5) > 0 AS has_dedicated
FROM area LEFT JOIN link USING (area_code) GROUP BY area_code
