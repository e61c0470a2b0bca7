-- Links with the key of their area.
SELECT link_code AS store_code, area_code, area_key, weight
FROM link
JOIN (SELECT area_code, row_number() OVER (ORDER BY area_code) AS area_key FROM area) keyed
    USING (area_code)
