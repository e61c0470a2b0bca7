-- The sum of each store's link weights.
SELECT link_code AS store_code, link_code IN (SELECT link_code FROM store) AS in_register,
    count(area_code) AS link_count, count(area_code) - count(weight) AS unreadable_weights,
    sum(weight) AS weight_sum,
    CASE WHEN link_count = 0 THEN 'no_links' WHEN unreadable_weights > 0 THEN 'unreadable'
        WHEN weight_sum < 1 THEN 'under' WHEN weight_sum > 1 THEN 'over' ELSE 'ok' END AS status
FROM (SELECT link_code FROM store WHERE link_code <> '' UNION SELECT link_code FROM link) codes
LEFT JOIN link USING (link_code) GROUP BY link_code
