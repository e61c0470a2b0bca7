-- Under-served areas without a dedicated store, with their leading store.
WITH leader AS (
    SELECT area_code, store_code, city_population
    FROM link JOIN store USING (link_code) WHERE weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY weight DESC, store_code) = 1),
sales AS (
    SELECT store_code, sum(items) AS sold, mean_of(days_total) AS mean_days
    FROM fact WHERE NOT is_unknown GROUP BY store_code),
heaviest AS (SELECT area_code, max(weight) AS max_weight FROM link GROUP BY area_code)
SELECT area_code, households, gap_points, max_weight, store_code AS lead_store_code,
    figure(1000 * sold, city_population) AS lead_items_per_thousand,
    mean_days AS lead_avg_days_total,
    row_number() OVER (ORDER BY gap_points DESC, area_code) AS rank_no
FROM area_gap LEFT JOIN heaviest USING (area_code) LEFT JOIN leader USING (area_code)
LEFT JOIN sales USING (store_code)
WHERE gap_points > 0 AND coalesce(max_weight, 0) <= 0.5
