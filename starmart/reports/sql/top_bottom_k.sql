-- The six stores with the lowest penetration and the five with the highest.
WITH stores AS (
    SELECT store_code, s.size_band, CAST(sum(items) AS BIGINT) AS items_sold,
        figure(1000 * sum(items), min(city_population)) AS items_per_thousand,
        mean_of(days_total) AS avg_days_total
    FROM fact JOIN store s USING (store_code) WHERE NOT is_unknown GROUP BY 1, 2),
rated AS (SELECT * FROM stores WHERE items_per_thousand IS NOT NULL)
SELECT 'lowest' AS side, row_number() OVER (ORDER BY items_per_thousand, store_code) AS rank_no, *
FROM rated QUALIFY rank_no <= 6
UNION ALL
SELECT 'highest', row_number() OVER (ORDER BY items_per_thousand DESC, store_code) AS rank_no, *
FROM rated QUALIFY rank_no <= 5
