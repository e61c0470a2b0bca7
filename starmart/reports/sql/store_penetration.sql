-- Items per thousand residents of each store's city, lowest first.
SELECT *, row_number() OVER (ORDER BY items_per_thousand NULLS FIRST, store_code) AS rank_no
FROM (
    SELECT store_code, store_name, city, s.size_band, city_population,
        CAST(sum(items) AS BIGINT) AS items_sold,
        figure(1000 * sum(items), city_population) AS items_per_thousand,
        sum(net_amount) AS revenue, mean_of(days_total) AS avg_days_total
    FROM fact JOIN store s USING (store_code) WHERE NOT is_unknown GROUP BY 1, 2, 3, 4, 5)
