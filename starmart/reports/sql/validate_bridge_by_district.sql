-- Declared link weights beside the shares of located orders.
WITH located AS (
    SELECT store_code, area_code, count(*) AS n
    FROM fact JOIN district_area USING (district) WHERE NOT is_unknown GROUP BY 1, 2),
declared AS (
    SELECT store_code, area_code, link_code, weight FROM store JOIN link USING (link_code)),
pairs AS (
    SELECT store_code, area_code, link_code IS NOT NULL AS is_declared, weight,
        coalesce(n, 0) AS located_orders, sum(n) OVER (PARTITION BY store_code) AS store_n
    FROM declared FULL JOIN located USING (store_code, area_code))
SELECT store_code, area_code, is_declared, weight AS declared_weight, located_orders,
    CAST(nearest(10000 * located_orders, store_n) * 0.0001 AS DECIMAL(6, 4)) AS observed_weight,
    CAST(nearest(
        10000 * (millionths(located_orders) - millionths(if(is_declared, weight, 0)) * store_n),
        millionths(store_n)) * 0.0001 AS DECIMAL(16, 4)) AS difference
FROM pairs
