-- Monthly revenue shares of each area and of the network.
WITH monthly AS (
    SELECT area_code, order_month, sum(CAST(net_amount AS DECIMAL(25, 2)) * weight) AS amount,
        sum(amount) OVER (PARTITION BY area_code) AS area_amount
    FROM fact JOIN link USING (link_code) GROUP BY area_code, order_month),
network AS (
    SELECT order_month, sum(net_amount) AS month_amount, sum(month_amount) OVER () AS all_amount
    FROM fact GROUP BY order_month)
SELECT area_code, order_month, figure(amount, 1) AS allocated_revenue,
    pct(amount, area_amount) AS area_month_pct, pct(month_amount, all_amount) AS network_month_pct,
    two_places(
        100 * (millionths(amount) * cents(all_amount)
            - cents(month_amount) * millionths(area_amount)),
        millionths(area_amount) * cents(all_amount)) AS gap_points
FROM monthly JOIN network USING (order_month)
