-- Weighted orders, items and delivery days per area.
SELECT area_code, households, CAST(sum(weight) AS DECIMAL(32, 6)) AS allocated_orders,
    CAST(sum(items * weight) AS DECIMAL(32, 6)) AS allocated_items,
    figure(1000 * sum(items * weight), households) AS items_per_thousand,
    figure(sum(days_total * weight), sum(if(days_total IS NULL, NULL, weight))) AS avg_days_total
FROM fact JOIN link USING (link_code) JOIN area USING (area_code) GROUP BY area_code, households
