-- Allocated against measured revenue per area, over the same orders.
WITH located AS (
    SELECT link_code, area_code AS delivered_in, CAST(net_amount AS DECIMAL(25, 2)) AS amount
    FROM fact JOIN district_area USING (district)
    WHERE net_amount IS NOT NULL AND link_code IN (SELECT link_code FROM link)),
by_weight AS (
    SELECT area_code, sum(amount * weight) AS amount
    FROM located JOIN link USING (link_code) GROUP BY area_code),
by_district AS (SELECT delivered_in AS area_code, sum(amount) AS amount FROM located GROUP BY 1),
compared AS (
    SELECT area_code, coalesce(w.amount, 0) AS allocated,
        CAST(coalesce(d.amount, 0) AS DECIMAL(38, 6)) AS measured
    FROM by_weight w FULL JOIN by_district d USING (area_code))
SELECT area_code, figure(allocated, 1) AS allocated_revenue,
    figure(measured, 1) AS measured_revenue, figure(measured - allocated, 1) AS difference,
    pct(measured - allocated, allocated) AS difference_pct
FROM compared
