-- Revenue spread over areas by the link weights.
WITH allocated AS (
    SELECT area_code, sum(CAST(net_amount AS DECIMAL(25, 2)) * weight) AS amount
    FROM fact JOIN link USING (link_code) GROUP BY area_code)
SELECT area.*, figure(amount, 1) AS allocated_revenue,
    pct(amount, (SELECT sum(net_amount) FROM fact)) AS revenue_pct,
    figure(amount, households) AS revenue_per_household,
    row_number() OVER (ORDER BY figure(amount, 1) DESC NULLS LAST, area_code) AS rank_no
FROM allocated JOIN area USING (area_code)
