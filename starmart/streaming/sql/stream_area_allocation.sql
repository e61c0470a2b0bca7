-- Newest versions allocated to areas.
SELECT area_code, count(*) AS order_count,
    figure(sum(CAST(net_amount AS DECIMAL(25, 2)) * weight), 1) AS allocated_revenue
FROM newest_fact JOIN link USING (link_code) GROUP BY area_code
