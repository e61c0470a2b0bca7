-- One weighted row per order and link of its store.
SELECT order_number, order_date_key, store_code, area_code, weight, net_amount,
    CAST(CAST(net_amount AS DECIMAL(25, 2)) * weight AS DECIMAL(32, 6)) AS allocated_amount
FROM fact JOIN link USING (link_code)
