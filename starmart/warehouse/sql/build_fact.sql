-- The fact with its dimension keys. The order key has no fixed values and is left out.
SELECT order_number, coalesce(keyed.store_key, -1) AS store_key,
    dense_rank() OVER (ORDER BY spelling_key) AS category_key, order_date_key, delivery_date_key,
    fact.store_code, category, discounted, channel, ordered_at, items, net_amount,
    COLUMNS('^days_to')
FROM fact
LEFT JOIN (SELECT store_code, row_number() OVER (ORDER BY store_code) AS store_key FROM store) keyed
    ON keyed.store_code = if(is_unknown, NULL, fact.store_code)
