-- The fact after the newest version of each order has replaced its staged rows.
SELECT order_number, update_id, order_date_key, delivery_date_key, store_code, category,
    discounted, channel, ordered_at, items, net_amount, COLUMNS('^days_to')
FROM merged_fact
