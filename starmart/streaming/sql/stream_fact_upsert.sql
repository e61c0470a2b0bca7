-- The newest version of every order in the feed.
SELECT order_id AS order_number, update_id, order_date_key, delivery_date_key, store_code, category,
    discounted, channel, ordered_at, items, net_amount, COLUMNS('^days_to')
FROM newest_fact
