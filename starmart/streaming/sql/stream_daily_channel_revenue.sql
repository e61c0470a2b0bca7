-- Newest versions per order date and channel.
SELECT order_date_key, channel, count(*) AS order_count,
    rows_where(discounted = 'Sim') AS discounted_orders,
    rows_where(delivered_on IS NULL) AS open_orders, sum(net_amount) AS revenue
FROM newest_fact GROUP BY order_date_key, channel
