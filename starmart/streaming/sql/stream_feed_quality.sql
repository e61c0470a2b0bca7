-- Defects of the distinct updates per hour of arrival.
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS update_count,
    rows_where(received_at > changed_at + INTERVAL 1 HOUR) AS late_updates,
    rows_where(order_number = '') AS blank_numbers,
    rows_where(ordered_at IS NULL) AS bad_order_times, rows_where(items IS NULL) AS missing_items,
    rows_where(net_amount IS NULL) AS missing_amounts, rows_where(is_unknown) AS unknown_stores,
    rows_where(category = 'Nao Informado') AS unclassified
FROM feed_fact GROUP BY 1
