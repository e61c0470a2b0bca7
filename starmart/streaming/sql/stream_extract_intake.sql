-- Orders of the delivered files per order date.
SELECT day_key(read_time(ordered_at)) AS order_date_key, count(*) AS order_count,
    count(DISTINCT file_name) AS file_count,
    rows_where(lookup_name NOT IN (SELECT match_key FROM named_store)) AS unknown_store_orders,
    rows_where(read_date(delivered_on) IS NULL) AS open_orders,
    sum(read_money(net_amount)) AS revenue
FROM named_extract_order GROUP BY 1
