-- Orders and revenue per month and category, before and after the updates.
SELECT order_month, category, rows_where(NOT is_after) AS orders_before,
    rows_where(is_after) AS orders_after, sum(net_amount) FILTER (NOT is_after) AS revenue_before,
    sum(net_amount) FILTER (is_after) AS revenue_after,
    coalesce(revenue_after, 0) - coalesce(revenue_before, 0) AS revenue_change
FROM (SELECT *, false AS is_after FROM fact UNION ALL SELECT *, true FROM merged_fact)
GROUP BY order_month, category
