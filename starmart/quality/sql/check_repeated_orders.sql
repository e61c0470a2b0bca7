-- Order numbers on more than one row.
SELECT norm(o.order_number) AS order_number, count(*) AS row_count,
    count(DISTINCT o) AS distinct_rows, sum(read_money(net_amount)) AS revenue,
    sum(read_money(net_amount)) - max(read_money(net_amount)) AS surplus_revenue
FROM (SELECT coalesce(COLUMNS(*), '') FROM stg_order) o
WHERE norm(o.order_number) <> '' GROUP BY 1 HAVING count(*) > 1
