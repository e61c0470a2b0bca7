-- Orders by month and weekend of the order date and of the delivery date.
SELECT order_month,
    CASE WHEN isodow(order_date) > 5 THEN 'Sim' WHEN order_date IS NULL THEN 'N/I' ELSE 'Nao' END
        AS order_is_weekend,
    coalesce(strftime(delivered_on, '%Y-%m'), 'N/I') AS delivery_month,
    CASE WHEN isodow(delivered_on) > 5 THEN 'Sim' WHEN delivered_on IS NULL THEN 'N/I'
        ELSE 'Nao' END AS delivery_is_weekend,
    count(*) AS order_count, sum(net_amount) AS revenue, mean_of(days_total) AS avg_days_total
FROM fact GROUP BY 1, 2, 3, 4
