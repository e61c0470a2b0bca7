-- Mean tickets with and without discount per channel.
WITH channels AS (
    SELECT channel, count(*) AS order_count, sum(net_amount) AS revenue,
        rows_where(discounted = 'Sim') AS discounted_orders,
        sum(net_amount) FILTER (discounted = 'Sim') AS yes_sum,
        count(net_amount) FILTER (discounted = 'Sim') AS yes_n,
        sum(net_amount) FILTER (discounted = 'Nao') AS no_sum,
        count(net_amount) FILTER (discounted = 'Nao') AS no_n
    FROM fact GROUP BY channel)
SELECT channel, order_count, revenue, pct(revenue, sum(revenue) OVER ()) AS revenue_pct,
    discounted_orders, figure(yes_sum, yes_n) AS ticket_with_discount,
    figure(no_sum, no_n) AS ticket_without_discount,
    figure(yes_sum * no_n - no_sum * yes_n, yes_n * no_n) AS ticket_difference,
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, channel) AS rank_no
FROM channels
