-- Orders, items and revenue per standard category.
SELECT category, category_group, count(*) AS order_count, CAST(sum(items) AS BIGINT) AS items_sold,
    sum(net_amount) AS revenue,
    pct(sum(net_amount), (SELECT sum(net_amount) FROM fact)) AS revenue_pct,
    row_number() OVER (ORDER BY sum(net_amount) DESC NULLS LAST, category) AS rank_no
FROM fact GROUP BY category, category_group
