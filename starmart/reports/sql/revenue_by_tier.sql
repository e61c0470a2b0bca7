-- Stores, orders and revenue per current tier.
SELECT tier, count(DISTINCT (is_unknown, store_code)) AS store_count, count(*) AS order_count,
    sum(net_amount) AS revenue,
    pct(sum(net_amount), (SELECT sum(net_amount) FROM fact)) AS revenue_pct,
    row_number() OVER (ORDER BY sum(net_amount) DESC NULLS LAST, tier) AS rank_no
FROM fact GROUP BY tier
