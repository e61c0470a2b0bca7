-- Revenue by the tier of the latest snapshot on or before the order date.
WITH dated AS (
    SELECT *, (
        SELECT arg_max(s.tier, s.taken_on) FROM store_snapshot s
        WHERE s.link_code = f.link_code AND s.taken_on <= f.order_date) AS tier_then
    FROM fact f)
SELECT coalesce(tier_then, 'NAO INFORMADO') AS tier_at_order, tier AS tier_today,
    count(DISTINCT (is_unknown, store_code)) AS store_count, count(*) AS order_count,
    sum(net_amount) AS revenue,
    pct(sum(net_amount), (SELECT sum(net_amount) FROM fact)) AS revenue_pct
FROM dated GROUP BY 1, 2
