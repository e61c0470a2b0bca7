-- Share of orders and share of revenue per segment.
WITH segments AS (
    SELECT segment_kind, segment, count(*) AS order_count, sum(net_amount) AS revenue,
        (SELECT count(*) FROM fact) AS all_orders, (SELECT sum(net_amount) FROM fact) AS all_revenue
    FROM (
        SELECT unnest(['category', 'channel', 'size_band', 'tier']) AS segment_kind,
            unnest([category, channel, size_band, tier]) AS segment, net_amount
        FROM fact)
    GROUP BY segment_kind, segment)
SELECT segment_kind, segment, order_count, revenue, pct(order_count, all_orders) AS order_pct,
    pct(revenue, all_revenue) AS revenue_pct,
    pct(revenue * all_orders - all_revenue * order_count, all_revenue * all_orders) AS gap_points
FROM segments
