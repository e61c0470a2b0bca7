-- Subtotals along the category and the channel hierarchy.
WITH levels AS (
    SELECT 'category' AS hierarchy, category_group AS parent, category AS child,
        count(*) AS order_count, sum(items) AS items_sold, sum(net_amount) AS revenue
    FROM fact GROUP BY ROLLUP (category_group, category)
    UNION ALL
    SELECT 'channel', channel_group, channel, count(*), sum(items), sum(net_amount)
    FROM (SELECT *, if(channel IN ('App', 'Site'), 'Digital', channel) AS channel_group FROM fact)
    GROUP BY ROLLUP (channel_group, channel))
SELECT hierarchy, CASE WHEN parent IS NULL THEN 0 WHEN child IS NULL THEN 1 ELSE 2 END AS depth,
    coalesce(parent, 'Total') AS parent, coalesce(child, 'Total') AS child, order_count,
    CAST(items_sold AS BIGINT) AS items_sold, revenue,
    pct(revenue, (SELECT sum(net_amount) FROM fact)) AS revenue_pct
FROM levels
