-- Missing measures per store and channel, with z-scores.
WITH segmented AS (
    SELECT unnest(['store', 'channel']) AS segment_kind, unnest([store_code, channel]) AS segment,
        items, net_amount
    FROM fact),
counted AS (
    SELECT segment_kind, segment, measure, count(*) AS n, rows_where(is_missing) AS m,
        sum(n) OVER kind AS all_n, sum(m) OVER kind AS all_m
    FROM (
        SELECT *, unnest(['items', 'net_amount']) AS measure,
            unnest([items IS NULL, net_amount IS NULL]) AS is_missing
        FROM segmented)
    GROUP BY segment_kind, segment, measure WINDOW kind AS (PARTITION BY segment_kind, measure))
SELECT segment_kind, segment, measure, n AS order_count, m AS missing_count,
    pct(m, n) AS missing_pct, pct(all_m, all_n) AS network_pct,
    (m - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score
FROM (SELECT *, all_m / all_n AS p FROM counted)
