-- Days from invoice to dispatch per store, against the mean of the large stores.
WITH stores AS (
    SELECT store_code, size_band, count(*) AS n, sum(days_to_dispatch) AS spent,
        sum(n) FILTER (size_band = 'Grande') OVER () AS best_n,
        sum(spent) FILTER (size_band = 'Grande') OVER () AS best_spent
    FROM fact WHERE days_to_dispatch IS NOT NULL AND NOT is_unknown GROUP BY store_code, size_band),
compared AS (SELECT *, greatest(spent * best_n - best_spent * n, 0) AS excess FROM stores)
SELECT store_code, size_band, n AS order_count, figure(spent, n) AS avg_days_to_dispatch,
    figure(best_spent, best_n) AS benchmark_days, figure(excess, n * best_n) AS excess_days,
    figure(excess, best_n) AS recoverable_order_days
FROM compared
